"""A stored index of every word's nearest words, one partition for each model.

Searching a vocabulary for each lookup repeats the same work; here it is done
once when a model arrives, and lookups read a few rows.  The nearest words are
found in passes.  Each pass draws random words as pivots, sends every word to
its nearest pivot, and compares it with the words that share that pivot or the
next nearest one.  Different pivots cut the vocabulary in different places, so
what one pass misses another finds.  Some words are also answered exactly, and
passes go on until those answers are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimweave.operators import neighbors as N
from claimweave.operators.embeddings import EXPECTED_LENGTH, is_zero
from claimweave.session import reliable_checkpoint
from claimweave.streaming.common import path_exists

K = 10
# Words that share a pivot, on average, while a model has at most MAX_PIVOTS times as many.
WORDS_PER_PIVOT = 5000
# Pivots go to every task: 4 MB at 100 dimensions.
MAX_PIVOTS = 5000
# Share of the measured words' answers that must be found, and how many words are measured.
RECALL = 0.95
MEASURED_WORDS = 300
MAX_PASSES = 20
INDEX_SCHEMA = "model_name string, word string, rank int, neighbour string, similarity double"


def usable_vectors(vectors: DataFrame, expected_length: int = EXPECTED_LENGTH) -> DataFrame:
    """Words with a finite, non-zero vector of the expected length, one copy of each."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.filter((F.size(v) == expected_length) & finite & ~is_zero(v))
            .dropDuplicates(["model_name", "word"]))


def _with_cells(items: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Items with the numbers of their nearest and next nearest pivot."""
    pivots = pivots / np.sqrt(np.einsum("ij,ij->i", pivots, pivots))[:, None]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                near = np.vstack(pdf["ivec"].to_numpy()) @ pivots.T
                home = near.argmax(axis=1)
                near[np.arange(len(near)), home] = -np.inf
                yield pdf.assign(home=home.astype("int32"), second=near.argmax(axis=1).astype("int32"))

    schema = T.StructType([*items.schema.fields, T.StructField("home", T.IntegerType()), T.StructField("second", T.IntegerType())])
    return items.mapInPandas(place, schema)


def _one_pass(items: DataFrame, k: int, seed: int, words_per_pivot: int) -> DataFrame:
    """Each item's ``k`` nearest among those that share a pivot with it."""
    drawn = items.filter(F.pmod(F.xxhash64(F.lit(seed), "iid"), F.lit(words_per_pivot)) == 0).select("ivec").collect()
    pivots = np.array([r["ivec"] for r in drawn], np.float64)
    if len(pivots) < 2:
        return N.exact_neighbors(items.select("part", F.col("iid").alias("qid"), F.col("ivec").alias("qvec"), F.lit(k).alias("k")), items)
    placed = reliable_checkpoint(_with_cells(items, pivots))
    asking = placed.select("part", F.col("iid").alias("qid"), F.col("ivec").alias("qvec"), F.lit(k).alias("k"),
                           F.explode(F.array("home", "second")).alias("cell"))
    # New names for the same columns keep the two sides of the comparison apart.
    held = placed.select("part", "iid", "ivec", "home").toDF("part", "iid", "ivec", "cell")
    # One row for each pivot.
    shape = F.broadcast(asking.groupBy("cell").agg(F.count(F.lit(1)).alias("nq")).join(
        held.groupBy("cell").agg(F.count(F.lit(1)).alias("ni")), "cell").select(
        "cell", F.ceil(F.col("ni") / N.ITEM_ROWS_PER_BLOCK).alias("blocks"), F.ceil(F.col("nq") / N.QUERY_ROWS_PER_CHUNK).alias("chunks")))
    return N.merge_candidates(N.score_blocks(asking.join(shape, "cell"), held.join(shape, "cell"), ["part", "cell"],
                                             F.col("blocks"), F.col("chunks")).dropDuplicates(["part", "qid", "iid"]))


def nearest_words(words: DataFrame, k: int = K, words_per_pivot: int = WORDS_PER_PIVOT,
                  max_passes: int = MAX_PASSES) -> DataFrame:
    """``(word, rank, neighbour, similarity)``: the ``k`` nearest other words of each word of one model.

    ``words`` holds ``(word, vector)``, each word once, with usable vectors of
    one length.  At least ``RECALL`` of the rows found for ``MEASURED_WORDS``
    of the words are as near as the exact ones; vectors for which
    ``max_passes`` do not reach that are all compared with each other.
    """
    items = reliable_checkpoint(words.select(F.lit("").alias("part"), F.col("word").alias("iid"), F.col("vector").alias("ivec")))
    size = items.count()
    every = items.select("part", F.col("iid").alias("qid"), F.col("ivec").alias("qvec"), F.lit(k).alias("k"))
    step = max(words_per_pivot, math.ceil(size / MAX_PIVOTS))
    if size <= 2 * step:
        found = N.exact_neighbors(every, items)
        return found.select(F.col("qid").alias("word"), "rank", F.col("iid").alias("neighbour"), "similarity")
    some = every.filter(F.pmod(F.xxhash64(F.lit("measured"), "qid"), F.lit(math.ceil(size / MEASURED_WORDS))) == 0)
    limits = reliable_checkpoint(N.exact_neighbors(some, items).groupBy("qid").agg(
        F.min("similarity").alias("least"), F.count(F.lit(1)).alias("wanted")))
    wanted = limits.agg(F.sum("wanted")).first()[0] or 0
    graph = None
    for seed in range(max_passes):
        found = _one_pass(items, k, seed, step)
        if graph is not None:
            found = N.merge_candidates(graph.unionByName(found).drop("rank").dropDuplicates(["part", "qid", "iid"])
                                       .withColumn("k", F.lit(k)))
        graph = reliable_checkpoint(found)
        near = graph.join(F.broadcast(limits), "qid").filter(F.col("similarity") >= F.col("least") - 1e-9).count()
        if near >= RECALL * wanted:
            break
    else:
        graph = N.exact_neighbors(every, items)
    return graph.select(F.col("qid").alias("word"), "rank", F.col("iid").alias("neighbour"), "similarity")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``(model_name, word, rank, neighbour, similarity)`` of all models indexed so far."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).parquet(path).select("model_name", "word", "rank", "neighbour", "similarity")


def update_index(vectors: DataFrame, path: str, k: int = K) -> list[str]:
    """Add the models of ``(model_name, word, vector)`` that the index at ``path`` lacks; returns their names.

    Each model has its own partition, sorted by word so that a lookup reads
    little, and is published when it is complete; models indexed earlier are
    not touched.  Words without a usable vector have no neighbours and are
    nobody's.
    """
    spark = vectors.sparkSession
    known = {r[0] for r in read_index(spark, path).select("model_name").distinct().collect()}
    new = sorted({r[0] for r in vectors.select("model_name").distinct().collect()} - known - {None})
    for name in new:
        found = nearest_words(usable_vectors(vectors.filter(F.col("model_name") == F.lit(name))).select("word", "vector"), k)
        (found.select(F.lit(name).alias("model_name"), "word", F.col("rank").cast("int").alias("rank"), "neighbour", "similarity")
         .repartitionByRange("word").sortWithinPartitions("word", "rank")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model_name").parquet(path))
    return new


def indexed_synonyms(index: DataFrame, requests: DataFrame, default_k: int = 5) -> DataFrame:
    """``(request_id, rank, word, similarity)`` of requests, read from an index.

    A null model means the latest, a null k the default; the index holds no
    more than its own k words.  Requests it knows no answer to give no rows.
    """
    latest = index.agg(F.max("model_name")).scalar()
    asked = requests.select("request_id", F.coalesce("model_name", latest).alias("model_name"), "word",
                            F.coalesce("k", F.lit(default_k)).alias("k"))
    return (asked.join(index, ["model_name", "word"]).filter(F.col("rank") <= F.col("k"))
            .select("request_id", "rank", F.col("neighbour").alias("word"), "similarity"))
