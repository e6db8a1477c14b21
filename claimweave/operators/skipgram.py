"""Skip-gram word vectors for vocabularies that outgrow one machine.

Spark ML's ``Word2Vec`` holds all vectors on the driver and in every task.
Here they stay a table.  Words are dealt into buckets, and each word has a
vector as a word and one as a context.  The pairs of words that stand near each
other are counted once and sorted into cells, one for each pair of buckets.  A
task trains one cell: it reads the word vectors of one bucket, the context
vectors of another and the pairs between them, and returns the vectors.  In
each round every bucket takes part in one cell, so as many tasks work at once
as there are buckets, and none ever holds more than two of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimweave.operators.embeddings import vocabulary_counts
from claimweave.session import reliable_checkpoint

DIMENSIONS = 100
WINDOW = 5
MIN_COUNT = 5
EPOCHS = 2
# Passes over the pairs of a cell each time it is trained.
PASSES = 4
# Sizes that decide the number of buckets: what a task holds stays the same however large the corpus is.
WORDS_PER_BUCKET = 50_000
PAIRS_PER_CELL = 100_000
# Words above this share of the corpus count less, by the square root of how far they are above it.
FREQUENT = 1e-3
NEGATIVES = 5
_RATE = 0.15
_BATCH = 2048
_SHARED_NEGATIVES = 256
_VECTORS = "side string, bucket int, seat int, n long, vector array<float>, slope float"


def context_counts(sentences: DataFrame, tokens: str = "tokens", window: int = WINDOW) -> DataFrame:
    """``(word, context, weight)``: how often two words stand within ``window`` words of each other.

    One sentence a row, of any length.  Neighbours count 1, words further
    apart less, down to ``1 / window``: the average of windows of all sizes up
    to ``window``.  Each pair is counted both ways round.
    """
    words = F.col(tokens)

    def at_distance(d: int) -> Column:
        rest = F.greatest(F.size(words) - d, F.lit(0))
        pairs = F.arrays_zip(F.slice(words, 1, rest).alias("a"), F.slice(words, d + 1, rest).alias("b"))
        return F.struct(pairs.alias("pairs"), F.lit((window - d + 1) / window).alias("weight"))

    distances = F.array(*(at_distance(d) for d in range(1, window + 1)))
    pairs = (sentences.filter(F.size(words) > 1).select(F.explode(distances).alias("d"))
             .select("d.weight", F.inline("d.pairs")).filter("a is not null and b is not null")
             .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("weight").alias("weight")))
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("context")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("context")))
    return pairs.select(F.inline(both), "weight")


def numbered_words(counts: DataFrame, buckets: int) -> DataFrame:
    """``(word, n, bucket, seat)``: words dealt into buckets and numbered there from 0."""
    dealt = counts.select("word", F.col("count").alias("n"), F.pmod(F.xxhash64("word"), F.lit(buckets)).cast("int").alias("bucket"))
    return dealt.withColumn("seat", F.row_number().over(Window.partitionBy("bucket").orderBy("word")) - 1)


def _add_rows(table: np.ndarray, slopes: np.ndarray, seats: np.ndarray, steps: np.ndarray) -> None:
    """Move the rows ``seats`` of a table by the sums of their ``steps``, shorter the more they have moved."""
    order = np.argsort(seats, kind="stable")
    firsts = np.flatnonzero(np.diff(seats[order], prepend=-1))
    rows, sums = seats[order[firsts]], np.add.reduceat(steps[order], firsts, axis=0)
    slopes[rows] += np.einsum("ij,ij->i", sums, sums) / sums.shape[1]
    table[rows] += _RATE * sums / np.sqrt(slopes[rows] + 1e-10)[:, None]


def _likely(products: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(products, -30, 30)))


def train_cell(words: np.ndarray, word_slopes: np.ndarray, contexts: np.ndarray, context_slopes: np.ndarray,
               context_counts: np.ndarray, pairs: tuple[np.ndarray, np.ndarray, np.ndarray], seed: int,
               passes: int = PASSES) -> None:
    """Train word and context vectors in place on the ``(word, context, weight)`` pairs between them.

    Vectors of a pair are drawn together; the word is pushed from ``NEGATIVES``
    random contexts, drawn by their count to the power 0.75.  Steps follow
    AdaGrad with one slope for each vector.
    """
    rng, (a, b, weight) = np.random.default_rng(seed), pairs
    odds = np.cumsum(context_counts ** 0.75)
    for _ in range(passes):
        order = rng.permutation(len(a))
        for at in range(0, len(a), _BATCH):
            some = order[at:at + _BATCH]
            i, j, w = a[some], b[some], weight[some, None]
            u, c = words[i], contexts[j]
            away = np.searchsorted(odds, rng.random(_SHARED_NEGATIVES) * odds[-1])
            other = contexts[away]
            pull = w * (1 - _likely(np.einsum("ij,ij->i", u, c)))[:, None]
            push = w * _likely(u @ other.T) * np.float32(NEGATIVES / _SHARED_NEGATIVES)
            _add_rows(words, word_slopes, i, pull * c - push @ other)
            _add_rows(contexts, context_slopes, np.concatenate((j, away)), np.concatenate((pull * u, -push.T @ u)))


def _trained(epoch: int, rounds: int, passes: int):
    """The function that trains a cell, from Arrow tables of its vectors and pairs."""
    def side(table: pa.Table, name: str) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        own = table.filter(pa.compute.equal(table["side"], name)).sort_by("seat").combine_chunks()
        flat = own["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return own, flat.reshape(own.num_rows, -1).astype(np.float32), own["slope"].to_numpy().copy()

    def train(key: tuple, vectors: pa.Table, pairs: pa.Table) -> pa.Table:
        words, u, u_slopes = side(vectors, "word")
        contexts, c, c_slopes = side(vectors, "context")
        if pairs.num_rows and len(u) and len(c):
            pairs = pairs.sort_by([("word_seat", "ascending"), ("context_seat", "ascending")])
            columns = tuple(pairs[x].to_numpy() for x in ("word_seat", "context_seat", "weight"))
            train_cell(u, u_slopes, c, c_slopes, contexts["n"].to_numpy().astype(float), columns,
                       seed=epoch * rounds + key[0].as_py(), passes=passes)
        out = []
        for table, moved, slopes in ((words, u, u_slopes), (contexts, c, c_slopes)):
            ends = pa.array(np.arange(len(moved) + 1, dtype=np.int32) * (moved.shape[1] if len(moved) else 0))
            rows = pa.ListArray.from_arrays(ends, pa.array(moved.reshape(-1), pa.float32()))
            out.append(pa.table({**{x: table[x] for x in ("side", "bucket", "seat", "n")}, "vector": rows,
                                 "slope": pa.array(slopes, pa.float32())}))
        return pa.concat_tables(out)

    return train


def skipgram_vectors(sentences: DataFrame, tokens: str = "tokens", dimensions: int = DIMENSIONS, window: int = WINDOW,
                     min_count: int = MIN_COUNT, epochs: int = EPOCHS, passes: int = PASSES,
                     words_per_bucket: int = WORDS_PER_BUCKET, pairs_per_cell: int = PAIRS_PER_CELL) -> DataFrame:
    """``(word, vector array<float>)`` of every word that occurs at least ``min_count`` times.

    One sentence a row; null tokens count as none.  A word that never stands
    near another frequent one keeps its random starting vector.  Fails if no
    word is frequent enough.
    """
    counts = reliable_checkpoint(vocabulary_counts(sentences, tokens, min_count).filter("word is not null"))
    size = counts.agg(F.count(F.lit(1)).alias("words"), F.sum("count").alias("tokens")).first()
    if not size["words"]:
        raise ValueError(f"no word occurs {min_count} times")
    kept = counts.select("word", F.sqrt(F.least(F.lit(1.0), FREQUENT * size["tokens"] / F.col("count"))).alias("share"))
    pairs = (context_counts(sentences, tokens, window).join(kept, "word")
             .join(kept.select(F.col("word").alias("context"), F.col("share").alias("other_share")), "context")
             .select("word", "context", (F.col("weight") * F.col("share") * F.col("other_share")).cast("float").alias("weight")))
    pairs = reliable_checkpoint(pairs)
    buckets = max(math.ceil(size["words"] / words_per_bucket), math.ceil(math.sqrt(pairs.count() / pairs_per_cell)), 1)

    words = reliable_checkpoint(numbered_words(counts, buckets))
    place = [F.col("bucket"), F.col("seat")]
    cells = (pairs.join(words.select("word", *(c.alias(f"word_{n}") for c, n in zip(place, ("bucket", "seat")))), "word")
             .join(words.select(F.col("word").alias("context"), *(c.alias(f"context_{n}") for c, n in zip(place, ("bucket", "seat")))), "context")
             .select(F.pmod(F.col("context_bucket") - F.col("word_bucket"), F.lit(buckets)).alias("round"),
                     F.col("word_bucket").alias("cell"), "word_seat", "context_seat", "weight"))
    cells = reliable_checkpoint(cells.repartition("round", "cell"))

    def start(side: str) -> Column:
        """Random numbers that follow from the word, so that reruns agree."""
        spread = F.transform(F.sequence(F.lit(1), F.lit(dimensions)), lambda i: (
            (F.pmod(F.xxhash64(F.lit(side), "word", i), F.lit(20_001)) / 10_000 - 1) / dimensions ** 0.5).cast("float"))
        return F.struct(F.lit(side).alias("side"), spread.alias("vector"))

    vectors = reliable_checkpoint(words.select("bucket", "seat", "n", F.explode(F.array(start("word"), start("context"))).alias("s"))
                                  .select("s.side", "bucket", "seat", "n", "s.vector", F.lit(0.0).cast("float").alias("slope")))
    for epoch in range(epochs):
        for turn in range(buckets):
            cell = F.when(F.col("side") == "word", F.col("bucket")).otherwise(F.pmod(F.col("bucket") - turn, F.lit(buckets)))
            met = vectors.withColumn("cell", cell).groupBy("cell").cogroup(cells.filter(F.col("round") == turn).groupBy("cell"))
            vectors = reliable_checkpoint(met.applyInArrow(_trained(epoch * buckets + turn, buckets, passes), _VECTORS))
    return vectors.filter("side = 'word'").join(words.select("word", "bucket", "seat"), ["bucket", "seat"]).select("word", "vector")
