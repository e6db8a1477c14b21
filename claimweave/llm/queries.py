"""Corpus operators applied to the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm import (decontaminate, lines, mixing, quality, repeats, sharding, simhash, surrogates, toxicity,
                            url_filter)
from claimweave.llm.labelled import fold_of
from claimweave.session import read_table

SHARDS = 40


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: near-duplicate groups of all documents."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def rendezvous_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, its slot there, and its shard were there one more.

    The shard follows from the document's id and the number of shards alone;
    size and checksum let a reader check what it finds in a shard.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = sharding.assign_shards(docs, SHARDS, grown_col="grown_shard")
    return (sharding.number_slots(placed, ["doc_id", "text_crc32"], SHARDS)
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: the words of each document in the mix of sources."""
    mixed = mixing.mix_copies(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)``: documents without passages that occur twice."""
    cleaned = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, n_lines, n_removed, text)``: documents without lines that nearly repeat an earlier one."""
    return lines.remove_near_lines(read_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, item_id, first_word, edits, item_words)``: benchmark items found in documents."""
    return decontaminate.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``: every document's toxicity.

    A quarter of the documents is held out: their labels are not learned from,
    so they show how well the scores hold.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold_of("doc_id", 4) == 2
    model = toxicity.learn(docs, labels.filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``: every document's quality, a third of them held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold_of("doc_id", 3) == 1
    model = quality.learn(docs, labels.filter(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, n_entities, text)``: documents with surrogates for personal data.

    The key is the session setting ``claimweave.surrogates.key``.  Without one
    a fixed key is used: surrogates are then the same for everybody, which
    suits trials but not secrets.
    """
    key = spark.conf.get("claimweave.surrogates.key", "claimweave")
    return surrogates.replace_entities(read_table(spark, folder, "documents"), key)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)``: whether each page's URL is allowed or blocked, and by what."""
    return url_filter.filter_urls(read_table(spark, folder, "pages"), url_filter.learn(url_filter.labelled_urls(spark)))
