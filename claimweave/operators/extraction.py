"""Operators over parsed patent documents: strict and tolerant extraction,
quarantine, outcome counts, name collisions and exact duplicates.

Every operator starts from :func:`parse_patents`, which parses each document
once into a struct column ``parsed`` (see :mod:`claimweave.functions.xml`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimweave.functions.xml import extract_patent, linked_claims, tolerant_error

STRICT_OUTCOMES = ("ok", "no_claims")


def parse_patents(files: DataFrame, keys: Sequence[str] = ("source_file",), xml: str = "xml",
                  keep: Sequence[str] = ()) -> DataFrame:
    """``(keys..., keep..., parsed)``: one parse per document, nothing else read."""
    return files.select(*keys, *keep, extract_patent(xml).alias("parsed"))


def names(parsed: DataFrame, keys: Sequence[str] = ("source_file",)) -> tuple[DataFrame, DataFrame]:
    """Strict patent names and the quarantine of documents without one.

    Returns ``(keys..., patent_name)`` for documents that parse and have a
    non-empty first ``country`` and ``doc-number``, and ``(keys..., reason)``
    for the others.
    """
    p = F.col("parsed")
    good = parsed.filter(p["patent_name"].isNotNull()).select(*keys, p["patent_name"].alias("patent_name"))
    bad = parsed.filter(p["patent_name"].isNull()).select(
        *keys, F.concat_ws(": ", p["outcome"], F.coalesce(p["parse_error"], p["name_error"])).alias("reason"))
    return good, bad


def claims(parsed: DataFrame, keys: Sequence[str] = ("source_file",)) -> tuple[DataFrame, DataFrame]:
    """Claim text of every parseable document, and the quarantine of the rest."""
    p = F.col("parsed")
    good = parsed.filter(p["patent_claims"].isNotNull()).select(*keys, p["patent_claims"].alias("patent_claims"))
    bad = parsed.filter(p["patent_claims"].isNull()).select(
        *keys, F.concat_ws(": ", p["outcome"], p["parse_error"]).alias("reason"))
    return good, bad


def tolerant(parsed: DataFrame, keys: Sequence[str] = ("source_file",), keep: Sequence[str] = ()) -> DataFrame:
    """Every document: failed fields become ``''`` and ``error`` says why."""
    p = F.col("parsed")
    return parsed.select(*keys, *keep,
                         F.coalesce(p["patent_name"], F.lit("")).alias("patent_name"),
                         F.coalesce(p["patent_claims"], F.lit("")).alias("patent_claims"),
                         tolerant_error(p).alias("error"))


def strict(parsed: DataFrame, keys: Sequence[str] = ("source_file",)) -> tuple[DataFrame, DataFrame]:
    """Documents whose name and claims both extract, and the quarantine.

    ``(keys..., patent_name, patent_claims)``; a document without claims is
    kept with ``''`` claims.  The quarantine is ``(keys..., reason)``.
    """
    p = F.col("parsed")
    ok = p["outcome"].isin(*STRICT_OUTCOMES)
    good = parsed.filter(ok).select(*keys, p["patent_name"].alias("patent_name"),
                                    p["patent_claims"].alias("patent_claims"))
    bad = parsed.filter(~ok).select(
        *keys, F.concat_ws(": ", p["outcome"], F.coalesce(p["parse_error"], p["name_error"])).alias("reason"))
    return good, bad


def claim_dependencies(files: DataFrame, keys: Sequence[str] = ("source_file",), xml: str = "xml") -> DataFrame:
    """``(keys..., claim_number, depends_on, root_claim, depth)``: how the claims of each document build on one another.

    ``depends_on`` is null for a claim that stands alone; ``root_claim`` is the
    claim that following it leads to, in ``depth`` steps.  Documents that do
    not parse, or have no numbered claims, give no rows.
    """
    return files.select(*keys, F.inline(linked_claims(F.col(xml))))


def outcome_counts(parsed: DataFrame) -> DataFrame:
    """``(outcome, n_files, share)`` for each outcome that occurs.

    The share divides by the total of the (at most five) aggregated rows.
    """
    counts = parsed.groupBy(F.col("parsed")["outcome"].alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_files"))
    total = Window.partitionBy()
    return counts.withColumn("share", F.col("n_files") / F.sum("n_files").over(total))


def content_key(xml: str = "xml"):
    """Identity of a document's content: SHA-256 of its UTF-8 bytes and length.

    Grouping by 40 bytes instead of whole documents keeps the text out of
    the shuffle; a SHA-256 collision is not a practical concern.
    """
    return F.struct(F.sha2(F.col(xml), 256).alias("sha"), F.length(F.col(xml)).alias("len"))


def name_collisions(named: DataFrame) -> DataFrame:
    """Patent names found in two or more files (``''`` ignored).

    ``named`` holds ``source_file, patent_name, xml``.  Result:
    ``(patent_name, n_files, n_distinct_xml, files)``.
    """
    rows = named.filter(F.col("patent_name") != "").select(
        "patent_name", "source_file", content_key().alias("_content"))
    grouped = rows.groupBy("patent_name").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_distinct("_content").alias("n_distinct_xml"),
        F.array_sort(F.collect_list("source_file")).alias("files"))
    return grouped.filter(F.col("n_files") >= 2)


def duplicate_files(files: DataFrame) -> DataFrame:
    """Files whose content equals another file's, with the group's canonical file.

    Groups are found by partial aggregation on the content key (hot groups
    combine map-side), then joined back to the files of groups of two or more.
    """
    keyed = files.filter(F.col("xml") != "").select("source_file", content_key().alias("_content"))
    groups = (keyed.groupBy("_content")
              .agg(F.min("source_file").alias("canonical_file"), F.count(F.lit(1)).alias("group_size"))
              .filter(F.col("group_size") >= 2))
    return (keyed.join(groups, "_content")
            .filter(F.col("source_file") != F.col("canonical_file"))
            .select(F.col("source_file").alias("duplicate_file"), "canonical_file", "group_size"))


def persisted(df: DataFrame) -> DataFrame:
    """Keep a parsed table for reuse by several branches of one plan."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
