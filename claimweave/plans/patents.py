"""Queries over single-record patent files ``(source_file, modified_at, xml)``.

Extraction parses each file once (one Python UDF); the strict
documents are kept for the several branches of the TF-IDF plan (document
count, vocabulary, weights), so no file is parsed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.functions import text as T
from claimweave.operators import extraction as X
from claimweave.operators import weighting as W
from claimweave.session import read_table, spread
from claimweave.sources.files import PATENT_FILE_SCHEMA

KEYS = ["source_file"]


def patent_files(spark: SparkSession, folder: str) -> DataFrame:
    """The patent file table with its declared schema."""
    df = read_table(spark, folder, "patent_files")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in PATENT_FILE_SCHEMA.fields])


def parsed_files(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    files = spread(patent_files(spark, folder).select("source_file", "xml", *keep))
    return X.parse_patents(files, KEYS, keep=keep)


def read_patent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty files, unchanged (a whole-file reader skips zero-length files)."""
    return patent_files(spark, folder).filter(F.length("xml") > 0)


def extract_patent_names(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = X.names(parsed_files(spark, folder))
    return good


def extract_claims(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = X.claims(parsed_files(spark, folder))
    return good


def claim_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which claims of each patent file stand alone, and which refine an earlier one."""
    return X.claim_dependencies(spread(patent_files(spark, folder).select("source_file", "xml")))


def extract_patents_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    return X.tolerant(parsed_files(spark, folder))


def extraction_errors(spark: SparkSession, folder: str) -> DataFrame:
    return X.outcome_counts(parsed_files(spark, folder))


def patent_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    named = X.tolerant(parsed_files(spark, folder, keep=("xml",)), keep=("xml",))
    return X.name_collisions(named)


def duplicate_patent_files(spark: SparkSession, folder: str) -> DataFrame:
    return X.duplicate_files(patent_files(spark, folder).select("source_file", "xml"))


def claim_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Unfiltered claim tokens of every file (tolerant extraction)."""
    tol = X.tolerant(parsed_files(spark, folder))
    return tol.select("source_file", T.claim_tokens("patent_claims").alias("tokens"))


def documents_of_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(source_file, patent_name, tokens)`` of the strictly extracted files of
    any ``(source_file, xml)`` table, kept for reuse, and the quarantine
    ``(source_file, reason)``.  ``files`` may come from a table or from
    :func:`claimweave.sources.files.read_patent_folder`."""
    good, bad = X.strict(X.parse_patents(files.select("source_file", "xml")))
    docs = X.persisted(good.select("source_file", "patent_name",
                                   T.word_tokens("patent_claims").alias("tokens")))
    return docs, bad


def strict_documents(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """:func:`documents_of_files` over the patent file table in ``folder``."""
    return documents_of_files(spread(patent_files(spark, folder).select("source_file", "xml")))


def tfidf_of_files(files: DataFrame) -> DataFrame:
    """``(source_file, patent_name, term, tf, tfidf)`` of a ``(source_file, xml)`` table:
    strict extraction, clean word tokens, capped vocabulary, raw-count TF-IDF."""
    docs, _ = documents_of_files(files)
    weights, _ = weights_of(docs, KEYS, ["patent_name"])
    return weights.select("source_file", "patent_name", "term", "tf", "tfidf")


def weights_of(docs: DataFrame, keys: list[str], names: list[str]) -> tuple[DataFrame, DataFrame]:
    """TF-IDF rows and the vocabulary (with idf) of a tokenized document table."""
    rows = W.term_frequencies(docs, keys + names)
    vocab = W.with_idf(W.vocabulary(rows), W.document_count(docs))
    weights = W.tfidf(rows, vocab, keys + names)
    return weights, vocab


def patent_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return tfidf_of_files(spread(patent_files(spark, folder).select("source_file", "xml")))


def patent_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    docs, _ = strict_documents(spark, folder)
    _, vocab = weights_of(docs, KEYS, ["patent_name"])
    return vocab.select("term_index", "term", "term_count", "doc_freq", "idf")


def patent_feature_report(spark: SparkSession, folder: str) -> DataFrame:
    docs, _ = strict_documents(spark, folder)
    _, vocab = weights_of(docs, KEYS, ["patent_name"])
    return W.sparse_vectors(docs, vocab, ["source_file", "patent_name"])


def top_terms_per_patent(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    docs, _ = strict_documents(spark, folder)
    weights, _ = weights_of(docs, KEYS, [])
    return W.top_terms(weights, KEYS, k).select("source_file", "rank", "term", "tf", "tfidf")


def tfidf_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """``(source_file, reason)`` of the files that :func:`patent_tfidf` leaves out."""
    outcome = F.col("parsed.outcome")
    return (parsed_files(spark, folder).select("source_file", outcome.alias("reason"))
            .filter(~F.col("reason").isin(*X.STRICT_OUTCOMES)))


def preview_tfidf(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` weight rows by file, then term (a top-n, planned as such)."""
    return patent_tfidf(spark, folder).orderBy("source_file", "term").limit(n)


# DuckDB statements of the same results over a view named patent_files.
READ_PATENT_FILES_SQL = "SELECT source_file, modified_at, xml FROM patent_files WHERE length(xml) > 0"

DUPLICATE_PATENT_FILES_SQL = """
WITH g AS (SELECT xml, min(source_file) AS canonical_file, count(*) AS group_size
           FROM patent_files WHERE xml <> '' GROUP BY xml HAVING count(*) >= 2)
SELECT f.source_file AS duplicate_file, g.canonical_file, g.group_size
FROM patent_files f JOIN g USING (xml) WHERE f.source_file <> g.canonical_file
"""
