"""Queries over bulk archive tables ``(file_name, modified_at, content)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimweave.functions import text as T
from claimweave.operators import extraction as X
from claimweave.plans.patents import weights_of
from claimweave.session import read_table, spread
from claimweave.sources import archives as A
from claimweave.sources.files import list_archive_table, name_matches

RECORD_KEYS = ["source_file", "record_index"]


def archives(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "patent_archives"))


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    return list_archive_table(read_table(spark, folder, "patent_archives"))


def archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive, whatever its name, split into numbered records."""
    return A.split_records(archives(spark, folder))


def archive_split_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.split_statistics(archives(spark, folder))


def split_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Named records of the archives whose names match the default pattern."""
    return A.split_archives(archives(spark, folder))


def split_archive_folder(spark: SparkSession, glob: str, output: str, pattern: str = A.DEFAULT_NAME_PATTERN,
                         delimiter: str = A.XML_DECLARATION) -> None:
    """Split the archive files matching ``glob`` and store their named records at ``output``.

    The files are cut at the delimiter by the text source itself, so one large
    archive is read by many tasks; records whose file name does not match
    ``pattern`` are dropped before anything is written.
    """
    records = A.read_archive_records(spark, glob, delimiter)
    A.write_records(A.name_records(records.filter(name_matches("source_file", pattern))), output)


def archive_documents(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Strictly extracted records with their word tokens, and the quarantine."""
    records = A.spread_records(split_archives(spark, folder))
    parsed = X.parse_patents(records, RECORD_KEYS, keep=("record_name",))
    good, bad = X.strict(parsed, RECORD_KEYS + ["record_name"])
    docs = X.persisted(good.select(*RECORD_KEYS, "record_name",
                                   T.word_tokens("patent_claims").alias("tokens")))
    return docs, bad


def record_extraction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """``(outcome, n_records, share)`` over the records of all matching archives."""
    records = A.spread_records(split_archives(spark, folder))
    return X.outcome_counts(X.parse_patents(records, RECORD_KEYS)).withColumnRenamed("n_files", "n_records")


def archive_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    docs, _ = archive_documents(spark, folder)
    weights, _ = weights_of(docs, RECORD_KEYS, ["record_name"])
    return weights.select(*RECORD_KEYS, "record_name", "term", "tf", "tfidf")


# DuckDB statements of the same results over a view named patent_archives.
# The delimiter is matched as a literal string; pieces are numbered from 0.
_PIECES_SQL = """
  SELECT file_name, content,
         string_split(content, '<?xml version="1.0" encoding="UTF-8"?>') AS pieces,
         list_filter(string_split(content, '<?xml version="1.0" encoding="UTF-8"?>'),
                     lambda p: length(p) > 0) AS records
  FROM patent_archives
"""

ARCHIVE_RECORDS_SQL = """
SELECT file_name AS source_file, CAST(i - 1 AS INTEGER) AS record_index, records[i] AS xml
FROM (""" + _PIECES_SQL + """) a, range(1, len(records) + 1) r(i)
"""

SPLIT_ARCHIVES_SQL = """
SELECT file_name AS source_file, CAST(i - 1 AS INTEGER) AS record_index,
       file_name || CAST(i - 1 AS VARCHAR) || '.xml' AS record_name, records[i] AS xml
FROM (""" + _PIECES_SQL + """) a, range(1, len(records) + 1) r(i)
WHERE regexp_matches(file_name, '.xml')
"""

LIST_ARCHIVE_FILES_SQL = """
SELECT file_name AS source_file, CAST(strlen(content) AS BIGINT) AS length
FROM patent_archives WHERE regexp_matches(file_name, '.xml')
"""

ARCHIVE_SPLIT_STATS_SQL = """
SELECT file_name AS source_file,
       CAST(len(pieces) - 1 AS BIGINT) AS n_delimiters,
       CAST(len(records) AS BIGINT) AS n_records,
       CAST(len(pieces) - len(records) AS BIGINT) AS n_empty_dropped,
       CAST(len(list_filter(records, lambda p: length(trim(p, {WS})) = 0)) AS BIGINT) AS n_blank_records,
       (length(content) > 0 AND NOT starts_with(content, '<?xml version="1.0" encoding="UTF-8"?>')) AS has_preamble
FROM (""" + _PIECES_SQL + ")"


def sql(statement: str) -> str:
    """Fill the white-space placeholder of a ``*_SQL`` statement."""
    return statement.replace("{WS}", "'" + T.WHITESPACE + "'")
