"""Readers for folders of archive and patent files, and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATENT_FILE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("modified_at", T.TimestampType(), False),
    T.StructField("xml", T.StringType(), False),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("modified_at", T.TimestampType(), False),
    T.StructField("content", T.StringType(), False),
])

RECORD_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("record_index", T.IntegerType(), False),
    T.StructField("record_name", T.StringType(), False),
    T.StructField("xml", T.StringType(), False),
])

# Archive names: 'xml' preceded by at least one character, anywhere in the
# name, case-sensitive.  a.xml, a.xml.bak and axml match; xml and A.XML do not.
DEFAULT_NAME_PATTERN = ".xml"


def name_matches(name_col: str, pattern: str = DEFAULT_NAME_PATTERN):
    """Unanchored regular-expression match on a file name column."""
    return F.col(name_col).rlike(pattern)


def list_files(spark: SparkSession, folder: str, pattern: str = DEFAULT_NAME_PATTERN) -> DataFrame:
    """``(source_file, length)`` of the files in ``folder`` whose names match.

    Uses the binary-file source without its ``content`` column, so only file
    metadata is listed; nothing is read.  Like every Spark file source it skips
    names starting with ``_`` or ``.``.
    """
    files = (spark.read.format("binaryFile").load(folder)
             .select(F.col("path"), F.col("length"),
                     F.element_at(F.split(F.col("path"), "/"), -1).alias("_name")))
    return (files.filter(name_matches("_name", pattern))
            .select(F.col("_name").alias("source_file"), F.col("length").cast("long")))


def list_archive_table(archives: DataFrame, pattern: str = DEFAULT_NAME_PATTERN) -> DataFrame:
    """``(source_file, length)`` of archive rows whose names match; length in UTF-8 bytes."""
    return (archives.filter(name_matches("file_name", pattern))
            .select(F.col("file_name").alias("source_file"),
                    F.octet_length("content").cast("long").alias("length")))


def read_patent_folder(spark: SparkSession, glob: str) -> DataFrame:
    """Read each file matching ``glob`` whole, one row per non-empty file.

    ``(source_file, modified_at, xml)`` with the file's path and modification
    time from the scan's metadata; the text is unchanged (no line-end
    translation, no trimming).  Zero-length files are skipped by the source.
    """
    df = spark.read.text(glob, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_modification_time").alias("modified_at"),
                     F.col("value").alias("xml"))


def read_archive_folder(spark: SparkSession, glob: str) -> DataFrame:
    """Archive files as ``(file_name, modified_at, content)``, one row per file."""
    df = spark.read.text(glob, wholetext=True)
    return df.select(F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("modified_at"),
                     F.col("value").alias("content"))
