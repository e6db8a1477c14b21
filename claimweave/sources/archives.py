"""Splitting bulk archives into single patent records, and storing them.

An archive is a text of XML documents, each opened by the same declaration.
Splitting cuts at every occurrence of the delimiter, removes it, drops
zero-length pieces and numbers the remaining pieces from 0 in content order.
Whitespace-only pieces and any preamble are records too.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimweave.sources.files import DEFAULT_NAME_PATTERN, RECORD_SCHEMA, name_matches
from claimweave.functions.text import WHITESPACE

# The declaration that opens every record of an archive, matched exactly:
# other spellings (single quotes, lower-case utf-8) do not split.
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'

BYTE_ORDER_MARK = "\ufeff"


def literal_pattern(text: str) -> str:
    """A Java regular expression matching ``text`` literally."""
    return re.escape(text)


def split_column(content: str, delimiter: str = XML_DECLARATION):
    """Array of the non-empty pieces of ``content`` between delimiters."""
    pieces = F.split(F.col(content), literal_pattern(delimiter), -1)
    return F.filter(pieces, lambda piece: F.length(piece) > 0)


def split_records(archives: DataFrame, delimiter: str = XML_DECLARATION,
                  name_col: str = "file_name", content_col: str = "content") -> DataFrame:
    """``(source_file, record_index, xml)``: one row per record of each archive.

    The split and numbering happen inside each archive's row, so no shuffle
    is needed; the record table is then as parallel as the archives were.
    """
    return archives.select(F.col(name_col).alias("source_file"),
                           F.posexplode(split_column(content_col, delimiter)).alias("record_index", "xml"))


def name_records(records: DataFrame) -> DataFrame:
    """Add ``record_name = source_file + record_index + '.xml'`` (a.xml -> a.xml0.xml)."""
    return records.select("source_file", F.col("record_index").cast("int").alias("record_index"),
                          F.concat(F.col("source_file"), F.col("record_index").cast("string"),
                                   F.lit(".xml")).alias("record_name"),
                          "xml")


def split_archives(archives: DataFrame, pattern: str = DEFAULT_NAME_PATTERN,
                   delimiter: str = XML_DECLARATION) -> DataFrame:
    """Named records of the archives whose names match ``pattern``."""
    matching = archives.filter(name_matches("file_name", pattern))
    return name_records(split_records(matching, delimiter))


def split_statistics(archives: DataFrame, delimiter: str = XML_DECLARATION) -> DataFrame:
    """Per archive: delimiters, records, dropped empty pieces, blank records, preamble.

    ``n_empty_dropped`` counts zero-length pieces (an empty file has one);
    ``n_blank_records`` counts non-empty pieces made only of white space;
    ``has_preamble`` is true for non-empty content not starting with the
    delimiter.
    """
    pieces = F.split(F.col("content"), literal_pattern(delimiter), -1)
    staged = archives.select(F.col("file_name").alias("source_file"), "content", pieces.alias("_p"))
    n_pieces = F.size("_p")
    non_empty = F.filter("_p", lambda p: F.length(p) > 0)
    blank = F.filter("_p", lambda p: (F.length(p) > 0) & (F.length(F.btrim(p, F.lit(WHITESPACE))) == 0))
    return staged.select(
        "source_file",
        (n_pieces - 1).cast("long").alias("n_delimiters"),
        F.size(non_empty).cast("long").alias("n_records"),
        (n_pieces - F.size(non_empty)).cast("long").alias("n_empty_dropped"),
        F.size(blank).cast("long").alias("n_blank_records"),
        ((F.length("content") > 0) & ~F.col("content").startswith(delimiter)).alias("has_preamble"))


def spread_records(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-distribute records by their key before per-record parsing.

    One archive may hold a large share of all records; split in its own row it
    leaves them all in one task.  Distributing by (file, index) evens out the
    parse work that follows.
    """
    n = partitions or records.sparkSession.sparkContext.defaultParallelism
    return records.repartition(n, "source_file", "record_index")


def write_records(records: DataFrame, path: str, records_per_task: int = 10_000) -> None:
    """Store named records as Parquet, replacing what is stored of the same archives.

    Each archive has its own partition, overwritten when it is split again:
    a rerun adds no copies and other archives' records stay.  Records are
    keyed by archive and index, so archives that produce the same
    ``record_name`` keep theirs apart.  Long archives are written by several
    tasks.
    """
    (records.repartition("source_file", F.floor(F.col("record_index") / records_per_task)).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored record table back as ``(source_file, record_index, record_name, xml)``."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path).select("source_file", "record_index", "record_name", "xml")


def _marked_files(pieces: DataFrame, delimiter: str) -> DataFrame:
    """``(source_file, _marked)`` of the files whose size shows that a byte-order mark was left out.

    A file is as long as its pieces and the delimiters between them, and one
    more delimiter where it ends with one.
    """
    between, mark = len(delimiter.encode()), len(BYTE_ORDER_MARK.encode())
    rest = F.max("_size") - F.sum(F.octet_length("xml")) - between * (F.count(F.lit(1)) - 1)
    return (pieces.groupBy("source_file").agg(rest.alias("_rest"))
            .filter(F.col("_rest").isin(mark, mark + between)).select("source_file", F.lit(True).alias("_marked")))


def read_archive_records(spark: SparkSession, glob: str, delimiter: str = XML_DECLARATION) -> DataFrame:
    """Split archive files read from disk, one file spread over many tasks.

    The text source cuts the files at the delimiter itself (``lineSep``), so a
    large uncompressed archive is read by many tasks.  Each record keeps its
    file, the start of its file split and its position in the split; records
    are numbered per split, and each split's offset is the running total of
    earlier splits of the same file (a small table of one row per split).  The
    text source swallows a byte-order mark at the start of a file; it is put
    back, so that the records are those of :func:`split_records`.
    """
    if len(delimiter.encode()) == len(BYTE_ORDER_MARK.encode()):
        raise ValueError("a delimiter of three bytes cannot be told from a byte-order mark")
    read = (spark.read.text(glob, lineSep=delimiter)
            .select(F.col("_metadata.file_name").alias("source_file"),
                    F.col("_metadata.file_size").alias("_size"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_pos"),
                    F.col("value").alias("xml")))
    in_block = Window.partitionBy("source_file", "_block").orderBy("_pos")
    opens_file = (F.col("_block") == 0) & (F.row_number().over(in_block) == 1)
    raw = (read.withColumn("_opens", opens_file).join(_marked_files(read, delimiter), "source_file", "left")
           .withColumn("xml", F.when(F.col("_opens") & F.col("_marked"), F.concat(F.lit(BYTE_ORDER_MARK), "xml"))
                       .otherwise(F.col("xml")))
           .filter(F.length("xml") > 0))
    numbered = raw.withColumn("_i", F.row_number().over(in_block) - 1)
    sizes = numbered.groupBy("source_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (numbered.join(offsets.select("source_file", "_block", "_offset"), ["source_file", "_block"])
            .select("source_file", (F.col("_offset") + F.col("_i")).cast("int").alias("record_index"), "xml"))
