"""Append-only streams: archive splitting and patent extraction as files arrive.

Both read a landing folder with the file source (declared schema, files taken
oldest first) and append to a Parquet table through the file sink.  The sink
commits each micro-batch in its ``_spark_metadata`` log together with the
source offsets in the checkpoint, so after any stop or lost executor a
restarted query neither skips a file nor writes one twice, and readers of the
table see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimweave.operators import extraction as X
from claimweave.sources import archives as A
from claimweave.sources.files import ARCHIVE_SCHEMA, DEFAULT_NAME_PATTERN, PATENT_FILE_SCHEMA
from claimweave.streaming.common import read_folder_stream, start


def _append(df: DataFrame, output: str, checkpoint: str, name: str, available_now: bool,
            interval: str | None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append").queryName(name)
              .option("checkpointLocation", checkpoint))
    return start(writer, available_now, interval, output)


def start_archive_split(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        pattern: str = DEFAULT_NAME_PATTERN, delimiter: str = A.XML_DECLARATION,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        interval: str | None = None) -> StreamingQuery:
    """Split archive rows ``(file_name, modified_at, content)`` arriving in ``landing``.

    Appends ``(source_file, record_index, record_name, xml)`` to ``output``,
    exactly as the batch split of the same archives.  The split is per row,
    so a micro-batch needs no shuffle and no state.
    """
    stream = read_folder_stream(spark, landing, ARCHIVE_SCHEMA, max_files_per_trigger)
    records = A.split_archives(stream, pattern, delimiter)
    return _append(records, output, checkpoint, "archive_split", available_now, interval)


def start_patent_extraction(spark: SparkSession, landing: str, output: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            interval: str | None = None) -> StreamingQuery:
    """Extract ``(source_file, patent_name, patent_claims, error)`` from arriving patent files.

    Each file is parsed once by the parser; a file that fails
    keeps its row with empty fields and the reason in ``error``.
    """
    stream = read_folder_stream(spark, landing, PATENT_FILE_SCHEMA, max_files_per_trigger)
    extracted = X.tolerant(X.parse_patents(stream.select("source_file", "xml")))
    return _append(extracted, output, checkpoint, "patent_extraction", available_now, interval)


def read_appended(spark: SparkSession, output: str) -> DataFrame:
    """The committed rows of a table written by one of the streams above."""
    return spark.read.parquet(output)
