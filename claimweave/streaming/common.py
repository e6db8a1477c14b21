"""Shared pieces of the streaming jobs: sources, idempotent batch writes, versions.

Folders are looked up through Hadoop's file-system layer of the session, so
the same code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_folder_stream(spark: SparkSession, folder: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream the files arriving in ``folder``, oldest first, with a declared schema.

    The file source records which files each micro-batch took in its
    checkpoint, so a restarted query neither skips nor repeats a file.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch=<id>`` of ``path``.

    Replaying the same batch after a failure replaces that partition, so the
    table holds each batch exactly once.
    """
    (df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """Rows written by :func:`write_batch` (of batches ``<= upto`` if given)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    table = spark.read.schema(with_batch).parquet(path)
    if upto is not None:
        table = table.filter(F.col("batch") <= upto)
    return table.drop("batch")


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/v={batch_id:012d}"


def version_number(path: str) -> int:
    return int(path.rstrip("/").rsplit("=", 1)[1])


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Newest complete version folder under ``root`` (one holding ``_SUCCESS``)."""
    fs, hadoop_path = _file_system(spark, root)
    if not fs.exists(hadoop_path):
        return None
    numbers = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            numbers.append(int(name[2:]))
    if before is not None:
        numbers = [n for n in numbers if n < before]
    return version_path(root, max(numbers)) if numbers else None


def start(writer, available_now: bool, interval: str | None, output: str | None = None):
    """Start a stream that either drains what has arrived and stops, or runs on a timer."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval or "1 minute")
    return writer.start(output) if output else writer.start()


def run_available(query) -> None:
    """Wait until a query started with ``availableNow`` has taken every file."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
