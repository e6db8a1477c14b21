"""The live airplane layer: each aircraft's latest placeable position, kept current.

Reports stream in by arrival time; some are hours late and some arrive twice.
The stream keeps, per aircraft, the greatest ``(reported_at, position_id)``
report in the state store (a ``max`` over a struct, so late or repeated rows
simply lose the comparison).  There is deliberately no watermark: a late row
must still win if it is the newest report, and the state is one row per
aircraft, so it is bounded by the fleet, not by the stream.

Each micro-batch emits only the aircraft whose position changed (update
mode); they replace their old rows in a new version of the published layer,
written as version ``<batch id>`` so a replayed batch rewrites the same
version.  State and source offsets live in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimweave.functions.geo import mercator_x, mercator_y, placeable
from claimweave.streaming.common import latest_version, read_folder_stream, start, version_path

POSITION_SCHEMA = T.StructType([
    T.StructField("position_id", T.LongType()),
    T.StructField("aircraft_id", T.LongType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("altitude_m", T.DoubleType()),
])

LAYER_COLUMNS = ["aircraft_id", "position_id", "callsign", "reported_at", "x", "y"]


def _publisher(root: str):
    def apply(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        fresh = changed.select("aircraft_id", F.col("_p.position_id").alias("position_id"),
                               F.col("_p.callsign").alias("callsign"),
                               F.col("_p.reported_at").alias("reported_at"),
                               mercator_x("_p.lat", "_p.lon").alias("x"), mercator_y("_p.lat", "_p.lon").alias("y"))
        previous = latest_version(spark, root, before=batch_id)
        layer = fresh
        if previous is not None:
            kept = spark.read.parquet(previous).join(fresh.select("aircraft_id"), "aircraft_id", "left_anti")
            layer = kept.unionByName(fresh)
        layer.write.mode("overwrite").parquet(version_path(root, batch_id))

    return apply


def start_live_layer(spark: SparkSession, landing: str, root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     interval: str | None = None) -> StreamingQuery:
    """Keep the airplane layer under ``root`` current with the reports arriving in ``landing``."""
    reports = read_folder_stream(spark, landing, POSITION_SCHEMA, max_files_per_trigger)
    latest = (reports.filter(placeable("lat", "lon"))
              .groupBy("aircraft_id")
              .agg(F.max(F.struct("reported_at", "position_id", "callsign", "lat", "lon")).alias("_p")))
    writer = (latest.writeStream.queryName("live_airplane_layer").outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(_publisher(root)))
    return start(writer, available_now, interval)


def current_layer(spark: SparkSession, root: str) -> DataFrame:
    """The newest published layer ``(aircraft_id, position_id, callsign, reported_at, x, y)``."""
    newest = latest_version(spark, root)
    if newest is None:
        return spark.createDataFrame([], T.StructType(
            [f for f in POSITION_SCHEMA.fields if f.name in LAYER_COLUMNS[:4]]
            + [T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]))
    return spark.read.parquet(newest).select(*LAYER_COLUMNS)
