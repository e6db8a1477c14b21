"""Global numbering and per-group top-k without funnelling rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the partition index in the upper 31 bits
# and the position inside the partition in the lower 33 bits.
_POSITION_BITS = 33


def global_index(df: DataFrame, order: Sequence[Column], index_col: str = "index") -> DataFrame:
    """Add a 0-based, gap-free ``index_col`` following ``order`` over all rows.

    A window without a partition would move every row into one task.  Here the
    rows are range-partitioned and sorted by Spark, each partition counts its
    rows, and the running total of those counts (one row per partition, a
    bounded table) is broadcast back as the partition's offset.  ``order`` must
    be a total order for the numbering to be repeatable.
    """
    ordered = (df.orderBy(*order)
               .withColumn("_row", F.monotonically_increasing_id())
               .withColumn("_part", F.shiftright(F.col("_row"), _POSITION_BITS))
               .persist(StorageLevel.MEMORY_AND_DISK))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_part", "_offset"))
    position = F.col("_row").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(index_col, (F.col("_offset") + position).cast("int"))
            .drop("_row", "_part", "_offset"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int | Column,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and number them from 1.

    ``k`` may be a column, so each group can ask for its own number of rows.
    The window sorts within each group's partition; callers pre-reduce hot
    groups (for example to per-partition top-k candidates) before calling.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    limit = k if isinstance(k, Column) else F.lit(k)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= limit))
