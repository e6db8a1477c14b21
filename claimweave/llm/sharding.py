"""Assigning records to shards by rendezvous hashing.

Each record ranks every shard by a hash of its key and the shard, and goes to
the shard that ranks first.  A new shard can only take records for itself, so
growing from n to n + 1 shards moves about one record in n + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimweave.llm.tables import free_name

# Records of a shard are numbered in this many groups side by side.
NUMBERING_GROUPS = 256


def shard_score(key: Column, shard: int, weight: float = 1.0) -> Column:
    """Rank of ``shard`` for a key: ``-weight / ln(u)``, with ``u`` a hash of both in (0, 1).

    With these scores a shard wins in proportion to its weight.
    """
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.lit(-float(weight)) / F.ln(u)


def choose_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number, from 0, of a key over shards of the given weights.

    Every null key goes to the same shard.  Equal scores, which need equal
    hashes, go to the higher shard number.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    ranked = [F.struct(shard_score(key, i, w).alias("score"), F.lit(i).alias("shard"))
              for i, w in enumerate(weights)]
    return (F.greatest(*ranked) if len(ranked) > 1 else ranked[0])["shard"]


def assign_shards(docs: DataFrame, shards: int | Sequence[float], key_col: str = "doc_id",
                  shard_col: str = "shard", grown_col: str | None = None) -> DataFrame:
    """``docs`` with a column for its shard and, if asked for, its shard once one more is added.

    ``shards`` is a number of equal shards or their weights; an added shard
    has weight 1.  Existing columns of those names are replaced.
    """
    weights = [1.0] * shards if isinstance(shards, int) else list(shards)
    key = F.col(key_col)
    added = {shard_col: choose_shard(key, weights)}
    if grown_col:
        added[grown_col] = choose_shard(key, [*weights, 1.0])
    return docs.withColumns(added)


def number_slots(docs: DataFrame, order_cols: Sequence[str], shards: int, shard_col: str = "shard",
                 slot_col: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows of a shard are dealt into groups by a hash of ``order_cols`` and
    numbered inside them; a group starts where the groups before it end.  The
    table of group sizes has ``shards * NUMBERING_GROUPS`` rows at most, which
    bounds what is broadcast.  Rows alike in ``order_cols`` share a group and
    get numbers in any order.
    """
    group, size, start = (free_name(docs, n) for n in ("slot_group", "group_size", "group_start"))
    groups = F.pmod(F.xxhash64(*order_cols), F.lit(NUMBERING_GROUPS)).cast("int")
    docs = docs.withColumn(group, groups)
    sizes = docs.groupBy(shard_col, group).agg(F.count(F.lit(1)).alias(size))
    before = Window.partitionBy(shard_col).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard_col, group, F.coalesce(F.sum(size).over(before), F.lit(0)).alias(start))
    inside = Window.partitionBy(shard_col, group).orderBy(*order_cols)
    return (docs.join(F.broadcast(starts), [shard_col, group])
            .withColumn(slot_col, (F.col(start) + F.row_number().over(inside) - 1).cast("long"))
            .drop(group, start))
