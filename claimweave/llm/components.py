"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimweave.llm.tables import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.join(least, "u").filter("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionAll(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with a link: ``root`` is the smallest node it can reach.

    ``links`` holds two bigint columns in any order and with repeats; links of
    a node to itself are ignored and rows with a null are dropped.  A hub's
    links are never gathered: its smallest neighbour is a partial aggregation
    and its rows meet it in a join that adaptive execution can split.  Each
    round is written to the checkpoint folder; the number of rounds grows with
    the logarithm of the longest chain.
    """
    a, b = links.columns
    links = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("a"),
                          F.col(b).alias("b"))
             .filter("a is not null and b is not null and u > v").select("u", "v").distinct())
    links = checkpointed(links)
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)).alias("n"),
                          F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("s")).first()
        if state["n"] == 0 or state == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
                links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        seen = state
        links = checkpointed(_small_star(_large_star(links)))
