"""Mixing sources to target weights by Pareto order sampling.

A source whose target is r times its size contributes floor(r) whole copies of
every document, and each document once more with probability r - floor(r).
The extra documents are those that rank first by random odds divided by
inclusion odds, taken while the source's words stay within its target.  One
that does not fit is passed over, in further passes down the ranking until none
fits any more; then one more is taken if that comes nearer to the target: a
sample of fixed size, whatever the sizes of its documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimweave.llm.tables import checkpointed, free_name, row_key

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_COPIES = 2.0
# Extra documents are first chosen by whole bands of rank, then one by one in the band that is cut.
RANK_BANDS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources in code-point order, a null source last, get ``weights`` in turn
    and share ``total_share`` of all words.  No target exceeds ``max_copies``
    times its source; what is left over is shared again by weight among the
    others.  This settles where each source has ``min(cap, weight * level)``
    with one level for all, found by walking the sources in order of
    ``cap / weight``.
    """
    # One row per source: small beside the documents, and ordered twice as a whole.
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    everything = Window.partitionBy(F.lit(0))
    filled = Window.orderBy("ratio", F.col("source").isNull(), "source")
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
              .withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
              .withColumn("ratio", F.col("cap") / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(total_share)))
              .withColumn("all_weight", F.sum("weight").over(everything))
              .withColumn("cap_before", F.coalesce(
                  F.sum("cap").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("weight_before", F.coalesce(
                  F.sum("weight").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))))
    level = (F.col("budget") - F.col("cap_before")) / (F.col("all_weight") - F.col("weight_before"))
    # The first source that its share does not fill sets the level for the rest.
    level = F.min(F.when(level <= F.col("ratio"), F.struct(F.col("ratio").alias("r"), level.alias("level")))
                  ).over(everything)["level"]
    return (ranked.withColumn("level", level)
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap"))).alias("target")))


# Documents that are not taken yet and fit by themselves.
_OPEN = "part > 0 and not fits and size <= gap"


def _take_in_order(ranked: DataFrame) -> DataFrame:
    """Mark as fitting the first open documents of each source, up to one that exceeds its gap."""
    is_open = F.expr(_OPEN)
    bands = ranked.filter(is_open).groupBy("source", "band").agg(F.sum("size").alias("band_size"))
    before = Window.partitionBy("source").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select(F.col("source").alias("band_source"), F.col("band").alias("band_no"),
                         F.coalesce(F.sum("band_size").over(before), F.lit(0)).alias("band_start"))
    placed = ranked.join(bands, ranked["source"].eqNullSafe(bands["band_source"])
                         & (ranked["band"] == bands["band_no"]), "left")
    inside = (Window.partitionBy("source", "band").orderBy("rank", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.col("band_start") + F.sum(F.when(is_open, F.col("size")).otherwise(0)).over(inside)
    return (placed.withColumn("end", end)
            .withColumn("fits", F.col("fits") | (is_open & F.coalesce(F.col("end") <= F.col("gap"), F.lit(False))))
            .drop("end", "band_source", "band_no", "band_start"))


def mix_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
               max_copies: float = MAX_COPIES, seed: int = 0) -> DataFrame:
    """``(doc_id, size, source_size, target, copies)``, one row per row of ``docs``.

    ``size`` counts words (0 for a null text).  The random number of a
    document is a hash of its id, size and the seed, so a rerun takes the same
    documents.  Rows alike in id, source and size are interchangeable.  A
    source without words has target 0 and no copies.
    """
    rows = checkpointed(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, total_share, max_copies)
    plan = (targets.withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
            .withColumn("whole", F.floor("rate"))
            .withColumn("part", F.col("rate") - F.col("whole"))
            .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size")))
    u = ((F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53)))
    plan = plan.withColumnRenamed("source", "planned")
    ranked = (rows.join(plan, rows["source"].eqNullSafe(plan["planned"])).drop("planned")
              .withColumn("u", u)
              .withColumn("rank", F.coalesce(F.try_divide(F.col("u") / (1 - F.col("u")),
                                                          F.try_divide(F.col("part"), 1 - F.col("part"))),
                                             F.lit(0.0)))
              # Equal inclusion odds in a source keep the order of u, which is spread evenly.
              .withColumn("band", F.floor(F.col("u") * RANK_BANDS).cast("int")))
    ranked = checkpointed(ranked.select("source", "doc_id", "size", "source_size", "target", "whole", "part", "missing",
                                        "rank", "band", F.lit(False).alias("fits"), F.col("missing").alias("gap")))
    while not ranked.filter(_OPEN).isEmpty():
        ranked = checkpointed(_take_in_order(ranked))
        filled = (ranked.groupBy(F.col("source").alias("filled_source"))
                  .agg(F.sum(F.when(F.col("fits"), F.col("size"))).alias("filled")))
        ranked = (ranked.join(filled, ranked["source"].eqNullSafe(filled["filled_source"])).drop("filled_source", "gap")
                  .withColumn("gap", F.col("missing") - F.coalesce("filled", F.lit(0))).drop("filled"))
    # What is left open is closed by the further document that comes nearest to it.
    misses = F.abs(F.col("gap") - F.col("size"))
    last = (ranked.filter(~F.col("fits") & (F.col("part") > 0) & (misses < F.col("gap")))
            .groupBy(F.col("source").alias("last_source"))
            .agg(F.min(F.struct(misses.alias("miss"), "rank", F.col("doc_id").alias("id"), "size")).alias("last")))
    ranked = ranked.join(last, ranked["source"].eqNullSafe(last["last_source"]), "left")
    closes = (~F.col("fits") & F.col("doc_id").eqNullSafe(F.col("last.id")) & (F.col("size") == F.col("last.size")))
    extra = F.col("fits") | F.coalesce(closes, F.lit(False))
    return ranked.select("doc_id", "size", "source_size", "target",
                         (F.col("whole") + extra.cast("int")).cast("int").alias("copies"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  **settings) -> DataFrame:
    """``docs`` in the mix: each row as often as it is taken, columns unchanged.

    Rows equal in id and text are taken equally often; settings are those of
    :func:`mix_copies`.
    """
    chosen, copies = free_name(docs, "mixed_id"), free_name(docs, "copies")
    key = row_key(docs[id_col], docs[text_col])
    keyed = docs.select(key.alias("doc_id"), docs[text_col].alias("text"), docs[source_col].alias("source"))
    counts = (mix_copies(keyed, **settings)
              .groupBy("doc_id").agg(F.max(F.struct("size", "copies"))["copies"].alias(copies))
              .filter(F.col(copies) > 0).withColumnRenamed("doc_id", chosen))
    columns = [docs[c] for c in docs.columns]
    taken = docs.join(counts, key == counts[chosen])
    once = free_name(docs, "copy_no")
    return (taken.select(*columns, F.explode(F.sequence(F.lit(1), F.col(copies))).alias(once)).drop(once))
