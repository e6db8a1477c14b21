"""The nearest place to each point, however far away, without comparing all pairs.

Places are put into a tree of square cells, each cut into 8 x 8 smaller ones.
A point descends it level by level and keeps only the cells that can still
hold its nearest place: those no farther than the far corner of some other
cell's places.  At the lowest level it is compared with the places left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 3
LEVELS = 7
# Cells of the first levels number at most 64 and 4096 and are broadcast.
BROADCAST_LEVELS = 2
# Bounds are compared with this much room for rounding.
SLACK = 1e-9


def _cell(axis: str, low: float, width: float, level: int) -> Column:
    """Number of the cell along one axis at ``level``; the last one includes the upper border."""
    cells = 1 << (CELL_BITS * level)
    return F.least(F.floor((F.col(axis) - low) / width * cells), F.lit(cells - 1)).cast("long")


def _length(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def nearest_places(points: DataFrame, places: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``(id, place, distance)``: for each point its nearest place, ties by ``place``.

    ``points`` is ``(id, x, y)`` with unique ids, ``places`` is ``(place, x,
    y)``; ``place`` may repeat, any of its rows counts, and it can be of any
    type that sorts.  Places without finite coordinates are left out.  Without
    places there are no rows.
    """
    finite = (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))
    places = places.filter(finite)
    left, right, low, high = places.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if left is None:
        left = right = low = high = 0.0
    width = max(right - left, high - low) or 1.0

    def cells(level: int, suffix: str = "") -> list[Column]:
        return [_cell("x", left, width, level).alias("cx" + suffix), _cell("y", low, width, level).alias("cy" + suffix)]

    searched = points.select("id", F.col("x").alias("px"), F.col("y").alias("py"),
                             F.lit(0).cast("long").alias("cx"), F.lit(0).cast("long").alias("cy"))
    best = Window.partitionBy("id")
    for level in range(1, levels + 1):
        inner = (places.select("x", "y", *cells(level - 1), *cells(level, "_in"))
                 .groupBy("cx", "cy", "cx_in", "cy_in")
                 .agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")))
        if level <= BROADCAST_LEVELS:
            inner = F.broadcast(inner)
        px, py = F.col("px"), F.col("py")
        at_least = _length(F.greatest(F.col("x0") - px, px - F.col("x1"), F.lit(0.0)),
                           F.greatest(F.col("y0") - py, py - F.col("y1"), F.lit(0.0)))
        at_most = _length(F.greatest(F.abs(px - F.col("x0")), F.abs(px - F.col("x1"))),
                          F.greatest(F.abs(py - F.col("y0")), F.abs(py - F.col("y1"))))
        searched = (searched.join(inner, ["cx", "cy"])
                    .select("id", "px", "py", F.col("cx_in").alias("cx"), F.col("cy_in").alias("cy"),
                            at_least.alias("at_least"), F.min(at_most).over(best).alias("bound"))
                    .filter(F.col("at_least") <= F.col("bound") * (1 + SLACK))
                    .select("id", "px", "py", "cx", "cy"))
    distance = _length(F.col("px") - F.col("x"), F.col("py") - F.col("y"))
    found = (searched.join(places.select("place", "x", "y", *cells(levels)), ["cx", "cy"])
             .groupBy("id").agg(F.min(F.struct(distance.alias("distance"), "place")).alias("found")))
    return found.select("id", "found.place", "found.distance")
