"""Map-layer preparation: position clean-up, geometries, tracks, layers and
the shape class hierarchy.

Positions may be delivered twice (identical rows with the same id), arrive
late, or lie at the poles.  One aircraft may send a large share of all
reports, so per-aircraft work is aggregated partially (latest position) or in
time segments first (tracks).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimweave.session import reliable_checkpoint
from claimweave.functions.geo import mercator_x, mercator_y, placeable, point

COORD_TYPE = "array<struct<x:double,y:double>>"

# Tracks are sorted in segments of this many seconds (one day) before the
# segments of an aircraft are concatenated in order.
TRACK_SEGMENT_SECONDS = 86_400

# Shapes are collected in runs of this many sequence numbers before the runs
# of a shape are concatenated in order.
SHAPE_SEGMENT_VERTICES = 4096

# Ordered tracks of other tables are sorted in runs of this many order values.
ORDER_SEGMENT_WIDTH = 1 << 16


def deduplicate_positions(positions: DataFrame) -> DataFrame:
    """One row per ``position_id``; repeated deliveries are identical rows."""
    return positions.dropDuplicates(["position_id"])


def invalid_positions(positions: DataFrame) -> DataFrame:
    """``(position_id, aircraft_id, reason)`` for reports that cannot be placed.

    The first reason that applies: ``missing`` (lat or lon null), ``pole``
    (|lat| >= 90) or ``longitude`` (|lon| > 180).  Filtering comes before the
    de-duplication, so only the (rare) bad rows are shuffled.
    """
    reason = (F.when(F.col("lat").isNull() | F.col("lon").isNull(), "missing")
              .when(F.abs("lat") >= 90, "pole")
              .when(F.abs("lon") > 180, "longitude"))
    flagged = positions.select("position_id", "aircraft_id", reason.alias("reason"))
    return flagged.filter(F.col("reason").isNotNull()).dropDuplicates(["position_id"])


def project_positions(positions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add Mercator ``x`` and ``y`` (null for reports that cannot be placed)."""
    return positions.select("position_id", *keep,
                            mercator_x("lat", "lon").alias("x"), mercator_y("lat", "lon").alias("y"))


def latest_positions(positions: DataFrame) -> DataFrame:
    """Each aircraft at its latest placeable report, as a projected point.

    Latest means greatest ``reported_at``, ties by greatest ``position_id``;
    arrival order does not matter.  ``max`` over a struct led by those two
    fields is a partial aggregation, so a busy aircraft is reduced map-side.
    """
    valid = positions.filter(placeable("lat", "lon"))
    best = valid.groupBy("aircraft_id").agg(
        F.max(F.struct("reported_at", "position_id", "callsign", "lat", "lon")).alias("_p"))
    return best.select("aircraft_id", F.col("_p.position_id").alias("position_id"),
                       F.col("_p.callsign").alias("callsign"), F.col("_p.reported_at").alias("reported_at"),
                       mercator_x("_p.lat", "_p.lon").alias("x"), mercator_y("_p.lat", "_p.lon").alias("y"))


def flight_tracks(positions: DataFrame, segment_seconds: int = TRACK_SEGMENT_SECONDS) -> DataFrame:
    """One projected track per aircraft, ordered by report time then id.

    Valid reports are de-duplicated by id, sorted within (aircraft, time
    segment) groups in parallel, and the sorted segments are concatenated per
    aircraft.  The last step only appends already-sorted arrays.
    """
    valid = (positions.filter(placeable("lat", "lon"))
             .select("aircraft_id", "position_id", "reported_at", "lat", "lon")
             .dropDuplicates(["position_id"]))
    segment = F.floor(F.unix_micros("reported_at") / F.lit(segment_seconds * 1_000_000))
    pts = valid.select("aircraft_id", segment.alias("_seg"),
                       F.struct("reported_at", "position_id", mercator_x("lat", "lon").alias("x"),
                                mercator_y("lat", "lon").alias("y")).alias("_pt"))
    segments = pts.groupBy("aircraft_id", "_seg").agg(
        F.array_sort(F.collect_list("_pt")).alias("_pts"),
        F.count(F.lit(1)).alias("_n"),
        F.min("_pt.reported_at").alias("_first"),
        F.max("_pt.reported_at").alias("_last"))
    tracks = segments.groupBy("aircraft_id").agg(
        F.array_sort(F.collect_list(F.struct("_seg", "_pts"))).alias("_segs"),
        F.sum("_n").alias("n_points"), F.min("_first").alias("first_at"), F.max("_last").alias("last_at"))
    coords = F.transform(F.flatten(F.transform("_segs", lambda s: s["_pts"])),
                         lambda p: point(p["x"], p["y"]))
    return tracks.select("aircraft_id", F.col("n_points").cast("long").alias("n_points"),
                         "first_at", "last_at", coords.alias("coords"))


def report_speeds(positions: DataFrame, segment_seconds: int = TRACK_SEGMENT_SECONDS) -> DataFrame:
    """``(position_id, aircraft_id, reported_at, speed)`` of every placeable report.

    Speed is the projected distance from the aircraft's previous report, by
    time then id, over the seconds between them; null for its first report and
    where no time has passed.  Reports are put in order within time segments,
    so a busy aircraft is spread over tasks; a segment's first report follows
    the last one of the segment before.
    """
    valid = (positions.filter(placeable("lat", "lon"))
             .select("aircraft_id", "position_id", "reported_at", "lat", "lon")
             .dropDuplicates(["position_id"]))
    segment = F.floor(F.unix_micros("reported_at") / F.lit(segment_seconds * 1_000_000))
    reports = valid.select("aircraft_id", segment.alias("_seg"),
                           F.struct("reported_at", "position_id", mercator_x("lat", "lon").alias("x"),
                                    mercator_y("lat", "lon").alias("y")).alias("_p"))
    inside = Window.partitionBy("aircraft_id", "_seg").orderBy("_p.reported_at", "_p.position_id")
    segments = reports.groupBy("aircraft_id", "_seg").agg(F.max("_p").alias("_last"))
    carried = segments.select("aircraft_id", "_seg", F.lag("_last").over(
        Window.partitionBy("aircraft_id").orderBy("_seg")).alias("_carried"))
    followed = (reports.withColumn("_inside", F.lag("_p").over(inside)).join(carried, ["aircraft_id", "_seg"])
                .select("aircraft_id", "_p", F.coalesce("_inside", "_carried").alias("_q")))
    seconds = (F.unix_micros("_p.reported_at") - F.unix_micros("_q.reported_at")) / F.lit(1e6)
    metres = F.hypot(F.col("_p.x") - F.col("_q.x"), F.col("_p.y") - F.col("_q.y"))
    return followed.select("_p.position_id", "aircraft_id", "_p.reported_at",
                           F.when(seconds > 0, F.try_divide(metres, seconds)).alias("speed"))


def ordered_tracks(points: DataFrame, key: str, order: str, segment_width: int = ORDER_SEGMENT_WIDTH) -> DataFrame:
    """``(key, n_points, coords)``: the ``{x, y}`` of each key's rows ordered by ``order``.

    Rows with a null ``x`` or ``y`` are left out; repeated rows each count and
    a null key forms its own group.  ``order`` is numeric: rows are sorted in
    runs of ``segment_width`` order values first (in parallel, so a key with a
    large share of the rows is spread over many tasks), then each key's sorted
    runs are concatenated in order.
    """
    kept = points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    run = F.floor(F.col(order) / F.lit(segment_width))
    runs = kept.groupBy(key, run.alias("_run")).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), point("x", "y").alias("_p")))).alias("_pts"))
    grouped = runs.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_run", "_pts"))).alias("_runs"))
    pts = F.flatten(F.transform("_runs", lambda r: r["_pts"]))
    return grouped.select(key, F.size(pts).cast("long").alias("n_points"),
                          F.transform(pts, lambda e: e["_p"]).alias("coords"))


def assemble_geometries(vertices: DataFrame, segment_vertices: int = SHAPE_SEGMENT_VERTICES) -> DataFrame:
    """Each shape as an ordered coordinate list.

    Identical vertex rows count once and rows without both coordinates are
    dropped.  A shape's vertices are first collected as sets of ``(seq, x,
    y)`` structs per run of ``segment_vertices`` sequence numbers (partial
    aggregation, so repeats are dropped map-side and a huge shape is spread
    over many tasks), sorted by seq, then x, then y; the sorted runs are then
    concatenated in order.  Shapes left with no vertex get an empty list.
    """
    vertex = F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), F.struct("seq", "x", "y"))
    run = F.floor(F.col("seq") / F.lit(segment_vertices))
    runs = vertices.groupBy("object_id", "kind", run.alias("_run")).agg(
        F.array_sort(F.collect_set(vertex)).alias("_v"))
    shapes = runs.groupBy("object_id", "kind").agg(
        F.array_sort(F.collect_list(F.struct("_run", "_v"))).alias("_runs"))
    ordered = F.flatten(F.transform("_runs", lambda r: r["_v"]))
    staged = shapes.select("object_id", "kind", ordered.alias("_v"))
    coords = F.transform("_v", lambda v: point(v["x"], v["y"]))
    n = F.size("_v")
    closed = (n >= 2) & (F.element_at("_v", 1)["x"] == F.element_at("_v", -1)["x"]) \
        & (F.element_at("_v", 1)["y"] == F.element_at("_v", -1)["y"])
    return staged.select("object_id", "kind", n.cast("int").alias("n_vertices"),
                         F.when(n >= 2, closed).otherwise(F.lit(False)).alias("closed"),
                         coords.cast(COORD_TYPE).alias("coords"))


def union_layers(shapes: DataFrame, airplanes: DataFrame) -> DataFrame:
    """Static shapes and airplane points in one layer, with a ``source`` column."""
    shape_rows = shapes.select(F.lit("shape").alias("source"), "object_id", "kind", "n_vertices", "closed",
                               "coords", F.lit(None).cast("string").alias("callsign"),
                               F.lit(None).cast("timestamp").alias("reported_at"))
    plane_rows = airplanes.select(F.lit("aircraft").alias("source"), F.col("aircraft_id").alias("object_id"),
                                  F.lit("Airplane").alias("kind"), F.lit(1).alias("n_vertices"),
                                  F.lit(False).alias("closed"),
                                  F.array(point("x", "y")).cast(COORD_TYPE).alias("coords"),
                                  "callsign", "reported_at")
    return shape_rows.unionByName(plane_rows)


LAYER_COLUMNS = ("source", "object_id", "kind", "n_vertices", "coords")


def select_by_kind(layer: DataFrame, kind: str) -> DataFrame:
    """Layer rows of exactly ``kind``; case and white space matter."""
    return layer.filter(F.col("kind") == F.lit(kind)).select(*LAYER_COLUMNS)


def kind_closure(kinds: DataFrame) -> DataFrame:
    """``(ancestor, kind, depth)``: every kind with every kind below it, at any depth.

    Each round joins the known pairs with themselves and so doubles the depth
    that is covered; it ends when no new pair appears.  Every pair is kept
    once at its shortest depth, so cycles end too.
    """
    edges = kinds.filter(F.col("parent").isNotNull())
    names = kinds.select("kind").union(edges.select("parent"))
    known = (names.select(F.col("kind").alias("ancestor"), "kind", F.lit(0).alias("depth"))
             .union(edges.select("parent", "kind", F.lit(1)))
             .groupBy("ancestor", "kind").agg(F.min("depth").alias("depth")))
    known = reliable_checkpoint(known)
    while True:
        below = known.toDF("_middle", "_below", "_depth")
        wider = reliable_checkpoint(
            known.join(below, known["kind"] == below["_middle"])
            .groupBy("ancestor", F.col("_below").alias("kind")).agg(F.min(F.col("depth") + F.col("_depth")).alias("depth")))
        if wider.count() == known.count():
            return wider
        known = wider


def select_with_subtypes(layer: DataFrame, closure: DataFrame, kind: str) -> DataFrame:
    """Layer rows of ``kind`` or of any kind below it in the hierarchy."""
    selected = (closure.filter(F.col("ancestor") == F.lit(kind)).select("kind")
                .union(layer.sparkSession.range(1).select(F.lit(kind).alias("kind")))
                .distinct())
    return layer.join(selected, "kind", "left_semi").select(*LAYER_COLUMNS)


def with_mercator(df: DataFrame, lat: str | Column, lon: str | Column) -> DataFrame:
    """Add ``x`` and ``y`` projected from the given latitude and longitude."""
    return df.withColumn("x", mercator_x(lat, lon)).withColumn("y", mercator_y(lat, lon))
