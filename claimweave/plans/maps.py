"""Queries over aircraft positions, shape vertices and the shape hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.operators import geo as G
from claimweave.operators.nearest import nearest_places
from claimweave.session import read_table, spread

DEFAULT_KIND = "Point"
GATE_KIND = "Gate"


def positions(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "aircraft_positions"))


def vertices(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "shape_vertices"))


def mercator_projection(spark: SparkSession, folder: str) -> DataFrame:
    projected = G.project_positions(positions(spark, folder).select("position_id", "lat", "lon"))
    return projected.dropDuplicates(["position_id"])


def invalid_positions(spark: SparkSession, folder: str) -> DataFrame:
    return G.invalid_positions(positions(spark, folder))


def deduplicated_positions(spark: SparkSession, folder: str) -> DataFrame:
    return G.deduplicate_positions(positions(spark, folder))


def assemble_geometries(spark: SparkSession, folder: str) -> DataFrame:
    return G.assemble_geometries(vertices(spark, folder))


def airplane_layer(spark: SparkSession, folder: str) -> DataFrame:
    return G.latest_positions(positions(spark, folder))


def flight_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return G.flight_tracks(positions(spark, folder))


def union_layers(spark: SparkSession, folder: str) -> DataFrame:
    return G.union_layers(assemble_geometries(spark, folder), airplane_layer(spark, folder))


def select_by_kind(spark: SparkSession, folder: str, kind: str = DEFAULT_KIND) -> DataFrame:
    return G.select_by_kind(union_layers(spark, folder), kind)


def kind_descendants(spark: SparkSession, folder: str) -> DataFrame:
    return G.kind_closure(read_table(spark, folder, "geometry_kinds"))


def select_with_subtypes(spark: SparkSession, folder: str, kind: str = DEFAULT_KIND) -> DataFrame:
    return G.select_with_subtypes(union_layers(spark, folder), kind_descendants(spark, folder), kind)


def aircraft_speeds(spark: SparkSession, folder: str) -> DataFrame:
    return G.report_speeds(positions(spark, folder))


def nearest_gates(spark: SparkSession, folder: str, kind: str = GATE_KIND) -> DataFrame:
    """``(aircraft_id, object_id, kind, distance)``: the gate, of ``kind`` or a kind below it,
    with a vertex nearest to each aircraft's latest position."""
    below = kind_descendants(spark, folder).filter(F.col("ancestor") == kind).select("kind")
    kinds = below.union(spark.range(1).select(F.lit(kind)))
    gates = vertices(spark, folder).join(kinds, "kind", "left_semi").select(
        F.struct("object_id", "kind").alias("place"), "x", "y")
    planes = airplane_layer(spark, folder).select(F.col("aircraft_id").alias("id"), "x", "y")
    return nearest_places(planes, gates).select(F.col("id").alias("aircraft_id"), "place.object_id", "place.kind",
                                                "distance")


# DuckDB statements of the same results, over views named after the tables.
MERCATOR_PROJECTION_SQL = """
SELECT position_id,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL AND abs(lat) < 90
            THEN 6378137.0 * lon * pi() / 180.0 END AS x,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL AND abs(lat) < 90
            THEN 6378137.0 * ln(tan(pi() / 4 + lat * pi() / 360.0)) END AS y
FROM (SELECT DISTINCT position_id, lat, lon FROM aircraft_positions)
"""

INVALID_POSITIONS_SQL = """
SELECT DISTINCT position_id, aircraft_id,
       CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing'
            WHEN abs(lat) >= 90 THEN 'pole'
            WHEN abs(lon) > 180 THEN 'longitude' END AS reason
FROM aircraft_positions
WHERE lat IS NULL OR lon IS NULL OR abs(lat) >= 90 OR abs(lon) > 180
"""

DEDUPLICATED_POSITIONS_SQL = "SELECT DISTINCT * FROM aircraft_positions"

AIRPLANE_LAYER_SQL = """
SELECT aircraft_id, position_id, callsign, reported_at,
       6378137.0 * lon * pi() / 180.0 AS x,
       6378137.0 * ln(tan(pi() / 4 + lat * pi() / 360.0)) AS y
FROM aircraft_positions
WHERE lat IS NOT NULL AND lon IS NOT NULL AND abs(lat) < 90
QUALIFY row_number() OVER (PARTITION BY aircraft_id ORDER BY reported_at DESC, position_id DESC) = 1
"""

KIND_DESCENDANTS_SQL = """
WITH RECURSIVE names AS (
  SELECT kind FROM geometry_kinds UNION SELECT parent FROM geometry_kinds WHERE parent IS NOT NULL
), walk(ancestor, kind, depth) AS (
  SELECT kind, kind, 0 FROM names
  UNION
  SELECT w.ancestor, g.kind, w.depth + 1 FROM walk w JOIN geometry_kinds g ON g.parent = w.kind
  WHERE w.depth < 64
)
SELECT ancestor, kind, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY ancestor, kind
"""

ASSEMBLE_GEOMETRIES_SQL = """
WITH v AS (SELECT DISTINCT object_id, kind, seq, x, y FROM shape_vertices),
g AS (SELECT object_id, kind,
             coalesce(list(struct_pack(x := x, y := y) ORDER BY seq, x, y)
                      FILTER (WHERE x IS NOT NULL AND y IS NOT NULL),
                      []::STRUCT(x DOUBLE, y DOUBLE)[]) AS coords
      FROM v GROUP BY object_id, kind)
SELECT object_id, kind, CAST(len(coords) AS INTEGER) AS n_vertices,
       (len(coords) >= 2 AND coords[1] = coords[len(coords)]) AS closed, coords
FROM g
"""

FLIGHT_TRACKS_SQL = """
WITH v AS (SELECT DISTINCT position_id, aircraft_id, reported_at, lat, lon FROM aircraft_positions
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND abs(lat) < 90)
SELECT aircraft_id, count(*) AS n_points, min(reported_at) AS first_at, max(reported_at) AS last_at,
       list(struct_pack(x := 6378137.0 * lon * pi() / 180.0,
                        y := 6378137.0 * ln(tan(pi() / 4 + lat * pi() / 360.0)))
            ORDER BY reported_at, position_id) AS coords
FROM v GROUP BY aircraft_id
"""

UNION_LAYERS_SQL = """
WITH shapes AS (""" + ASSEMBLE_GEOMETRIES_SQL + """),
planes AS (""" + AIRPLANE_LAYER_SQL + """)
SELECT 'shape' AS source, object_id, kind, n_vertices, closed, coords,
       NULL::VARCHAR AS callsign, NULL::TIMESTAMPTZ AS reported_at FROM shapes
UNION ALL
SELECT 'aircraft', aircraft_id, 'Airplane', 1, false, [struct_pack(x := x, y := y)], callsign, reported_at
FROM planes
"""

SELECT_BY_KIND_SQL = """
SELECT source, object_id, kind, n_vertices, coords FROM (""" + UNION_LAYERS_SQL + """) WHERE kind = 'Point'
"""

SELECT_WITH_SUBTYPES_SQL = """
WITH closure AS (""" + KIND_DESCENDANTS_SQL + """),
selected AS (SELECT kind FROM closure WHERE ancestor = 'Point' UNION SELECT 'Point')
SELECT source, object_id, kind, n_vertices, coords FROM (""" + UNION_LAYERS_SQL + """)
WHERE kind IN (SELECT kind FROM selected)
"""

AIRCRAFT_SPEEDS_SQL = """
WITH v AS (SELECT DISTINCT position_id, aircraft_id, reported_at,
                  6378137.0 * lon * pi() / 180.0 AS x,
                  6378137.0 * ln(tan(pi() / 4 + lat * pi() / 360.0)) AS y
           FROM aircraft_positions WHERE lat IS NOT NULL AND lon IS NOT NULL AND abs(lat) < 90),
f AS (SELECT *, lag(x) OVER w AS px, lag(y) OVER w AS py, (epoch_us(reported_at) - epoch_us(lag(reported_at) OVER w)) / 1e6 AS s
      FROM v WINDOW w AS (PARTITION BY aircraft_id ORDER BY reported_at, position_id))
SELECT position_id, aircraft_id, reported_at,
       CASE WHEN s > 0 THEN sqrt((x - px) ** 2 + (y - py) ** 2) / s END AS speed
FROM f
"""

NEAREST_GATES_SQL = """
WITH closure AS (""" + KIND_DESCENDANTS_SQL + """),
gates AS (SELECT DISTINCT object_id, kind, x, y FROM shape_vertices
          WHERE x IS NOT NULL AND y IS NOT NULL
            AND (kind = 'Gate' OR kind IN (SELECT kind FROM closure WHERE ancestor = 'Gate'))),
planes AS (""" + AIRPLANE_LAYER_SQL + """)
SELECT aircraft_id, object_id, kind, distance
FROM (SELECT p.aircraft_id, g.object_id, g.kind, sqrt((p.x - g.x) ** 2 + (p.y - g.y) ** 2) AS distance
      FROM planes p, gates g)
QUALIFY row_number() OVER (PARTITION BY aircraft_id ORDER BY distance, object_id, kind) = 1
"""
