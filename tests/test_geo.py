"""Positions and map layers on small made-up tables with late, repeated and polar rows."""

import datetime as dt
import math

import pytest

from claimweave.operators import geo as G

R = 6378137.0
T0 = dt.datetime(2024, 1, 1)
SCHEMA = ("position_id long, aircraft_id long, callsign string, reported_at timestamp, "
          "received_at timestamp, lat double, lon double, altitude_m double")


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


@pytest.fixture()
def positions(spark):
    rows = [
        (1, 10, "A", at(0), at(1), 50.0, 10.0, 1.0),
        (2, 10, "A", at(5), at(6), 51.0, 11.0, 1.0),
        (2, 10, "A", at(5), at(6), 51.0, 11.0, 1.0),      # delivered twice
        (3, 10, "A", at(5), at(90), 52.0, 12.0, 1.0),     # late, same time: greater id wins
        (4, 20, "B", at(9), at(9), 90.0, 0.0, 1.0),       # at the pole: cannot be placed
        (5, 20, "B", at(1), at(2), -10.0, 170.0, 1.0),
        (6, 30, None, at(1), at(2), None, 3.0, 1.0),      # missing latitude
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_projection_matches_the_formula(positions):
    got = {r["position_id"]: (r["x"], r["y"]) for r in G.project_positions(positions).collect()}
    x, y = got[1]
    assert x == pytest.approx(R * math.radians(10.0))
    assert y == pytest.approx(R * math.log(math.tan(math.pi / 4 + math.radians(50.0) / 2)))
    assert got[4] == (None, None) and got[6] == (None, None)


def test_latest_position_ignores_arrival_order(positions):
    layer = {r["aircraft_id"]: r for r in G.latest_positions(positions).collect()}
    assert layer.keys() == {10, 20}
    assert layer[10]["position_id"] == 3
    assert layer[20]["position_id"] == 5


def test_invalid_positions_and_duplicates(positions):
    bad = {r["position_id"]: r["reason"] for r in G.invalid_positions(positions).collect()}
    assert bad == {4: "pole", 6: "missing"}
    assert G.deduplicate_positions(positions).count() == 6


def test_kind_closure_stops_on_cycles(spark):
    kinds = spark.createDataFrame([("Shape", None), ("Polygon", "Shape"), ("Square", "Polygon"),
                                   ("A", "B"), ("B", "A")], "kind string, parent string")
    closure = {(r["ancestor"], r["kind"]): r["depth"] for r in G.kind_closure(kinds).collect()}
    assert closure[("Shape", "Square")] == 2
    assert closure[("A", "B")] == 1 and closure[("A", "A")] == 0


def test_runs_are_concatenated_in_order(spark):
    # Made-up points of one key spread over many runs of order values, shuffled.
    import random

    ids = list(range(0, 500, 3))
    random.Random(1).shuffle(ids)
    points = spark.createDataFrame([(7, i, float(i), float(-i)) for i in ids] + [(None, 1, 1.0, 1.0)],
                                   "user_id long, event_id long, x double, y double").repartition(4)
    tracks = {r["user_id"]: r for r in G.ordered_tracks(points, "user_id", "event_id", segment_width=16).collect()}
    assert [p["x"] for p in tracks[7]["coords"]] == [float(i) for i in range(0, 500, 3)]
    assert tracks[None]["n_points"] == 1

    vertices = spark.createDataFrame(
        [(1, "Polygon", s, float(s % 7), 0.0) for s in reversed(range(40))] + [(1, "Polygon", 0, 0.0, 0.0),
                                                                              (2, "Point", 0, None, 1.0)],
        "object_id long, kind string, seq int, x double, y double")
    shapes = {r["object_id"]: r for r in G.assemble_geometries(vertices, segment_vertices=8).collect()}
    assert [p["x"] for p in shapes[1]["coords"]] == [float(s % 7) for s in range(40)]
    assert shapes[1]["n_vertices"] == 40
    assert shapes[2]["n_vertices"] == 0 and shapes[2]["coords"] == [] and shapes[2]["closed"] is False


def test_hierarchies_of_any_depth_are_followed(spark):
    from claimweave.operators.geo import kind_closure

    kinds = spark.createDataFrame([(f"k{i}", f"k{i - 1}" if i else None) for i in range(70)], "kind string, parent string")
    assert kind_closure(kinds).filter("ancestor = 'k0'").agg({"depth": "max"}).first()[0] == 69
