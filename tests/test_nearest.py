"""Nearest places and speeds against brute force, on made-up points."""

import datetime as dt
import math
import random

import pytest

from claimweave.operators import geo as G
from claimweave.operators.nearest import nearest_places


def brute(points, places):
    return {i: min((math.sqrt((x - a) ** 2 + (y - b) ** 2), p) for p, a, b in places if a is not None)
            for i, x, y in points}


@pytest.mark.parametrize("levels", [1, 4])
def test_nearest_places_match_brute_force(spark, levels):
    rng = random.Random(5)
    places = [(n % 40, rng.gauss(0, 10), rng.choice([0.0, rng.gauss(0, 1000)])) for n in range(200)]
    places += [(90, 3.0, 3.0), (80, 3.0, 3.0), (70, None, 1.0), (60, 10.0, float("inf"))]
    points = [(n, rng.gauss(0, 20), rng.gauss(0, 2000)) for n in range(60)] + [(100, 3.0, 3.0), (101, 1e9, -1e9)]
    found = nearest_places(spark.createDataFrame(points, "id long, x double, y double"),
                           spark.createDataFrame(places, "place long, x double, y double"), levels)
    got = {r["id"]: (r["distance"], r["place"]) for r in found.collect()}
    want = brute(points, places)
    assert got.keys() == want.keys()
    for i, (distance, place) in want.items():
        assert got[i][1] == place and got[i][0] == pytest.approx(distance)


def test_one_place_and_no_place(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, 5.0, 5.0)], "id long, x double, y double")
    one = spark.createDataFrame([(7, 3.0, 4.0)], "place long, x double, y double")
    assert {r["id"]: r["place"] for r in nearest_places(points, one, 2).collect()} == {1: 7, 2: 7}
    assert nearest_places(points, one.filter("place = 0"), 2).count() == 0


def test_speeds_do_not_depend_on_segments(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(n, n % 2, start + dt.timedelta(seconds=37 * (n // 4)), n * 0.01, n * 0.02) for n in range(60)]
    positions = spark.createDataFrame(rows + rows[:5], "position_id long, aircraft_id long, reported_at timestamp, "
                                                       "lat double, lon double")
    short, long = ({r["position_id"]: r["speed"] for r in G.report_speeds(positions, s).collect()} for s in (60, 10**6))
    assert short == long and len(short) == 60
    assert short[0] is None and short[2] is None and short[4] > 0
