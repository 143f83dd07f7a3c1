"""Nearest departments, map tiles and associations against plain calculations on made-up rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from roadlens.operators import analytics, nearest, stats
from roadlens.plans import reports


def _km(a, b):
    (lat, lon), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_labels_match_all_pairs(spark):
    """Clusters, the poles, both sides of the 180th meridian, and positions with several labels."""
    rng = random.Random(3)
    points = [(round(rng.gauss(46, 1), 4), round(rng.gauss(2, 1), 4), str(rng.randint(1, 9))) for _ in range(400)]
    points += [(90.0, 10.0, "north"), (-90.0, 0.0, "south"), (0.0, 180.0, "b"), (0.0, -180.0, "a"), (10.0, 20.0, "z"), (10.0, 20.0, "y"), (-20.0, -179.9, "c")]
    asked = [(round(rng.uniform(-90, 90), 3), round(rng.uniform(-180, 180), 3)) for _ in range(60)]
    asked += [(46.0, 2.0), (10.0, 20.0), (0.0, 179.9), (-20.0, 179.9), (90.0, 0.0), points[5][:2], (46.0, 2.0)]
    got = {(r.lat, r.long): (r.label, r.distance_km) for r in nearest.nearest_labels(
        spark.createDataFrame(asked, "lat double, long double"), spark.createDataFrame(points, "lat double, long double, label string"), "label").collect()}
    assert len(got) == len(set(asked))
    for place, (label, km) in got.items():
        expected = min((round(_km(place, p[:2]), 6), p[2]) for p in points)
        assert (round(km, 6), label) == expected, place


def test_departments_come_from_placed_accidents(spark, sf_medium):
    found = reports.department_from_position(spark, sf_medium)
    assert found.where("dep is null or distance_km is null or distance_km < 0 or lat = 0 and long = 0").isEmpty() and found.count() > 0


def test_association_of_copies_and_shuffles(spark):
    rng = random.Random(4)
    rows = [(x := rng.choice("abcd"), x.upper(), rng.choice("pq"), "same", None if i % 2 else x) for i in range(4000)]
    df = spark.createDataFrame(rows, "a string, copy string, chance string, same string, half string")
    got = {(r.col_a, r.col_b): (r.n, r.v) for r in stats.categorical_association(df, df.columns).collect()}
    assert len(got) == 10 and got["a", "copy"][0] == 4000 and abs(got["a", "copy"][1] - 1) < 1e-9
    assert got["a", "chance"][1] < 0.06 and got["a", "same"] == (4000, None) and got["a", "half"][0] == 2000
    assert {(r.n, r.v) for r in stats.categorical_association(df.limit(0), df.columns).collect()} == {(0, None)}


def _places(spark, places):
    return spark.createDataFrame(places, "lat double, long double")


def test_tiles_add_up_and_hold_the_poles(spark):
    rng = random.Random(5)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(500)] + [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (float("nan"), 1.0), (None, 2.0)]
    tiles = analytics.map_counts_by_zoom(_places(spark, places), deepest=5).cache()
    assert {r.n for r in tiles.groupBy("zoom").agg(F.sum("n").alias("n")).collect()} == {503}
    coarser = tiles.where("zoom > 0").groupBy((F.col("zoom") - 1).alias("zoom"), F.floor(F.col("x") / 2).alias("x"), F.floor(F.col("y") / 2).alias("y")).agg(F.sum("n"))
    assert coarser.exceptAll(tiles.where("zoom < 5")).isEmpty()
    assert {(r.x, r.y) for r in tiles.where("zoom = 5").collect()} >= {(31, 0), (0, 31), (16, 16)}


def test_evenly_spread_accidents_have_no_hotspot(spark):
    even = [(i + 0.5, j + 0.5) for i in range(8) for j in range(8)]
    assert {(r.z, r.hotspot) for r in analytics.significant_hotspots(_places(spark, even), 1.0).collect()} == {(None, False)}
    dense = even + [(3.5, 3.5)] * 30
    once, twice = ({(r.cell_lat, r.cell_lon): r for r in analytics.significant_hotspots(_places(spark, d), 1.0).collect()} for d in (dense, dense * 2))
    assert {c for c, r in once.items() if r.hotspot} == {(i, j) for i in (2, 3, 4) for j in (2, 3, 4)}
    assert all(abs(r.z - twice[c].z) < 1e-9 for c, r in once.items())
