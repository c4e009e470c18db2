"""The nearest-neighbour join against a comparison of all pairs.  All coordinates are made up for the tests."""

import math
import random

import pytest

from citypicks.operators import nearest
from citypicks.plans import jobs, oracle
from tests import compare


def metres(a, b):
    """Great-circle distance from the angle between unit vectors."""
    u, v = ([math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)] for p, q in (map(math.radians, a), map(math.radians, b)))
    cross = [u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0]]
    return 6_371_000 * math.atan2(math.hypot(*cross), sum(x * y for x, y in zip(u, v)))


def check(spark, rows, points):
    left = spark.createDataFrame([(i, *p) for i, p in enumerate(rows)], "id int, lat double, lon double")
    right = spark.createDataFrame([(f"p{i}", *p) for i, p in enumerate(points)], "name string, lat double, lon double")
    found = nearest.nearest(left, right).collect()
    valid = [p for p in points if p[0] is not None and abs(p[0]) <= 90 and abs(p[1]) <= 180]
    assert {r.id for r in found} == {i for i, (lat, _) in enumerate(rows) if lat is not None and abs(lat) <= 90}
    for r in found:
        assert r.distance_m == pytest.approx(min(metres((r.lat, r.lon), p) for p in valid), abs=1e-5)
        assert metres((r.lat, r.lon), (r.nearest.lat, r.nearest.lon)) == pytest.approx(r.distance_m, abs=1e-5)


def test_uneven_maps(spark):
    rng = random.Random(6)
    town = [(-3.3 + rng.gauss(0, .02), 114.6 + rng.gauss(0, .02)) for _ in range(700)]
    square = [(-3.3 + rng.random() * 1e-4, 114.6 + rng.random() * 1e-4) for _ in range(300)]
    world = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(300)]
    corners = [(90.0, 0.0), (90.0, 77.0), (-90.0, 12.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (89.9999, -120.0), (1e-5, 179.99999)]
    odd = [(None, None), (91.0, 0.0), (float("nan"), 1.0)]
    rng.shuffle(world)
    check(spark, town[:400] + square[:150] + world[:150] + corners + odd[:2], town[400:] + square[150:] + world[150:] + corners[:1] + corners[4:5] + odd[:2])
    check(spark, world[:50] + town[:50], [(-3.3, 114.6)])
    check(spark, square[:100], world[:200])


def test_dense_maps_keep_few_leaves_for_each_place(spark):
    rng = random.Random(7)
    spots = spark.createDataFrame([(-3.3 + rng.gauss(0, 2e-3), 114.6 + rng.gauss(0, 2e-3)) for _ in range(4000)], "lat double, lon double")
    spots = spots.withColumn("_cell", nearest._cell("lat", "lon")).localCheckpoint()
    search, _ = nearest._leaves_to_search(spots, nearest._tree(spots))
    assert 4000 / nearest.FEW < search.count() < 20 * 4000


def test_points_at_one_place_and_none(spark):
    left = spark.createDataFrame([(1, 2.0, 3.0)], "id int, lat double, lon double")
    same = spark.createDataFrame([("b", "x", 2.0, 3.0), ("a", "z", 2.0, 3.0), ("a", "y", 2.0, 3.0)], "kind string, name string, lat double, lon double")
    found = nearest.nearest(left, same).first()
    assert (found.nearest.kind, found.nearest.name, found.distance_m) == ("a", "y", 0.0)
    assert nearest.nearest(left, same.limit(0)).collect() == [] and nearest.nearest(left.limit(0), same).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_indoor_alternatives_match_all_pairs(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want = {r[:4]: r[8] for r in compare.duckdb_rows(root, oracle.load("indoor_alternatives"))}
    got = {r[:4]: r[8] for r in compare.spark_rows(jobs.indoor_alternatives(spark, root))}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], abs=1e-3) for k in want)
