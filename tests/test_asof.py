"""The as-of join against a brute-force search, with ties, empty buckets and sliced buckets."""

import datetime as dt
import random

from citypicks.operators.asof import asof_latest

BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _brute(left, right):
    out = {}
    for lid, lt in left:
        best = None
        for rid, rt, val in right:
            if rt <= lt and (best is None or (rt, rid) > (best[1], best[0])):
                best = (rid, rt, val)
        out[lid] = None if best is None else (best[0], best[2])
    return out


def test_asof_matches_brute_force(spark):
    rng = random.Random(3)
    right = []
    for rid in range(300):
        # Readings cluster in a few hours, leaving whole hours without any.
        hour = rng.choice([0, 1, 5, 6, 30])
        right.append((rid, BASE + dt.timedelta(hours=hour, seconds=rng.randint(0, 3599) // 60 * 60), f"v{rid}"))
    left = [(lid, BASE + dt.timedelta(seconds=rng.randint(-3600, 40 * 3600))) for lid in range(2000)]
    left += [(5000 + i, rt) for i, (_, rt, _) in enumerate(right[:50])]
    ldf = spark.createDataFrame(left, "lid long, lt timestamp")
    rdf = spark.createDataFrame(right, "rid long, rt timestamp, val string")
    joined = asof_latest(ldf, rdf, "lt", "rt", "rid", ["rid", "val"], into="m", salt=["lid"], rows_per_slice=50)
    got = {r["lid"]: (None if r["m"] is None else (r["m"]["rid"], r["m"]["val"])) for r in joined.collect()}
    assert len(got) == len(left)
    assert got == _brute(left, right)


def test_copies_are_kept_once_without_a_sort_of_their_own(spark):
    left = [(lid, BASE + dt.timedelta(minutes=lid % 90)) for lid in range(300)]
    right = [(rid, BASE + dt.timedelta(minutes=7 * rid), f"v{rid}") for rid in range(20)]
    ldf = spark.createDataFrame(left + left[::3] + left[::9], "lid long, lt timestamp")
    rdf = spark.createDataFrame(right, "rid long, rt timestamp, val string")
    joined = asof_latest(ldf, rdf, "lt", "rt", "rid", ["rid", "val"], into="m", once="lid", rows_per_slice=50)
    rows = joined.collect()
    assert len(rows) == 300 and {r["lid"]: r["m"] and (r["m"]["rid"], r["m"]["val"]) for r in rows} == _brute(left, right)
    assert joined._jdf.queryExecution().sparkPlan().toString().count("Window [") == 2  # both share one order
    assert joined._jdf.queryExecution().executedPlan().initialPlan().toString().count("Sort [_b") == 1
