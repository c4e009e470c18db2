"""Reports against rows worked out by hand or by plain Python.  All input rows are made up for the tests."""

import random

from citypicks.operators import reports
from citypicks.plans import cycle, jobs
from citypicks.sources import lake
from citypicks.sources import survey as S
from tests import builders as B


def test_answer_profile(spark):
    rows = [("Active", "Rapi", "Gym")] * 3 + [("Active", "Kalem", None), ("Active", "kalem", "Gym"), ("Sporty", "Rapi", "-")]
    got = {tuple(r) for r in reports.answer_profile(spark.createDataFrame(rows, "archetype string, ciri_fisik string, habitat string")).collect()}
    assert got == {("Active", "ciri_fisik", "Rapi", 3, 1), ("Active", "ciri_fisik", "Kalem", 1, 2), ("Active", "ciri_fisik", "kalem", 1, 3),
                   ("Active", "habitat", "Gym", 4, 1), ("Sporty", "ciri_fisik", "Rapi", 1, 1), ("Sporty", "habitat", "-", 1, 1)}


def test_selection_drift(spark):
    rows = [("Sporty", "Sporty"), ("Sporty", "Sporty"), ("Sporty", "Active"), (" spórty​", "Active"), (None, "Sporty"), ("Nobody", "Active")]
    got = {tuple(r) for r in reports.selection_drift(spark.createDataFrame(rows, "requested string, selected string")).collect()}
    assert got == {("Sporty", "Sporty", 2, True, None), ("Sporty", "Active", 1, False, None), (" spórty​", "Active", 1, False, "Sporty"),
                   (None, "Sporty", 1, False, None), ("Nobody", "Active", 1, False, None)}


def test_session_journeys_match_a_plain_walk(spark):
    rng = random.Random(4)
    rows = [(i, f"s{rng.randint(0, 40)}", B.ts(2026, 1, 1 + rng.randint(0, 1), rng.randint(0, 5), rng.randint(0, 3)),
             rng.choice([None, None, "Sporty", "Active", "sporty"])) for i in range(300)] + [(999, "alone", B.ts(2026, 1, 1), None)]
    want = {}
    for session in {r[1] for r in rows}:
        own, current, walk = sorted((r for r in rows if r[1] == session), key=lambda r: (r[2], r[0])), "Sporty", []
        for r in own:
            current = r[3] if r[3] is not None else current
            walk.append(current)
        want[session] = (len(own), sum(a != b for a, b in zip(walk, walk[1:])), len(set(walk)), walk[-1])
    df = spark.createDataFrame(rows, "request_id long, session_id string, requested_at timestamp, archetype string")
    assert {r.session_id: (r.requests, r.switches, r.archetypes, r.final_archetype) for r in reports.session_journeys(df).collect()} == want


def test_place_exposure(spark):
    shown = [("a", "hero", 1.0), ("a", "alternative", 1.0), ("b", "hero", 1.0), ("b", "alternative", 2.0)]
    shown = spark.createDataFrame([("cafe", "X", lat, 0.5, s, role) for s, role, lat in shown],
                                  "kategori string, nama_tempat string, lat double, lon double, session_id string, role string")
    places = spark.createDataFrame([("cafe", "X", lat, 0.5) for lat in (1.0, 2.0, 3.0)], "kategori string, nama_tempat string, lat double, lon double")
    got = {r.lat: (r.hero_shows, r.alternative_shows, r.sessions) for r in reports.place_exposure(shown, places).collect()}
    assert got == {1.0: (2, 1, 2), 2.0: (0, 1, 1), 3.0: (0, 0, 0)}


def test_misaligned_lines(spark):
    lines = ["a,b,c", "1,2,3", "1,2", "1,2,3,", '"1,2",2,3', '"x ""y""",2,3', '"open,2,3', '1,"x"y,3', 'a"b,2,3', "", '"1,2,3"']
    df = spark.createDataFrame(B.survey_lines({"f.csv": lines}), "file_name string, line_no int, line binary")
    got = {(r.line_no, r.reason, r.expected, r.found) for r in S.misaligned_lines(df).collect()}
    assert got == {(3, "short", 3, 2), (4, "long", 3, 4), (7, "quotes", 3, None), (8, "quotes", 3, None)}


def test_cycles_without_fresh_extracts(spark, data_dir, scratch):
    root, out = f"{data_dir}/sf0.001", f"{scratch}/lake"
    cycle.run_cycle(spark, root, out, "2026-01-06T10:00:00Z", keep_versions=1)
    first = {tuple(r) for r in cycle.lake_contents(spark, out).collect()}
    bronze = {n: lake.committed_versions(spark, f"{out}/bronze/{n}") for n in ("survey_exports", "osm_elements", "weather_readings")}
    cycle.run_cycle(spark, root, out, "2026-01-06T10:00:00Z", extracts=f"{scratch}/none", keep_versions=1)
    assert {tuple(r) for r in cycle.lake_contents(spark, out).collect()} == first and len(first) == 8
    assert bronze == {n: lake.committed_versions(spark, f"{out}/bronze/{n}") for n in bronze}


def test_request_load(spark, scratch):
    def request(number, session, when, archetype):
        return number, session, when, when, archetype, "web"

    monday, tuesday = B.ts(2026, 1, 5, 15, 59), B.ts(2026, 1, 5, 16, 0)  # 23:59 and 0:00 at UTC+8
    rows = [request(1, "s", monday, None), request(2, "s", tuesday, "Sporty"), request(2, "s", tuesday, "Sporty"),
            request(3, "s", tuesday, None), request(4, "t", tuesday, None)]
    root = B.write_inputs(spark, f"{scratch}/load", requests=rows)
    assert {tuple(r) for r in jobs.request_load_by_local_hour(spark, root).collect()} == {("Senin", 23, 1, 1, 1), ("Selasa", 0, 3, 2, 2)}


def test_weather_feed_health(spark, scratch):
    day, late = B.ts(2026, 1, 5, 10), B.ts(2026, 1, 5, 11, 1)
    good, bad = B.reading(1, day), B.reading(2, day, status=500)
    rows = [good, good, bad, (3, day, late, 200, good[4]), B.reading(4, B.ts(2026, 1, 6), payload="{")]
    root = B.write_inputs(spark, f"{scratch}/health", readings=rows)
    got = {(str(r.fetch_date), r.responses, r.readings, r.usable, r.errors, r.late) for r in jobs.weather_feed_health(spark, root).collect()}
    assert got == {("2026-01-05", 4, 3, 2, 1, 1), ("2026-01-06", 1, 1, 0, 0, 0)}
