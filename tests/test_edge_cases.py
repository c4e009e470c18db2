"""Hand-worked cases of the cleaning, context, ranking and serving rules."""

import json

import pytest
from pyspark.sql import functions as F

from citypicks import preset
from citypicks.operators import cleaning, context, ranking, serving
from citypicks.operators import weather as W
from citypicks.plans import jobs
from citypicks.sources import holidays as H
from citypicks.sources import survey as S
from citypicks.sources import weather as WS
from tests import builders as B


def test_encoding_is_chosen_per_file(spark):
    rows = B.survey_lines({"latin.csv": ["Nama", "caf\xe9".encode("latin-1")], "utf.csv": ["Nama", "café"]})
    out = {(r["file_name"], r["line_no"]): (r["encoding"], r["text"])
           for r in S.decode_survey_lines(spark.createDataFrame(rows, "file_name string, line_no int, line binary")).collect()}
    assert out[("latin.csv", 2)] == ("ISO-8859-1", "café")
    assert out[("latin.csv", 1)] == ("ISO-8859-1", "Nama")
    assert out[("utf.csv", 2)] == ("UTF-8", "café")


def _survey(spark, files):
    return spark.createDataFrame(B.survey_lines(files), "file_name string, line_no int, line binary")


def test_survey_unpivot_nulls_and_healing(spark):
    header = "Timestamp,Gender,Active Fisik Cowo,Active Lokasi,Relig Fisik Cowo,Relig Lokasi"
    lines = [header, "t1,L,Kalem,,N/A,Masjid", "", '"t2,P,""Tinggi, kurus"",Gym,tidak tahu,-"', "t3,P"]
    out = cleaning.clean_survey(_survey(spark, {"a.csv": lines})).collect()
    got = sorted((r["line_no"], r["archetype"], r["ciri_fisik"], r["habitat"]) for r in out)
    assert got == [(2, "Active", "Kalem", None), (2, "Healing", "Kalem", None),
                   (4, "Active", "Tinggi, kurus", "Gym"), (4, "Healing", "Tinggi, kurus", "Gym"),
                   (4, "Religius", "tidak tahu", "-")]


def test_survey_without_location_column_fails_naming_it(spark):
    lines = ["Timestamp,Gender,Sporty Fisik Cowo", "t1,L,Rapi"]
    with pytest.raises(Exception, match="sporty_lokasi"):
        cleaning.clean_survey(_survey(spark, {"b.csv": lines})).collect()


def test_survey_headers_differ_per_file(spark):
    files = {"a.csv": ["  Intel Fisik Cowo ,INTEL LOKASI", "x,y"], "b.csv": ["", "Intel Lokasi,Intel Fisik Cowo", "p,q"]}
    out = sorted((r["file_name"], r["archetype"], r["ciri_fisik"], r["habitat"])
                 for r in cleaning.clean_survey(_survey(spark, files)).collect())
    assert out == [("a.csv", "Intellectual", "x", "y"), ("b.csv", "Intellectual", "q", "p")]


def _elements(spark, rows):
    from citypicks import schemas
    return spark.createDataFrame(rows, schemas.OSM_ELEMENTS)


def test_clean_places_rules(spark):
    rows = [
        (1, "node", -3.1, 114.1, None, {"name": "A", "amenity": "", "shop": "clothes", "building": "yes"}),
        (2, "node", -3.2, 114.2, None, {"name": "B"}),
        (3, "way", None, None, (-3.3, 114.3), {"name": "C", "leisure": "park"}),
        (4, "way", 0.0, 114.4, (1.5, 114.45), {"name": "D", "tourism": "museum"}),
        (5, "node", 0.0, 114.5, None, {"name": "E", "amenity": "cafe"}),
        (6, "node", -3.6, 114.6, None, None),
        (7, "node", -3.7, 114.7, None, {"amenity": "cafe"}),
        (8, "node", -3.8, 114.8, None, {"name": "", "amenity": "cafe"}),
        (9, "node", -3.9, 114.9, None, {"name": " F ", "amenity": "cafe"}),
    ]
    got = sorted(tuple(r) for r in cleaning.clean_places(_elements(spark, rows)).collect())
    assert got == [(" F ", "cafe", -3.9, 114.9), ("A", "clothes", -3.1, 114.1), ("B", "other", -3.2, 114.2),
                   ("C", "park", -3.3, 114.3), ("D", "museum", 1.5, 114.4)]


def test_score_counts_exact_copies(spark):
    rows = [(1, "node", -3.1, 114.1, None, {"name": "A", "amenity": "cafe"})] * 2 + \
           [(1, "node", -3.2, 114.1, None, {"name": "A", "amenity": "cafe"})]
    got = sorted((r["lat"], r["score"]) for r in ranking.score_places(cleaning.clean_places(_elements(spark, rows))).collect())
    assert got == [(-3.2, 1), (-3.1, 2)]


def test_place_ranked_301st_is_never_recommended(spark, scratch):
    places = [B.element(i, f"Kafe {i:03d}", ("amenity", "cafe"), lat=-3.0 - i / 1000) for i in range(300)
              for _ in range(2)]
    places.append(B.element(999, "Masjid Satu", ("amenity", "mosque")))
    root = B.write_inputs(spark, scratch, survey=B.survey_lines({"s.csv": [B.HEADER, "t,L,a,b,c,d,e,f,g,h,i,j,k,l"]}),
                          places=places, readings=[B.reading(1, B.ts(2026, 1, 1))], holidays=[])
    recs = jobs.recommend_top10(spark, root, instant="2026-01-06T10:00:00Z")
    assert recs.where(F.col("kategori") == "mosque").count() == 0
    gold = jobs.gold_locations(spark, root, out_root=scratch + "/lake")
    assert gold.count() == 300 and gold.where(F.col("kategori") == "mosque").count() == 0


def _rules(spark, rows):
    from citypicks import schemas
    return cleaning.clean_time_rules(spark.createDataFrame(rows, schemas.TIME_RULES))


def test_rule_hours_read_as_rounded_numbers(spark):
    rows = [("Senin", " 6", "18.0", "p", "k", "s", "Cafe"), ("Senin", "06.5", "x", "p", "k", "s", "Cafe"),
            ("Selasa", "-0.5", "7.5", "p", "k", "s", None)]
    got = sorted((r["day_category"], r["start_hour"], r["end_hour"], tuple(r["labels"])) for r in _rules(spark, rows).collect())
    assert got == [("Selasa", -1, 8, ()), ("Senin", 6, 18, ("cafe",))]


def _instant_categories(spark, rules, holidays, instant):
    ctx = context.time_context(context.instant_context(spark, instant), rules, holidays)
    return ctx.select("day_category", "local_hour", "categories").first()


@pytest.mark.parametrize("instant, with_holidays, day, hour, categories", [
    ("2024-01-01T21:59:59Z", True, "Selasa", 5, {"hotel"}),
    ("2024-01-01T22:00:00Z", True, "Selasa", 6, {"library", "museum", "arts_centre", "gallery"}),
    ("2024-01-01T04:00:00Z", True, "Minggu", 12, {"hotel", "book_store"}),
    ("2024-01-01T04:00:00Z", False, "Senin", 12, {"library"}),
    ("2024-01-02T15:59:00Z", True, "Selasa", 23, {"library", "museum", "arts_centre", "gallery"}),
])
def test_allowed_categories_by_rule_and_holiday(spark, instant, with_holidays, day, hour, categories):
    # Rules made up for the test: local time is eight hours ahead, and a holiday counts as a Sunday.
    rules = _rules(spark, [
        ("Senin", "9", "15", "reading", "a", "b", "Perpustakaan"),
        ("Selasa", "0", "6", "sleep", "a", "b", "Hotel"),
        ("Selasa", "6", "24", "culture", "a", "b", "Museum, Perpustakaan, Museum"),
        ("Minggu", "11", "13", "lunch", "a", "b", "Toko Buku, Hotel"),
    ])
    from citypicks import schemas
    cal = [(1, "2024-01-01", "A day off", "National")] if with_holidays else []
    holidays = H.clean_holidays(spark.createDataFrame(cal, schemas.HOLIDAY_CALENDAR))
    row = _instant_categories(spark, rules, holidays, instant)
    assert (row["day_category"], row["local_hour"], set(row["categories"])) == (day, hour, categories)


def test_two_holidays_on_a_date_and_overlapping_rules_give_one_row(spark):
    from citypicks import schemas
    cal = [(1, "2026-01-21", "Zeta", "National"), (2, "2026-01-21", "Alpha", "Cuti Bersama"),
           (3, "2026/02/20", "Slashes", "National"), (4, "2026-02-30", "Impossible", "National"),
           (5, " 2026-03-18 ", "Padded  ", "National")]
    holidays = H.clean_holidays(spark.createDataFrame(cal, schemas.HOLIDAY_CALENDAR))
    assert sorted((str(r["date"]), r["name"]) for r in holidays.collect()) == [
        ("2026-01-21", "Alpha"), ("2026-01-21", "Zeta"), ("2026-03-18", "Padded  ")]
    rules = _rules(spark, [("Minggu", "6", "12", "a", "k", "s", "Gym"), ("Minggu", "6", "11", "b", "k", "s", "Museum"),
                           ("Minggu", "8", "20", "c", "k", "s", "Cafe")])
    ctx = spark.createDataFrame([(1, B.ts(2026, 1, 21, 1, 0))], "id long, ts timestamp")
    out = context.time_context(ctx, rules, holidays).collect()
    assert len(out) == 1
    assert (out[0]["holiday_name"], out[0]["rule"]["phase_name"], out[0]["rule"]["end_hour"]) == ("Alpha", "b", 11)
    cover = context.rule_grid(rules).where("day_category = 'Minggu' AND hour = 9").first()
    assert cover["matching"] == 3


def test_weather_payload_defaults(spark):
    rows = [(1, B.ts(2026, 1, 1), B.ts(2026, 1, 1), 200, "{not json"),
            (2, B.ts(2026, 1, 2), B.ts(2026, 1, 2), 200, json.dumps({"weather": [], "main": {"temp": 1}})),
            (3, B.ts(2026, 1, 3), B.ts(2026, 1, 3), 200, json.dumps({"weather": [{"main": "Rain", "description": "d"}], "main": {}})),
            (4, B.ts(2026, 1, 4), B.ts(2026, 1, 4), 429, json.dumps({"message": "slow down"})),
            (5, B.ts(2026, 1, 5), B.ts(2026, 1, 5), 200, json.dumps({"weather": [{"main": "Rain", "description": "d"},
                                                                               {"main": "Clear", "description": "e"}],
                                                                   "main": {"temp": None}})),
            (5, B.ts(2026, 1, 5), B.ts(2026, 1, 5), 200, json.dumps({"weather": [{"main": "Rain", "description": "d"},
                                                                               {"main": "Clear", "description": "e"}],
                                                                   "main": {"temp": None}})),
            (6, B.ts(2026, 1, 6), B.ts(2026, 1, 6), 200, None)]
    from citypicks import schemas
    df = WS.parse_weather_payloads(spark.createDataFrame(rows, schemas.WEATHER_READINGS))
    got = sorted((r["reading_id"], r["usable"], r["main"], r["temp"], r["description"]) for r in df.collect())
    default = ("Clouds", 29.5, "berawan (default)")
    assert got == [(1, False, *default), (2, False, *default), (3, False, *default), (4, False, *default),
                   (5, True, "Rain", None, "d"), (6, False, *default)]


def test_weather_snapshot_picks_latest_at_or_before_with_id_ties(spark):
    from citypicks import schemas
    rows = [B.reading(1, B.ts(2026, 1, 1, 10), "Clear"), B.reading(3, B.ts(2026, 1, 1, 11), "Rain"),
            B.reading(2, B.ts(2026, 1, 1, 11), "Mist"), B.reading(4, B.ts(2026, 1, 1, 12), "Haze")]
    readings = spark.createDataFrame(rows, schemas.WEATHER_READINGS)
    assert W.weather_snapshot(readings, "2026-01-01T11:00:00Z").first()["main"] == "Rain"
    assert W.weather_snapshot(readings, "2026-01-01T09:00:00Z").first()["main"] == "Clouds"


@pytest.mark.parametrize("main, kategori, warn", [("Rain", "park", True), ("Rain", "cafe", False),
                                                  ("Drizzle", "park", False), ("Rain", "university", True)])
def test_rain_advice(spark, main, kategori, warn):
    df = spark.createDataFrame([(kategori,)], "kategori string")
    row = ranking.advise(df, F.lit(main).contains("Rain")).first()
    assert (row["warna_border"] == preset.RAIN_COLOUR) == warn


def _cycle_inputs(spark, scratch, survey_files, rules=B.RULES):
    places = [B.element(i, f"Tempat {i}", (k, v), lat=-3.0 - i / 100) for i, (k, v) in enumerate(
        [("amenity", "cafe"), ("leisure", "park"), ("amenity", "library"), ("amenity", "place_of_worship"),
         ("leisure", "fitness_centre"), ("amenity", "gym"), ("tourism", "museum"), ("amenity", "restaurant")] * 3)]
    survey = B.survey_lines(survey_files) if survey_files is not None else None
    return B.write_inputs(spark, scratch, survey=survey, places=places,
                          readings=[B.reading(1, B.ts(2026, 1, 6, 9), "Rain")], rules=rules, holidays=[])


def test_no_rules_leaves_fallback_rows_only(spark, scratch):
    root = _cycle_inputs(spark, scratch, {"s.csv": [B.HEADER, "t,L,a,b,c,d,e,f,g,h,i,j,k,l"]}, rules=[])
    recs = jobs.recommend_top10(spark, root)
    assert {r["archetype"] for r in recs.collect()} == {"Techie"}
    assert {r["metode"] for r in recs.collect()} == {preset.FALLBACK}


def test_no_survey_sends_all_eight_to_fallback(spark, scratch):
    root = _cycle_inputs(spark, scratch, None)
    recs = jobs.recommend_top10(spark, root).collect()
    assert len({r["archetype"] for r in recs}) == 8 and {r["metode"] for r in recs} == {preset.FALLBACK}


def test_all_surveyed_means_no_fallback_and_ranks_are_dense(spark, scratch):
    line = "t,L," + ",".join(["x", "y"] * 6)
    header = B.HEADER + ",Techie Fisik Cowo,Techie Lokasi"
    root = _cycle_inputs(spark, scratch, {"s.csv": [header, line + ",x,y"]})
    recs = jobs.recommend_top10(spark, root).collect()
    assert {r["metode"] for r in recs} == {preset.PERSONALIZED}
    by_arch = {}
    for r in recs:
        by_arch.setdefault(r["archetype"], []).append((r["rank_urutan"], r["score"]))
    for rows in by_arch.values():
        rows.sort()
        assert [k for k, _ in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        assert all(a[1] >= b[1] for a, b in zip(rows, rows[1:]))


def test_weather_changes_labels_not_rows(spark, scratch):
    root = _cycle_inputs(spark, scratch, {"s.csv": [B.HEADER, "t,L,a,b,c,d,e,f,g,h,i,j,k,l"]})
    from citypicks import schemas
    rain = jobs.recommend_top10(spark, root, instant="2026-01-06T10:00:00Z")
    dry = jobs.recommend_at(spark, root, "2026-01-06T10:00:00Z",
                            readings=spark.createDataFrame([], schemas.WEATHER_READINGS))
    key = ["archetype", "rank_urutan", "nama_tempat"]
    assert sorted(tuple(r) for r in rain.select(*key).collect()) == sorted(tuple(r) for r in dry.select(*key).collect())
    assert {r[0] for r in dry.select("warna_border").collect()} == {preset.FAIR_COLOUR}
    assert preset.RAIN_COLOUR in {r[0] for r in rain.select("warna_border").collect()}


def _recs(spark, rows):
    from citypicks import schemas
    full = [(a, f"P{r}", -3.0, 114.0, "cafe", 1, preset.PERSONALIZED, "m", "c", r) for a, r in rows]
    return spark.createDataFrame(full, schemas.RECOMMENDATIONS)


def test_selection_falls_back_to_first_option(spark):
    recs = _recs(spark, [("Religius", 1)])
    reqs = spark.createDataFrame([(1, "Sporty"), (2, None), (3, " Religius"), (4, "Religius")], "request_id long, archetype string")
    out = serving.resolve_selection(reqs, serving.segment_options(recs)).collect()
    assert sorted((r["request_id"], r["selected"]) for r in out) == [(1, "Religius"), (2, "Religius"), (3, "Religius"),
                                                                      (4, "Religius")]


def test_no_recommendations_offer_all_eight(spark):
    recs = _recs(spark, [])
    opts = serving.segment_options(recs).orderBy("position").collect()
    assert [r["archetype"] for r in opts] == preset.ARCHETYPE_NAMES


def test_lookup_uses_global_rows_when_selected_has_none(spark):
    reqs = spark.createDataFrame([(1, "Sporty")], "request_id long, archetype string")
    with_global = _recs(spark, [("Global", 1), ("Global", 2)])
    none_global = _recs(spark, [])
    for recs, want in [(with_global, [("Global", True), ("Global", True)]), (none_global, [])]:
        resolved = serving.resolve_selection(reqs, serving.segment_options(recs))
        got = [(r["rec_archetype"], r["is_fallback"]) for r in serving.lookup_with_fallback(resolved, recs).collect()]
        assert got == want


@pytest.mark.parametrize("n_rows, shown", [(10, 5), (3, 3)])
def test_main_pick_and_alternatives(spark, n_rows, shown):
    recs = _recs(spark, [("Sporty", r) for r in range(1, n_rows + 1)])
    reqs = spark.createDataFrame([(1, "Sporty")], "request_id long, archetype string")
    out = serving.serve(reqs, recs).orderBy("position").collect()
    assert [r["role"] for r in out] == ["hero"] + ["alternative"] * (shown - 1)
    again = serving.serve(reqs, recs).orderBy("position").collect()
    assert [r["rank_urutan"] for r in out] == [r["rank_urutan"] for r in again]


def test_load_holiday_calendar_fails_on_null_name(spark):
    from citypicks import schemas
    cal = spark.createDataFrame([(1, "2026-01-01", None, "National")], schemas.HOLIDAY_CALENDAR)
    with pytest.raises(Exception, match="without date or name"):
        H.load_holiday_calendar(cal).collect()


def test_missing_optional_inputs_read_as_empty(spark, scratch):
    root = _cycle_inputs(spark, scratch, None, rules=None)
    assert jobs.silver_rules(spark, root).count() == 0
    assert jobs.silver_survey(spark, root).count() == 0


def test_only_a_missing_path_reads_as_empty(spark, scratch):
    from citypicks import schemas
    from citypicks.sources.lake import read_parquet_or_empty
    assert read_parquet_or_empty(spark, f"{scratch}/nothing-here.parquet", schemas.TIME_RULES).count() == 0
    bad = f"{scratch}/not-parquet.parquet"
    with open(bad, "w") as f:
        f.write("this is not parquet")
    with pytest.raises(Exception):
        read_parquet_or_empty(spark, bad, schemas.TIME_RULES).count()


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "`  Intel Fisik Cowo ` int, `Timestamp` int")
    assert cleaning.normalize_columns(df).columns == ["intel_fisik_cowo", "timestamp"]


def test_register_tables_and_filter_segment(spark, scratch):
    from citypicks.sources import lake
    recs = _recs(spark, [("Sporty", 1), ("Religius", 1), ("Sporty", 2)])
    path = f"{scratch}/gold/recommendations"
    lake.write_dataset(recs, path)
    stored = lake.read_dataset(spark, path)
    lake.register_tables(spark, recommendations=stored)
    assert spark.sql("SELECT count(*) FROM recommendations WHERE archetype = 'Sporty'").first()[0] == 2
    one = serving.filter_segment(stored, "Sporty")
    assert one.count() == 2
    assert "PushedFilters: [IsNotNull(archetype), EqualTo(archetype,Sporty)]" in \
        one._jdf.queryExecution().executedPlan().toString()


def test_period_without_a_half_hour_has_no_tick(spark):
    from citypicks.plans import jobs
    times = spark.sql("SELECT explode(array(timestamp'2026-01-01 10:10:00', timestamp'2026-01-01 10:20:00')) AS fetched_at")
    assert jobs.half_hour_ticks(times).collect() == []


def test_text_after_the_json_makes_a_response_unusable(spark):
    from citypicks.sources.weather import payload_fields
    # A made-up response, whole and with text behind it.
    body = '{"weather": [{"main": "Rain", "description": "hujan"}], "main": {"temp": 27.5}}'
    df = spark.createDataFrame([(0, body), (1, body + " x"), (2, body + "}"), (3, body + body), (4, body[:-1]), (5, f" {body}\n"), (6, None)], "i int, p string")
    fields = payload_fields(F.lit(200), F.col("p"))
    assert [r.i for r in df.where(fields["usable"]).select("i").orderBy("i").collect()] == [0, 5]


def test_weather_header_without_readings(spark, scratch):
    from citypicks.plans import jobs
    row = jobs.weather_summary(spark, scratch).first()
    assert (row["main"], row["title"], row["area_mode"]) == ("Unknown", "Offline", "OUTDOOR MODE")
