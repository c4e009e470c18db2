"""Streams end equal to their batch jobs, whatever the batch split, and restarts repeat nothing."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from citypicks.operators.weather import readings_for, readings_for_ticks
from citypicks.plans import jobs
from citypicks.sources.weather import parse_weather_payloads
from citypicks.streaming import demand, ingest, refresh
from tests import builders as B
from tests import compare


def _split(df, out, parts, order):
    df.repartitionByRange(parts, order).write.parquet(out)
    return out


def test_weather_stream_drops_copies_across_batches_and_restarts(spark, data_dir, scratch):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/weather_readings.parquet")
    # Land every reading again in a later source file, so copies meet across batches.
    src = f"{scratch}/src"
    for _ in range(2):
        raw.coalesce(1).write.mode("append").parquet(src)
    for _ in range(2):
        ingest.ingest_weather(spark, src, f"{scratch}/sink", f"{scratch}/cp", max_files_per_trigger=1)
    got = compare.spark_rows(ingest.read_silver_weather(spark, f"{scratch}/sink"))
    want = compare.spark_rows(parse_weather_payloads(raw, keep=("landed_at",)).select(
        "reading_id", "fetched_at", "landed_at", "http_status", "usable", "main", "temp", "description"))
    assert Counter(got) == Counter(want)


def test_survey_stream_equals_batch(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/survey_lines.parquet")
    src = f"{scratch}/src"
    lines.repartition(3, "file_name").write.parquet(src)
    ingest.ingest_survey(spark, src, f"{scratch}/sink", f"{scratch}/cp", max_files_per_trigger=1)
    got = compare.spark_rows(ingest.read_silver_survey(spark, f"{scratch}/sink"))
    want = compare.spark_rows(jobs.silver_survey(spark, f"{data_dir}/sf0.001"))
    assert Counter(got) == Counter(want)


def test_refresh_stream_equals_replay(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    readings = spark.read.parquet(f"{root}/weather_readings.parquet")
    src = _split(readings, f"{scratch}/src", 3, "landed_at")
    refresh.refresh(spark, root, src, f"{scratch}/sink", f"{scratch}/cp", max_files_per_trigger=1)
    got = compare.spark_rows(refresh.read_ticks(spark, f"{scratch}/sink"))
    want = compare.spark_rows(jobs.replay_refresh_cycles(spark, root))
    assert Counter(got) == Counter(want), compare.diff(got, want)


def test_serve_stream_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    requests = spark.read.parquet(f"{root}/dashboard_requests.parquet")
    src = f"{scratch}/src"
    for part in (requests.where("request_id < 0"), requests, requests):  # nothing at first, then everything twice
        part.coalesce(1).write.mode("append").parquet(src)
    for _ in range(2):
        refresh.serve_requests(spark, root, src, f"{scratch}/sink", f"{scratch}/cp", max_files_per_trigger=1)
    got = compare.spark_rows(refresh.read_served(spark, f"{scratch}/sink"))
    want = compare.spark_rows(jobs.serve_requests_in_context(spark, root))
    assert Counter(got) == Counter(want)


def test_refresh_stream_fills_ticks_between_batches_with_a_gap(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    readings = spark.read.parquet(f"{root}/weather_readings.parquet")
    cut = readings.agg(F.percentile_approx(F.unix_micros("fetched_at"), 0.5)).first()[0]
    early = readings.where(F.unix_micros("fetched_at") < cut - 3 * 86_400_000_000)
    late = readings.where(F.unix_micros("fetched_at") >= cut)
    early.write.parquet(f"{scratch}/src/a")
    late.write.parquet(f"{scratch}/src/b")
    src = f"{scratch}/src/*"
    refresh.refresh(spark, root, src, f"{scratch}/sink", f"{scratch}/cp", max_files_per_trigger=1)
    got = compare.spark_rows(refresh.read_ticks(spark, f"{scratch}/sink"))
    kept = early.unionByName(late)
    ticks = jobs.half_hour_ticks(kept)
    want_df = jobs._contexts_with_recs(ticks, spark, root, 42, ts="tick", readings=kept).select(*jobs.TICK_COLUMNS)
    want = compare.spark_rows(want_df)
    assert Counter(got) == Counter(want), compare.diff(got, want)


def test_request_surges_match_a_plain_count(spark, scratch):
    # Made-up requests: (id, minutes after midnight, minutes until received, archetype)
    rows = [(1, 0, 0, None), (2, 14, 60, "Sporty"), (3, 15, 61, "Sporty"), (4, 59, 0, "Sporty"), (5, 75, 1, "Active"), (6, 130, 5000, "Active")]
    schema = "request_id long, session_id string, requested_at timestamp, received_at timestamp, archetype string, client string"
    start = B.ts(2026, 1, 5)
    df = spark.createDataFrame([(i, "s", start + dt.timedelta(minutes=at), start + dt.timedelta(minutes=at + wait), a, "web") for i, at, wait, a in rows], schema)
    for part in (df.where("request_id > 3"), df, df.where("request_id < 3")):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        demand.count_requests(spark, f"{scratch}/src", f"{scratch}/sink", f"{scratch}/cp", max_files_per_trigger=1)
    got = {(r.archetype, r.window_start): (r.requests, r.late_requests, r.previous_requests) for r in demand.request_surges(spark, f"{scratch}/sink").collect()}

    def count(archetype, first, late):
        return sum((a or "Sporty") == archetype and first <= at < first + 60 and (wait > 60) == late for _, at, wait, a in rows)

    want = {(a, (start + dt.timedelta(minutes=m)).replace(tzinfo=None)): (count(a, m, False), count(a, m, True), count(a, m - 60, False))
            for a in ("Sporty", "Active") for m in range(-120, 300, 15) if count(a, m, False) + count(a, m, True)}
    assert got == want


def test_only_readings_in_force_are_parsed(spark):
    start = B.ts(2026, 1, 5)
    readings = spark.createDataFrame([(i, start + dt.timedelta(minutes=i)) for i in range(300)], "reading_id long, fetched_at timestamp")
    first = B.ts(2026, 1, 5).timestamp() * 1_000_000
    asked = readings_for(readings, int(first) + 100 * 60_000_000, int(first) + 110 * 60_000_000)
    assert {r.reading_id for r in asked.collect()} == set(range(100, 111))
    assert {r.reading_id for r in readings_for_ticks(readings, jobs.TICK_MICROS).collect()} == {*range(0, 300, 30), 299}
