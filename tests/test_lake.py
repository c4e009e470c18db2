"""Versioned datasets: whole replacement, failed writes and the publication guard."""

import pytest
from pyspark.sql import functions as F

from citypicks.sources import lake


def test_new_version_replaces_old_and_readers_see_newest(spark, scratch):
    path = f"{scratch}/gold/x"
    lake.write_dataset(spark.range(3), path)
    lake.write_dataset(spark.range(5, 7), path)
    assert sorted(r[0] for r in lake.read_dataset(spark, path).collect()) == [5, 6]
    assert len(lake.committed_versions(spark, path)) == 2


def test_failed_write_keeps_previous_version(spark, scratch):
    path = f"{scratch}/gold/y"
    lake.write_dataset(spark.range(2), path)
    bad = spark.range(4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        lake.write_dataset(bad, path)
    assert sorted(r[0] for r in lake.read_dataset(spark, path).collect()) == [0, 1]


def test_publish_guard(spark, scratch):
    path = f"{scratch}/gold/recs"
    lake.write_dataset(spark.range(1), path)
    assert not lake.publish_if_nonempty(spark.range(10), spark.range(0), path)
    assert lake.read_dataset(spark, path).count() == 1
    assert lake.publish_if_nonempty(spark.range(0), spark.range(1), path)
    assert lake.read_dataset(spark, path).count() == 0


def test_refresh_cycle_is_repeatable_and_keeps_output_without_places(spark, data_dir, scratch):
    from citypicks import schemas
    from citypicks.plans import cycle, jobs

    root = f"{data_dir}/sf0.001"
    first = cycle.run_cycle(spark, root, f"{scratch}/a", jobs.DEFAULT_INSTANT)
    second = cycle.run_cycle(spark, root, f"{scratch}/b", jobs.DEFAULT_INSTANT)
    assert first.published and first.rows == second.rows
    for layer, name in [("silver", "survey_data"), ("silver", "locations"), ("gold", "gold_locations"),
                        ("gold", "recommendations"), ("gold", "context_weather"), ("bronze", "survey_exports")]:
        a = lake.read_dataset(spark, lake.dataset_path(f"{scratch}/a", layer, name))
        b = lake.read_dataset(spark, lake.dataset_path(f"{scratch}/b", layer, name))
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect())), name

    empty_root = f"{scratch}/no-places"
    for t in ["survey_lines", "weather_readings", "time_rules", "holiday_calendar", "dashboard_requests"]:
        spark.read.parquet(f"{root}/{t}.parquet").write.parquet(f"{empty_root}/{t}.parquet")
    spark.createDataFrame([], schemas.OSM_ELEMENTS).write.parquet(f"{empty_root}/osm_elements.parquet")
    again = cycle.run_cycle(spark, empty_root, f"{scratch}/a", jobs.DEFAULT_INSTANT)
    assert not again.published and again.rows == first.rows
    assert lake.read_dataset(spark, lake.dataset_path(f"{scratch}/a", "silver", "locations")).count() == 0
