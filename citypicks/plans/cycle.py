"""One refresh cycle: raw inputs to bronze, silver and gold, then the publication.

Each layer is written once and read back, so later stages start from the
stored tables instead of recomputing the cleaning.  Publishing is guarded by
the cleaned places: without places the previous recommendations stay current
while every other layer is refreshed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from citypicks import preset, schemas
from citypicks.functions import columns as C
from citypicks.operators import cleaning, context, ranking
from citypicks.operators import weather as W
from citypicks.plans import inputs
from citypicks.plans.jobs import DEFAULT_INSTANT, _out
from citypicks.sources import holidays as H
from citypicks.sources import lake
from citypicks.sources import survey as S

log = logging.getLogger(__name__)


# Every dataset that a cycle writes.
DATASETS = [
    ("bronze", "survey_exports"), ("bronze", "osm_elements"), ("bronze", "weather_readings"), ("bronze", "time_rules"),
    ("bronze", "holiday_calendar"), ("silver", "survey_data"), ("silver", "rules_data"), ("silver", "locations"),
    ("silver", "holidays"), ("gold", "context_weather"), ("gold", "gold_locations"), ("gold", "gold_features"),
    ("gold", "recommendations"),
]


@dataclass
class CycleReport:
    lake_root: str
    published: bool
    rows: int


def _keep(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    path = lake.dataset_path(root, layer, name)
    lake.write_dataset(df, path)
    return lake.read_dataset(df.sparkSession, path)


def recommendations_path(lake_root: str) -> str:
    return lake.dataset_path(lake_root, "gold", "recommendations")


def _land(spark: SparkSession, source: str, lake_root: str, name: str, df: DataFrame) -> DataFrame:
    """The bronze copy of a raw input; an input that hasn't changed since its last copy isn't written again."""
    path, tag = lake.dataset_path(lake_root, "bronze", name), lake.source_tag(spark, source)
    versions = lake.committed_versions(spark, path)
    if not versions or not versions[-1].endswith(f"-{tag}"):
        lake.write_dataset(df, path, tag)
    return lake.read_dataset(spark, path)


def _extract(spark: SparkSession, folder: str, lake_root: str, name: str, landed: str, schema, land=None, restore=None) -> DataFrame:
    """A fresh extract, landed in bronze, or else its last landed copy; without either no rows."""
    source, bronze = lake.input_path(folder, name), lake.dataset_path(lake_root, "bronze", landed)

    def fresh() -> DataFrame | None:
        if not lake.path_exists(spark, source):
            return None
        df = inputs.spread(spark.read.schema(schema).parquet(source))
        _land(spark, source, lake_root, landed, land(df) if land else df)
        return df

    def last_landed() -> DataFrame | None:
        if lake.current_version_path(spark, bronze) is None:
            return None
        log.warning("no fresh %s in %s: using the last landed copy", name, folder)
        kept = lake.read_dataset(spark, bronze)
        return restore(kept) if restore else kept

    found = lake.read_first_available([fresh, last_landed])
    return found if found is not None else spark.createDataFrame([], schema)


def run_cycle(spark: SparkSession, root: str, lake_root: str, instant=None,
              seed: int = preset.DEFAULT_SEED, extracts: str | None = None, keep_versions: int | None = None) -> CycleReport:
    """Run one cycle over the inputs in ``root`` into ``lake_root``; write errors raise.

    ``instant`` is the moment to recommend for (default: now).
    ``extracts`` is the folder where fresh survey and map extracts arrive (default: ``root``);
    when one is missing, its last landed copy is used.  With ``keep_versions``, older
    versions that this run wrote are removed at the end.
    """
    instant, extracts = instant or datetime.now(timezone.utc), extracts or root
    lines = _extract(spark, extracts, lake_root, "survey_lines", "survey_exports", schemas.SURVEY_LINES, S.land_bronze, S.landed_lines)
    elements = _extract(spark, extracts, lake_root, "osm_elements", "osm_elements", schemas.OSM_ELEMENTS)
    readings = _land(spark, lake.input_path(root, "weather_readings"), lake_root, "weather_readings", inputs.weather_readings(spark, root))
    rules_raw, calendar = inputs.time_rules(spark, root), inputs.holiday_calendar(spark, root)
    for name, df in (("time_rules", rules_raw), ("holiday_calendar", calendar)):
        if lake.path_exists(spark, lake.input_path(root, name)):
            _land(spark, lake.input_path(root, name), lake_root, name, df)

    survey = _keep(cleaning.clean_survey(lines), lake_root, "silver", "survey_data")
    rules = _keep(cleaning.clean_time_rules(rules_raw), lake_root, "silver", "rules_data")
    places = _keep(cleaning.clean_places(elements), lake_root, "silver", "locations")
    holidays = _keep(H.clean_holidays(calendar), lake_root, "silver", "holidays")

    weather = _keep(W.weather_snapshot(readings, instant), lake_root, "gold", "context_weather")
    gold = _keep(ranking.gold_locations(places), lake_root, "gold", "gold_locations")
    features = _keep(ranking.gold_features(survey), lake_root, "gold", "gold_features")

    sets = context.time_context(context.instant_context(spark, instant), rules, holidays).select(
        "set_key", "categories")
    recs = ranking.recommend_for_sets(sets, features, gold, seed)
    rain = weather.select(C.is_rain("main").alias("rain")).scalar()
    fresh = ranking.advise(recs, rain).select(*schemas.RECOMMENDATION_COLUMNS)
    published = lake.publish_if_nonempty(fresh, places, recommendations_path(lake_root))
    current = lake.read_dataset_or_empty(spark, recommendations_path(lake_root), schemas.RECOMMENDATIONS)
    rows = current.count()
    if published:
        log.info("published %d recommendations to %s", rows, recommendations_path(lake_root))
    else:
        log.warning("no places: kept the previous %d recommendations at %s", rows, recommendations_path(lake_root))
    if keep_versions is not None:
        for layer, name in DATASETS:
            lake.prune_versions(spark, lake.dataset_path(lake_root, layer, name), keep_versions)
    return CycleReport(lake_root, published, rows)


def lake_contents(spark: SparkSession, lake_root: str) -> DataFrame:
    """What the silver and gold datasets of a lake hold: layer, dataset, row_count, versions."""
    rows = []
    for layer, name in DATASETS:
        path = lake.dataset_path(lake_root, layer, name)
        versions = len(lake.committed_versions(spark, path))
        if versions and layer != "bronze":
            rows.append((layer, name, lake.read_dataset(spark, path).count(), versions))
    return spark.createDataFrame(rows, "layer string, dataset string, row_count bigint, versions bigint")


def refresh_recommendations(spark: SparkSession, root: str, out_root: str | None = None,
                            instant=DEFAULT_INSTANT, seed: int = preset.DEFAULT_SEED) -> DataFrame:
    """Run one refresh cycle and return the published recommendations."""
    report = run_cycle(spark, root, _out(spark, out_root), instant, seed)
    return lake.read_dataset_or_empty(spark, recommendations_path(report.lake_root), schemas.RECOMMENDATIONS)


def publish_if_nonempty(spark: SparkSession, root: str, out_root: str | None = None, instant=DEFAULT_INSTANT,
                        seed: int = preset.DEFAULT_SEED, previous: DataFrame | None = None) -> DataFrame:
    """Publish the recommendations at ``instant`` only when cleaned places exist.

    ``previous``, when given, is first published as the state a former cycle
    left.  Returns the published dataset afterwards.
    """
    from citypicks.plans.jobs import recommend_at

    lake_root = _out(spark, out_root)
    path = recommendations_path(lake_root)
    if previous is not None:
        lake.write_dataset(previous.select(*schemas.RECOMMENDATION_COLUMNS), path)
    places = cleaning.clean_places(inputs.osm_elements(spark, root))
    lake.publish_if_nonempty(recommend_at(spark, root, instant, seed), places, path)
    return lake.read_dataset_or_empty(spark, path, schemas.RECOMMENDATIONS)
