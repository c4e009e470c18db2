"""Raw input tables of one deployment, stored as ``<root>/<name>.parquet``.

Survey exports, time rules and holidays are optional: when missing they read
as empty tables, so a cycle still runs (all archetypes fall back, no rule
opens anything, no day is a holiday).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from citypicks import schemas
from citypicks.sources.lake import input_path, read_parquet_or_empty


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    Large inputs already split into many partitions and pass through as they
    are; a small input stored in one file would otherwise run its per-row
    parsing in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _read(spark: SparkSession, root: str, name: str, schema, optional: bool) -> DataFrame:
    path = input_path(root, name)
    if optional:
        return read_parquet_or_empty(spark, path, schema)
    return spark.read.parquet(path).select(*[f.name for f in schema.fields])


def survey_lines(spark: SparkSession, root: str) -> DataFrame:
    return spread(_read(spark, root, "survey_lines", schemas.SURVEY_LINES, True))


def osm_elements(spark: SparkSession, root: str) -> DataFrame:
    return spread(_read(spark, root, "osm_elements", schemas.OSM_ELEMENTS, False))


def weather_readings(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "weather_readings", schemas.WEATHER_READINGS, False)


def dashboard_requests(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "dashboard_requests", schemas.DASHBOARD_REQUESTS, False)


def time_rules(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "time_rules", schemas.TIME_RULES, True)


def holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "holiday_calendar", schemas.HOLIDAY_CALENDAR, True)


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints: the session's checkpoint dir.

    On a local master without one, a fresh temporary folder is made and set,
    since there the machine is the whole cluster.  On a cluster the setting
    is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="citypicks-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder, or pass an explicit output root")
