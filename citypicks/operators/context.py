"""Time context: local clock, holidays, the time rule in force and its open categories.

A context is any row with an instant (a request, a refresh tick, one chosen
moment).  Recommendations depend on the instant only through the rule that is
in force, so every context is reduced to a (weekday, hour) cell of a 168-cell
week grid that holds the winning rule.  The grid has exactly 7 x 24 rows
whatever the input size, so joining contexts to it is a broadcast hash join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypicks import preset
from citypicks.functions import columns as C

RULE_FIELDS = ["day_category", "start_hour", "end_hour", "phase_name", "rekomendasi_prioritas", "categories"]


def instant_micros(instant) -> int:
    """Epoch microseconds of an instant given as epoch microseconds, a datetime
    (naive means UTC) or ISO text."""
    if isinstance(instant, int):
        return instant
    if isinstance(instant, str):
        instant = _dt.datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=_dt.timezone.utc)
    delta = instant - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant_literal(instant) -> Column:
    """A timestamp literal that does not depend on the session or Python time zone."""
    return F.timestamp_micros(F.lit(instant_micros(instant)))


def instant_context(spark: SparkSession, instant) -> DataFrame:
    """A one-row context table holding ``ts`` = the instant."""
    return spark.range(1).select(instant_literal(instant).alias("ts"))


def local_time(df: DataFrame, ts: str = "ts", offset_minutes: int = preset.UTC_OFFSET_MINUTES,
               day_names=preset.DAY_NAMES) -> DataFrame:
    """Add local_date, local_hour and weekday of ``ts`` at the city's fixed UTC offset."""
    return (df.withColumn("local_date", C.local_date(ts, offset_minutes))
            .withColumn("local_hour", C.local_hour(ts, offset_minutes))
            .withColumn("weekday", C.day_name("local_date", day_names)))


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """One row per holiday date with its lowest name by code point: date, holiday_name."""
    return holidays.groupBy("date").agg(F.min("name").alias("holiday_name"))


def apply_holidays(ctx: DataFrame, holidays: DataFrame, holiday_day: str = preset.HOLIDAY_DAY) -> DataFrame:
    """Switch contexts whose local date is a holiday to ``holiday_day``.

    Adds is_holiday, day_category and holiday_name; one row per context even
    when a date carries several holidays.
    """
    # The calendar is a Parquet dimension: Spark broadcasts it from its file size, else shuffles.
    dates = holiday_dates(holidays).withColumnRenamed("date", "_hdate")
    joined = ctx.join(dates, ctx["local_date"] == dates["_hdate"], "left")
    is_holiday = F.col("_hdate").isNotNull()
    return (joined.withColumn("is_holiday", is_holiday)
            .withColumn("day_category", F.when(is_holiday, F.lit(holiday_day)).otherwise(F.col("weekday")))
            .drop("_hdate"))


def rule_grid(rules: DataFrame, day_names=preset.DAY_NAMES) -> DataFrame:
    """The week grid: every weekday name with every hour 0-23 (168 rows).

    A rule matches a cell when its day_category equals the day exactly and
    start_hour <= hour < end_hour.  ``matching`` counts matching rows; the
    winning rule is the lowest (start_hour, end_hour, rekomendasi_prioritas).
    Columns: day_category, hour, matching, rule (struct of the winning rule or
    null), categories (its categories, empty when none), set_key.
    """
    spark = rules.sparkSession
    days = F.array(*[F.lit(d) for d in day_names])
    grid = spark.range(len(day_names) * 24).select(
        F.get(days, (F.col("id") / 24).cast("int")).alias("_day"), (F.col("id") % 24).cast("int").alias("hour"))
    r = rules.select(*[F.col(c).alias(f"_r_{c}") for c in RULE_FIELDS])
    cond = ((grid["_day"] == r["_r_day_category"]) & (r["_r_start_hour"] <= grid["hour"])
            & (grid["hour"] < r["_r_end_hour"]))
    rule = F.struct(*[F.col(f"_r_{c}").alias(c) for c in RULE_FIELDS])
    order = F.struct("_r_start_hour", "_r_end_hour", "_r_rekomendasi_prioritas")
    cells = (grid.join(r, cond, "left")
             .groupBy(F.col("_day").alias("day_category"), "hour")
             .agg(F.count("_r_day_category").alias("matching"), F.min_by(rule, order).alias("rule")))
    categories = F.coalesce(F.col("rule.categories"), F.array().cast("array<string>"))
    return (cells.withColumn("categories", categories)
            .withColumn("set_key", category_set_key(categories)))


def category_set_key(categories: Column) -> Column:
    """A short join key for a set of open categories ('' for the empty set), since every request carries it."""
    return F.when(F.size(categories) == 0, "").otherwise(F.md5(F.array_join(categories, ",")))


def match_rules(ctx: DataFrame, grid: DataFrame, hour: str = "local_hour") -> DataFrame:
    """Attach the week-grid cell of each context (by day_category and hour).

    Adds ``rule`` (struct or null), ``categories`` and ``set_key``.
    """
    # The grid has exactly 7 x 24 rows.
    g = F.broadcast(grid.select(F.col("day_category").alias("_g_day"), F.col("hour").alias("_g_hour"),
                                "rule", "categories", "set_key"))
    joined = ctx.join(g, (ctx["day_category"] == g["_g_day"]) & (ctx[hour] == g["_g_hour"]), "left")
    empty = F.array().cast("array<string>")
    return (joined.drop("_g_day", "_g_hour")
            .withColumn("categories", F.coalesce(F.col("categories"), empty))
            .withColumn("set_key", F.coalesce(F.col("set_key"), F.lit(""))))


def time_context(ctx: DataFrame, rules: DataFrame, holidays: DataFrame, ts: str = "ts",
                 offset_minutes: int = preset.UTC_OFFSET_MINUTES, day_names=preset.DAY_NAMES,
                 holiday_day: str = preset.HOLIDAY_DAY) -> DataFrame:
    """Local clock, holiday switch and matched rule for every context row."""
    local = local_time(ctx, ts, offset_minutes, day_names)
    return match_rules(apply_holidays(local, holidays, holiday_day), rule_grid(rules, day_names))
