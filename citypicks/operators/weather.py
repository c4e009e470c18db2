"""The weather reading in force at an instant, for one instant or for many contexts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypicks import preset
from citypicks.functions import columns as C
from citypicks.operators.asof import asof_latest
from citypicks.operators.context import instant_literal
from citypicks.operators.sizing import materialize
from citypicks.sources.weather import parse_weather_payloads, payload_fields, weather_triple, with_fields


def latest_reading(readings: DataFrame, instant) -> DataFrame:
    """One row with ``last``: time (in microseconds) and id of the latest reading fetched at or before ``instant``, or null."""
    at = F.struct(F.unix_micros("fetched_at").alias("t"), F.col("reading_id").alias("id"))
    return readings.where(F.col("fetched_at") <= instant_literal(instant)).agg(F.max(at).alias("last"))


def weather_snapshot(readings: DataFrame, instant, default=preset.INGEST_WEATHER_DEFAULT) -> DataFrame:
    """Exactly one row (main, temp, description): the reading with the greatest
    (fetched_at, reading_id) at or before ``instant``, parsed; the whole
    default reading when it is unusable or there is none.

    The pick reads two narrow columns of the past; the payload is read for that one reading only.
    """
    last = latest_reading(readings, instant).first()["last"]
    chosen = readings.where((F.col("fetched_at") == instant_literal(last.t)) & (F.col("reading_id") == last.id) if last else F.lit(False))
    f = payload_fields(F.col("c.http_status"), F.col("c.payload"))
    return chosen.agg(F.first(F.struct("http_status", "payload")).alias("c")).select(
        *weather_triple(f["usable"], f["main"], f["temp"], f["description"], default))


def readings_for(readings: DataFrame, since, until=None) -> DataFrame:
    """The readings that can be in force at ``since`` or later (up to ``until``), as a filter that reaches the scan."""
    if until is not None:
        readings = readings.where(F.col("fetched_at") <= instant_literal(until))
    last = readings.where(F.col("fetched_at") <= instant_literal(since)).agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    return readings.where(F.col("fetched_at") >= instant_literal(since if last is None else last))


def readings_for_ticks(readings: DataFrame, every_micros: int) -> DataFrame:
    """The readings that can be in force at whole multiples of ``every_micros``: the last ones before each.

    Two columns tell which these are, so the payloads of all others are never parsed.
    """
    last = readings.groupBy(F.ceil(F.unix_micros("fetched_at") / F.lit(every_micros))).agg(F.max("fetched_at").alias("fetched_at"))
    return readings.join(last.select("fetched_at"), "fetched_at", "left_semi")


def weather_at(ctx: DataFrame, readings: DataFrame, ts: str = "ts", salt: list[str] | None = None,
               default=preset.INGEST_WEATHER_DEFAULT, once: str | None = None) -> DataFrame:
    """Attach the reading in force at each context's ``ts`` (as-of join).

    Adds reading_id (null when none), main, temp, description and is_default
    (the triple is the default reading).  Readings are parsed before
    the join, which reads them twice; repeated copies of a reading are harmless there.  ``once`` keeps
    one of the exact copies of a context (see ``asof_latest``).
    """
    parsed = with_fields(readings).select("reading_id", "fetched_at", "_fields.*")
    joined = asof_latest(ctx, parsed, ts, "fetched_at", "reading_id",
                         ["reading_id", "usable", "main", "temp", "description"], into="_w", salt=salt,
                         once=once)
    triple = weather_triple(F.col("_w.usable"), F.col("_w.main"), F.col("_w.temp"), F.col("_w.description"), default)
    d_main, d_temp, d_desc = default
    out = joined.select(*ctx.columns, F.col("_w.reading_id").alias("reading_id"), *triple)
    is_default = (F.col("main").eqNullSafe(F.lit(d_main)) & F.col("temp").eqNullSafe(F.lit(float(d_temp)))
                  & F.col("description").eqNullSafe(F.lit(d_desc)))
    return out.withColumn("is_default", is_default)


def weather_summary(snapshot: DataFrame) -> DataFrame:
    """Dashboard header: main, temp_label, title, area_mode, area_note."""
    rain = C.is_rain("main")
    return snapshot.select(
        "main", C.temp_label("temp").alias("temp_label"), C.title_case("description").alias("title"),
        F.when(rain, F.lit("INDOOR MODE")).otherwise(F.lit("OUTDOOR MODE")).alias("area_mode"),
        F.when(rain, F.lit("Waspada")).otherwise(F.lit("Aman")).alias("area_note"))


_DAY_MICROS = 86_400_000_000


def rain_spells(readings: DataFrame) -> DataFrame:
    """Every spell of rain: its first reading, when it started, the first dry reading after it, and its readings.

    Only usable readings count, once each, in order of (fetched_at, reading_id).  The dry
    reading before a rain reading tells which spell it belongs to.  It is looked up within the
    day, and beyond it in a table of one row a day, so no task sees the whole history.
    Columns: first_reading_id, started_at, ended_at, readings.
    """
    at = F.struct("fetched_at", "reading_id")
    usable = (parse_weather_payloads(readings).where("usable").withColumn("_rain", C.is_rain("main")).withColumn("_at", at)
              .withColumn("_dry", F.when(~F.col("_rain"), at)).withColumn("_day", F.floor(F.unix_micros("fetched_at") / F.lit(_DAY_MICROS))))
    usable = materialize(usable.select("_day", "_at", "_rain", "_dry"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    borders = usable.groupBy("_day").agg(F.min("_dry").alias("_first"), F.max("_dry").alias("_last")).select(
        "_day", F.last("_last", ignorenulls=True).over(earlier.orderBy("_day")).alias("_before"),
        F.last("_first", ignorenulls=True).over(earlier.orderBy(F.desc("_day"))).alias("_after"))
    within = Window.partitionBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    dry_before = F.last("_dry", ignorenulls=True).over(within.orderBy("_at"))
    # Going backwards, so that each row adds to a running value; a frame up to the day's end would be read anew for every row.
    dry_after = F.last("_dry", ignorenulls=True).over(within.orderBy(F.desc("_at")))
    rain = (usable.withColumn("_b", dry_before).withColumn("_a", dry_after).where("_rain").join(borders, "_day")
            .withColumn("_spell", F.coalesce("_b", "_before")).withColumn("_end", F.coalesce("_a", "_after")))
    return rain.groupBy("_spell").agg(F.min("_at").alias("_start"), F.min("_end").alias("_end"), F.count(F.lit(1)).alias("readings")).select(
        F.col("_start.reading_id").alias("first_reading_id"), F.col("_start.fetched_at").alias("started_at"),
        F.col("_end.fetched_at").alias("ended_at"), "readings")


def known_at_refreshes(readings: DataFrame, refreshes: DataFrame, every_micros: int) -> DataFrame:
    """What each refresh knew of the weather, and what it could have known if no reading landed late.

    ``refreshes`` holds refreshed_at, whole multiples of ``every_micros``.  ``shown`` is the latest reading that was
    fetched and had landed by then, ``usable`` the latest usable one fetched by then, both (fetched_at, reading_id,
    usable, main) or null.  One row for every refresh that saw a new reading orders all of them: few rows, whatever
    the number of readings.
    """
    def seen_by(time) -> Column:
        return -F.floor(-F.unix_micros(time) / F.lit(every_micros)) * F.lit(every_micros)

    parsed = with_fields(readings).select("fetched_at", "reading_id", "landed_at", "_fields.usable", "_fields.main")
    row = F.struct("fetched_at", "reading_id", "usable", "main")
    landed = parsed.select(seen_by(F.greatest("fetched_at", "landed_at")).alias("_t"), row.alias("_s"), F.lit(None).cast("struct<fetched_at timestamp,reading_id bigint,usable boolean,main string>").alias("_u"))
    fetched = parsed.where("usable").select(seen_by("fetched_at").alias("_t"), F.lit(None).cast(landed.schema["_s"].dataType).alias("_s"), row.alias("_u"))
    asked = refreshes.select(F.unix_micros("refreshed_at").alias("_t")).distinct().withColumn("_asked", F.lit(True))
    ticks = landed.unionByName(fetched).groupBy("_t").agg(F.max("_s").alias("_s"), F.max("_u").alias("_u")).join(asked, "_t", "full")
    so_far = Window.orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ticks.select(F.timestamp_micros("_t").alias("refreshed_at"), "_asked", F.max("_s").over(so_far).alias("shown"),
                        F.max("_u").over(so_far).alias("usable")).where("_asked").drop("_asked")


def advice_as_shown(requests: DataFrame, readings: DataFrame, default=preset.INGEST_WEATHER_DEFAULT,
                    every_minutes: int = 30) -> DataFrame:
    """Requests whose rain advice was wrong, since the dashboard shows what its last refresh knew.

    ``requests`` are distinct (request_id, requested_at).  ``cause`` is 'error' when the shown reading wasn't usable,
    'late' when a reading that landed too late would have put it right, else 'refresh': the weather changed since.
    Columns: request_id, requested_at, refreshed_at, shown_main, actual_main, cause.
    """
    step = every_minutes * 60_000_000
    asked = F.unix_micros("requested_at")
    requests = requests.withColumn("refreshed_at", F.timestamp_micros(asked - F.pmod(asked, F.lit(step))))
    known = materialize(known_at_refreshes(readings, requests, step))
    usable = with_fields(readings).where("_fields.usable").select("reading_id", "fetched_at", "_fields.main")
    actual = asof_latest(requests, usable, "requested_at", "fetched_at", "reading_id", ["main"], into="_actual", salt=["request_id"])
    shown = F.when(F.col("shown.usable"), F.col("shown.main")).otherwise(F.lit(default[0]))
    rain = C.is_rain("actual_main")
    cause = (F.when(~F.col("shown.usable"), "error").when(F.col("usable").isNotNull() & (C.is_rain("usable.main") == rain), "late").otherwise("refresh"))
    return (actual.where(F.col("_actual").isNotNull()).join(known, "refreshed_at")
            .withColumn("shown_main", shown).withColumn("actual_main", F.col("_actual.main"))
            .where(C.is_rain("shown_main") != rain)
            .select("request_id", "requested_at", "refreshed_at", "shown_main", "actual_main", cause.alias("cause")))
