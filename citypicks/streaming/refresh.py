"""Continuous jobs: refresh recommendations per half-hour tick as weather
streams in, and serve dashboard requests as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypicks import preset, schemas
from citypicks.functions import columns as C
from citypicks.operators.weather import readings_for, readings_for_ticks
from citypicks.operators.sizing import materialize
from citypicks.plans import inputs, jobs
from citypicks.streaming.common import BATCH, not_stored_yet, read_sink, read_stream, run, stored_rows, write_batch
from citypicks.streaming.ingest import FETCH_DATE

TICK_DATE = "tick_date"
REQUEST_DATE = "requested_date"
_DAY_MICROS = 86_400_000_000

# Fetch times of a batch's readings, in microseconds.
BOUNDS = "first bigint, last bigint"
TICK_SCHEMA = T.StructType([T.StructField("tick", T.TimestampType()), *schemas.RECOMMENDATIONS.fields])


def _raw_sink(sink: str) -> str:
    return f"{sink.rstrip('/')}/readings"


def _bounds_sink(sink: str) -> str:
    return f"{sink.rstrip('/')}/bounds"


def _ticks_sink(sink: str) -> str:
    return f"{sink.rstrip('/')}/ticks"


def refresh(spark: SparkSession, root: str, source: str, sink: str, checkpoint: str,
            seed: int = preset.DEFAULT_SEED, max_files_per_trigger: int | None = None,
            available_now: bool = True, processing_time: str = "30 minutes") -> None:
    """Keep per-tick recommendations current as weather readings stream in.

    Survey, places, rules and holidays come from ``root``; they are cleaned and the top
    tens ranked once, when the stream starts.  Each batch stores
    its new readings, then recomputes every tick from the start of the day of
    the batch's earliest reading (or of the previous batches' latest reading,
    if earlier) up to the latest reading seen, replacing those days' tick
    partitions.  A late reading therefore rewrites the ticks whose
    weather it changes, and a replayed batch rewrites the same partitions.
    """
    stream = read_stream(spark, source, schemas.WEATHER_READINGS, max_files_per_trigger)
    raw_sink, ticks_sink = _raw_sink(sink), _ticks_sink(sink)
    static = jobs.standing_tables(spark, root, seed)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Store raw payloads so every tick can be recomputed from all readings so far.
        raw = batch.dropDuplicates(["reading_id"]).withColumn(FETCH_DATE, C.local_date("fetched_at", 0))
        write_batch(not_stored_yet(raw, raw_sink, batch_id, "reading_id", FETCH_DATE), raw_sink, batch_id, [FETCH_DATE])
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.WEATHER_READINGS.fields)
        stored = stored_rows(spark, raw_sink, f"{fields}, {FETCH_DATE} date")
        everything = stored.where(F.col(BATCH) <= batch_id).drop(FETCH_DATE, BATCH)
        batch_min, batch_max = batch.agg(F.min(F.unix_micros("fetched_at")), F.max(F.unix_micros("fetched_at"))).first()
        if batch_min is None:
            return
        # One row a batch says what the history covers, so it isn't scanned for that.
        write_batch(spark.createDataFrame([(batch_min, batch_max)], BOUNDS), _bounds_sink(sink), batch_id)
        bounds = stored_rows(spark, _bounds_sink(sink), BOUNDS)
        first_seen, last_seen, before = bounds.where(F.col(BATCH) <= batch_id).agg(
            F.min("first"), F.max("last"), F.max(F.when(F.col(BATCH) < batch_id, F.col("last")))).first()
        # Ticks after the previous batches' last reading were not written yet either.
        since = batch_min if before is None else min(batch_min, before)
        start = max(since - since % _DAY_MICROS, first_seen)
        ticks = jobs.half_hour_ticks(everything, start, last_seen)
        # The reading in force at the start is nearly always one of that day or the day before.
        day_before = F.date_sub(F.date_from_unix_date(F.lit(start // _DAY_MICROS)), 1)
        recent = stored.where((F.col(BATCH) <= batch_id) & (F.col(FETCH_DATE) >= day_before)).drop(FETCH_DATE, BATCH)
        known = not recent.where(F.unix_micros("fetched_at") <= start).isEmpty()
        needed = readings_for_ticks(readings_for(recent if known else everything, start), jobs.TICK_MICROS)
        recs = jobs._contexts_with_recs(ticks, spark, root, seed, ts="tick", readings=needed, static=static)
        out = recs.select(*[f.name for f in TICK_SCHEMA.fields]).withColumn(TICK_DATE, C.local_date("tick", 0))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(TICK_DATE).parquet(ticks_sink))

    run(stream, handle, checkpoint, available_now, processing_time)


def read_ticks(spark: SparkSession, sink: str) -> DataFrame:
    return read_sink(spark, _ticks_sink(sink), TICK_SCHEMA)


SERVED_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("requested_at", T.TimestampType()),
    T.StructField("selected_archetype", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("role", T.StringType()), T.StructField("is_fallback", T.BooleanType()),
    T.StructField("nama_tempat", T.StringType()), T.StructField("kategori", T.StringType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("rank_urutan", T.LongType()), T.StructField("pesan_strategi", T.StringType()),
    T.StructField("warna_border", T.StringType()), T.StructField("maps_url", T.StringType()),
    T.StructField("label", T.StringType()), T.StructField("weather_main", T.StringType()),
])


def serve_requests(spark: SparkSession, root: str, source: str, sink: str, checkpoint: str,
                   seed: int = preset.DEFAULT_SEED, max_files_per_trigger: int | None = None,
                   available_now: bool = True, processing_time: str = "1 minute") -> None:
    """Serve dashboard requests as they stream in, each as of its own requested_at.

    A retried request is an exact copy, so it carries the same requested_at;
    only the sink partitions of the batch's request dates are checked for ids
    served by earlier batches.
    """
    stream = read_stream(spark, source, schemas.DASHBOARD_REQUESTS, max_files_per_trigger)
    static = jobs.standing_tables(spark, root, seed)

    def handle(batch: DataFrame, batch_id: int) -> None:
        reqs = batch.select("request_id", "requested_at", "archetype").withColumn(REQUEST_DATE, C.local_date("requested_at", 0))
        # Copies within the batch are dropped where it is served.
        reqs = materialize(not_stored_yet(reqs, sink, batch_id, "request_id", REQUEST_DATE).drop(REQUEST_DATE))
        first, last = reqs.agg(F.min(F.unix_micros("requested_at")), F.max(F.unix_micros("requested_at"))).first()
        if first is None:
            return
        readings = readings_for(inputs.weather_readings(spark, root), first, last)
        served = jobs.serve_requests_in_context(spark, root, seed, requests=reqs, static=static, readings=readings)
        write_batch(served.withColumn(REQUEST_DATE, C.local_date("requested_at", 0)), sink, batch_id, [REQUEST_DATE])

    run(stream, handle, checkpoint, available_now, processing_time)


def read_served(spark: SparkSession, sink: str) -> DataFrame:
    return read_sink(spark, sink, SERVED_SCHEMA)
