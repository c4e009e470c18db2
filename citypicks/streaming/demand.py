"""Live demand per archetype: requests in sliding windows while they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypicks import preset, schemas
from citypicks.functions import columns as C
from citypicks.streaming.common import not_stored_yet, read_sink, read_stream, run, write_batch
from citypicks.streaming.refresh import REQUEST_DATE

STEP_MINUTES, WINDOW_STEPS, LATE_MINUTES = 15, 4, 60
_STEP_MICROS = STEP_MINUTES * 60_000_000

COUNTS_SCHEMA = T.StructType([
    T.StructField("archetype", T.StringType()), T.StructField("step", T.LongType()),
    T.StructField("requests", T.LongType()), T.StructField("late_requests", T.LongType()),
])


def count_requests(spark: SparkSession, source: str, sink: str, checkpoint: str, default: str = preset.DEFAULT_SELECTION,
                   max_files_per_trigger: int | None = None, available_now: bool = True, processing_time: str = "1 minute") -> None:
    """Keep counts of dashboard requests per archetype and quarter of an hour current as they stream in.

    A request is late when received more than LATE_MINUTES after it was made.  Retried copies count once, also across
    batches: only ids of the same request dates are compared.  Each batch adds its own counts and replaces
    them when it is replayed, so neither order nor restarts change the sums.
    """
    stream = read_stream(spark, source, schemas.DASHBOARD_REQUESTS, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["request_id"]).withColumn(REQUEST_DATE, C.local_date("requested_at", 0))
        asked, received = F.unix_micros("requested_at"), F.unix_micros("received_at")
        late = received - asked > LATE_MINUTES * 60_000_000
        fresh = not_stored_yet(rows, f"{sink}/ids", batch_id, "request_id", REQUEST_DATE)
        counts = fresh.groupBy(F.coalesce("archetype", F.lit(default)).alias("archetype"), F.floor(asked / F.lit(_STEP_MICROS)).alias("step")).agg(
            F.count_if(~late).alias("requests"), F.count_if(late).alias("late_requests"))
        write_batch(counts, f"{sink}/counts", batch_id)
        write_batch(fresh.select("request_id", REQUEST_DATE), f"{sink}/ids", batch_id, [REQUEST_DATE])

    run(stream, handle, checkpoint, available_now, processing_time)


def request_surges(spark: SparkSession, sink: str) -> DataFrame:
    """Requests per archetype in one-hour windows that start every quarter of an hour, next to the hour before.

    Columns: archetype, window_start, requests, late_requests, previous_requests.
    """
    counts = read_sink(spark, f"{sink}/counts", COUNTS_SCHEMA)
    windows = (counts.groupBy("archetype", "step").agg(F.sum("requests").alias("requests"), F.sum("late_requests").alias("late_requests"))
               .withColumn("step", F.explode(F.sequence(F.col("step") - (WINDOW_STEPS - 1), F.col("step"))))
               .groupBy("archetype", "step").agg(F.sum("requests").alias("requests"), F.sum("late_requests").alias("late_requests")))
    before = windows.select("archetype", (F.col("step") + WINDOW_STEPS).alias("step"), F.col("requests").alias("previous_requests"))
    return windows.join(before, ["archetype", "step"], "left").select(
        "archetype", F.timestamp_micros(F.col("step") * _STEP_MICROS).alias("window_start"), "requests", "late_requests",
        F.coalesce("previous_requests", F.lit(0)).cast("long").alias("previous_requests"))
