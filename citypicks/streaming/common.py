"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypicks.operators.sizing import temporary_tables
from citypicks.sources.lake import path_exists

BATCH = "_batch"


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def write_batch(df: DataFrame, sink: str, batch_id: int, partitions: list[str] | None = None) -> None:
    """Overwrite this batch's partitions of ``sink`` (and nothing else)."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partitions or []), BATCH).parquet(sink))


def stored_rows(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The sink's rows with its partition columns, which ``schema`` names too; empty when nothing was written yet."""
    schema = T.StructType.fromDDL(f"{schema}, {BATCH} bigint")
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)


def not_stored_yet(rows: DataFrame, sink: str, batch_id: int, key: str, day: str) -> DataFrame:
    """The rows whose ``key`` (a long) no earlier batch wrote to ``sink``.

    Copies share their ``day``, a partition column of the sink, so only partitions
    between the first and last day of ``rows`` are read.
    """
    first, last = rows.agg(F.min(day), F.max(day)).first()
    earlier = stored_rows(rows.sparkSession, sink, f"{key} bigint, {day} date").where(
        (F.col(BATCH) < batch_id) & F.col(day).between(F.lit(first), F.lit(last)))
    return rows.join(earlier.select(key), key, "left_anti")


def run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
        available_now: bool = True, processing_time: str | None = None) -> None:
    """Start the stream with ``handle`` per micro-batch; with ``available_now`` run
    until the source is drained, otherwise block on a processing-time trigger."""
    def handle_and_clean(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            handle(batch, batch_id)

    writer = stream.writeStream.foreachBatch(handle_and_clean).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_sink(spark: SparkSession, sink: str, schema) -> DataFrame:
    """The sink's rows without partition bookkeeping, or an empty table."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink).select(*[f.name for f in schema.fields])
