"""Incremental ingestion of weather responses, survey exports and map elements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypicks import schemas
from citypicks.functions import columns as C
from citypicks.operators import cleaning
from citypicks.sources.weather import parse_weather_payloads
from citypicks.streaming.common import BATCH, not_stored_yet, read_sink, read_stream, run, write_batch

SILVER_WEATHER = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("usable", T.BooleanType()),
    T.StructField("main", T.StringType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("description", T.StringType()),
])

FETCH_DATE = "fetched_date"


def new_weather_rows(spark: SparkSession, batch: DataFrame, sink: str, batch_id: int) -> DataFrame:
    """Parsed readings of a batch that no earlier batch stored.

    A repeated delivery keeps its fetch time, so only the sink partitions of
    the batch's fetch dates are compared (partition pruning), never the whole
    history.
    """
    parsed = parse_weather_payloads(batch, keep=("landed_at",)).withColumn(FETCH_DATE, C.local_date("fetched_at", 0))
    return not_stored_yet(parsed, sink, batch_id, "reading_id", FETCH_DATE)


def ingest_weather(spark: SparkSession, source: str, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   processing_time: str = "30 minutes") -> None:
    """Stream landed weather responses into a parsed silver table, once per reading."""
    stream = read_stream(spark, source, schemas.WEATHER_READINGS, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_weather_rows(spark, batch, sink, batch_id)
        write_batch(fresh, sink, batch_id, [FETCH_DATE])

    run(stream, handle, checkpoint, available_now, processing_time)


def ingest_survey(spark: SparkSession, source: str, sink: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True,
                  processing_time: str = "30 minutes") -> None:
    """Stream survey lines into the silver survey table.

    All lines of one export must land in the same source file, so each batch
    holds whole exports: the encoding and the header are chosen per export.
    """
    stream = read_stream(spark, source, schemas.SURVEY_LINES, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(cleaning.clean_survey(batch), sink, batch_id)

    run(stream, handle, checkpoint, available_now, processing_time)


def ingest_places(spark: SparkSession, source: str, sink: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True,
                  processing_time: str = "30 minutes") -> None:
    """Stream map elements into the silver locations table; repeated elements are
    kept as often as they landed, since they raise a place's score."""
    stream = read_stream(spark, source, schemas.OSM_ELEMENTS, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(cleaning.clean_places(batch), sink, batch_id)

    run(stream, handle, checkpoint, available_now, processing_time)


def read_silver_weather(spark: SparkSession, sink: str) -> DataFrame:
    return read_sink(spark, sink, SILVER_WEATHER)


def read_silver_survey(spark: SparkSession, sink: str) -> DataFrame:
    return read_sink(spark, sink, schemas.SURVEY_DATA)


def read_silver_places(spark: SparkSession, sink: str) -> DataFrame:
    return read_sink(spark, sink, schemas.LOCATIONS)


__all__ = ["BATCH", "ingest_weather", "ingest_survey", "ingest_places", "read_silver_weather",
           "read_silver_survey", "read_silver_places", "new_weather_rows"]
