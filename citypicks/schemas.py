"""Declared schemas of the raw inputs and of the published layers."""

from __future__ import annotations

from pyspark.sql import types as T

SURVEY_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.BinaryType()),
])

CENTER = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

OSM_ELEMENTS = T.StructType([
    T.StructField("osm_id", T.LongType()),
    T.StructField("osm_type", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("center", CENTER),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
])

# One landed map-data document: an object holding an ``elements`` array.
OSM_DOCUMENT = T.StructType([
    T.StructField("elements", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("center", CENTER),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    ]))),
])

WEATHER_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

DASHBOARD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("archetype", T.StringType()),
    T.StructField("client", T.StringType()),
])

TIME_RULES = T.StructType([
    T.StructField(name, T.StringType()) for name in
    ["day_category", "start_hour", "end_hour", "phase_name", "status_kampus", "status_sosial",
     "rekomendasi_prioritas"]
])

HOLIDAY_CALENDAR = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
])

SURVEY_DATA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("archetype", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("ciri_fisik", T.StringType()),
    T.StructField("habitat", T.StringType()),
])

LOCATIONS = T.StructType([
    T.StructField("nama_tempat", T.StringType()),
    T.StructField("kategori", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

RECOMMENDATIONS = T.StructType([
    T.StructField("archetype", T.StringType()),
    T.StructField("nama_tempat", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("kategori", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("metode", T.StringType()),
    T.StructField("pesan_strategi", T.StringType()),
    T.StructField("warna_border", T.StringType()),
    T.StructField("rank_urutan", T.LongType()),
])

RECOMMENDATION_COLUMNS = [f.name for f in RECOMMENDATIONS.fields]

CONTEXT_WEATHER = T.StructType([
    T.StructField("main", T.StringType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("description", T.StringType()),
])
