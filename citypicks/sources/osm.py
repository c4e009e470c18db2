"""Map-data extracts: JSON documents that hold an ``elements`` array."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypicks import schemas


def read_osm_extracts(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """One row per element of every document under ``path``, with a declared schema.

    Each file is one document when ``multi_line`` (the landed format); with
    ``multi_line=False`` every line is a document, which splits large extracts
    across tasks.  A document without ``elements`` gives no rows.
    Columns: osm_id, osm_type, lat, lon, center, tags.
    """
    docs = spark.read.schema(schemas.OSM_DOCUMENT).option("multiLine", multi_line).json(path)
    return (docs.select(F.inline("elements"))
            .select(F.col("id").alias("osm_id"), F.col("type").alias("osm_type"),
                    "lat", "lon", "center", "tags"))
