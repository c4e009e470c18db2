"""Public-holiday calendars: the raw calendar, its silver table and a JDBC reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypicks.functions import columns as C


def clean_holidays(calendar: DataFrame) -> DataFrame:
    """Silver holidays: rows whose trimmed date is a valid ``yyyy-MM-dd`` date.

    An impossible or differently written date drops only its own row; names
    are carried unchanged.  Columns: date, name.
    """
    text = C.strip_ws("date")
    well_formed = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return (calendar.select(F.when(well_formed, parsed).alias("date"), "name")
            .where(F.col("date").isNotNull()))


def load_holiday_calendar(calendar: DataFrame) -> DataFrame:
    """Rebuild the holiday dimension: every row, date kept as text, fresh ids.

    ``id`` is the 1-based position in (date, name, type) order.  Evaluating the
    result fails when any date or name is null, so a write of it fails whole.
    A calendar is a small dimension, so numbering it in one ordered window is fine.
    Columns: id, date, name, type.
    """
    checked = calendar.select(
        F.assert_true(F.col("date").isNotNull() & F.col("name").isNotNull(),
                      F.lit("holiday calendar has a row without date or name")).alias("_ok"),
        "date", "name", "type")
    order = Window.orderBy("date", "name", "type")
    return checked.where(F.col("_ok").isNull()).select(
        F.row_number().over(order).cast("bigint").alias("id"), "date", "name", "type")


def read_holidays_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Holiday dates and names from a relational table, exactly as stored.  Columns: date, name."""
    return spark.read.jdbc(url, table, properties=properties or {}).select(
        F.col("date").cast("string").alias("date"), F.col("name").cast("string").alias("name"))
