"""Responses of the current-weather service, landed as raw JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypicks import preset


# Stands behind the payload when it is parsed, so that text after its JSON value shows.
_AFTER = "end of the landed response"


def _parsed_payload(status: Column, payload: Column) -> Column:
    """The fields of one response as a struct, from a payload that is parsed once for all of them."""
    def fields(both: Column) -> Column:
        whole = F.coalesce(F.try_variant_get(both, "$[1]", "string") == _AFTER, F.lit(False))

        def value(path: str, kind: str) -> Column:
            return F.when(whole, F.try_variant_get(both, f"$[0]{path}", kind))

        present = [value(path, "variant").isNotNull() for path in (".weather[0].main", ".weather[0].description", ".main.temp")]
        return F.struct((F.coalesce(status == 200, F.lit(False)) & present[0] & present[1] & present[2]).alias("usable"),
                        value(".weather[0].main", "string").alias("main"), value(".main.temp", "double").alias("temp"),
                        value(".weather[0].description", "string").alias("description"))

    both = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f', "{_AFTER}"]')))
    return F.get(F.transform(F.array(both), fields), F.lit(0))


def _present(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant").isNotNull()


def payload_fields(status: Column, payload: Column) -> dict[str, Column]:
    """Parsed fields of one response.

    A response is usable when its status is 200, the body is valid JSON, the
    first ``weather`` element has ``main`` and ``description`` and ``main`` has a
    ``temp`` key (a JSON null temperature is allowed).  Later weather elements
    are ignored.
    """
    both = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f', "{_AFTER}"]')))
    whole = F.coalesce(F.try_variant_get(both, "$[1]", "string") == _AFTER, F.lit(False))
    v = F.when(whole, F.try_variant_get(both, "$[0]", "variant"))
    usable = (F.coalesce(status == 200, F.lit(False)) & v.isNotNull()
              & _present(v, "$.weather[0].main") & _present(v, "$.weather[0].description")
              & _present(v, "$.main.temp"))
    return {
        "usable": usable,
        "main": F.try_variant_get(v, "$.weather[0].main", "string"),
        "temp": F.try_variant_get(v, "$.main.temp", "double"),
        "description": F.try_variant_get(v, "$.weather[0].description", "string"),
    }


def with_fields(readings: DataFrame, into: str = "_fields") -> DataFrame:
    """``readings`` with the fields of ``payload_fields`` as a struct instead of their payload."""
    return readings.withColumn(into, _parsed_payload(F.col("http_status"), F.col("payload"))).drop("payload")


def weather_triple(usable: Column, main: Column, temp: Column, description: Column,
                   default=preset.INGEST_WEATHER_DEFAULT) -> list[Column]:
    """main, temp, description: the parsed values when usable, otherwise the
    whole default reading (never a mix)."""
    d_main, d_temp, d_desc = default
    ok = F.coalesce(usable, F.lit(False))
    return [F.when(ok, main).otherwise(F.lit(d_main)).alias("main"),
            F.when(ok, temp).otherwise(F.lit(float(d_temp))).alias("temp"),
            F.when(ok, description).otherwise(F.lit(d_desc)).alias("description")]


def parse_weather_payloads(readings: DataFrame, default=preset.INGEST_WEATHER_DEFAULT,
                           keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct reading_id with condition, temperature and description.

    Repeated deliveries of a reading are identical, so any copy is kept.
    Columns: reading_id, fetched_at, [keep...], http_status, usable, main, temp, description.
    """
    parsed = with_fields(readings.dropDuplicates(["reading_id"])).select("reading_id", "fetched_at", *keep, "http_status", "_fields.*")
    return parsed.select("reading_id", "fetched_at", *keep, "http_status", "usable",
                         *weather_triple(F.col("usable"), F.col("main"), F.col("temp"), F.col("description"), default))
