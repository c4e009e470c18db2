"""Column expressions against plain-Python statements of the same rules."""

import csv
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from citypicks.functions import columns as C


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def _python_csv(line):
    return next(csv.reader([line])) if line else [""]


def test_csv_fields_agree_with_python_csv_on_random_records(spark):
    rng = random.Random(7)
    alphabet = ['a', 'b', ',', '"', ' ', 'é', '\t']
    lines = []
    for _ in range(400):
        fields = []
        for _ in range(rng.randint(1, 5)):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 4)))
            if rng.random() < 0.5:
                text = '"' + text.replace('"', '""') + '"'
            else:
                text = text.replace('"', "").replace(",", "")
            fields.append(text)
        lines.append(",".join(fields))
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, v string")
    got = {r["i"]: r["f"] for r in df.select("i", C.csv_fields("v").alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == _python_csv(line), line


@pytest.mark.parametrize("line, fields", [
    ('x,1,"p, q"', ["x", "1", "p, q"]),
    ('a",b', ['a"', "b"]),
    ("", [""]),
    (",a,", ["", "a", ""]),
    ('"ab"cd,e', ["abcd", "e"]),
    ('"unterminated, still', ["unterminated, still"]),
])
def test_csv_fields_edge_cases(spark, line, fields):
    assert _one(spark, C.csv_fields("v"), line) == fields


@pytest.mark.parametrize("line, text", [
    ('"x,1,""p, q"""', 'x,1,"p, q"'),
    ('"a","b"', 'a","b'),
    ('"', ""),
    ("\t x,1 \t", "x,1"),
    (" y ", "y"),
    ("plain", "plain"),
])
def test_unwrap_quoted(spark, line, text):
    assert _one(spark, C.unwrap_quoted("v"), line) == text


def test_normalize_header(spark):
    assert _one(spark, C.normalize_header("v"), "  Relig Fisik Cowo ") == "relig_fisik_cowo"


@pytest.mark.parametrize("utc, date, hour, day", [
    (dt.datetime(2024, 1, 1, 22, 59, 59), dt.date(2024, 1, 2), 6, "Selasa"),
    (dt.datetime(2024, 1, 1, 23, 0, 0), dt.date(2024, 1, 2), 7, "Selasa"),
    (dt.datetime(2023, 12, 31, 16, 0), dt.date(2024, 1, 1), 0, "Senin"),
    (dt.datetime(2026, 1, 6, 10, 0), dt.date(2026, 1, 6), 18, "Selasa"),
])
def test_local_clock_does_not_depend_on_session_zone(spark, utc, date, hour, day):
    from citypicks.operators.context import instant_literal

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            ts = instant_literal(utc)
            row = spark.range(1).select(C.local_date(ts).alias("d"), C.local_hour(ts).alias("h"),
                                        C.day_name(C.local_date(ts)).alias("n")).first()
            assert (row["d"], row["h"], row["n"]) == (date, hour, day)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("text, title", [
    ("berawan (default)", "Berawan (Default)"),
    ("hujan ringan", "Hujan Ringan"),
    ("ABC def-ghi", "Abc Def-Ghi"),
])
def test_title_case(spark, text, title):
    assert _one(spark, C.title_case("v"), text) == title


@pytest.mark.parametrize("temp, label", [(29.5, "29.5°C"), (30.0, "30.0°C"), (None, "None°C")])
def test_temp_label(spark, temp, label):
    assert _one(spark, C.temp_label("v"), temp, "v double") == label


def test_maps_url_uses_seven_decimals_without_exponent(spark):
    row = spark.createDataFrame([(0.0005, 114.5)], "lat double, lon double").select(C.maps_url("lat", "lon")).first()
    assert row[0] == "https://www.google.com/maps?q=0.0005000,114.5000000"


def test_split_labels_and_categories(spark):
    df = spark.createDataFrame([('  cafe , RESTORAN,"Tempat Ibadah", Jogging Track,,',)], "v string")
    row = df.select(C.split_labels("v").alias("l")).select("l", C.label_categories("l").alias("c")).first()
    assert row["l"] == ["cafe", "restoran", "tempat ibadah", "jogging track"]
    assert row["c"] == ["cafe", "coffee_shop", "fast_food", "food_court", "mosque", "place_of_worship", "restaurant"]
    spaced = spark.createDataFrame([('" Tempat Ibadah"," ",""',)], "v string").select(C.split_labels("v")).first()
    assert spaced[0] == ["tempat ibadah"]


def test_tie_key_matches_md5_of_the_documented_text(spark):
    import hashlib

    row = spark.createDataFrame([("Sporty", "park", "Taman", -3.3235092, 114.5947671)],
                                "a string, k string, n string, lat double, lon double") \
        .select(C.tie_key(42, "a", "k", "n", "lat", "lon")).first()
    text = "42|Sporty|park|Taman|-33235092|1145947671"
    assert row[0] == hashlib.md5(text.encode()).hexdigest()


def test_is_rain_is_case_sensitive(spark):
    df = spark.createDataFrame([("Rain",), ("rain",), ("Thunderstorm",), (None,)], "v string")
    assert [r[0] for r in df.select(C.is_rain("v")).collect()] == [True, False, False, False]


def test_null_if_token(spark):
    df = spark.createDataFrame([("NA",), ("nan",), ("tidak tahu",), ("-",), ("",)], "v string")
    assert [r[0] for r in df.select(C.null_if_token("v")).collect()] == [None, None, "tidak tahu", "-", None]


def test_strip_ws_keeps_zero_width_space(spark):
    assert _one(spark, C.strip_ws("v"), " ​Sporty ") == "​Sporty"




def test_csv_field_of_any_length(spark):
    answer = 'a "quoted" word, ' * 6000
    line = 'x,"' + answer.replace('"', '""') + '",y'
    assert _one(spark, C.csv_fields("v"), line) == ["x", answer, "y"]
