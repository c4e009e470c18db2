"""Small input folders built by the tests.

Every value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from citypicks import schemas

UTC = dt.timezone.utc

HEADER = ("Timestamp,Gender,Relig Fisik Cowo,Relig Lokasi,Intel Fisik Cowo,Intel Lokasi,Creative Fisik Cowo,"
          "Creative Lokasi,Social Fisik Cowo,Social Lokasi,Sporty Fisik Cowo,Sporty Lokasi,Active Fisik Cowo,Active Lokasi")

RULES = [
    (day, "0", "24", "Sepanjang Hari", "Tutup", "Ramai", "Cafe, Taman Kota, Gym, Tempat Ibadah, Perpustakaan, Museum")
    for day in ["Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu"]
]


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def survey_lines(files: dict[str, list[str | bytes]]):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line if isinstance(line, bytes) else line.encode("utf-8")))
    return rows


def element(osm_id, name, kategori_tag=("amenity", "cafe"), lat=-3.3, lon=114.6, center=None, extra=None):
    tags = None if name is ... else {"name": name, kategori_tag[0]: kategori_tag[1], **(extra or {})}
    if tags is not None and name is None:
        tags.pop("name")
    return (osm_id, "node", lat, lon, center, tags)


def reading(rid, when, main="Clear", temp=30.0, description="cerah", status=200, payload=None):
    body = payload if payload is not None else json.dumps(
        {"weather": [{"id": 1, "main": main, "description": description, "icon": "x"}], "main": {"temp": temp}})
    return (rid, when, when, status, body)


def write_inputs(spark, root: str, survey=None, places=None, readings=None, requests=None, rules=RULES,
                 holidays=None) -> str:
    tables = {
        "survey_lines": (survey, schemas.SURVEY_LINES),
        "osm_elements": (places, schemas.OSM_ELEMENTS),
        "weather_readings": (readings, schemas.WEATHER_READINGS),
        "dashboard_requests": (requests, schemas.DASHBOARD_REQUESTS),
        "time_rules": (rules, schemas.TIME_RULES),
        "holiday_calendar": (holidays, schemas.HOLIDAY_CALENDAR),
    }
    for name, (rows, schema) in tables.items():
        if rows is None:
            continue
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root
