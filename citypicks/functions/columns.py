"""Column expressions.

Each function returns a ``Column`` built only from Spark's own functions, so
every expression stays on the JVM and inside whole-stage code generation where
Spark supports it.  None of them depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from citypicks import preset

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# Outer white space as Unicode defines it (tabs, no-break spaces, ...), not only ASCII blanks.
_OUTER_WS = r"(?U)\A\s+|\s+\z"

# One CSV field preceded by its separator: a quoted field (doubled quotes inside,
# possibly unterminated, possibly followed by literal text) or an unquoted run.
# The possessive groups match in a loop: plain ones recurse once a character and
# overflow the stack on long answers.
_CSV_FIELD = r',("(?:[^"]++|"")*+"?[^,]*|[^,]*)'
_QUOTED_FIELD = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def unwrap_quoted(c: Column | str) -> Column:
    """Strip a line; if it then starts and ends with a double quote, drop both
    and turn every doubled quote inside into one (a lone quote becomes empty)."""
    s = strip_ws(c)
    inner = F.replace(F.substring(s, 2, F.length(s) - 2), F.lit('""'), F.lit('"'))
    return F.when(s.startswith('"') & s.endswith('"'), inner).otherwise(s)


def raw_csv_fields(c: Column | str) -> Column:
    """The fields of one CSV record as written, quotes included (array<string>)."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(c)), F.lit(_CSV_FIELD), 1)


def badly_quoted(field: Column) -> Column:
    """Whether a raw field opens a quote and doesn't end with the closing one."""
    return field.startswith('"') & ~field.rlike(r'\A"(?:[^"]++|"")*+"\z')


def csv_fields(c: Column | str) -> Column:
    """Split one CSV record into its fields (array<string>).

    Comma separated; a field that starts with a double quote runs to the closing
    quote, commas included, and a doubled quote inside it is one quote.  Text
    after a closing quote is kept; nothing is trimmed.  An empty record is one
    empty field.
    """
    def unquote(f: Column) -> Column:
        body = F.replace(F.regexp_extract(f, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
        tail = F.regexp_extract(f, _QUOTED_FIELD, 2)
        return F.when(f.startswith('"'), F.concat(body, tail)).otherwise(f)

    return F.transform(raw_csv_fields(c), unquote)


def null_if_token(c: Column | str, tokens: Sequence[str] = preset.NULL_TOKENS) -> Column:
    """Null when the value equals one of the missing-value tokens (case-sensitive)."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def normalize_header(c: Column | str) -> Column:
    """Lower-case, strip outer white space, then turn each space into '_'."""
    return F.replace(strip_ws(F.lower(_col(c))), F.lit(" "), F.lit("_"))


def _local_micros(ts: Column | str, offset_minutes: int) -> Column:
    return F.unix_micros(_col(ts)) + F.lit(offset_minutes * 60_000_000)


def local_date(ts: Column | str, offset_minutes: int = preset.UTC_OFFSET_MINUTES) -> Column:
    """Calendar date of an instant at a fixed UTC offset, whatever the session zone."""
    m = _local_micros(ts, offset_minutes)
    days = ((m - F.pmod(m, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(ts: Column | str, offset_minutes: int = preset.UTC_OFFSET_MINUTES) -> Column:
    """Hour of day (0-23) of an instant at a fixed UTC offset."""
    m = F.pmod(_local_micros(ts, offset_minutes), F.lit(_MICROS_PER_DAY))
    return ((m - F.pmod(m, F.lit(_MICROS_PER_HOUR))) / F.lit(_MICROS_PER_HOUR)).cast("int")


def day_name(d: Column | str, names: Sequence[str] = preset.DAY_NAMES) -> Column:
    """Weekday name of a date, Monday first."""
    return F.get(F.array(*[F.lit(n) for n in names]), F.weekday(_col(d)))


def split_labels(c: Column | str) -> Column:
    """Comma-separated place labels to a clean list: each part without quotes, then
    stripped and lower-cased; empty parts dropped, order and repeats kept."""
    parts = F.split(_col(c), ",", -1)
    cleaned = F.transform(parts, lambda p: F.lower(strip_ws(F.replace(p, F.lit('"'), F.lit("")))))
    return F.filter(cleaned, lambda p: p != "")


def label_categories(labels: Column | str, dictionary: dict[str, list[str]] = preset.LABEL_DICTIONARY) -> Column:
    """Distinct categories the labels map to, sorted by code point; unknown labels add nothing."""
    lookup = F.create_map(*[x for k, v in dictionary.items() for x in (F.lit(k), F.array(*[F.lit(c) for c in v]))])
    mapped = F.transform(_col(labels), lambda l: F.coalesce(F.try_element_at(lookup, l), F.array().cast("array<string>")))
    return F.array_sort(F.array_distinct(F.flatten(mapped)))


def tag_value(tags: Column | str, key: str) -> Column:
    """A map-data tag, null when absent or empty."""
    return F.nullif(F.try_element_at(_col(tags), F.lit(key)), F.lit(""))


def _coord_int(c: Column) -> Column:
    return F.round(c * F.lit(1e7)).cast("bigint").cast("string")


def tie_key(seed: int, archetype: Column | str, kategori: Column | str, nama_tempat: Column | str,
            lat: Column | str, lon: Column | str) -> Column:
    """Repeatable random order for equal scores: md5 hex of
    seed|archetype|kategori|nama_tempat|round(lat*1e7)|round(lon*1e7)."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), _col(archetype), _col(kategori), _col(nama_tempat),
                             _coord_int(_col(lat)), _coord_int(_col(lon))))


def serve_order_key(seed: int, request_id: Column | str, rank: Column | str) -> Column:
    """Repeatable shuffle of one request's rows: md5 hex of seed|request_id|rank."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), _col(request_id).cast("string"), _col(rank).cast("string")))


def is_rain(main: Column | str, marker: str = preset.RAIN_MARKER) -> Column:
    """Case-sensitive substring test; a missing condition is not rain."""
    return F.coalesce(_col(main).contains(marker), F.lit(False))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest."""
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.array_join(cased, "")


def temp_label(temp: Column | str) -> Column:
    """Temperature as its shortest round-trip decimal plus '°C'; 'None°C' when missing."""
    return F.concat(F.coalesce(_col(temp).cast("double").cast("string"), F.lit("None")), F.lit("°C"))


def maps_url(lat: Column | str, lon: Column | str, prefix: str = preset.MAPS_URL_PREFIX) -> Column:
    """Map link with both coordinates written with exactly seven decimals."""
    return F.concat(F.lit(prefix), F.format_string("%.7f", _col(lat)), F.lit(","), F.format_string("%.7f", _col(lon)))


def great_circle_m(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str,
                   radius: float = preset.EARTH_RADIUS_M) -> Column:
    """Distance in metres along a sphere; exact to nanometres for near, far and opposite points alike."""
    a, b, turn = F.radians(_col(lat1)), F.radians(_col(lat2)), F.radians(_col(lon2) - _col(lon1))
    aside = F.cos(b) * F.sin(turn)
    along = F.cos(a) * F.sin(b) - F.sin(a) * F.cos(b) * F.cos(turn)
    return radius * F.atan2(F.sqrt(aside * aside + along * along), F.sin(a) * F.sin(b) + F.cos(a) * F.cos(b) * F.cos(turn))


def on_map(lat: Column | str, lon: Column | str) -> Column:
    """Whether coordinates are valid degrees."""
    return _col(lat).between(-90, 90) & _col(lon).between(-180, 180)


def place_label(nama_tempat: Column | str, kategori: Column | str) -> Column:
    """Display label 'name (category)'."""
    return F.concat(_col(nama_tempat), F.lit(" ("), _col(kategori), F.lit(")"))
