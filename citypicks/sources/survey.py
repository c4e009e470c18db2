"""Survey CSV exports landed as physical lines (file_name, line_no, line bytes).

Exports come from a form tool and are messy: mixed encodings, whole lines
wrapped in quotes, headers that differ per file.  These steps turn the lines
into records that can be unpivoted, without ever gathering a file in one task:
per-file facts (encoding, header) are small aggregates joined back to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypicks import preset
from citypicks.functions import columns as C

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"


def _file_facts(lines: DataFrame) -> DataFrame:
    """One aggregate per file: whether every line is valid UTF-8, and the first
    line that is non-empty after unwrapping under either decoding.

    Columns: file_name, _utf8, _first_utf8, _first_latin1 (structs of line_no, text).
    """
    as_utf8 = F.col("line").cast("string")
    as_latin1 = F.decode("line", LATIN1)

    def first_nonempty(text):
        unwrapped = C.unwrap_quoted(text)
        return F.min_by(F.struct(F.col("line_no"), unwrapped.alias("text")),
                        F.when(unwrapped != "", F.col("line_no")))

    return lines.groupBy("file_name").agg(
        F.bool_and(F.is_valid_utf8(as_utf8)).alias("_utf8"),
        first_nonempty(as_utf8).alias("_first_utf8"),
        first_nonempty(as_latin1).alias("_first_latin1"))


def _text():
    """A line decoded as its file is."""
    return F.when(F.col("_utf8"), F.col("line").cast("string")).otherwise(F.decode("line", LATIN1)).alias("text")


def _with_keys(headers: DataFrame) -> DataFrame:
    """Headers with ``keys``: their names, null where an earlier column has the same one."""
    return headers.withColumn("keys", F.transform("names", lambda n, i: F.when(F.array_position("names", n) == i + 1, n)))


def decode_survey_lines(lines: DataFrame) -> DataFrame:
    """Decode every line, choosing UTF-8 when all lines of its file are valid
    UTF-8 and Latin-1 otherwise (Latin-1 decodes any byte, so nothing fails).

    Columns: file_name, line_no, encoding, text.
    """
    encoding = F.when(F.col("_utf8"), F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding")
    return lines.join(_file_facts(lines).select("file_name", "_utf8"), "file_name").select("file_name", "line_no", encoding, _text())


def unwrap_survey_lines(decoded: DataFrame) -> DataFrame:
    """Strip each decoded line and undo whole-line quote wrapping.

    Columns: file_name, line_no, text (empty lines kept as '').
    """
    return decoded.select("file_name", "line_no", C.unwrap_quoted("text").alias("text"))


def _header_lines(unwrapped: DataFrame) -> DataFrame:
    """Per file, the first non-empty line: file_name, header_line_no, names (normalized), keys."""
    first = (unwrapped.where(F.col("text") != "")
             .groupBy("file_name")
             .agg(F.min("line_no").alias("header_line_no"), F.min_by("text", "line_no").alias("_header")))
    return _with_keys(first.select("file_name", "header_line_no",
                                   F.transform(C.csv_fields("_header"), C.normalize_header).alias("names")))


def decoded_with_headers(lines: DataFrame) -> DataFrame:
    """Unwrapped lines with their file's header, which is read once per file.

    Columns: file_name, line_no, text, header_line_no, names, keys.
    """
    first = F.when(F.col("_utf8"), F.col("_first_utf8")).otherwise(F.col("_first_latin1"))
    headers = _file_facts(lines).withColumn("_first", first).select(
        "file_name", "_utf8", F.col("_first.line_no").alias("header_line_no"),
        F.transform(C.csv_fields(F.col("_first.text")), C.normalize_header).alias("names"))
    return lines.join(_with_keys(headers), "file_name").select(
        "file_name", "line_no", C.unwrap_quoted(_text()).alias("text"), "header_line_no", "names", "keys")


def survey_headers(unwrapped: DataFrame) -> DataFrame:
    """Normalized column names of every file.  Columns: file_name, position, column_name."""
    return (_header_lines(unwrapped)
            .select("file_name", F.posexplode("names").alias("_pos", "column_name"))
            .select("file_name", (F.col("_pos") + 1).cast("int").alias("position"), "column_name"))


def parse_survey_csv(unwrapped: DataFrame, null_tokens=preset.NULL_TOKENS,
                     headers: DataFrame | None = None) -> DataFrame:
    """Parse every data line into a map from its file's column names to values.

    Missing trailing fields map to null, and so do missing-value tokens.  A
    repeated column name keeps its first position.
    Columns: file_name, line_no, fields map<string,string>.
    """
    hdr = headers if headers is not None else _header_lines(unwrapped)
    return parse_with_headers(unwrapped.join(hdr, "file_name"), null_tokens).drop("names")


def parse_with_headers(data: DataFrame, null_tokens=preset.NULL_TOKENS) -> DataFrame:
    """Like ``parse_survey_csv`` for lines that already carry header_line_no, names and keys."""
    data = data.where((F.col("line_no") > F.col("header_line_no")) & (F.col("text") != ""))
    entries = F.transform("keys", lambda k, i: F.struct(k.alias("key"), C.null_if_token(F.get(F.col("_fields"), i), null_tokens).alias("value")))
    first_only = F.filter(entries, lambda e: e["key"].isNotNull())
    return (data.withColumn("_fields", C.csv_fields("text"))
            .select("file_name", "line_no", "names", F.map_from_entries(first_only).alias("fields")))


def misaligned_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose fields don't line up with their file's header.

    reason is 'quotes' when a quoted field is never closed or goes on after its closing
    quote, else 'long' or 'short' for more or fewer fields than the header.
    Columns: file_name, line_no, reason, expected, found (null for 'quotes'), text.
    """
    data = decoded_with_headers(lines).where((F.col("line_no") > F.col("header_line_no")) & (F.col("text") != ""))
    sized = data.withColumn("_raw", C.raw_csv_fields("text")).select(
        "file_name", "line_no", "text", F.size("names").alias("expected"), F.size("_raw").alias("_n"),
        F.exists("_raw", C.badly_quoted).alias("_open"))
    reason = (F.when(F.col("_open"), "quotes").when(F.col("_n") > F.col("expected"), "long")
              .when(F.col("_n") < F.col("expected"), "short"))
    return (sized.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "expected",
                    F.when(~F.col("_open"), F.col("_n")).alias("found"), "text"))


def land_bronze(lines: DataFrame) -> DataFrame:
    """Reassemble raw exports byte for byte: one row per file, its lines in
    line_no order joined by a line feed, no decoding or repair.

    A file is by definition one value here, so its lines meet in one task.
    Columns: file_name, content, size.
    """
    content = F.expr("listagg(line, X'0A') WITHIN GROUP (ORDER BY line_no)")
    return lines.groupBy("file_name").agg(content.alias("content")).withColumn(
        "size", F.octet_length("content").cast("bigint"))


def landed_lines(exports: DataFrame) -> DataFrame:
    """The physical lines of exports kept by ``land_bronze``: file_name, line_no, line."""
    # Latin-1 maps every byte to one character and back.
    lines = F.split(F.decode("content", LATIN1), "\n", -1)
    return exports.select("file_name", F.posexplode(lines).alias("_at", "_line")).select(
        "file_name", (F.col("_at") + 1).cast("int").alias("line_no"), F.encode("_line", LATIN1).alias("line"))
