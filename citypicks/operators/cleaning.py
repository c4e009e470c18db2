"""Raw inputs to silver tables: survey answers, places and time rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypicks import preset
from citypicks.functions import columns as C
from citypicks.sources import survey as S


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns as survey headers are normalized: lower-cased, stripped, spaces to '_'."""
    return df.toDF(*[c.lower().strip().replace(" ", "_") for c in df.columns])


def _prefixes(archetypes) -> list[str]:
    seen: list[str] = []
    for _, prefix, _ in archetypes:
        if prefix not in seen:
            seen.append(prefix)
    return seen


def clean_survey(lines: DataFrame, archetypes=preset.ARCHETYPES, null_tokens=preset.NULL_TOKENS) -> DataFrame:
    """Survey lines to silver ``survey_data``: one row per response and answered archetype.

    Per file the encoding is chosen, lines are unwrapped, the first non-empty
    line is the header.  For each archetype whose ``<prefix>_fisik_cowo``
    column the file has, every data line with a non-null trait gives a row.
    A file with a trait column but no ``<prefix>_lokasi`` column fails the job,
    naming the column.  Repeated lines give repeated rows.
    Columns: file_name, line_no, archetype, timestamp, gender, ciri_fisik, habitat.
    """
    data = S.decoded_with_headers(lines)
    problems = []
    for prefix in _prefixes(archetypes):
        trait, loc = f"{prefix}_fisik_cowo", f"{prefix}_lokasi"
        bad = F.array_contains("names", trait) & ~F.array_contains("names", loc)
        problems.append(F.when(bad, F.concat(F.lit("survey file "), F.col("file_name"),
                                             F.lit(f" has column {trait} but no column {loc}"))))
    problem = F.coalesce(*problems)
    checked = data.where(F.assert_true(problem.isNull(), problem).isNull())
    parsed = S.parse_with_headers(checked, null_tokens)
    answers = F.array(*[
        F.struct(F.lit(name).alias("archetype"),
                 F.try_element_at("fields", F.lit(f"{prefix}_fisik_cowo")).alias("ciri_fisik"),
                 F.try_element_at("fields", F.lit(f"{prefix}_lokasi")).alias("habitat"))
        for name, prefix, _ in archetypes])
    return (parsed.select("file_name", "line_no",
                          F.try_element_at("fields", F.lit("timestamp")).alias("timestamp"),
                          F.try_element_at("fields", F.lit("gender")).alias("gender"),
                          F.inline(F.filter(answers, lambda a: a["ciri_fisik"].isNotNull())))
            .select("file_name", "line_no", "archetype", "timestamp", "gender", "ciri_fisik", "habitat"))


def clean_places(elements: DataFrame, category_tags=preset.CATEGORY_TAGS,
                 default_category: str = preset.DEFAULT_CATEGORY, zero_is_missing: bool = True,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Map elements to silver ``locations``: named, located places with one category.

    Keeps elements whose ``name`` tag is present and not empty (text unchanged).
    The category is the first non-empty tag among ``category_tags``.  Each
    coordinate falls back to the element's centre; with ``zero_is_missing`` a
    coordinate of 0 counts as missing.  Repeated elements are kept: they raise
    the place's score.  Columns: [keep...], nama_tempat, kategori, lat, lon.
    """
    def coord(own: str, centre: str):
        a, b = F.col(own), F.col(f"center.{own}")
        if zero_is_missing:
            a, b = F.nullif(a, F.lit(0.0)), F.nullif(b, F.lit(0.0))
        return F.coalesce(a, b)

    name = F.try_element_at("tags", F.lit("name"))
    kategori = F.coalesce(*[C.tag_value("tags", k) for k in category_tags], F.lit(default_category))
    return (elements.where(F.col("tags").isNotNull() & name.isNotNull() & (name != ""))
            .select(*keep, name.alias("nama_tempat"), kategori.alias("kategori"),
                    coord("lat", "lat").alias("lat"), coord("lon", "lon").alias("lon"))
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))


def read_hour(c):
    """Rule hour text to an integer: trimmed, read as a decimal, rounded half away from zero."""
    return F.round(C.strip_ws(c).try_cast("decimal(38,18)"), 0).try_cast("int")


def clean_time_rules(rules: DataFrame, dictionary=preset.LABEL_DICTIONARY) -> DataFrame:
    """Raw rules to silver ``rules_data``: typed hours, label lists and categories.

    Rows whose hours do not read as numbers are dropped; repeated rows stay.
    Columns: day_category, start_hour, end_hour, phase_name, status_kampus,
    status_sosial, rekomendasi_prioritas, labels, categories.
    """
    labels = F.coalesce(C.split_labels("rekomendasi_prioritas"), F.array().cast("array<string>"))
    return (rules.select("day_category", read_hour("start_hour").alias("start_hour"),
                         read_hour("end_hour").alias("end_hour"), "phase_name", "status_kampus",
                         "status_sosial", "rekomendasi_prioritas", labels.alias("labels"))
            .where(F.col("start_hour").isNotNull() & F.col("end_hour").isNotNull())
            .withColumn("categories", C.label_categories("labels", dictionary)))
