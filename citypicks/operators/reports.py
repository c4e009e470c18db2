"""Reports on survey answers and on how the dashboard is used."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypicks import preset
from citypicks.functions import columns as C
from citypicks.operators.sizing import materialize

PLACE = ["kategori", "nama_tempat", "lat", "lon"]
_HOUR_MICROS = 3_600_000_000


def _numbered(df: DataFrame, groups: list[str], order: list, into: str) -> DataFrame:
    """Number the rows of each group in order, with a large group spread over many tasks.

    Rows are dealt by ranges of the order; a row's number is its number within its
    range plus the rows of its group in earlier ranges.
    """
    dealt = materialize(df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_n"))
              .select(*groups, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(*groups, "_range").orderBy(*order)
    return (dealt.withColumn("_number", F.row_number().over(inside)).join(before, [*groups, "_range"])
            .withColumn(into, F.col("_number") + F.col("_before")).drop("_range", "_number", "_before"))


def answer_profile(survey: DataFrame) -> DataFrame:
    """How common each answer is per archetype and question, the most common first.

    Repeated survey rows count each, null answers don't.
    Columns: archetype, question, answer, answers, position.
    """
    questions = F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).alias("answer")) for q in ("ciri_fisik", "habitat")])
    counts = (survey.select("archetype", F.inline(questions)).where(F.col("answer").isNotNull())
              .groupBy("archetype", "question", "answer").agg(F.count(F.lit(1)).alias("answers")))
    ranked = _numbered(counts, ["archetype", "question"], [F.col("answers").desc(), F.col("answer")], "position")
    return ranked.select("archetype", "question", "answer", "answers", F.col("position").cast("bigint").alias("position"))


def plain_spelling(text: str) -> str:
    """Lower case without accents, white space and invisible format characters."""
    kept = (c for c in unicodedata.normalize("NFD", text)
            if not c.isspace() and unicodedata.category(c)[0] != "M" and unicodedata.category(c) != "Cf")
    return "".join(kept).lower()


def selection_drift(resolved: DataFrame, archetypes=preset.ARCHETYPE_NAMES) -> DataFrame:
    """How often each requested archetype is served as itself or as another one.

    ``resolved`` holds requested and selected per request.  variant_of names the archetype
    that a misspelt request means when only case, accents, spaces and invisible characters differ.
    Columns: requested, selected, requests, as_requested, variant_of.
    """
    names = {plain_spelling(name): name for name in archetypes}

    # Spark has no Unicode decomposition; this runs on the few distinct pairs only.
    @F.pandas_udf("string")
    def meant(requested: pd.Series) -> pd.Series:
        return requested.map(lambda t: None if t is None or t in archetypes else names.get(plain_spelling(t)))

    pairs = resolved.groupBy("requested", "selected").agg(F.count(F.lit(1)).alias("requests"))
    return pairs.select("requested", "selected", "requests",
                        F.coalesce(F.col("requested") == F.col("selected"), F.lit(False)).alias("as_requested"),
                        meant("requested").alias("variant_of"))


def session_journeys(requests: DataFrame, default: str = preset.DEFAULT_SELECTION) -> DataFrame:
    """How each session moves between archetypes, in the order of its requests.

    A request without an archetype keeps the one before it, or ``default`` at the start.
    ``requests`` are distinct (request_id, session_id, requested_at, archetype).  Each hour of a
    session is summed up by itself, so that one that never ends doesn't meet in one task.
    Columns: session_id, requests, first_at, last_at, switches, archetypes, final_archetype.
    """
    hour = F.floor(F.unix_micros("requested_at") / F.lit(_HOUR_MICROS))
    at = F.struct("requested_at", "request_id")
    asked = F.col("archetype").isNotNull()
    within = Window.partitionBy("session_id", "_hour").orderBy("requested_at", "request_id").rowsBetween(
        Window.unboundedPreceding, -1)
    hours = (requests.withColumn("_hour", hour)
             .withColumn("_before", F.last("archetype", ignorenulls=True).over(within))
             .groupBy("session_id", "_hour").agg(
                 F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_at"),
                 F.max("requested_at").alias("last_at"),
                 F.count(F.when(F.col("archetype") != F.col("_before"), 1)).alias("_inside"),
                 F.min_by(asked, at).alias("_starts_asked"),
                 F.min_by("archetype", F.when(asked, at)).alias("_first"),
                 F.max_by("archetype", F.when(asked, at)).alias("_last")))
    earlier = Window.partitionBy("session_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    sessions = (hours.withColumn("_before", F.last("_last", ignorenulls=True).over(earlier))
                .groupBy("session_id").agg(
                    F.sum("requests").alias("requests"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
                    F.sum(F.col("_inside") + F.when(F.col("_first") != F.col("_before"), 1).otherwise(0)).alias("_switches"),
                    F.min_by("_starts_asked", "_hour").alias("_starts_asked"),
                    F.min_by("_first", F.when(F.col("_first").isNotNull(), F.col("_hour"))).alias("_first"),
                    F.max_by("_last", F.when(F.col("_last").isNotNull(), F.col("_hour"))).alias("_last")))
    names = requests.groupBy("session_id", "archetype").agg(F.lit(1).alias("_one")).groupBy("session_id").agg(
        F.count("archetype").alias("_names"), F.count(F.when(F.col("archetype") == default, 1)).alias("_default"))
    by_default = ~F.col("_starts_asked")
    return sessions.join(names, "session_id").select(
        "session_id", "requests", "first_at", "last_at",
        (F.col("_switches") + F.when(by_default & (F.col("_first") != default), 1).otherwise(0)).alias("switches"),
        (F.col("_names") + F.when(by_default & (F.col("_default") == 0), 1).otherwise(0)).alias("archetypes"),
        F.coalesce("_last", F.lit(default)).alias("final_archetype"))


def place_exposure(shown: DataFrame, places: DataFrame) -> DataFrame:
    """How often and in how many sessions each of ``places`` was shown; 0 for those never shown.

    ``shown`` holds served rows with session_id and role.
    Columns: kategori, nama_tempat, lat, lon, hero_shows, alternative_shows, sessions.
    """
    hero = F.col("role") == "hero"
    # A number stands for each of the few places, so that counting by place and session holds narrow rows.
    numbered = materialize(places.select(*PLACE).distinct().withColumn("_place", F.row_number().over(Window.orderBy(*PLACE))))
    # Dealt out before counting: tasks that serve requests would hold nearly one count for each shown row.
    dealt = shown.join(F.broadcast(numbered), PLACE).select("_place", "session_id", "role").repartition("_place", "session_id")
    counts = (dealt.groupBy("_place", "session_id")
              .agg(F.count(F.when(hero, 1)).alias("hero"), F.count(F.when(~hero, 1)).alias("alternative"))
              .groupBy("_place").agg(F.sum("hero").alias("hero_shows"), F.sum("alternative").alias("alternative_shows"),
                                     F.count(F.lit(1)).alias("sessions")))
    return numbered.join(counts, "_place", "left").drop("_place").fillna(0, ["hero_shows", "alternative_shows", "sessions"])


def recommendation_gaps(grid: DataFrame, features: DataFrame, places: DataFrame, gold: DataFrame, requests: DataFrame,
                        archetypes=preset.ARCHETYPES, default: str = preset.DEFAULT_SELECTION) -> DataFrame:
    """Hours of the week in which an archetype gets no recommendations, why, and how many requests asked for it then.

    ``grid`` is the week grid, ``features`` the surveyed archetypes, ``places`` all cleaned places, ``gold`` the recommendable
    ones; ``requests`` are distinct with day_category, local_hour and archetype.
    Columns: day_category, hour, archetype, reason, requests.
    """
    every = sorted({c for _, _, liked in archetypes for c in liked})
    # Three lists no longer than the configured vocabulary.
    surveyed = features.agg(F.collect_set("archetype")).scalar()
    placed = places.where(F.col("kategori").isin(every)).agg(F.collect_set("kategori")).scalar()
    recommended = gold.where(F.col("kategori").isin(every)).agg(F.collect_set("kategori")).scalar()
    any_place = gold.agg(F.count(F.lit(1)) > 0).scalar()
    segments = F.array(*[F.struct(F.lit(name).alias("archetype"), F.array(*map(F.lit, liked)).alias("_liked")) for name, _, liked in archetypes])
    cells = grid.select("day_category", "hour", "matching", "categories", F.inline(segments)).withColumn("_open", F.array_intersect("categories", "_liked"))
    known = F.array_contains(surveyed, F.col("archetype"))
    reason = (F.when(~known, F.when(~any_place, "no place"))
              .when(F.arrays_overlap("_open", recommended), None)
              .when(F.col("matching") == 0, "no rule").when(F.size("_open") == 0, "closed")
              .when(~F.arrays_overlap("_open", placed), "no place").otherwise("low score"))
    asked = (requests.groupBy("day_category", F.col("local_hour").alias("hour"), F.coalesce("archetype", F.lit(default)).alias("archetype"))
             .agg(F.count(F.lit(1)).alias("requests")))
    return (cells.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .join(asked, ["day_category", "hour", "archetype"], "left")
            .select("day_category", "hour", "archetype", "reason", F.coalesce("requests", F.lit(0)).cast("long").alias("requests")))


def survey_affinities(survey: DataFrame, archetypes=preset.ARCHETYPES, dictionary=preset.LABEL_DICTIONARY) -> DataFrame:
    """Which place categories the survey's answers link to each archetype, next to the preset ones.

    An answer names the label that it begins with.  ``share`` is the part of the archetype's answers that give the category,
    ``lift`` compares it with all answers.  Columns: archetype, kategori, preset, answers, share, lift.
    """
    labels = "|".join(sorted(dictionary, key=len, reverse=True))
    label = F.regexp_extract(F.lower(C.strip_ws("habitat")), rf"\A({labels})(?![\p{{L}}\p{{N}}])", 1)
    answers = survey.where(F.col("habitat").isNotNull()).groupBy("archetype", label.alias("label")).agg(F.count(F.lit(1)).alias("n"))
    answers = materialize(answers.select("archetype", "n", C.label_categories(F.array("label"), dictionary).alias("categories")))
    totals = answers.groupBy("archetype").agg(F.sum("n").alias("_total"))
    given = answers.select("archetype", "n", F.explode("categories").alias("kategori"))
    overall = given.groupBy("kategori").agg((F.sum("n") / answers.agg(F.sum("n")).scalar()).alias("_overall"))
    liked = answers.sparkSession.createDataFrame([(a, c, True) for a, _, own in archetypes for c in own], "archetype string, kategori string, preset boolean")
    counts = given.groupBy("archetype", "kategori").agg(F.sum("n").alias("answers"))
    pairs = counts.join(liked, ["archetype", "kategori"], "full").join(totals, "archetype", "left").join(overall, "kategori", "left")
    named = F.coalesce("answers", F.lit(0)).cast("long")
    return pairs.select("archetype", "kategori", F.coalesce("preset", F.lit(False)).alias("preset"), named.alias("answers"),
                        (named / F.col("_total")).alias("share"), (named / F.col("_total") / F.col("_overall")).alias("lift"))
