"""Scoring, candidates and the top ten per archetype.

Only the survey's set of archetypes, the scored places and the open categories
decide the ranking; weather only labels rows.  So ranking runs once per set of
open categories (at most one per distinct time rule, plus the empty set) on
inputs that are bounded by construction: at most 300 places, a 20-place pool
and a fixed vocabulary of archetypes.  Contexts then look their set up by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypicks import preset
from citypicks.functions import columns as C

PLACE_KEY = ["kategori", "nama_tempat", "lat", "lon"]
CANDIDATE_COLUMNS = ["archetype", "nama_tempat", "lat", "lon", "kategori", "score", "metode"]


def preset_archetypes(spark: SparkSession, archetypes=preset.ARCHETYPES) -> DataFrame:
    """The configured archetypes with their 1-based canonical position."""
    rows = [(name, i + 1) for i, (name, _, _) in enumerate(archetypes)]
    return spark.createDataFrame(rows, "archetype string, position int")


def affinity_pairs(spark: SparkSession, archetypes=preset.ARCHETYPES) -> DataFrame:
    """(archetype, kategori) pairs each archetype likes."""
    rows = [(name, cat) for name, _, cats in archetypes for cat in cats]
    return spark.createDataFrame(rows, "archetype string, kategori string")


def score_places(locations: DataFrame) -> DataFrame:
    """One row per distinct (kategori, nama_tempat, lat, lon) with its row count as ``score``.

    Counting is a two-phase hash aggregate, so copies of one place collapse in
    each task before the shuffle.
    """
    return (locations.where(F.col("kategori").isNotNull() & F.col("nama_tempat").isNotNull())
            .groupBy(*PLACE_KEY).agg(F.count(F.lit(1)).alias("score")))


def _place_order() -> list[Column]:
    return [F.col("score").desc(), *[F.col(c).asc() for c in PLACE_KEY]]


def top_places(scored: DataFrame, n: int | None = preset.TOP_PLACES) -> DataFrame:
    """The ``n`` highest scores, ties by kategori, nama_tempat, lat, lon (``None`` keeps all).

    ``orderBy().limit()`` plans as a per-task top-n merged once.
    """
    ordered = scored.orderBy(*_place_order())
    return ordered.limit(n) if n is not None else ordered


def gold_locations(locations: DataFrame, n: int | None = preset.TOP_PLACES) -> DataFrame:
    """Gold places: scored and cut to the top ``n`` before any category filter."""
    return top_places(score_places(locations), n).select(*PLACE_KEY, "score")


def fallback_pool(gold: DataFrame, n: int = preset.FALLBACK_POOL) -> DataFrame:
    """The first ``n`` gold places in gold order, numbered by ``pool_rank``.

    ``gold`` holds at most a few hundred rows, so one ordered window is cheap.
    """
    w = Window.orderBy(*_place_order())
    return (top_places(gold, n).withColumn("pool_rank", F.row_number().over(w).cast("bigint"))
            .select("pool_rank", *PLACE_KEY, "score"))


def gold_features(survey: DataFrame) -> DataFrame:
    """Answers per archetype (``jumlah``), most answered first; absent archetypes have no row."""
    return (survey.groupBy("archetype").agg(F.count(F.lit(1)).alias("jumlah"))
            .orderBy(F.col("jumlah").desc(), "archetype"))


def missing_segments(features: DataFrame, archetypes=preset.ARCHETYPES) -> DataFrame:
    """Configured archetypes without survey answers, with their canonical position."""
    spark = features.sparkSession
    return preset_archetypes(spark, archetypes).join(features.select("archetype"), "archetype", "left_anti")


def personalized_candidates(features: DataFrame, gold: DataFrame, open_sets: DataFrame,
                            archetypes=preset.ARCHETYPES) -> DataFrame:
    """Surveyed archetypes paired with the gold places they like that are open.

    ``open_sets`` holds (set_key, categories).  Every side joined here is
    bounded: the affinity pairs and archetypes by configuration, gold by its cut.
    Columns: set_key, archetype, nama_tempat, lat, lon, kategori, score, metode.
    """
    spark = features.sparkSession
    open_cats = open_sets.select("set_key", F.explode(F.array_distinct("categories")).alias("kategori"))
    present = F.broadcast(features.select("archetype").distinct())
    liked = F.broadcast(affinity_pairs(spark, archetypes)).join(present, "archetype", "left_semi")
    return (open_cats.join(liked, "kategori").join(F.broadcast(gold), "kategori")
            .select("set_key", "archetype", "nama_tempat", "lat", "lon", "kategori", "score",
                    F.lit(preset.PERSONALIZED).alias("metode")))


def fallback_candidates(missing: DataFrame, pool: DataFrame, pool_size: int = preset.FALLBACK_POOL,
                        archetypes=preset.ARCHETYPES) -> DataFrame:
    """Every unsurveyed archetype with every place of the fallback pool, ungated.

    Pairs come from a slot table (each configured archetype x pool ranks
    1..pool_size) joined on real keys, so no cartesian product is planned.
    Columns: archetype, nama_tempat, lat, lon, kategori, score, metode.
    """
    spark = missing.sparkSession
    slots = spark.createDataFrame([(name, r) for name, _, _ in archetypes for r in range(1, pool_size + 1)],
                                  "archetype string, pool_rank bigint")
    return (slots.join(F.broadcast(missing.select("archetype")), "archetype")
            .join(F.broadcast(pool), "pool_rank")
            .select("archetype", "nama_tempat", "lat", "lon", "kategori", "score",
                    F.lit(preset.FALLBACK).alias("metode")))


def rank_per_segment(candidates: DataFrame, keys: list[str], seed: int = preset.DEFAULT_SEED,
                     k: int = preset.TOP_PER_SEGMENT, reserved=preset.RESERVED_SEGMENTS) -> DataFrame:
    """Number candidates per (keys, archetype) by score descending, ties by the
    seeded md5 key, and keep ranks 1..k as ``rank_urutan`` (bigint)."""
    tie = C.tie_key(seed, "archetype", "kategori", "nama_tempat", "lat", "lon")
    w = Window.partitionBy(*keys, "archetype").orderBy(F.col("score").desc(), tie)
    valid = candidates.where(F.col("archetype").isNotNull() & ~F.col("archetype").isin(list(reserved)))
    return (valid.withColumn("rank_urutan", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank_urutan") <= k))


def recommend_for_sets(open_sets: DataFrame, features: DataFrame, gold: DataFrame,
                       seed: int = preset.DEFAULT_SEED, archetypes=preset.ARCHETYPES,
                       k: int = preset.TOP_PER_SEGMENT, pool_size: int = preset.FALLBACK_POOL) -> DataFrame:
    """Top ``k`` per archetype for every set of open categories.

    ``open_sets`` holds (set_key, categories), one row per set.  Surveyed
    archetypes get affine open places; unsurveyed ones get the fallback pool
    for every set.  Columns: set_key, archetype, nama_tempat, lat, lon,
    kategori, score, metode, rank_urutan.
    """
    sets = open_sets.select("set_key", "categories").dropDuplicates(["set_key"])
    personal = personalized_candidates(features, gold, sets, archetypes)
    pool = fallback_pool(gold, pool_size)
    missing = missing_segments(features, archetypes).select("archetype")
    slots = F.array(*[F.struct(F.lit(name).alias("archetype"), F.lit(r).cast("bigint").alias("pool_rank"))
                      for name, _, _ in archetypes for r in range(1, pool_size + 1)])
    fallback = (sets.select("set_key", F.inline(slots))
                .join(F.broadcast(missing), "archetype").join(F.broadcast(pool), "pool_rank")
                .select("set_key", "archetype", "nama_tempat", "lat", "lon", "kategori", "score",
                        F.lit(preset.FALLBACK).alias("metode")))
    cols = ["set_key", *CANDIDATE_COLUMNS]
    ranked = rank_per_segment(personal.select(*cols).unionByName(fallback.select(*cols)), ["set_key"], seed, k)
    return ranked.select(*cols, "rank_urutan")


def advise(recs: DataFrame, rain: Column, indoor=preset.INDOOR_CATEGORIES) -> DataFrame:
    """Add pesan_strategi and warna_border: a warning when it rains and the
    place is not indoor, the fair-weather text otherwise.  Removes no rows."""
    warn = F.coalesce(rain, F.lit(False)) & ~F.col("kategori").isin(list(indoor))
    return (recs.withColumn("pesan_strategi", F.when(warn, F.lit(preset.RAIN_MESSAGE)).otherwise(F.lit(preset.FAIR_MESSAGE)))
            .withColumn("warna_border", F.when(warn, F.lit(preset.RAIN_COLOUR)).otherwise(F.lit(preset.FAIR_COLOUR))))


def empty_categories() -> Column:
    """An empty category list, typed."""
    return F.array().cast(T.ArrayType(T.StringType()))
