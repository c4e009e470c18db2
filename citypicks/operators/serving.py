"""Serving dashboard requests from published recommendations.

All steps take optional context ``keys`` (for example the open-category set
of each request's moment).  Recommendations and options are small per key
(at most 80 and 8 rows), so they are broadcast and requests are never shuffled
by anything but their own id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypicks import preset
from citypicks.functions import columns as C
from citypicks.operators.ranking import advise, preset_archetypes


def segment_options(recs: DataFrame, keys: list[str] | None = None, archetypes=preset.ARCHETYPES,
                    fallback_name: str = preset.SERVING_FALLBACK_SEGMENT,
                    universe: DataFrame | None = None) -> DataFrame:
    """Archetypes offered per key: configured archetypes that have recommendations,
    in canonical order, or all of them when none has.

    With ``keys``, options are given for every key of ``universe`` (default:
    the keys present in ``recs``).  Columns: *keys, archetype, position, has_rows.
    """
    keys = keys or []
    spark = recs.sparkSession
    have = recs.where(F.col("archetype") != fallback_name).select(*keys, "archetype").distinct()
    if keys:
        universe = (universe if universe is not None else recs).select(*keys).distinct()
        names = F.array(*[F.struct(F.lit(n).alias("archetype"), F.lit(i + 1).alias("_canon"))
                          for i, (n, _, _) in enumerate(archetypes)])
        grid = universe.select(*keys, F.inline(names))
    else:
        grid = preset_archetypes(spark, archetypes).withColumnRenamed("position", "_canon")
    flagged = grid.join(have.withColumn("has_rows", F.lit(True)), [*keys, "archetype"], "left").withColumn(
        "has_rows", F.coalesce("has_rows", F.lit(False)))
    per_key = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    any_rows = F.max(F.col("has_rows").cast("int")).over(per_key) == 1
    offered = flagged.withColumn("_any", any_rows).where(F.col("has_rows") | ~F.col("_any"))
    order = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy("_canon")
    return offered.select(*keys, "archetype", F.row_number().over(order).cast("int").alias("position"), "has_rows")


def resolve_selection(requests: DataFrame, options: DataFrame, keys: list[str] | None = None,
                      default: str = preset.DEFAULT_SELECTION) -> DataFrame:
    """Pick the archetype each request is served.

    wanted = the request's archetype, or ``default`` when null; selected =
    wanted when exactly equal to an offered archetype, else the first option.
    Adds requested, selected and selected_has_rows.
    """
    keys = keys or []
    wanted = F.coalesce(F.col("archetype"), F.lit(default))
    opts = F.broadcast(options.select(*[F.col(k).alias(f"_o_{k}") for k in keys],
                                      F.col("archetype").alias("_opt"), F.col("has_rows").alias("_has")))
    first = options.where(F.col("position") == 1).select(*keys, F.col("archetype").alias("_first"),
                                                         F.col("has_rows").alias("_first_has"))
    base = requests.withColumn("requested", F.col("archetype")).withColumn("_wanted", wanted)
    if keys:
        base = base.join(F.broadcast(first), keys, "left")
    else:
        first_row = first.agg(F.first(F.struct("_first", "_first_has")).alias("f")).scalar()
        base = base.withColumn("_first", first_row["_first"]).withColumn("_first_has", first_row["_first_has"])
    cond = [F.col(k) == F.col(f"_o_{k}") for k in keys] + [F.col("_wanted") == F.col("_opt")]
    joined = base.join(opts, cond, "left").drop(*[f"_o_{k}" for k in keys])
    hit = F.col("_opt").isNotNull()
    return (joined.withColumn("selected", F.when(hit, F.col("_opt")).otherwise(F.col("_first")))
            .withColumn("selected_has_rows", F.coalesce(F.when(hit, F.col("_has")).otherwise(F.col("_first_has")),
                                                        F.lit(False)))
            .drop("_opt", "_has", "_first", "_first_has", "_wanted"))


def _published_segment(resolved: DataFrame, recs: DataFrame, keys: list[str], fallback_name: str) -> DataFrame:
    """Requests that are served anything: is_fallback, and whose rows they get (``_look``)."""
    has_fallback = recs.where(F.col("archetype") == fallback_name).select(*keys).distinct().withColumn(
        "_fb_has", F.lit(True))
    if keys:
        base = resolved.join(F.broadcast(has_fallback), keys, "left")
    else:
        base = resolved.withColumn("_fb_has", has_fallback.select(F.count(F.lit(1)) > 0).scalar())
    return (base.withColumn("is_fallback", ~F.col("selected_has_rows"))
            .withColumn("_look", F.when(F.col("selected_has_rows"), F.col("selected"))
                        .when(F.coalesce(F.col("_fb_has"), F.lit(False)), F.lit(fallback_name)))
            .where(F.col("_look").isNotNull()).drop("_fb_has"))


def lookup_with_fallback(resolved: DataFrame, recs: DataFrame, keys: list[str] | None = None,
                         fallback_name: str = preset.SERVING_FALLBACK_SEGMENT) -> DataFrame:
    """Rows of each request's selected archetype; when it has none, the rows of
    ``fallback_name`` flagged ``is_fallback``; otherwise none.

    Adds is_fallback and every recommendation column.
    """
    keys = keys or []
    r = F.broadcast(recs.withColumnRenamed("archetype", "_look"))
    return (_published_segment(resolved, recs, keys, fallback_name).join(r, [*keys, "_look"])
            .withColumnRenamed("_look", "rec_archetype"))


def pick_shown(resolved: DataFrame, recs: DataFrame, seed: int = preset.DEFAULT_SEED, n: int = preset.SHOWN_PER_REQUEST,
               keys: list[str] | None = None, fallback_name: str = preset.SERVING_FALLBACK_SEGMENT) -> DataFrame:
    """Shuffle the rows each request can get by md5 of seed|request_id|rank_urutan and
    keep ``n``: position 1 is the 'hero', the rest 'alternative'.

    Each archetype's few rows travel as one array, which is ordered and cut within
    the request's own row, so requests are neither multiplied nor shuffled.
    """
    keys = keys or []
    details = [c for c in recs.columns if c not in (*keys, "archetype", "rank_urutan")]
    lists = recs.groupBy(*keys, F.col("archetype").alias("_look")).agg(
        F.collect_list(F.struct("rank_urutan", *details)).alias("_recs"))
    rows = _published_segment(resolved, recs, keys, fallback_name).join(F.broadcast(lists), [*keys, "_look"])
    shuffled = F.array_sort(F.transform("_recs", lambda r: F.struct(
        C.serve_order_key(seed, "request_id", r["rank_urutan"]).alias("order"), r.alias("rec"))))
    kept = [c for c in rows.columns if c not in ("_look", "_recs")]
    shown = rows.select(*kept, F.posexplode(F.slice(shuffled, 1, n)).alias("_at", "_shown"))
    return shown.select(*kept, "_shown.rec.*", (F.col("_at") + 1).cast("int").alias("position"),
                        F.when(F.col("_at") == 0, F.lit("hero")).otherwise(F.lit("alternative")).alias("role"))


SERVED_COLUMNS = ["request_id", "selected_archetype", "position", "role", "is_fallback", "nama_tempat", "kategori",
                  "lat", "lon", "rank_urutan", "pesan_strategi", "warna_border", "maps_url", "label"]


def serve(requests: DataFrame, recs: DataFrame, seed: int = preset.DEFAULT_SEED, keys: list[str] | None = None,
          archetypes=preset.ARCHETYPES, n: int = preset.SHOWN_PER_REQUEST,
          fallback_name: str = preset.SERVING_FALLBACK_SEGMENT, default: str = preset.DEFAULT_SELECTION,
          extra: list[str] | None = None, universe: DataFrame | None = None,
          rain: str | None = None) -> DataFrame:
    """A main pick and up to ``n - 1`` alternatives per request, with map links.

    ``requests`` holds request_id, archetype (and ``keys``); they should be
    distinct by request_id.  When ``rain`` names a boolean request column, the
    weather advice is added per request (``recs`` then need no advice columns).
    Columns: SERVED_COLUMNS (+ ``extra`` request columns).
    """
    keys = keys or []
    extra = extra or []
    options = segment_options(recs, keys, archetypes, fallback_name, universe)
    resolved = resolve_selection(requests, options, keys, default)
    shown = pick_shown(resolved, recs, seed, n, keys, fallback_name)
    if rain is not None:
        shown = advise(shown, F.col(rain))
    return shown.select(
        "request_id", *extra, F.col("selected").alias("selected_archetype"), "position", "role", "is_fallback",
        "nama_tempat", "kategori", "lat", "lon", "rank_urutan", "pesan_strategi", "warna_border",
        C.maps_url("lat", "lon").alias("maps_url"), C.place_label("nama_tempat", "kategori").alias("label"))


def filter_segment(recs: DataFrame, segment: str) -> DataFrame:
    """One archetype's rows; the predicate reaches the Parquet scan when ``recs`` is read from files."""
    return recs.where(F.col("archetype") == F.lit(segment))


def recommendation_links(recs: DataFrame) -> DataFrame:
    """Recommendations with map link and display label: archetype, rank_urutan, maps_url, label."""
    return recs.select("archetype", "rank_urutan", C.maps_url("lat", "lon").alias("maps_url"),
                       C.place_label("nama_tempat", "kategori").alias("label"))


def distinct_segments(recs: DataFrame, fallback_name: str = preset.SERVING_FALLBACK_SEGMENT) -> DataFrame:
    """Sorted distinct archetypes of the recommendations (the fallback name excluded)."""
    names = recs.where(F.col("archetype") != fallback_name).select("archetype").distinct()
    w = Window.partitionBy(F.lit(0)).orderBy("archetype")
    return names.select("archetype", F.row_number().over(w).cast("int").alias("position"))


def count_published(recs: DataFrame) -> DataFrame:
    """published rows, distinct archetypes and fallback rows of one publication."""
    return recs.agg(F.count(F.lit(1)).alias("published"),
                    F.count_distinct("archetype").alias("archetypes"),
                    F.count(F.when(F.col("metode") == preset.FALLBACK, 1)).alias("fallback_rows"))
