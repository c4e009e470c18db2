"""Jobs over a folder of raw input tables.

Every job takes the Spark session and the folder holding the input tables
(``survey_lines``, ``osm_elements``, ``weather_readings``, ``dashboard_requests``,
``time_rules``, ``holiday_calendar``) and returns a DataFrame.  Jobs that keep
a layer of the lake write it under ``out_root`` (default: a fresh folder in the
session's checkpoint dir) and return what was written, read back.

Moments are UTC; ``instant`` defaults to ``DEFAULT_INSTANT`` so that runs
repeat.  ``seed`` drives every random-looking order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypicks import preset, schemas
from citypicks.functions import columns as C
from citypicks.operators import cleaning, context, nearest, ranking, reports, serving
from citypicks.operators import weather as W
from citypicks.operators.sizing import materialize
from citypicks.plans import inputs
from citypicks.sources import holidays as H
from citypicks.sources import lake
from citypicks.sources import survey as S
from citypicks.sources import weather as WS

# A fixed moment to answer for when none is given: Tuesday 18:00 local time.
DEFAULT_INSTANT = "2026-01-06T10:00:00Z"


def _out(spark: SparkSession, out_root: str | None) -> str:
    return out_root or f"{inputs.work_root(spark)}/lake-{uuid.uuid4().hex[:12]}"


def _write(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    path = lake.dataset_path(root, layer, name)
    lake.write_dataset(df, path)
    return lake.read_dataset(df.sparkSession, path)


def _distinct_requests(spark: SparkSession, root: str, *columns) -> DataFrame:
    # Retried requests are exact copies, so equal rows are the same request.
    return inputs.dashboard_requests(spark, root).select("request_id", *columns).distinct()


# ----------------------------------------------------------------- cleaning

def silver_survey(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_survey(inputs.survey_lines(spark, root))


def silver_places(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_places(inputs.osm_elements(spark, root))


def silver_rules(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_time_rules(inputs.time_rules(spark, root))


def silver_holidays(spark: SparkSession, root: str) -> DataFrame:
    return H.clean_holidays(inputs.holiday_calendar(spark, root))


def clean_survey(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Silver survey_data: one row per response and answered archetype."""
    return _write(silver_survey(spark, root), _out(spark, out_root), "silver", "survey_data")


def clean_places(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Silver locations: named, located places with one category each."""
    return _write(silver_places(spark, root), _out(spark, out_root), "silver", "locations")


def clean_time_rules(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Silver rules_data: typed hours, label lists and allowed categories."""
    return _write(silver_rules(spark, root), _out(spark, out_root), "silver", "rules_data")


def clean_holidays(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Silver holidays: valid dates and their names."""
    return _write(silver_holidays(spark, root), _out(spark, out_root), "silver", "holidays")


def decode_survey_lines(spark: SparkSession, root: str) -> DataFrame:
    return S.decode_survey_lines(inputs.survey_lines(spark, root))


def unwrap_survey_lines(spark: SparkSession, root: str) -> DataFrame:
    return S.unwrap_survey_lines(decode_survey_lines(spark, root))


def survey_headers(spark: SparkSession, root: str) -> DataFrame:
    return S.survey_headers(unwrap_survey_lines(spark, root))


def parse_survey_csv(spark: SparkSession, root: str) -> DataFrame:
    return S.parse_survey_csv(unwrap_survey_lines(spark, root))


def land_bronze(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Bronze survey exports, reassembled byte for byte, one row per file."""
    return _write(S.land_bronze(inputs.survey_lines(spark, root)), _out(spark, out_root), "bronze", "survey_exports")


def load_holiday_calendar(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The holiday dimension with fresh sequential ids, replacing the previous load."""
    return _write(H.load_holiday_calendar(inputs.holiday_calendar(spark, root)),
                  _out(spark, out_root), "silver", "holiday_calendar")


def parse_weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    return WS.parse_weather_payloads(inputs.weather_readings(spark, root))


# ------------------------------------------------------------------ context

def _request_context(spark: SparkSession, root: str) -> DataFrame:
    reqs = _distinct_requests(spark, root, F.col("requested_at").alias("ts"))
    return context.time_context(reqs, silver_rules(spark, root), silver_holidays(spark, root))


def local_time_of_requests(spark: SparkSession, root: str) -> DataFrame:
    reqs = _distinct_requests(spark, root, F.col("requested_at").alias("ts"))
    return context.local_time(reqs).select("request_id", "local_date", "local_hour", "weekday")


def apply_holidays(spark: SparkSession, root: str) -> DataFrame:
    reqs = _distinct_requests(spark, root, F.col("requested_at").alias("ts"))
    marked = context.apply_holidays(context.local_time(reqs), silver_holidays(spark, root))
    return marked.select("request_id", "local_date", "is_holiday", "day_category", "holiday_name")


def match_time_rule(spark: SparkSession, root: str) -> DataFrame:
    ctx = _request_context(spark, root)
    return ctx.select("request_id", *[F.col(f"rule.{c}").alias(c) for c in
                                      ["day_category", "start_hour", "end_hour", "phase_name",
                                       "rekomendasi_prioritas"]])


def allowed_categories_per_request(spark: SparkSession, root: str) -> DataFrame:
    ctx = _request_context(spark, root)
    return ctx.select("request_id", "local_date", "local_hour", "day_category", "holiday_name",
                      F.col("rule.start_hour").alias("rule_start"), F.col("rule.end_hour").alias("rule_end"),
                      "categories")


def _instant_ctx(spark: SparkSession, root: str, instant) -> DataFrame:
    return context.time_context(context.instant_context(spark, instant), silver_rules(spark, root),
                                silver_holidays(spark, root))


def allowed_categories_at(spark: SparkSession, root: str, instant=DEFAULT_INSTANT) -> DataFrame:
    return _instant_ctx(spark, root, instant).select(F.explode("categories").alias("kategori"))


def weekly_rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    grid = context.rule_grid(silver_rules(spark, root))
    return grid.select("day_category", "hour", "matching", F.col("rule.start_hour").alias("rule_start"),
                       F.col("rule.end_hour").alias("rule_end"), "categories")


def weather_snapshot_at(spark: SparkSession, root: str, instant=DEFAULT_INSTANT) -> DataFrame:
    return W.weather_snapshot(inputs.weather_readings(spark, root), instant)


def weather_snapshot(spark: SparkSession, root: str, instant=DEFAULT_INSTANT, out_root: str | None = None) -> DataFrame:
    """Gold context_weather: the one reading in force at the instant."""
    return _write(weather_snapshot_at(spark, root, instant), _out(spark, out_root), "gold", "context_weather")


def weather_asof_requests(spark: SparkSession, root: str) -> DataFrame:
    """The reading in force at each request; retried copies are dropped inside
    the as-of partitioning, so requests are shuffled once."""
    reqs = inputs.dashboard_requests(spark, root).select("request_id", "requested_at")
    return W.weather_at(reqs, inputs.weather_readings(spark, root), ts="requested_at", once="request_id").select(
        "request_id", "requested_at", "reading_id", "main", "temp", "description", "is_default")


def weather_summary(spark: SparkSession, root: str, instant=DEFAULT_INSTANT) -> DataFrame:
    """The dashboard's weather header; without a table of readings it shows the serving default."""
    if not lake.path_exists(spark, lake.input_path(root, "weather_readings")):
        main, temp, description = preset.SERVING_WEATHER_DEFAULT
        return W.weather_summary(spark.range(1).select(
            F.lit(main).alias("main"), F.lit(float(temp)).alias("temp"), F.lit(description).alias("description")))
    return W.weather_summary(weather_snapshot_at(spark, root, instant))


# ------------------------------------------------------------------ ranking

def gold_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(gold_features, gold_locations) from the raw inputs, each computed once.

    Both are bounded (at most one row per configured archetype, at most 300
    places) and feed several joins, so they are checkpointed.
    """
    return (materialize(ranking.gold_features(silver_survey(spark, root))),
            materialize(ranking.gold_locations(silver_places(spark, root))))


def score_places(spark: SparkSession, root: str) -> DataFrame:
    return ranking.score_places(silver_places(spark, root))


def gold_locations(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Gold places: the 300 highest scores."""
    return _write(ranking.gold_locations(silver_places(spark, root)), _out(spark, out_root), "gold", "gold_locations")


def gold_features(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Gold features: answers per archetype."""
    return _write(ranking.gold_features(silver_survey(spark, root)), _out(spark, out_root), "gold", "gold_features")


def missing_segments(spark: SparkSession, root: str) -> DataFrame:
    return ranking.missing_segments(ranking.gold_features(silver_survey(spark, root)))


def fallback_pool(spark: SparkSession, root: str) -> DataFrame:
    return ranking.fallback_pool(ranking.gold_locations(silver_places(spark, root)))


def fallback_candidates(spark: SparkSession, root: str) -> DataFrame:
    features, gold = gold_inputs(spark, root)
    return ranking.fallback_candidates(ranking.missing_segments(features), ranking.fallback_pool(gold))


def personalized_candidates(spark: SparkSession, root: str, instant=DEFAULT_INSTANT) -> DataFrame:
    features, gold = gold_inputs(spark, root)
    sets = _instant_ctx(spark, root, instant).select("set_key", "categories")
    return ranking.personalized_candidates(features, gold, sets).drop("set_key")


def recommend_at(spark: SparkSession, root: str, instant=DEFAULT_INSTANT, seed: int = preset.DEFAULT_SEED,
                 readings: DataFrame | None = None) -> DataFrame:
    """The ten best places per archetype at one instant, with weather advice."""
    features, gold = gold_inputs(spark, root)
    sets = _instant_ctx(spark, root, instant).select("set_key", "categories")
    recs = ranking.recommend_for_sets(sets, features, gold, seed)
    snap = W.weather_snapshot(readings if readings is not None else inputs.weather_readings(spark, root), instant)
    rain = snap.select(C.is_rain("main").alias("rain")).scalar()
    return materialize(ranking.advise(recs, rain).select(*schemas.RECOMMENDATION_COLUMNS))


def recommend_top10(spark: SparkSession, root: str, instant=DEFAULT_INSTANT, seed: int = preset.DEFAULT_SEED) -> DataFrame:
    """Flagship: top ten per archetype at one instant, time-gated, with fallback and rain advice."""
    return recommend_at(spark, root, instant, seed)


def rule_groups(rules: DataFrame) -> DataFrame:
    """Distinct rules by (day_category, start_hour, end_hour, rekomendasi_prioritas)
    plus the no-rule group (all four null), each with its open-category set."""
    spark = rules.sparkSession
    groups = rules.select("day_category", "start_hour", "end_hour", "rekomendasi_prioritas", "categories") \
        .dropDuplicates(["day_category", "start_hour", "end_hour", "rekomendasi_prioritas"])
    none = spark.range(1).select(F.lit(None).cast("string").alias("day_category"),
                                 F.lit(None).cast("int").alias("start_hour"), F.lit(None).cast("int").alias("end_hour"),
                                 F.lit(None).cast("string").alias("rekomendasi_prioritas"),
                                 ranking.empty_categories().alias("categories"))
    return groups.unionByName(none).withColumn("set_key", context.category_set_key(F.col("categories")))


def recommend_per_rule(spark: SparkSession, root: str, seed: int = preset.DEFAULT_SEED) -> DataFrame:
    """Top ten per archetype for every time rule and for no rule, for answering by lookup."""
    features, gold = gold_inputs(spark, root)
    groups = rule_groups(silver_rules(spark, root))
    recs = ranking.recommend_for_sets(groups, features, gold, seed)
    return (groups.select("day_category", "start_hour", "end_hour", "rekomendasi_prioritas", "set_key")
            .join(recs, "set_key")
            .select("day_category", "start_hour", "end_hour", "rekomendasi_prioritas", "archetype", "nama_tempat",
                    "lat", "lon", "kategori", "score", "metode", "rank_urutan"))


def _open_sets(rules: DataFrame) -> DataFrame:
    """Every set of open categories that a moment can have: those of the week grid and the empty one."""
    return context.rule_grid(rules).select("set_key", "categories").unionByName(
        rules.sparkSession.range(1).select(F.lit("").alias("set_key"), ranking.empty_categories().alias("categories")))


def lookup_tables(spark: SparkSession, root: str, seed: int = preset.DEFAULT_SEED,
                  gold: tuple[DataFrame, DataFrame] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rules, holidays, top ten per set of open categories): what any moment's recommendations are looked up in.

    Ranking runs once per distinct set, at most 169 of them with 80 rows each.
    ``gold`` takes features and places where they are at hand.
    """
    features, places = gold or gold_inputs(spark, root)
    rules = silver_rules(spark, root)
    per_set = materialize(ranking.recommend_for_sets(_open_sets(rules), features, places, seed))
    return rules, silver_holidays(spark, root), per_set


def standing_tables(spark: SparkSession, root: str, seed: int = preset.DEFAULT_SEED) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``lookup_tables`` with all of them stored, for streams that use them in every batch."""
    rules, holidays, per_set = lookup_tables(spark, root, seed)
    return materialize(rules), materialize(holidays), per_set


def _contexts_with_recs(ctx: DataFrame, spark: SparkSession, root: str, seed: int, ts: str,
                        readings: DataFrame | None = None, static=None) -> DataFrame:
    rules, holidays, per_set = static or lookup_tables(spark, root, seed)
    readings = readings if readings is not None else inputs.weather_readings(spark, root)
    weathered = W.weather_at(context.time_context(ctx, rules, holidays, ts=ts), readings, ts=ts)
    joined = weathered.withColumn("_rain", C.is_rain("main")).join(F.broadcast(per_set), "set_key")
    return ranking.advise(joined, F.col("_rain"))


TICK_MICROS = 1_800_000_000


def half_hour_ticks(readings: DataFrame, start=None, end=None) -> DataFrame:
    """Every whole or half hour UTC in [start, end] (default: first and last fetched_at).  Column: tick."""
    step = TICK_MICROS
    bounds = (readings.agg(F.min("fetched_at").alias("a"), F.max("fetched_at").alias("b")) if start is None or end is None
              else readings.sparkSession.range(1))
    a = context.instant_literal(start) if start is not None else F.col("a")
    b = context.instant_literal(end) if end is not None else F.col("b")
    am, bm = F.unix_micros(a), F.unix_micros(b)
    first = am + F.pmod(-am, F.lit(step))
    n = F.floor((bm - first) / F.lit(step))
    return (bounds.where(n >= 0).select(F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long"))).alias("_i"), first.alias("_f"))
            .select(F.timestamp_micros(F.col("_f") + F.col("_i") * F.lit(step)).alias("tick")))


TICK_COLUMNS = ["tick", *schemas.RECOMMENDATION_COLUMNS]


def replay_refresh_cycles(spark: SparkSession, root: str, seed: int = preset.DEFAULT_SEED,
                          start=None, end=None) -> DataFrame:
    """Recommendations of every half-hour refresh in a period, each with its own clock and weather."""
    readings = inputs.weather_readings(spark, root)
    ticks = half_hour_ticks(readings, start, end)
    recs = _contexts_with_recs(ticks, spark, root, seed, ts="tick", readings=W.readings_for_ticks(readings, TICK_MICROS))
    return recs.select(*TICK_COLUMNS)


def recommend_per_request_hour(spark: SparkSession, root: str, seed: int = preset.DEFAULT_SEED) -> DataFrame:
    """Recommendations for every UTC hour in which requests were made."""
    hour = 3_600_000_000
    m = F.unix_micros("requested_at")
    hours = (inputs.dashboard_requests(spark, root)
             .select(F.timestamp_micros(m - F.pmod(m, F.lit(hour))).alias("hour_start")).distinct())
    recs = _contexts_with_recs(hours, spark, root, seed, ts="hour_start")
    return recs.select("hour_start", *schemas.RECOMMENDATION_COLUMNS)


# ------------------------------------------------------------------ serving

def _requests(spark: SparkSession, root: str) -> DataFrame:
    return _distinct_requests(spark, root, "archetype")


def segment_options(spark: SparkSession, root: str, instant=DEFAULT_INSTANT, seed: int = preset.DEFAULT_SEED) -> DataFrame:
    recs = recommend_at(spark, root, instant, seed)
    return serving.segment_options(recs).select("archetype", "position")


def resolve_selection(spark: SparkSession, root: str, instant=DEFAULT_INSTANT, seed: int = preset.DEFAULT_SEED) -> DataFrame:
    options = serving.segment_options(recommend_at(spark, root, instant, seed))
    return serving.resolve_selection(_requests(spark, root), options).select("request_id", "requested", "selected")


def lookup_with_fallback(spark: SparkSession, root: str, instant=DEFAULT_INSTANT, seed: int = preset.DEFAULT_SEED,
                         fallback_name: str = preset.SERVING_FALLBACK_SEGMENT) -> DataFrame:
    recs = recommend_at(spark, root, instant, seed)
    options = serving.segment_options(recs, fallback_name=fallback_name)
    resolved = serving.resolve_selection(_requests(spark, root), options)
    rows = serving.lookup_with_fallback(resolved, recs, fallback_name=fallback_name)
    return rows.select("request_id", F.col("rec_archetype").alias("archetype"), "rank_urutan", "is_fallback")


def serve_dashboard(spark: SparkSession, root: str, instant=DEFAULT_INSTANT, seed: int = preset.DEFAULT_SEED) -> DataFrame:
    """A main pick and up to four alternatives per request, from the recommendations at the instant."""
    return serving.serve(_requests(spark, root), recommend_at(spark, root, instant, seed), seed)


def serve_requests_in_context(spark: SparkSession, root: str, seed: int = preset.DEFAULT_SEED,
                              requests: DataFrame | None = None, static=None, readings: DataFrame | None = None,
                              keep: tuple[str, ...] = ()) -> DataFrame:
    """Serve every request as of its own moment: its local time, rule and weather.

    Requests are shuffled once, by the as-of join's time slices: retried
    copies share a slice, so dropping them runs inside that partitioning.
    ``keep`` names further request columns for the result.
    """
    reqs = requests if requests is not None else inputs.dashboard_requests(spark, root)
    readings = readings if readings is not None else inputs.weather_readings(spark, root)
    rules, holidays, per_set = static or lookup_tables(spark, root, seed)
    timed = context.time_context(reqs.select("request_id", "requested_at", "archetype", *keep), rules, holidays, ts="requested_at")
    keyed = W.weather_at(timed, readings, ts="requested_at", once="request_id").select(
        "request_id", "requested_at", "archetype", "set_key", *keep, F.col("main").alias("weather_main"), C.is_rain("main").alias("_rain"))
    served = serving.serve(keyed, per_set, seed, keys=["set_key"], extra=["requested_at", "weather_main", *keep],
                           universe=F.broadcast(_open_sets(rules).select("set_key").distinct()), rain="_rain")
    return served.select("request_id", "requested_at", "selected_archetype", "position", "role", "is_fallback",
                         "nama_tempat", "kategori", "lat", "lon", "rank_urutan",
                         "pesan_strategi", "warna_border", "maps_url", "label", "weather_main", *keep)


def recommendation_links(spark: SparkSession, root: str, instant=DEFAULT_INSTANT, seed: int = preset.DEFAULT_SEED) -> DataFrame:
    return serving.recommendation_links(recommend_at(spark, root, instant, seed))


def distinct_segments(spark: SparkSession, root: str, instant=DEFAULT_INSTANT, seed: int = preset.DEFAULT_SEED) -> DataFrame:
    return serving.distinct_segments(recommend_at(spark, root, instant, seed))


def count_published(spark: SparkSession, root: str, instant=DEFAULT_INSTANT, seed: int = preset.DEFAULT_SEED) -> DataFrame:
    return serving.count_published(recommend_at(spark, root, instant, seed))


# ------------------------------------------------------------------ reports

def request_load_by_local_hour(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard load per local weekday and hour: distinct requests, distinct
    sessions and requests without a selected archetype.

    Retried copies count once.  One aggregate, combined in each task before
    the shuffle, so a very busy session (a lobby kiosk) costs no more than
    others.  Columns: weekday, local_hour, requests, sessions, unselected.
    """
    reqs = _distinct_requests(spark, root, "session_id", "archetype", F.col("requested_at").alias("ts"))
    local = context.local_time(reqs)
    return local.groupBy("weekday", "local_hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.when(F.col("archetype").isNull(), 1)).alias("unselected"))


def weather_feed_health(spark: SparkSession, root: str, late_after_minutes: int = 60) -> DataFrame:
    """Daily health of the weather feed by UTC fetch date.

    responses counts landed rows (copies included); readings, usable, errors
    (status other than 200) and late (landed more than ``late_after_minutes``
    after the fetch) count distinct readings.  Copies of a reading meet first, then days are summed.
    Columns: fetch_date, responses, readings, usable, errors, late.
    """
    raw = inputs.weather_readings(spark, root)
    f = WS.payload_fields(F.col("http_status"), F.col("payload"))
    late = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) > F.lit(late_after_minutes * 60_000_000)
    readings = raw.groupBy(C.local_date("fetched_at", 0).alias("fetch_date"), "reading_id").agg(
        F.count(F.lit(1)).alias("copies"), F.bool_or(f["usable"]).alias("usable"), F.bool_or(F.col("http_status") != 200).alias("error"), F.bool_or(late).alias("late"))
    return readings.groupBy("fetch_date").agg(
        F.sum("copies").alias("responses"), F.count(F.lit(1)).alias("readings"), F.count_if("usable").alias("usable"),
        F.count_if("error").alias("errors"), F.count_if("late").alias("late"))


def survey_answer_profile(spark: SparkSession, root: str) -> DataFrame:
    """How common each trait and habitat answer is per archetype, for the segment descriptions."""
    return reports.answer_profile(silver_survey(spark, root))


def quarantine_survey_lines(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Survey lines that don't line up with their file's header, stored with the reason."""
    return _write(S.misaligned_lines(inputs.survey_lines(spark, root)), _out(spark, out_root), "quarantine", "survey_lines")


def request_selection_drift(spark: SparkSession, root: str) -> DataFrame:
    """How often each requested archetype is served as itself or as another, each request at its own moment."""
    rules, holidays, per_set = lookup_tables(spark, root)
    timed = context.time_context(_distinct_requests(spark, root, "requested_at", "archetype"), rules, holidays, ts="requested_at")
    options = serving.segment_options(per_set, ["set_key"], universe=_open_sets(rules))
    return reports.selection_drift(serving.resolve_selection(timed, options, ["set_key"]))


def session_journeys(spark: SparkSession, root: str) -> DataFrame:
    """How users move between archetypes within each dashboard session."""
    return reports.session_journeys(_distinct_requests(spark, root, "session_id", "requested_at", "archetype"))


def place_exposure(spark: SparkSession, root: str, seed: int = preset.DEFAULT_SEED) -> DataFrame:
    """How often each recommendable place was shown, to find those shown too much or never."""
    gold = gold_inputs(spark, root)
    shown = serve_requests_in_context(spark, root, seed, static=lookup_tables(spark, root, seed, gold), keep=("session_id",))
    return reports.place_exposure(shown, gold[1])


def indoor_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """For every outdoor place the nearest indoor one, for the advice to go indoors when it rains.

    Columns: kategori, nama_tempat, lat, lon, indoor_kategori, indoor_nama_tempat, indoor_lat, indoor_lon, distance_m.
    """
    places, indoor = score_places(spark, root).drop("score"), F.col("kategori").isin(preset.INDOOR_CATEGORIES)
    found = nearest.nearest(places.where(~indoor), places.where(indoor), into="indoor")
    return found.select(*ranking.PLACE_KEY, *[F.col(f"indoor.{c}").alias(f"indoor_{c}") for c in ranking.PLACE_KEY], "distance_m")


def rain_spells(spark: SparkSession, root: str) -> DataFrame:
    """When it rained and for how long, to judge how long rain advice should hold."""
    return W.rain_spells(inputs.weather_readings(spark, root))


def advice_as_shown(spark: SparkSession, root: str) -> DataFrame:
    """Requests that were shown the wrong rain advice, and why."""
    return W.advice_as_shown(_distinct_requests(spark, root, "requested_at"), inputs.weather_readings(spark, root))


def recommendation_gaps(spark: SparkSession, root: str) -> DataFrame:
    """When in the week an archetype gets no recommendations, why, and how many requests that affects."""
    places = materialize(silver_places(spark, root))
    features, gold = materialize(ranking.gold_features(silver_survey(spark, root))), materialize(ranking.gold_locations(places))
    local = context.local_time(_distinct_requests(spark, root, "archetype", F.col("requested_at").alias("ts")))
    return reports.recommendation_gaps(context.rule_grid(silver_rules(spark, root)), features, places, gold,
                                       context.apply_holidays(local, silver_holidays(spark, root)))


def survey_affinities(spark: SparkSession, root: str) -> DataFrame:
    """Place categories that the survey's own answers link to each archetype, next to the preset ones."""
    return reports.survey_affinities(silver_survey(spark, root))
