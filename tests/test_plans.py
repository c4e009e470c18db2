"""Physical plans stay on the JVM and avoid cartesian products; scans get pruned."""

from citypicks.plans import inputs, jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_and_no_cartesian(spark, data_dir):
    plan = _plan(jobs.recommend_top10(spark, f"{data_dir}/sf0.001"))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan


def test_ranking_uses_window_group_limit(spark, data_dir):
    from citypicks.operators import ranking

    root = f"{data_dir}/sf0.001"
    features, gold = jobs.gold_inputs(spark, root)
    sets = jobs.rule_groups(jobs.silver_rules(spark, root))
    df = ranking.recommend_for_sets(sets, features, gold)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_snapshot_reads_one_payload(spark, data_dir):
    from citypicks.operators import weather

    readings = inputs.weather_readings(spark, f"{data_dir}/sf0.001")
    plan = _plan(weather.latest_reading(readings, jobs.DEFAULT_INSTANT))
    assert "PushedFilters: [IsNotNull(fetched_at), LessThanOrEqual(fetched_at" in plan and "payload" not in plan
    assert "EqualTo(fetched_at," in _plan(weather.weather_snapshot(readings, jobs.DEFAULT_INSTANT))


def test_request_jobs_prune_columns(spark, data_dir):
    plan = _plan(jobs.local_time_of_requests(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<request_id:bigint,requested_at:timestamp>" in plan


def test_payloads_are_parsed_once(spark, data_dir):
    from citypicks.operators import weather

    readings = inputs.weather_readings(spark, f"{data_dir}/sf0.001")
    requests = inputs.dashboard_requests(spark, f"{data_dir}/sf0.001").select("request_id", "requested_at")
    for df in (jobs.parse_weather_payloads(spark, f"{data_dir}/sf0.001"), weather.weather_at(requests, readings, ts="requested_at").select("request_id", "main", "temp")):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("end of the landed response\"]") == 1


def test_rain_spells_read_no_day_anew_for_every_row(spark, data_dir):
    plan = _plan(jobs.rain_spells(spark, f"{data_dir}/sf0.001"))
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
