"""Physical plan checks: no Python evaluation, no cartesian products, prunable scans."""

import pytest

from tidemark.operators import monthly_arrays
from tidemark.plans import actor_queries, device_queries, game_queries, web_queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = [
    actor_queries.actors_cumulative_backfill,
    actor_queries.actors_history_scd_backfill,
    actor_queries.actor_films_with_prior_class,
    web_queries.host_activity_reduced_backfill,
    web_queries.hosts_cumulated_backfill,
    web_queries.daily_weekly_monthly_active_users,
    web_queries.duplicate_event_report,
    device_queries.user_devices_datelist,
    device_queries.user_devices_datelist_int_all_months,
    game_queries.game_details_dedup,
]


@pytest.mark.parametrize("query", BATCH, ids=lambda q: q.__name__)
def test_no_python_or_cartesian(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_day_filter_reaches_parquet(spark, sf001):
    events = spark.read.parquet(f"{sf001}/web_events.parquet")
    rows = monthly_arrays.monthly_array_step(
        spark.createDataFrame([], "host string, month_start date, metric_name string, metric_array array<int>"),
        events,
        "2023-01-03",
        "hit_array",
    )
    plan = rows._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(event_time" in pushed and "LessThan(event_time" in pushed


def test_web_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(web_queries.host_activity_reduced_backfill(spark, sf001))
    assert "referrer" not in plan and "device_id" not in plan


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = sorted(map(str, web_queries.host_activity_reduced_backfill(spark, sf001).collect()))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        east = sorted(map(str, web_queries.host_activity_reduced_backfill(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert west == east


@pytest.mark.parametrize("query", [web_queries.host_daily_unique_visitors_approx, web_queries.host_monthly_unique_visitors_approx], ids=lambda q: q.__name__)
def test_visitor_sketches_grow_with_the_visitors(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "hll_sketch_agg" in plan
    assert "approx_count_distinct" not in plan  # holds all registers for every host and period from the start
