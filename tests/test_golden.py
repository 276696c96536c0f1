"""Hand-worked cases: actor snapshots and Type 2 history, web activity arrays and masks.

All names, ids and events below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import actors as A
from tidemark.operators import host_dates, monthly_arrays, scd
from tidemark.operators import user_activity as U
from tidemark.operators.dedup import dedup_by_key
from tidemark.sources.schemas import ACTOR_FILMS, DEVICES, WEB_EVENTS

D = dt.date
T = dt.datetime


@pytest.fixture()
def films(spark):
    rows = [
        ("Ann", "a1", "f1", "f1", 2018, 100, 9.0),
        ("Ann", "a1", "f2", "f2", 2018, 300, 7.5),
        ("Ann", "a1", "f3", "f3", 2019, 50, 8.0),
        ("Ann", "a1", "f4", "f4", 2021, 10, 8.5),
        ("Bo", "a2", "f5", "f5", 2019, 20, 6.0),
        ("Cy", "a3", "f6", "f6", 2021, 40, 7.0),
    ]
    return spark.createDataFrame(rows, ACTOR_FILMS)


def _states(df):
    return {
        (r.actorid, r.current_year): ([f.filmid for f in r.films], r.quality_class, r.is_active)
        for r in df.collect()
    }


EXPECTED_SNAPSHOTS = {
    ("a1", 2018): (["f1", "f2"], "good", True),
    ("a1", 2019): (["f1", "f2", "f3"], "good", True),
    ("a1", 2020): (["f1", "f2", "f3"], "good", False),
    ("a1", 2021): (["f1", "f2", "f3", "f4"], "star", True),
    ("a2", 2019): (["f5"], "bad", True),
    ("a2", 2020): (["f5"], "bad", False),
    ("a2", 2021): (["f5"], "bad", False),
    ("a3", 2021): (["f6"], "average", True),
}


def test_backfill_snapshots(films):
    assert _states(A.cumulative_backfill(films, 2021)) == EXPECTED_SNAPSHOTS


def test_step_equals_backfill(spark, films):
    state = A.empty_snapshot(spark)
    out = []
    for year in range(2018, 2022):
        step = A.cumulative_step(state, films, year)
        state = spark.createDataFrame(step.collect(), step.schema)
        out.extend(state.collect())
    assert _states(spark.createDataFrame(out, state.schema)) == EXPECTED_SNAPSHOTS


def _intervals(df):
    return sorted((r.actorid, r.quality_class, r.is_active, r.start_date, r.end_date, r.current_year) for r in df.collect())


def test_scd_backfill_and_step(spark, films):
    states = A.year_states(films, 2021)
    hist2020 = scd.scd2_backfill(states, 2020)
    assert _intervals(hist2020) == [
        ("a1", "good", False, 2020, 2020, 2020),
        ("a1", "good", True, 2018, 2019, 2020),
        ("a2", "bad", False, 2020, 2020, 2020),
        ("a2", "bad", True, 2019, 2019, 2020),
    ]
    hist2021 = scd.scd2_step(hist2020, A.cumulative_backfill(films, 2021), 2021)
    expected = [
        ("a1", "good", False, 2020, 2020, 2021),
        ("a1", "good", True, 2018, 2019, 2021),
        ("a1", "star", True, 2021, 2021, 2021),
        ("a2", "bad", False, 2020, 2021, 2021),
        ("a2", "bad", True, 2019, 2019, 2021),
        ("a3", "average", True, 2021, 2021, 2021),
    ]
    assert _intervals(hist2021) == expected
    assert _intervals(scd.scd2_backfill(states, 2021)) == expected
    assert scd.validate_history(hist2021).count() == 0


def test_returning_state_and_missing_actor(spark):
    # states A, null, A give three rows; an open row absent from the snapshot is kept
    rows = [("x", "x1", "good", True, 2018), ("x", "x1", None, True, 2019), ("x", "x1", "good", True, 2020)]
    states = spark.createDataFrame(rows, "actor string, actorid string, quality_class string, is_active boolean, current_year int")
    hist = scd.scd2_backfill(states, 2020)
    assert [(r.start_date, r.end_date) for r in hist.orderBy("start_date").collect()] == [(2018, 2018), (2019, 2019), (2020, 2020)]
    kept = scd.scd2_step(hist, A.empty_snapshot(spark), 2021)
    assert sorted((r.start_date, r.end_date, r.current_year) for r in kept.collect()) == [(2018, 2018, 2021), (2019, 2019, 2021), (2020, 2020, 2021)]


def test_scores_null_rating_and_zero_votes(spark):
    rows = [
        ("P", "p1", "g1", "g1", 2020, 10, 9.0),
        ("P", "p1", "g2", "g2", 2020, 10, None),
        ("Q", "q1", "g3", "g3", 2020, 0, 8.0),
    ]
    s = {r.actorid: r for r in A.actor_year_scores(spark.createDataFrame(rows, ACTOR_FILMS)).collect()}
    assert s["p1"].score == 4.5 and s["p1"].quality_class == "bad"
    assert s["q1"].score is None and s["q1"].quality_class is None


@pytest.fixture()
def web(spark):
    ev = [
        ("/x", None, 1, 10, "a", T(2023, 1, 1, 9), T(2023, 1, 1, 9)),
        ("/x", None, 1, 10, "a", T(2023, 1, 1, 9), T(2023, 1, 1, 9)),
        ("/y", None, 2, 20, "a", T(2023, 1, 1, 10), T(2023, 1, 1, 10)),
        ("/x", None, None, 10, "a", T(2023, 1, 1, 11), T(2023, 1, 1, 11)),
        ("/x", None, 1, 10, "a", T(2023, 1, 3, 9), T(2023, 1, 3, 9)),
        ("/x", None, 1, 20, "b", T(2023, 1, 3, 12), T(2023, 1, 3, 12)),
        ("/x", None, 2, 99, "b", T(2023, 1, 3, 12), T(2023, 1, 3, 12)),
        ("/x", None, 1, 10, None, T(2023, 1, 31, 8), T(2023, 1, 31, 8)),
        ("/x", None, 3, 10, "a", T(2023, 2, 1, 8), T(2023, 2, 1, 8)),
    ]
    ev = [(u, r, None if a is None else Decimal(a), Decimal(b), h, t, rc) for u, r, a, b, h, t, rc in ev]
    devices = [(Decimal(10), "Chrome", 1, "os", "Desktop"), (Decimal(10), "Chrome", 1, "os", "Desktop"), (Decimal(20), "Firefox", 1, "os", "Desktop")]
    return spark.createDataFrame(ev, WEB_EVENTS), spark.createDataFrame(devices, DEVICES)


def test_datelists_and_masks(web):
    events, devices = web
    lists = {r.user_id: r.device_activity_datelist for r in U.user_devices_datelist(events, devices).collect()}
    assert lists[Decimal(1)] == {"Chrome": [D(2023, 1, 1), D(2023, 1, 3), D(2023, 1, 31)], "Firefox": [D(2023, 1, 3)]}
    assert lists[Decimal(2)] == {"Firefox": [D(2023, 1, 1)]}
    masks = {r.user_id: r.datelist_int for r in U.datelist_int(U.user_devices_datelist(events, devices), "2023-01-01").collect()}
    assert masks == {Decimal(1): {"Chrome": 1073741829, "Firefox": 4}, Decimal(2): {"Firefox": 1}}
    decoded = {(r.user_id, r.browser_type): (r.active_days, r.active_dates) for r in U.decode_datelist_int(U.datelist_int(U.user_devices_datelist(events, devices), "2023-01-01"), "2023-01-01").collect()}
    assert decoded[(Decimal(1), "Chrome")] == (3, [D(2023, 1, 1), D(2023, 1, 3), D(2023, 1, 31)])


def test_json_round_trip_and_rejects(spark, web):
    events, devices = web
    lists = U.user_devices_datelist(events, devices)
    texts = {r.user_id: r.datelist_json for r in U.datelist_json(lists).collect()}
    assert texts[Decimal(1)] == '{"Chrome":["2023-01-01","2023-01-03","2023-01-31"],"Firefox":["2023-01-03"]}'
    good, bad = U.datelist_from_json(U.datelist_json(lists))
    assert sorted(map(tuple, good.collect())) == sorted(map(tuple, lists.collect()))
    # deliberately malformed text, made up for the test
    broken = spark.createDataFrame([(Decimal(7), '{"x":["2023-02-30"]}'), (Decimal(8), "[1,2]"), (Decimal(9), '{"y":["2023-1-5"]}')], "user_id decimal(38,0), datelist_json string")
    good, bad = U.datelist_from_json(broken)
    assert good.count() == 0 and bad.count() == 3


def arr(df):
    return {(r.host, r.metric_name): r.metric_array for r in df.collect()}


def test_monthly_arrays_both_rules(spark, web):
    events, _ = web
    zero = monthly_arrays.monthly_array_backfill(events, "2023-01-01", "2023-01-03", "zero")
    skip = monthly_arrays.monthly_array_backfill(events, "2023-01-01", "2023-01-03", "skip")
    assert arr(zero) == {("a", "hit_array"): [3, 0, 1], ("a", "unique_visitor"): [2, 0, 1], ("b", "hit_array"): [0, 0, 1], ("b", "unique_visitor"): [0, 0, 1]}
    assert arr(skip) == {("a", "hit_array"): [3, 1], ("a", "unique_visitor"): [2, 1], ("b", "hit_array"): [0, 0, 1], ("b", "unique_visitor"): [0, 0, 1]}
    empty = spark.createDataFrame([], zero.schema)
    state = empty
    for day in ("2023-01-01", "2023-01-02", "2023-01-03"):
        state = spark.createDataFrame(monthly_arrays.monthly_array_step(state, events, day, "hit_array", "skip").collect(), zero.schema)
    assert {r.host: r.metric_array for r in state.collect()} == {"a": [3, 1], "b": [0, 0, 1]}


def test_host_lists_step_equals_backfill(spark, web):
    events, _ = web
    back = {(r.host, r.cur_date): r.host_activity_datelist for r in host_dates.hosts_cumulated_backfill(events, "2023-01-01", "2023-01-03").collect()}
    assert back[("a", D(2023, 1, 2))] == [D(2023, 1, 1)]
    assert back[("a", D(2023, 1, 3))] == [D(2023, 1, 1), D(2023, 1, 3)]
    assert back[("b", D(2023, 1, 3))] == [D(2023, 1, 3)]
    prior = host_dates.hosts_cumulated_backfill(events, "2023-01-01", "2023-01-02").filter(F.col("cur_date") == D(2023, 1, 2))
    step = {(r.host, r.cur_date): r.host_activity_datelist for r in host_dates.hosts_cumulated_step(prior, events, "2023-01-03").collect()}
    assert step == {k: v for k, v in back.items() if k[1] == D(2023, 1, 3)}


def test_dedup_prefers_and_keeps_whole_rows(spark):
    rows = [(1, "x", 5), (1, "y", 9), (None, "z", 1), (None, "w", 2)]
    df = spark.createDataFrame(rows, "k int, payload string, score int")
    out = {r.k: (r.payload, r.score) for r in dedup_by_key(df, ["k"], prefer=["score"]).collect()}
    assert out == {1: ("y", 9), None: ("w", 2)}


def test_upsert_inserts_replaces_and_keeps(spark):
    from tidemark.operators.upsert import upsert

    target = spark.createDataFrame([("a", 1, [1, 2], "keep"), ("b", 1, [5], "keep")], "host string, m int, arr array<int>, note string")
    updates = spark.createDataFrame([("a", 1, None), ("c", 1, [7])], "host string, m int, arr array<int>")
    out = {(r.host, r.m): (r.arr, r.note) for r in upsert(target, updates, ["host", "m"], ["arr"]).collect()}
    assert out == {("a", 1): (None, "keep"), ("b", 1): ([5], "keep"), ("c", 1): ([7], None)}


def test_cumulative_spec_for_other_columns(spark):
    # made-up shop reviews: the same snapshot logic under other column names
    spec = A.CumulativeSpec(
        key="shop_id",
        name="shop",
        period="season",
        item_fields=(("sku", "string"), ("reviews", "int"), ("stars", "double")),
        value="stars",
        weight="reviews",
        items="products",
        snapshot_period="as_of_season",
        thresholds=((4.0, "top"),),
        lowest="rest",
    )
    rows = [("s1", "Kiosk", "p1", 10, 5.0, 1), ("s1", "Kiosk", "p2", 10, 3.0, 3), ("s2", "Stall", "p3", 5, 2.0, 2)]
    facts = spark.createDataFrame(rows, "shop_id string, shop string, sku string, reviews int, stars double, season int")
    back = {(r.shop_id, r.as_of_season): ([p.sku for p in r.products], r.quality_class, r.is_active) for r in A.cumulative_backfill(facts, 3, spec).collect()}
    assert back == {
        ("s1", 1): (["p1"], "top", True),
        ("s1", 2): (["p1"], "top", False),
        ("s1", 3): (["p1", "p2"], "rest", True),
        ("s2", 2): (["p3"], "rest", True),
        ("s2", 3): (["p3"], "rest", False),
    }
    step = A.cumulative_step(A.cumulative_backfill(facts, 2, spec), facts, 3, spec)
    assert {(r.shop_id, r.as_of_season): [p.sku for p in r.products] for r in step.collect()} == {("s1", 3): ["p1", "p2"], ("s2", 3): ["p3"]}


def test_monthly_array_validation_flags_each_problem(spark):
    # made-up broken rows, one per kind of violation
    rows = [
        ("ok", D(2023, 2, 1), "hit_array", [1, 0, 2]),
        ("ok", D(2023, 2, 1), "unique_visitor", [1, 0, 1]),
        ("dup", D(2023, 2, 1), "hit_array", [1, 1, 1]),
        ("dup", D(2023, 2, 1), "hit_array", [1, 1, 1]),
        ("short", D(2023, 2, 1), "hit_array", [1, 1]),
        ("neg", D(2023, 2, 1), "hit_array", [1, -1, 1]),
        ("zero", D(2023, 2, 1), "hit_array", [0, 0, 0]),
        ("more", D(2023, 2, 1), "hit_array", [1, 1, 1]),
        ("more", D(2023, 2, 1), "unique_visitor", [2, 1, 1]),
    ]
    table = spark.createDataFrame(rows, "host string, month_start date, metric_name string, metric_array array<int>")
    found = {(r.host, r.violation) for r in monthly_arrays.validate_monthly_arrays(table, "2023-02-03").collect()}
    assert found == {("dup", "duplicate_key"), ("short", "wrong_length"), ("neg", "negative_value"), ("zero", "all_zero"), ("more", "visitors_exceed_hits")}


def test_host_list_validation_flags_each_problem(spark):
    # made-up broken snapshots, one per kind of violation
    rows = [
        ("ok", [D(2023, 1, 1)], D(2023, 1, 1)),
        ("ok", [D(2023, 1, 1), D(2023, 1, 2)], D(2023, 1, 2)),
        ("dup", [D(2023, 1, 1)], D(2023, 1, 1)),
        ("dup", [D(2023, 1, 1)], D(2023, 1, 1)),
        ("unsorted", [D(2023, 1, 2), D(2023, 1, 1)], D(2023, 1, 2)),
        ("future", [D(2023, 1, 5)], D(2023, 1, 2)),
        ("gap", [D(2023, 1, 1)], D(2023, 1, 1)),
        ("gap", [D(2023, 1, 1)], D(2023, 1, 3)),
        ("shrunk", [D(2023, 1, 1), D(2023, 1, 2)], D(2023, 1, 2)),
        ("shrunk", [D(2023, 1, 3)], D(2023, 1, 3)),
    ]
    table = spark.createDataFrame(rows, "host string, host_activity_datelist array<date>, cur_date date")
    found = {(r.host, r.violation) for r in host_dates.validate_hosts_cumulated(table).collect()}
    assert found == {
        ("dup", "duplicate_key"),
        ("unsorted", "unsorted"),
        ("future", "future_date"),
        ("gap", "missing_day"),
        ("shrunk", "not_extended"),
    }


def test_empty_state_and_input_give_empty_typed_results(spark):
    no_facts = spark.createDataFrame([], ACTOR_FILMS)
    no_events = spark.createDataFrame([], WEB_EVENTS)
    snap = A.cumulative_step(A.empty_snapshot(spark), no_facts, 2021)
    assert snap.count() == 0 and snap.schema.simpleString() == A.empty_snapshot(spark).schema.simpleString()
    hist = scd.scd2_step(scd.scd2_backfill(A.year_states(no_facts, 2020), 2020), snap, 2021)
    assert hist.count() == 0 and hist.columns[-1] == "current_year"
    reduced = spark.createDataFrame([], "host string, month_start date, metric_name string, metric_array array<int>")
    assert monthly_arrays.monthly_array_step(reduced, no_events, "2023-01-05", "hit_array", "skip").count() == 0
    hosts = spark.createDataFrame([], "host string, host_activity_datelist array<date>, cur_date date")
    assert host_dates.hosts_cumulated_step(hosts, no_events, "2023-01-05").count() == 0


def test_wide_user_ids_and_a_full_leap_february(spark):
    # made-up events: a 20-digit user active on every day of February 2024
    uid = Decimal("18446744073709551629")
    ev = [("/", None, uid, Decimal(10), "h", T(2024, 2, d, 12), T(2024, 2, d, 12)) for d in range(1, 30)]
    events = spark.createDataFrame(ev, WEB_EVENTS)
    devices = spark.createDataFrame([(Decimal(10), "Lynx", 1, "os", "Desktop")], DEVICES)
    lists = U.user_devices_datelist(events, devices)
    masks = U.datelist_int(lists, "2024-02-01").collect()
    assert [(r.user_id, r.datelist_int) for r in masks] == [(uid, {"Lynx": 536870911})]
    decoded = U.decode_datelist_int(U.datelist_int(lists, "2024-02-01"), "2024-02-01").first()
    assert decoded.active_days == 29 and decoded.active_dates[-1] == D(2024, 2, 29)
