"""Jobs that correct, replace or add to stored tables: what they leave, and that doing them again changes nothing."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tidemark.operators import monthly_arrays
from tidemark.plans import  device_queries, game_queries, web_jobs
from tidemark.plans.deliveries import EventDeliveries
from tidemark.plans.state import KeyViolation, replace_table
from tidemark.sources.schemas import WEB_EVENTS
from tests.compare import assert_same, canonical


def _rows(df):
    return canonical(df.collect())


def _table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_late_events_are_brought_into_the_arrays(spark, sf0001, scratch):
    events = _table(spark, sf0001, "web_events")
    times = {"event_time": "2023-01-03 10:00:00", "received_at": "2023-01-04 00:00:00"}
    unseen = events.limit(1).withColumns({"host": F.lit("late.example")} | {c: F.lit(t).cast("timestamp_ntz") for c, t in times.items()})
    events = events.unionByName(unseen)
    store = web_jobs.ReducedStore(spark, scratch)
    late = F.col("received_at") >= F.date_add(F.to_date("event_time"), 1).cast("timestamp_ntz")
    store.backfill(events.filter(~late), "2023-01-01", "2023-03-20")
    whole = monthly_arrays.monthly_array_backfill(events, "2023-01-01", "2023-03-20")
    before = {(r["host"], r["month_start"], r["metric_name"]): r["metric_array"] for r in store.current().collect()}
    changes = store.correct(events.filter("received_at < '2023-02-10'")).collect()
    assert changes and all(before.get((r["host"], r["month_start"], r["metric_name"])) == r["stored_array"] != r["metric_array"] for r in changes)
    assert any(r["stored_array"] is None for r in changes)
    store.correct(events, arrived_from="2023-02-10")
    assert _rows(store.current()) == _rows(whole)
    assert store.correct(events).count() == 0
    assert _rows(store.current()) == _rows(whole)


def test_deliveries_add_up_in_any_order(spark, sf0001, scratch):
    events = _table(spark, sf0001, "web_events")
    timeless = events.limit(4).withColumn("event_time", F.lit(None).cast("timestamp_ntz"))
    events = events.unionByName(timeless)
    stepwise, once = EventDeliveries(spark, f"{scratch}/stepwise"), EventDeliveries(spark, f"{scratch}/once")
    assert stepwise.report().count() == 0
    stepwise.load(events.filter("received_at >= '2023-03-01'"))
    assert max(stepwise.load(events, "2023-01-31")).month == 1
    assert stepwise.load(events) and stepwise.load(events) == []
    once.load(events)
    assert _rows(stepwise.report()) == _rows(once.report())
    columns = WEB_EVENTS.fieldNames()
    assert _rows(stepwise.stored_events().select(columns)) == _rows(events.filter("event_time is not null"))
    assert {r["reason"] for r in stepwise.rejects().collect()} == {"missing event_time"}
    # Loaded again with a row less, a delivery holds what was loaded last.
    day = events.filter("received_at >= '2023-02-03' and received_at < '2023-02-04'")
    kept = day.exceptAll(day.limit(1))
    before = stepwise.stored_events().count() + stepwise.rejects().count()
    stepwise.load(kept, again=True)
    assert stepwise.stored_events().count() + stepwise.rejects().count() == before - 1
    stepwise.load(kept, again=True)
    assert stepwise.stored_events().count() + stepwise.rejects().count() == before - 1


def test_a_stopped_delivery_does_not_count(spark, sf0001, scratch, monkeypatch):
    events, store = _table(spark, sf0001, "web_events").filter("received_at < '2023-01-05'"), EventDeliveries(spark, scratch)
    log, store.log = store.log, "nowhere://log"
    monkeypatch.setattr(store, "loads", lambda: spark.createDataFrame([], "delivery_date date, load_id string"))
    with pytest.raises(Exception, match="nowhere"):
        store.load(events)
    monkeypatch.undo()
    store.log = log
    assert store.stored_events().count() == 0
    store.load(events)
    assert store.report().agg(F.sum("row_count")).first()[0] == events.count()


def test_whole_tables_are_replaced(spark, sf0001, scratch):
    old = spark.createDataFrame([(Decimal(1), {"gone": []})], "user_id decimal(38,0), device_activity_datelist map<string,array<date>>")
    old.write.parquet(f"{scratch}/users")
    found = device_queries.monthly_user_load(spark, sf0001, "2023-01-01", f"{scratch}/users")
    assert_same(found, sf0001, device_queries.MONTHLY_USER_LOAD_SQL)
    assert_same(spark.read.parquet(f"{scratch}/users"), sf0001, device_queries.USER_DEVICES_DATELIST_SQL)

    for _ in range(2):
        assert_same(game_queries.box_score_load(spark, sf0001, f"{scratch}/lines"), sf0001, game_queries.BOX_SCORE_LOAD_SQL)
        lines, given = spark.read.parquet(f"{scratch}/lines"), _table(spark, sf0001, "game_details")
        assert lines.exceptAll(given).count() == 0 and lines.columns == given.columns
        assert lines.count() == given.select("game_id", "team_id", "player_id").distinct().count()


def test_a_table_with_repeated_keys_is_not_replaced(spark, scratch):
    good, bad = (spark.createDataFrame(rows, "id int") for rows in ([(1,)], [(2,), (2,)]))
    replace_table(good, f"{scratch}/t", "t", ["id"])
    for rows in (bad, bad.withColumn("id", F.lit(None).cast("int"))):
        with pytest.raises(KeyViolation):
            replace_table(rows, f"{scratch}/t", "t", ["id"])
    assert [r["id"] for r in spark.read.parquet(f"{scratch}/t").collect()] == [1]
