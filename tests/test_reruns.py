"""Loads that are repeated or come in parts, and results for months and texts out of the ordinary."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import user_activity, users
from tidemark.plans import ingest_jobs
from tidemark.plans.state import MissingState
from tidemark.plans.web_jobs import ReducedStore


def _table(store, month):
    data = store.spark.read.parquet(store.data).filter(F.col("month_start") == month)
    return sorted(map(str, data.collect()))


@pytest.mark.parametrize("day", ["2023-02-14", "2023-02-09"])
def test_loading_a_day_again_after_a_backfill_changes_nothing(spark, sf0001, scratch, day):
    events = spark.read.parquet(os.path.join(sf0001, "web_events.parquet"))
    once, stepwise = ReducedStore(spark, f"{scratch}/once"), ReducedStore(spark, f"{scratch}/to-{day}")
    once.backfill(events, "2023-02-01", "2023-02-14")
    stepwise.backfill(events, "2023-02-01", day)
    for metric in ("hit_array", "unique_visitor"):
        if metric in {r[0] for r in spark.read.parquet(stepwise.data).select("metric_name").distinct().collect()}:
            expected = sorted(map(str, stepwise._version(metric, dt.date(2023, 2, 1), dt.date.fromisoformat(day)).collect()))
            assert expected and sorted(map(str, once.load_day(events, day, metric).collect())) == expected


def test_loading_a_day_again_without_zeros_fails(spark, sf0001, scratch):
    events = spark.read.parquet(os.path.join(sf0001, "web_events.parquet"))
    store = ReducedStore(spark, scratch)
    store.backfill(events, "2023-02-01", "2023-02-14", gap="skip")
    metric = spark.read.parquet(store.data).first()["metric_name"]
    with pytest.raises(MissingState):
        store.load_day(events, "2023-02-14", metric, gap="skip")


def test_loads_add_up_and_repeating_one_changes_nothing(spark, sf0001, scratch):
    events = spark.read.parquet(os.path.join(sf0001, "web_events.parquet"))
    part = F.abs(F.xxhash64("url")) % 2
    for n in (0, 1):
        late = events.filter(part == n).limit(3).withColumn("event_time", F.lit(None).cast("timestamp_ntz"))
        events.filter(part == n).unionByName(late).write.parquet(f"{scratch}/part{n}")
    for n in (0, 1, 0):
        out = ingest_jobs.run_web_events_ingest(spark, f"{scratch}/part{n}", f"{scratch}/table", f"{scratch}/rejects")
    whole = spark.read.parquet(f"{scratch}/part0", f"{scratch}/part1")
    assert out.count() == whole.filter("event_time is not null").count()
    assert spark.read.parquet(f"{scratch}/rejects").count() == whole.filter("event_time is null").count()


def test_months_without_anyone_active_have_a_row(spark):
    rows = [("1", "2023-01-05 10:00:00"), ("1", "2023-03-01 10:00:00"), ("2", "2023-02-01 00:00:00")]
    events = spark.createDataFrame(rows, "user_id string, event_time string")
    events = events.select(F.col("user_id").cast("decimal(38,0)"), F.col("event_time").cast("timestamp_ntz"))
    found = {(str(r[0])[5:7], str(r[1])[5:7], r[2], r[3]) for r in users.monthly_retention(events, "2023-01-01", "2023-03-31").collect()}
    assert found == {("01", "01", 1, 1), ("01", "02", 1, 0), ("01", "03", 1, 1), ("02", "02", 1, 1), ("02", "03", 1, 0)}


def test_only_strict_json_is_parsed(spark):
    good = ['{"x":["2023-01-01"]}', "{}", ' { "a \\" b" : [ ] , "c":["2023-01-02", "2023-01-03"] } ']
    bad = ['{"x":["2023-01-01"]} junk', "{'x':['2023-01-01']}", '{"x":["2023-02-30"]}', '{"x":"2023-01-01"}', "[]", "", None, '{"x":["2023-01-01"]']
    texts = spark.createDataFrame(list(enumerate(good + bad)), "user_id int, datelist_json string")
    parsed, rejects = user_activity.datelist_from_json(texts)
    assert sorted(r["user_id"] for r in parsed.collect()) == [0, 1, 2]
    assert rejects.count() == len(bad)
