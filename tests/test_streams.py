"""Streams: restarting from the checkpoint neither loses nor double counts rows."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tidemark.operators.events import daily_host_metrics
from tidemark.plans import device_queries as DQ
from tidemark.plans import web_queries as WQ
from tidemark.sources.schemas import WEB_EVENTS
from tidemark.streaming import web_stream as S
from tests.compare import assert_same, canonical

FIRST_ARRIVALS_SQL = """
SELECT host, url, event_time, first(user_id ORDER BY received_at, user_id NULLS LAST) AS user_id, min(received_at) AS first_received_at
FROM web_events WHERE host IS NOT NULL GROUP BY host, url, event_time"""
LAST_HOSTS_SQL = f"SELECT * FROM ({WQ.HOSTS_CUMULATED_BACKFILL_SQL}) WHERE cur_date = DATE '2023-03-31'"


def _arrive(events, source, first, last):
    part = events.filter((F.col("received_at") >= F.lit(first).cast("timestamp_ntz")) & (F.col("received_at") < F.lit(last).cast("timestamp_ntz")))
    part.orderBy("received_at").coalesce(1).write.mode("append").parquet(source)


def test_daily_metrics_stream_survives_restart(spark, sf001, scratch):
    events = spark.read.parquet(os.path.join(sf001, "web_events.parquet"))
    source, root = f"{scratch}/arrivals", f"{scratch}/stream"
    _arrive(events, source, "2000-01-01", "2023-02-10")
    closer, out = S.daily_metrics_closer(spark, root)
    closer.start(source, files_per_trigger=1).awaitTermination()
    _arrive(events, source, "2023-02-10", "2023-03-05")
    _arrive(events, source, "2023-03-05", "2100-01-01")
    closer, out = S.daily_metrics_closer(spark, root)
    closer.start(source, files_per_trigger=1).awaitTermination()
    closer.flush()
    got = spark.read.parquet(out).select("host", "activity_date", "hits", "visitors")
    want = daily_host_metrics(S.on_time(events)).select("host", "activity_date", "hits", "visitors")
    assert canonical(got.collect()) == canonical(want.collect())


def test_ingest_stream_keeps_each_row_once_across_restart(spark, sf001, scratch):
    events = spark.read.parquet(os.path.join(sf001, "web_events.parquet"))
    source = f"{scratch}/arrivals"
    _arrive(events, source, "2000-01-01", "2023-02-01")
    for q in S.start_ingest(spark, source, f"{scratch}/rows", f"{scratch}/bad", f"{scratch}/ckpt", 1):
        q.awaitTermination()
    _arrive(events, source, "2023-02-01", "2100-01-01")
    for q in S.start_ingest(spark, source, f"{scratch}/rows", f"{scratch}/bad", f"{scratch}/ckpt", 1):
        q.awaitTermination()
    rows = spark.read.parquet(f"{scratch}/rows").drop("event_date")
    bad = spark.read.parquet(f"{scratch}/bad")
    assert rows.count() + bad.count() == events.count()
    assert canonical(rows.select(*events.columns).collect()) == canonical(events.filter(F.col("event_time").isNotNull()).collect())


def _dedup(spark, root, devices):
    closer, out = S.dedup_closer(spark, root)
    return closer, lambda: spark.read.parquet(out).select("host", "url", "event_time", "user_id", "first_received_at")


def _reduced(spark, root, devices):
    closer, store = S.reduced_closer(spark, root)
    return closer, store.current


def _hosts(spark, root, devices):
    closer, out = S.host_dates_closer(spark, root)
    return closer, lambda: spark.read.parquet(out).filter("cur_date = date'2023-03-31'").select("host", "host_activity_datelist", "cur_date")


def _user_dates(spark, root, devices):
    closer, out = S.user_dates_closer(spark, root, devices)

    def result():
        stored = spark.read.parquet(out)
        last = stored.select(F.max("snapshot_date")).first()[0]
        return stored.filter(F.col("snapshot_date") == F.lit(last)).select("user_id", "device_activity_datelist")

    return closer, result


@pytest.mark.parametrize(
    "build, sql",
    [
        (_dedup, FIRST_ARRIVALS_SQL),
        (_reduced, WQ.HOST_ACTIVITY_REDUCED_BACKFILL_SQL),
        (_hosts, LAST_HOSTS_SQL),
        (_user_dates, DQ.USER_DEVICES_DATELIST_SQL),
    ],
)
def test_restarted_stream_equals_a_query_over_all_on_time_events(spark, sf0001, scratch, build, sql):
    events, devices = (spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")) for t in ("web_events", "devices"))
    source, root, tables = f"{scratch}/arrivals", f"{scratch}/stream", f"{scratch}/tables"
    os.mkdir(tables)
    on_time = "event_time IS NOT NULL AND received_at <= event_time + INTERVAL 48 HOUR"
    for name, rows in (("web_events", on_time), ("devices", "true")):
        duckdb.sql(f"COPY (FROM '{sf0001}/{name}.parquet' WHERE {rows}) TO '{tables}/{name}.parquet'")
    _arrive(events, source, "2000-01-01", "2023-02-10")
    closer, _ = build(spark, root, devices)
    closer.start(source, files_per_trigger=1).awaitTermination()
    left_open = closer.landed().select("event_date").distinct().count()
    assert left_open <= 4  # the days that events of the last 48 hours can reach
    _arrive(events, source, "2023-02-10", "2100-01-01")
    closer, result = build(spark, root, devices)
    closer.start(source, files_per_trigger=1).awaitTermination()
    closer.flush()
    assert_same(result(), tables, sql)
    assert closer.landed().filter(F.col("batch_id") >= closer.first_batch).isEmpty()
    assert len([f for f in os.listdir(closer.clock) if f.startswith("batch_id=")]) <= 2


def _two_days(spark):
    """Made-up events of two days, spread over four files."""
    at = F.timestamp_seconds(F.lit(1672531200) + F.col("id") * 40).cast("timestamp_ntz")
    known = {"url": F.concat(F.lit("/"), F.sha2(F.col("id").cast("string"), 256)), "host": F.lit("example.org"), "event_time": at, "received_at": at}
    rows = spark.range(4320).repartition(4)
    return rows.select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in WEB_EVENTS))


def _files(folder):
    return [len([f for f in names if f.endswith(".parquet")]) for at, dirs, names in os.walk(folder) if not dirs and "event_date=" in at]


@pytest.mark.parametrize("stream", ["ingest", "closer"])
def test_small_days_are_written_by_one_task_each(spark, scratch, stream):
    source = f"{scratch}/arrivals"
    _two_days(spark).write.parquet(source)
    if stream == "ingest":
        for q in S.start_ingest(spark, source, f"{scratch}/rows", f"{scratch}/bad", f"{scratch}/ckpt"):
            q.awaitTermination()
        written = f"{scratch}/rows"
    else:
        closer, _ = S.dedup_closer(spark, scratch)
        closer.start(source).awaitTermination()
        written = closer.landing
    assert _files(written) == [1, 1]
    assert spark.read.parquet(written).count() == 4320


def test_a_large_day_is_written_by_several_tasks(spark, scratch):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "20k")
    try:
        day = S.by_day(_two_days(spark).withColumn("event_date", F.lit("2023-01-01").cast("date")))
        day.write.partitionBy("event_date").parquet(f"{scratch}/day")
    finally:
        spark.conf.set(name, before)
    assert _files(f"{scratch}/day")[0] > 1
