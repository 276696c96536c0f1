"""Stored-state jobs: reruns change nothing, gaps are refused, catch-ups equal backfills."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tidemark.plans import ingest_jobs, web_jobs
from tidemark.plans.state import MissingState
from tidemark.sources.tables import SchemaMismatch
from tests.compare import canonical
from tests.test_streams import _files, _two_days


def _rows(df):
    return canonical(df.collect())


def test_host_dates_catch_up_equals_backfill_and_resumes(spark, sf001, scratch):
    events = spark.read.parquet(os.path.join(sf001, "web_events.parquet"))
    path = f"{scratch}/hosts"
    web_jobs.backfill_host_dates(spark, events, path, "2023-01-01", "2023-01-20")
    web_jobs.catch_up_host_dates(spark, events, path, "2023-02-05")
    web_jobs.catch_up_host_dates(spark, events, path, "2023-02-10")
    table = web_jobs.host_dates_table(spark, path)
    full = web_jobs.host_dates.hosts_cumulated_backfill(events, "2023-01-01", "2023-02-10")
    assert _rows(table.read_upto("2023-02-10")) == _rows(full)
    with pytest.raises(MissingState):
        web_jobs.load_host_dates(spark, events, path, "2023-03-01")


def test_reduced_store_day_loads_rerun_and_catch_up(spark, sf001, scratch):
    events = spark.read.parquet(os.path.join(sf001, "web_events.parquet"))
    store = web_jobs.ReducedStore(spark, f"{scratch}/reduced")
    for day in ("2023-01-01", "2023-01-02", "2023-01-03"):
        for metric in ("hit_array", "unique_visitor"):
            store.load_day(events, day, metric)
    once = _rows(store.current())
    store.load_day(events, "2023-01-03", "hit_array")
    assert _rows(store.current()) == once
    store.catch_up(events, "2023-02-20")
    expected = web_jobs.monthly_arrays.monthly_array_backfill(events, "2023-01-01", "2023-02-20")
    assert _rows(store.current()) == _rows(expected)
    with pytest.raises(MissingState):
        web_jobs.ReducedStore(spark, f"{scratch}/other").load_day(events, "2023-01-05", "hit_array")


def test_loaded_days_are_written_by_one_task_each(spark, scratch):
    _two_days(spark).write.parquet(f"{scratch}/source")
    out = ingest_jobs.run_web_events_ingest(spark, f"{scratch}/source", f"{scratch}/table", f"{scratch}/rejects")
    assert _files(f"{scratch}/table") == [1, 1]
    assert out.count() == 4320


def test_ingest_rejects_wrong_types_and_is_repeatable(spark, sf001, scratch):
    src = os.path.join(sf001, "actor_films.parquet")
    out = ingest_jobs.run_actor_films_ingest(spark, src, f"{scratch}/films", f"{scratch}/quarantine")
    first = _rows(out)
    kept = len(first)
    again = _rows(ingest_jobs.run_actor_films_ingest(spark, src, f"{scratch}/films", f"{scratch}/quarantine"))
    assert first == again
    total = spark.read.parquet(src).count()
    assert kept + spark.read.parquet(f"{scratch}/quarantine").count() == total
    altered = spark.read.parquet(src).withColumn("votes", F.col("votes").cast("long"))
    altered.write.parquet(f"{scratch}/altered")
    with pytest.raises(SchemaMismatch):
        ingest_jobs.run_actor_films_ingest(spark, f"{scratch}/altered", f"{scratch}/films2", f"{scratch}/q2")


def test_host_jobs_fill_the_gaps_of_a_stopped_run(spark, sf0001, scratch):
    events = spark.read.parquet(os.path.join(sf0001, "web_events.parquet"))
    whole = web_jobs.host_dates.hosts_cumulated_backfill(events, "2023-01-01", "2023-01-20")
    table = web_jobs.host_dates_table(spark, f"{scratch}/hosts")
    table.write(whole.filter("cur_date <= '2023-01-10'"), web_jobs._days(dt.date(2023, 1, 1), dt.date(2023, 1, 10)))
    table.write(whole.filter("cur_date = '2023-01-15'"), [])
    web_jobs.catch_up_host_dates(spark, events, table.path, "2023-01-20")
    assert _rows(table.read_upto("2023-01-20")) == _rows(whole)

    store = web_jobs.ReducedStore(spark, f"{scratch}/reduced")
    store.backfill(events, "2023-01-01", "2023-01-10")
    for metric in ("hit_array", "unique_visitor"):
        store.load_day(events, "2023-02-01", metric)  # the days between were never loaded
    store.catch_up(events, "2023-02-03")
    assert _rows(store.current()) == _rows(web_jobs.monthly_arrays.monthly_array_backfill(events, "2023-01-01", "2023-02-03"))
