"""Validated loads of the raw tables.

Each load reads the files, rejects them outright when their columns or types
differ from the declared schema, splits rows into good ones and a quarantine
with a reason, and writes both. The query functions return the good rows
without writing; the ``run_*`` jobs write them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.ingest import ingest, replace_table, split_quarantine
from tidemark.sources.schemas import ACTOR_FILMS, DEVICES, WEB_EVENTS
from tidemark.sources.tables import read_declared, table_path


def split_events(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Web events with an event time, and the others with the reason for which they are rejected."""
    return split_quarantine(rows, [("missing event_time", F.col("event_time").isNotNull())])


def _actor_films_split(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    rows = read_declared(spark, path, ACTOR_FILMS)
    return split_quarantine(
        rows,
        [
            ("missing year", F.col("year").isNotNull()),
            ("missing actorid", F.col("actorid").isNotNull()),
            ("missing filmid", F.col("filmid").isNotNull()),
        ],
    )


def _web_events_split(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    rows = read_declared(spark, path, WEB_EVENTS)
    good, bad = split_events(rows)
    return good.withColumn("event_date", F.to_date("event_time")), bad


def _devices_split(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    rows = read_declared(spark, path, DEVICES)
    return split_quarantine(rows, [("missing browser_type", F.col("browser_type").isNotNull())])


def actor_films_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film facts with a year, actorid and filmid; repeated rows kept."""
    return _actor_films_split(spark, table_path(data_dir, "actor_films"))[0]


def web_events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web events with an event time, plus their event_date; repeated rows kept."""
    return _web_events_split(spark, table_path(data_dir, "web_events"))[0]


def devices_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct device rows with a browser."""
    return _devices_split(spark, table_path(data_dir, "devices"))[0].distinct()


def load_name(source: str) -> str:
    """A short name for the files of one load, the same whenever they are loaded."""
    return hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]


def run_actor_films_ingest(spark: SparkSession, source: str, table: str, quarantine: str) -> DataFrame:
    """Load film facts into ``table`` partitioned by year; rejects go to ``quarantine``."""
    good, bad = _actor_films_split(spark, source)
    ingest(good, bad, table, quarantine, load_name(source), ["year"])
    return spark.read.parquet(table).drop("load_id")


def run_web_events_ingest(spark: SparkSession, source: str, table: str, quarantine: str) -> DataFrame:
    """Load web events into ``table`` partitioned by event_date; rows without event time go to ``quarantine``."""
    good, bad = _web_events_split(spark, source)
    ingest(good, bad, table, quarantine, load_name(source), ["event_date"])
    return spark.read.parquet(table).drop("load_id")


def run_devices_ingest(spark: SparkSession, source: str, table: str, quarantine: str) -> DataFrame:
    """Replace the device lookup at ``table`` with distinct rows that have a browser."""
    good, bad = _devices_split(spark, source)
    replace_table(good, bad, table, quarantine)
    return spark.read.parquet(table)


# DuckDB statements stating what the ingest queries return.

ACTOR_FILMS_INGEST_SQL = "SELECT * FROM actor_films WHERE year IS NOT NULL AND actorid IS NOT NULL AND filmid IS NOT NULL"

WEB_EVENTS_INGEST_SQL = "SELECT *, CAST(event_time AS DATE) AS event_date FROM web_events WHERE event_time IS NOT NULL"

DEVICES_INGEST_SQL = "SELECT DISTINCT * FROM devices WHERE browser_type IS NOT NULL"
