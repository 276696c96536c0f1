"""Event keys and the daily host metrics derived from them.

An event key is (host, url, event_time) among rows with a host and an event
time; rows sharing a key are one hit. A key's visitor is its smallest
non-null user_id. Everything here aggregates in stages whose keys are wider
than the host, so a host holding a large share of all rows is reduced on the
map side before any shuffle on the host alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import day_bit

KEY = ("host", "url", "event_time")


def keyed_events(events: DataFrame) -> DataFrame:
    """Rows that can form a key: non-null host and event_time."""
    return events.filter(F.col("host").isNotNull() & F.col("event_time").isNotNull())


def event_keys(events: DataFrame) -> DataFrame:
    """One row per event key: host, url, event_time, user_id (the key's visitor),
    copies (rows with the key) and first_received_at."""
    return keyed_events(events).groupBy(*KEY).agg(
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received_at"),
    )


def key_visitors(events: DataFrame) -> DataFrame:
    """host, url, event_time, activity_date and visitor of every key."""
    keys = keyed_events(events).groupBy(*KEY).agg(F.min("user_id").alias("visitor"))
    return keys.withColumn("activity_date", F.to_date("event_time"))


def host_day_visitor_hits(events: DataFrame) -> DataFrame:
    """hits per (host, activity_date, visitor); the null visitor holds anonymous keys."""
    return key_visitors(events).groupBy("host", "activity_date", "visitor").agg(F.count(F.lit(1)).alias("hits"))


def daily_host_metrics(events: DataFrame) -> DataFrame:
    """Per (host, activity_date) with a key: hits, visitors and anonymous_hits."""
    base = host_day_visitor_hits(events)
    return base.groupBy("host", "activity_date").agg(
        F.sum("hits").alias("hits"),
        F.count("visitor").alias("visitors"),
        F.sum(F.when(F.col("visitor").isNull(), F.col("hits")).otherwise(0)).alias("anonymous_hits"),
    )


def url_daily_hits(events: DataFrame) -> DataFrame:
    """Per (host, url, activity_date): hits (keys) and visitors (distinct key visitors)."""
    base = key_visitors(events).groupBy("host", "url", "activity_date", "visitor").agg(F.count(F.lit(1)).alias("hits"))
    return base.groupBy("host", "url", "activity_date").agg(
        F.sum("hits").alias("hits"), F.count("visitor").alias("visitors")
    )


def anonymous_traffic_share(events: DataFrame) -> DataFrame:
    """Per host and day: hits, anonymous_hits and their ratio."""
    d = daily_host_metrics(events)
    return d.select(
        "host",
        "activity_date",
        "hits",
        "anonymous_hits",
        (F.col("anonymous_hits").cast("double") / F.col("hits")).alias("anonymous_share"),
    )


def host_monthly_totals(events: DataFrame) -> DataFrame:
    """Per host and month: hits, visitor_days, unique_visitors (over the month) and active_days.

    Keys are reduced to one row per (host, month, visitor) carrying its hits
    and a bitmask of its active days, so visitor-days and the host's active
    days come from bit counts and a single pipeline serves all four figures.
    """
    keys = key_visitors(events).withColumn("month_start", F.trunc("activity_date", "month"))
    per_visitor = keys.groupBy("host", "month_start", "visitor").agg(
        F.count(F.lit(1)).alias("_hits"), F.bit_or(day_bit(F.col("activity_date"))).alias("_days")
    )
    return per_visitor.groupBy("host", "month_start").agg(
        F.sum("_hits").alias("hits"),
        F.sum(F.when(F.col("visitor").isNotNull(), F.bit_count("_days")).otherwise(0)).cast("long").alias("visitor_days"),
        F.count("visitor").alias("unique_visitors"),
        F.bit_count(F.bit_or("_days")).cast("int").alias("active_days"),
    )


def web_events_dedup(events: DataFrame) -> DataFrame:
    """Deduplicated events: one row per key with its visitor, copies and first arrival."""
    return event_keys(events).select("host", "url", "event_time", "user_id", "copies", "first_received_at")
