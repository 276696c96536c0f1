"""Data-quality reports on raw web events: duplicates, repeated keys, late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.events import KEY
from tidemark.operators.quality import any_null

HOUR_US = 3_600_000_000


def web_events_key_violations(events: DataFrame) -> DataFrame:
    """Event keys held by more than one row or with a null part: row_count and distinct users.

    Rows are first merged per (key, user_id) so a key shared by many copies
    is reduced on the map side.
    """
    per_user = events.groupBy(*KEY, "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_user.groupBy(*KEY).agg(F.sum("_n").alias("row_count"), F.count("user_id").alias("users"))
    return per_key.filter((F.col("row_count") > 1) | any_null(KEY))


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Per event date (null date for rows without event time): rows, distinct rows,
    distinct events ignoring received_at, distinct keys, and keys shared by users."""
    cols = events.columns
    dated = events.withColumn("activity_date", F.to_date("event_time"))
    whole = dated.groupBy(*cols, "activity_date").agg(F.count(F.lit(1)).alias("_n"))
    rows = whole.groupBy("activity_date").agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    no_arrival = [c for c in cols if c != "received_at"]
    evts = whole.select(*no_arrival, "activity_date").distinct().groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("distinct_events")
    )
    keyed = whole.filter(F.col("host").isNotNull()).select(*KEY, "user_id", "activity_date").distinct()
    keys = keyed.groupBy(*KEY, "activity_date").agg(F.count("user_id").alias("_users"))
    keys = keys.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.sum(F.when(F.col("_users") >= 2, 1).otherwise(0)).alias("multi_user_keys"),
    )
    evts = evts.withColumnRenamed("activity_date", "_d_events")
    keys = keys.withColumnRenamed("activity_date", "_d_keys")
    out = rows.join(evts, rows["activity_date"].eqNullSafe(evts["_d_events"]), "left")
    out = out.join(keys, out["activity_date"].eqNullSafe(keys["_d_keys"]), "left")
    return out.select(
        "activity_date",
        "row_count",
        "distinct_rows",
        "distinct_events",
        F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
        F.coalesce("multi_user_keys", F.lit(0)).cast("long").alias("multi_user_keys"),
    )


def row_digest(columns: Sequence[str]) -> Column:
    """256 bits that are equal for equal rows only.

    Each value is preceded by its length, so text never runs over from one column into the next; null has none.
    """
    texts = [F.col(c).cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def duplicate_event_report_hashed(events: DataFrame) -> DataFrame:
    """The figures of :func:`duplicate_event_report`, comparing digests instead of whole rows.

    A row is its event, without the arrival time, and an arrival time; an event has one key and one user. So
    one cascade of sums gives all counts, each step adding up the groups of the one before: only narrow rows are
    shuffled, and a key or date with many rows arrives as few.
    """
    key = F.when(F.col("host").isNotNull(), row_digest(KEY))
    event = row_digest([c for c in events.columns if c != "received_at"])
    narrow = events.select(F.to_date("event_time").alias("activity_date"), key.alias("key"), event.alias("event"), "user_id", "received_at")
    rows = narrow.groupBy("activity_date", "key", "event", "user_id", "received_at").agg(F.count(F.lit(1)).alias("n"))
    per_event = rows.groupBy("activity_date", "key", "event", "user_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("rows"))
    per_key = per_event.groupBy("activity_date", "key").agg(
        F.sum("n").alias("n"),
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("events"),
        (F.min("user_id") != F.max("user_id")).alias("shared"),
    )
    return per_key.groupBy("activity_date").agg(
        F.sum("n").alias("row_count"),
        F.sum("rows").alias("distinct_rows"),
        F.sum("events").alias("distinct_events"),
        F.count("key").alias("distinct_keys"),
        F.count_if(F.col("key").isNotNull() & F.col("shared")).alias("multi_user_keys"),
    )


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per event date: rows, rows later than 1 hour and 48 hours, and the worst lag in seconds."""
    lag = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at"))
    dated = events.filter(F.col("event_time").isNotNull()).select(F.to_date("event_time").alias("activity_date"), lag.alias("_lag"))
    return dated.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(F.col("_lag") > HOUR_US, 1).otherwise(0)).cast("long").alias("late_1h"),
        F.sum(F.when(F.col("_lag") > 48 * HOUR_US, 1).otherwise(0)).cast("long").alias("late_48h"),
        (F.max("_lag") / F.lit(1_000_000.0)).alias("max_lag_seconds"),
    )
