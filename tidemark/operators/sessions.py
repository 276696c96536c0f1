"""Visits: the hits of a signed-in user on one host, split at long pauses.

A crawler can hold a few hundredths of all hits, so no step gathers a user's
hits. They are cut at full hours, each hour is split at its pauses, and the visits at
the end and start of neighbouring hours are joined again. What is sorted per
user and host is then bounded by the hours of the data, not by the hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VISIT = ("user_id", "host")
LONGEST_PAUSE = 30 * 60 * 1_000_000  # microseconds


def referring_site(referrer: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; null if that is nothing."""
    return F.nullif(F.regexp_extract(referrer, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))


def _visit_number(begin: str, end: str, *partition: str) -> Column:
    """Counts the visits of a partition: 1 more after each pause that is too long."""
    order = Window.partitionBy(*partition).orderBy(begin)
    pause = F.timestamp_diff("MICROSECOND", F.lag(end).over(order), F.col(begin))
    return F.when(pause > LONGEST_PAUSE, 1).otherwise(0)


def user_sessions(events: DataFrame) -> DataFrame:
    """One row per visit: user_id, host, session_start, session_end, hits, entry_url, exit_url, source.

    A visit goes on as long as no pause exceeds :data:`LONGEST_PAUSE`. hits are distinct (url, event_time) pairs.
    Where several URLs share the first or last instant, the smallest counts. source is the smallest referring site
    of the entry URL at that instant. Rows without a user, host or event time are left out.
    """
    used = events.filter(F.col("user_id").isNotNull() & F.col("host").isNotNull() & F.col("event_time").isNotNull())
    pairs = used.groupBy(*VISIT, "event_time", "url").agg(F.min(referring_site("referrer")).alias("site"))
    instants = pairs.groupBy(*VISIT, "event_time").agg(
        F.count(F.lit(1)).alias("hits"), F.min(F.struct("url", "site")).alias("first")
    )
    hourly = instants.withColumn("hour", F.date_trunc("hour", "event_time"))
    hour = Window.partitionBy(*VISIT, "hour").orderBy("event_time")
    parts = (
        hourly.withColumn("new", _visit_number("event_time", "event_time", *VISIT, "hour"))
        .withColumn("part", F.sum("new").over(hour))
        .groupBy(*VISIT, "hour", "part")
        .agg(
            F.min("event_time").alias("begin"),
            F.max("event_time").alias("end"),
            F.sum("hits").alias("hits"),
            F.min_by("first", "event_time").alias("entry"),
            F.max_by("first.url", "event_time").alias("exit_url"),
        )
    )
    whole = Window.partitionBy(*VISIT).orderBy("begin")
    visits = (
        parts.withColumn("new", _visit_number("begin", "end", *VISIT))
        .withColumn("visit", F.sum("new").over(whole))
        .groupBy(*VISIT, "visit")
        .agg(
            F.min("begin").alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("hits").alias("hits"),
            F.min_by("entry", "begin").alias("entry"),
            F.max_by("exit_url", "begin").alias("exit_url"),
        )
    )
    return visits.select(
        *VISIT, "session_start", "session_end", "hits", F.col("entry.url").alias("entry_url"), "exit_url", F.col("entry.site").alias("source")
    )


def visit_sources(sessions: DataFrame) -> DataFrame:
    """Per host and source, null for direct visits: visits, visitors and hits.

    Visits are first added up per visitor, so visitors are counted without a distinct over all visits.
    """
    per_user = sessions.groupBy("host", "source", "user_id").agg(F.count(F.lit(1)).alias("visits"), F.sum("hits").alias("hits"))
    return per_user.groupBy("host", "source").agg(
        F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("visitors"), F.sum("hits").alias("hits")
    )
