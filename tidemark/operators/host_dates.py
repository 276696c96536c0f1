"""Host activity by calendar date: cumulative date lists, bitmasks, streaks.

A host is active on a date when it has a row with a host and an event time
on that date; anonymity and repeats do not matter. The distinct
(host, activity_date) pairs are computed with a partial aggregation, so a
host's share of the raw rows never reaches a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import as_date, day_bit, in_days, on_day
from tidemark.sources.schemas import HOSTS_CUMULATED


def host_active_dates(events: DataFrame) -> DataFrame:
    """Distinct (host, activity_date) pairs."""
    return (
        events.filter(F.col("host").isNotNull() & F.col("event_time").isNotNull())
        .select("host", F.to_date("event_time").alias("activity_date"))
        .select("host", "activity_date").distinct()
    )


def hosts_cumulated_backfill(events: DataFrame, start, through) -> DataFrame:
    """Every daily snapshot from each host's first active date through ``through``.

    Per host the distinct active dates in the range are collected once (at
    most one per day of the range), then each snapshot day keeps the prefix
    up to that day. The list never resets at a month boundary.
    """
    start, through = as_date(start), as_date(through)
    dates = host_active_dates(events.filter(in_days("event_time", start, through)))
    per_host = dates.groupBy("host").agg(F.array_sort(F.collect_list("activity_date")).alias("_dates"))
    days = per_host.select(
        "host", "_dates", F.explode(F.sequence(F.col("_dates")[0], F.lit(through))).alias("cur_date")
    )
    out = days.select(
        "host", F.filter("_dates", lambda d: d <= F.col("cur_date")).alias("host_activity_datelist"), "cur_date"
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in HOSTS_CUMULATED.fields])


def hosts_cumulated_step(prior: DataFrame, events: DataFrame, day) -> DataFrame:
    """Snapshot of ``day`` from the snapshot of the previous day and that day's events.

    Idle hosts keep their list, new hosts start with ``[day]``, active hosts
    append it; every row is stamped ``cur_date = day``.
    """
    day = as_date(day)
    today = (
        events.filter(F.col("host").isNotNull() & on_day("event_time", day))
        .select("host").distinct()
        .alias("t")
    )
    old = prior.alias("p")
    joined = old.join(today, F.col("p.host") == F.col("t.host"), "full_outer")
    d = F.lit(day)
    dates = (
        F.when(F.col("p.host").isNull(), F.array(d))
        .when(F.col("t.host").isNull(), F.col("p.host_activity_datelist"))
        .when(F.array_contains(F.col("p.host_activity_datelist"), d), F.col("p.host_activity_datelist"))
        .otherwise(F.array_append(F.col("p.host_activity_datelist"), d))
    )
    out = joined.select(F.coalesce(F.col("p.host"), F.col("t.host")).alias("host"), dates.alias("host_activity_datelist"), d.alias("cur_date"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in HOSTS_CUMULATED.fields])


def host_activity_bitmask(events: DataFrame) -> DataFrame:
    """Per (host, month_start): mask with bit d-1 for each active day d, and active_days."""
    dates = host_active_dates(events)
    bit = day_bit(F.col("activity_date"))
    out = dates.groupBy("host", F.trunc("activity_date", "month").alias("month_start")).agg(F.bit_or(bit).alias("mask"))
    return out.withColumn("active_days", F.bit_count("mask").cast("int"))


def host_first_last_seen(events: DataFrame) -> DataFrame:
    """Per host: first and last active dates, active days and quiet days between them."""
    out = host_active_dates(events).groupBy("host").agg(
        F.min("activity_date").alias("first_active_date"),
        F.max("activity_date").alias("last_active_date"),
        F.count(F.lit(1)).cast("int").alias("active_days"),
    )
    quiet = F.datediff("last_active_date", "first_active_date") + 1 - F.col("active_days")
    return out.withColumn("quiet_days", quiet.cast("int"))


def host_active_streak(events: DataFrame, as_of) -> DataFrame:
    """Per host active up to ``as_of``: current and longest runs of consecutive active days.

    Runs are found as islands: consecutive dates share ``date - rank``. The
    window and the following aggregation share one shuffle on host, and each
    host has at most one row per active day.
    """
    as_of = as_date(as_of)
    dates = host_active_dates(events).filter(F.col("activity_date") <= F.lit(as_of))
    w = Window.partitionBy("host").orderBy("activity_date")
    islands = dates.withColumn("_island", F.date_sub("activity_date", F.row_number().over(w)))
    runs = islands.groupBy("host", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.max("activity_date").alias("_end")
    )
    out = runs.groupBy("host").agg(
        F.max(F.when(F.col("_end") == F.lit(as_of), F.col("_len")).otherwise(0)).cast("int").alias("current_streak"),
        F.max("_len").cast("int").alias("longest_streak"),
        F.max("_end").alias("last_active_date"),
    )
    return out


def hosts_cumulated_extend(prior: DataFrame, events: DataFrame, after, through) -> DataFrame:
    """Snapshots for every day after ``after`` through ``through``, from the snapshot of ``after``.

    Equal to applying :func:`hosts_cumulated_step` day by day, computed in
    one job: the new active dates per host are collected once (at most one
    per day of the range), joined to the stored lists, and each day keeps
    the new dates up to it.
    """
    after, through = as_date(after), as_date(through)
    first = after + dt.timedelta(days=1)
    fresh = host_active_dates(events.filter(in_days("event_time", first, through)))
    new_lists = fresh.groupBy("host").agg(F.array_sort(F.collect_list("activity_date")).alias("_new"))
    old = prior.select("host", F.col("host_activity_datelist").alias("_old"))
    joined = old.join(new_lists, "host", "full_outer")
    start = F.when(F.col("_old").isNull(), F.col("_new")[0]).otherwise(F.lit(first))
    days = joined.select("host", "_old", "_new", F.explode(F.sequence(start, F.lit(through))).alias("cur_date"))
    empty = F.array().cast("array<date>")
    lists = F.concat(
        F.coalesce(F.col("_old"), empty), F.filter(F.coalesce(F.col("_new"), empty), lambda d: d <= F.col("cur_date"))
    )
    out = days.select("host", lists.alias("host_activity_datelist"), "cur_date")
    return out.select(*[F.col(f.name).cast(f.dataType) for f in HOSTS_CUMULATED.fields])


def validate_hosts_cumulated(snapshots: DataFrame) -> DataFrame:
    """Violations in a host date-list table, one row per (host, cur_date, violation).

    'duplicate_key' or 'null_key' for (host, cur_date); 'unsorted' when a
    list is not strictly ascending; 'future_date' for a date after
    cur_date; 'missing_day' when a host skips a day between snapshots;
    'not_extended' when a list does not start with the previous day's list.
    Empty for a table built by the daily rule. The window is per host, with
    one row per stored day.
    """
    w = Window.partitionBy("host").orderBy(F.col("cur_date").asc_nulls_first())
    dates = F.col("host_activity_datelist")
    prev_day, prev_list = F.lag("cur_date").over(w), F.lag("host_activity_datelist").over(w)
    per_key = F.count(F.lit(1)).over(Window.partitionBy("host", "cur_date"))
    checks = [
        ("duplicate_key", per_key > 1),
        ("null_key", F.col("host").isNull() | F.col("cur_date").isNull()),
        ("unsorted", (F.size(F.array_distinct(dates)) != F.size(dates)) | (F.array_sort(dates) != dates)),
        ("future_date", F.exists(dates, lambda d: d > F.col("cur_date"))),
        ("missing_day", prev_day.isNotNull() & (F.datediff("cur_date", prev_day) > 1)),
        (
            "not_extended",
            prev_list.isNotNull()
            & ((F.size(prev_list) > F.size(dates)) | (F.slice(dates, 1, F.greatest(F.size(prev_list), F.lit(1))) != prev_list))
            & (F.size(prev_list) > 0),
        ),
    ]
    flagged = snapshots.select("host", "cur_date", *[F.coalesce(ok, F.lit(False)).alias(f"_{n}") for n, ok in checks])
    flags = F.array(*[F.when(F.col(f"_{n}"), F.lit(n)) for n, _ in checks])
    return flagged.select("host", "cur_date", F.explode(F.filter(flags, lambda v: v.isNotNull())).alias("violation")).distinct()
