"""Signed-in user activity: first and last seen, rolling active users, retention, growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import as_date


def user_active_dates(events: DataFrame) -> DataFrame:
    """Distinct (user_id, activity_date) of rows with a user and an event time."""
    return (
        events.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select("user_id", F.to_date("event_time").alias("activity_date"))
        .select("user_id", "activity_date").distinct()
    )


def user_first_last_seen(events: DataFrame) -> DataFrame:
    """Per user: first and last event time, active days and raw rows."""
    rows = events.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    per_day = rows.groupBy("user_id", F.to_date("event_time").alias("d")).agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    return per_day.groupBy("user_id").agg(
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("active_days"),
        F.sum("_n").alias("event_rows"),
    )


def rolling_active_users(events: DataFrame, start, end, windows: dict[str, int] | None = None) -> DataFrame:
    """Distinct active users per day over trailing windows, for every date in [start, end].

    For a window of ``n`` days a user counts on day D when active on any of
    D-n+1..D. Each active date of a user covers the days up to its next
    active date, capped at the longest window, so every (user, D) pair is
    produced exactly once and flagged with the windows it falls in; a plain
    sum per day then replaces distinct counts. One shuffle on user_id for
    the ``lead`` and one on the day for the sums.
    """
    windows = windows or {"dau": 1, "wau": 7, "mau": 28}
    start, end = as_date(start), as_date(end)
    longest = max(windows.values())
    dates = user_active_dates(events).filter(F.col("activity_date") <= F.lit(end))
    nxt = dates.withColumn("_next", F.lead("activity_date").over(Window.partitionBy("user_id").orderBy("activity_date")))
    cap = F.date_add("activity_date", longest - 1)
    upto = F.when(F.col("_next").isNull(), cap).otherwise(F.least(cap, F.date_sub("_next", 1)))
    covered = nxt.select("activity_date", F.explode(F.sequence("activity_date", upto)).alias("_day")).filter(
        F.col("_day").between(F.lit(start), F.lit(end))
    )
    age = F.datediff("_day", "activity_date")
    counts = covered.groupBy(F.col("_day").alias("activity_date")).agg(
        *[F.sum(F.when(age < n, 1).otherwise(0)).cast("long").alias(name) for name, n in windows.items()]
    )
    calendar = events.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("activity_date"))
    out = calendar.join(counts, "activity_date", "left")
    return out.select("activity_date", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in windows])


def monthly_retention(events: DataFrame, start, end) -> DataFrame:
    """Of the users first seen in each month, how many are active in that and each later month.

    Months are those from ``start`` to ``end``; a user's cohort is the
    month of its first active date. Each user contributes at most one row per
    active month, so no group grows with the data.
    """
    first = as_date(start).replace(day=1)
    last = as_date(end).replace(day=1)
    months = (
        user_active_dates(events)
        .select("user_id", F.trunc("activity_date", "month").alias("activity_month"))
        .select("user_id", "activity_month").distinct()
    )
    w = Window.partitionBy("user_id")
    with_cohort = months.withColumn("cohort_month", F.min("activity_month").over(w))
    in_range = with_cohort.filter(
        F.col("cohort_month").between(F.lit(first), F.lit(last)) & F.col("activity_month").between(F.lit(first), F.lit(last))
    )
    active = in_range.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_users"))
    # Every later month has a row, also one in which nobody of the cohort came back.
    later = F.explode(F.sequence("cohort_month", F.lit(last), F.expr("interval 1 month"))).alias("activity_month")
    sizes = active.filter(F.col("cohort_month") == F.col("activity_month"))
    pairs = sizes.select("cohort_month", F.col("active_users").alias("cohort_users"), later)
    return pairs.join(active, ["cohort_month", "activity_month"], "left").select(
        "cohort_month", "activity_month", "cohort_users", F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users")
    )


def growth_accounting(events: DataFrame, start, end) -> DataFrame:
    """Per day from ``start`` to ``end``: new, retained, resurrected, churned and stale users.

    A user changes its state only around its active dates, so each active date yields its few
    changes and no row per user and day is made. Users that turn stale count +1 on that day and -1 on the day they
    are back; the running sum of these goes over one row per day.
    """
    start, end = as_date(start), as_date(end)
    by_date = Window.partitionBy("user_id").orderBy("activity_date")
    date, before, after = F.col("activity_date"), F.lag("activity_date").over(by_date), F.lead("activity_date").over(by_date)
    dates = user_active_dates(events).select("activity_date", before.alias("before"), after.alias("after"))
    state = F.when(F.col("before").isNull(), "new_users").when(F.datediff(date, "before") == 1, "retained_users").otherwise("resurrected_users")
    change = lambda day, name, n: F.struct(day.alias("activity_date"), F.lit(name).alias("state") if isinstance(name, str) else name.alias("state"), F.lit(n).alias("n"))
    leaves = F.col("after").isNull() | (F.datediff("after", date) > 1)
    left = F.when(
        leaves,
        F.array(
            change(F.date_add(date, 1), "churned_users", 1),
            change(F.date_add(date, 2), "stale_users", 1),
            change(F.col("after"), "stale_users", -1),
        ),
    ).otherwise(F.array())
    changes = dates.select(F.explode(F.concat(F.array(change(date, state, 1)), left)).alias("c")).select("c.*")
    names = ["new_users", "retained_users", "resurrected_users", "churned_users", "stale_users"]
    daily = changes.filter(F.col("activity_date") <= F.lit(end)).groupBy("activity_date").agg(
        *[F.sum(F.when(F.col("state") == name, F.col("n")).otherwise(0)).alias(name) for name in names]
    )
    calendar = events.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("activity_date"))
    every = calendar.join(daily, "activity_date", "full_outer").fillna(0, names)
    stale = F.sum("stale_users").over(Window.orderBy("activity_date"))
    return every.withColumn("stale_users", stale).filter(F.col("activity_date") >= F.lit(start))
