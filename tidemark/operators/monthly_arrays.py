"""Monthly arrays of daily host metrics ('reduced facts').

A row (host, month_start, metric_name, metric_array) holds one element per
day of the month. Two gap rules exist:

* ``zero``: element *i* is day *i*'s value, 0 on quiet days; a row starts at
  the host's first active day of the month, padded with zeros before it.
* ``skip``: the first active day *d0* is padded with *d0 - 1* zeros, later
  quiet days add nothing, so positions after a gap no longer match days.

Metrics are ``hit_array`` (keys per day) and ``unique_visitor`` (distinct
key visitors per day); a day without visitors is quiet for the latter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import as_date, in_days, on_day
from tidemark.operators.events import daily_host_metrics
from tidemark.sources.schemas import HOST_ACTIVITY_REDUCED

METRICS = {"hit_array": "hits", "unique_visitor": "visitors"}
GAP_RULES = ("zero", "skip")


def daily_metric_values(events: DataFrame, start, through) -> DataFrame:
    """(host, activity_date, metric_name, value) for positive values in [start, through]."""
    start, through = as_date(start), as_date(through)
    daily = daily_host_metrics(events.filter(in_days("event_time", start, through)))
    stacked = daily.select(
        "host",
        "activity_date",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric_name"), F.col(c).cast("int").alias("value")) for m, c in METRICS.items()])).alias("m"),
    ).select("host", "activity_date", "m.metric_name", "m.value")
    return stacked.filter(F.col("value") > 0)


def arrays_from_daily(values: DataFrame, through, gap: str = "zero") -> DataFrame:
    """Monthly arrays from positive daily values, as if each day up to ``through`` was loaded in turn.

    The grouping is on (host, month_start, metric_name) and each group holds
    at most one entry per day of the month, so no group grows with the data.
    """
    if gap not in GAP_RULES:
        raise ValueError(f"gap must be one of {GAP_RULES}")
    through = as_date(through)
    grouped = values.withColumn("month_start", F.trunc("activity_date", "month")).groupBy(
        "host", "month_start", "metric_name"
    ).agg(F.array_sort(F.collect_list(F.struct(F.dayofmonth("activity_date").alias("day"), F.col("value")))).alias("_days"))
    if gap == "zero":
        n = F.least(F.dayofmonth(F.last_day("month_start")), F.datediff(F.lit(through), F.col("month_start")) + 1)
        by_day = F.map_from_entries("_days")
        arr = F.transform(F.sequence(F.lit(1), n), lambda d: F.coalesce(F.try_element_at(by_day, d), F.lit(0)))
    else:
        first_day = F.col("_days")[0]["day"]
        arr = F.concat(F.array_repeat(F.lit(0), first_day - 1), F.transform("_days", lambda e: e["value"]))
    out = grouped.select("host", "month_start", "metric_name", arr.alias("metric_array"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in HOST_ACTIVITY_REDUCED.fields])


def monthly_array_backfill(events: DataFrame, start, through, gap: str = "zero") -> DataFrame:
    """The host_activity_reduced table after loading every day from ``start`` to ``through``."""
    return arrays_from_daily(daily_metric_values(events, start, through), through, gap)


def monthly_array_step(prior: DataFrame, events: DataFrame, day, metric: str, gap: str = "zero") -> DataFrame:
    """Rows of ``metric`` for ``day``'s month after loading ``day`` on top of ``prior``.

    ``prior`` is the month's rows after the previous day (none on the 1st).
    A host new this month with a positive value is padded with zeros for the
    earlier days. Under ``zero`` every known host gets day's element, 0 when
    quiet; under ``skip`` a quiet day leaves the array as it was. Position
    ``day_of_month`` is written, so loading the same day twice from the same
    prior state yields the same rows.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {sorted(METRICS)}")
    day = as_date(day)
    month = day.replace(day=1)
    dom = day.day
    today = (
        daily_host_metrics(events.filter(on_day("event_time", day)))
        .filter(F.col("activity_date") == F.lit(day))
        .select("host", F.col(METRICS[metric]).cast("int").alias("value"))
        .filter(F.col("value") > 0)
        .alias("t")
    )
    old = prior.filter((F.col("month_start") == F.lit(month)) & (F.col("metric_name") == metric)).alias("p")
    joined = old.join(today, F.col("p.host") == F.col("t.host"), "full_outer")
    value = F.col("t.value")
    padded_new = F.concat(F.array_repeat(F.lit(0), F.lit(dom - 1)), F.array(value))
    if gap == "zero":
        if dom > 1:
            before = F.transform(
                F.sequence(F.lit(1), F.lit(dom - 1)),
                lambda i: F.coalesce(F.try_element_at(F.col("p.metric_array"), i), F.lit(0)),
            )
        else:
            before = F.array().cast("array<int>")
        existing = F.concat(before, F.array(F.coalesce(value, F.lit(0))))
    elif gap == "skip":
        existing = F.when(value.isNull(), F.col("p.metric_array")).otherwise(F.array_append(F.col("p.metric_array"), value))
    else:
        raise ValueError(f"gap must be one of {GAP_RULES}")
    arr = F.when(F.col("p.host").isNull(), padded_new).otherwise(existing)
    out = joined.select(
        F.coalesce(F.col("p.host"), F.col("t.host")).alias("host"),
        F.lit(month).alias("month_start"),
        F.lit(metric).alias("metric_name"),
        arr.alias("metric_array"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in HOST_ACTIVITY_REDUCED.fields])


def daily_view(reduced: DataFrame) -> DataFrame:
    """One row per (host, activity_date) with hits above zero, from zero-rule arrays."""
    exploded = reduced.select(
        "host", "metric_name", F.posexplode("metric_array").alias("pos", "value"), "month_start"
    ).select("host", "metric_name", F.date_add("month_start", F.col("pos")).alias("activity_date"), "value")
    hits = exploded.filter((F.col("metric_name") == "hit_array") & (F.col("value") > 0)).select(
        "host", "activity_date", F.col("value").alias("hits")
    )
    visitors = exploded.filter(F.col("metric_name") == "unique_visitor").select(
        "host", "activity_date", F.col("value").alias("visitors")
    )
    out = hits.join(visitors, ["host", "activity_date"], "left")
    return out.select("host", "activity_date", F.col("hits").cast("int"), F.coalesce("visitors", F.lit(0)).cast("int").alias("visitors"))


def monthly_array_extend(prior: DataFrame, events: DataFrame, after, through, gap: str = "zero") -> DataFrame:
    """Rows of every month from ``after``'s through ``through``'s after loading each later day.

    ``prior`` holds the rows of ``after``'s month as loaded through
    ``after``. Equal to applying :func:`monthly_array_step` for each day in
    turn, computed in one job that scans the new days' events once.
    """
    after, through = as_date(after), as_date(through)
    month = after.replace(day=1)
    values = daily_metric_values(events, after + dt.timedelta(days=1), through)
    current = prior.filter(F.col("month_start") == F.lit(month))
    if gap == "zero":
        old_values = current.select(
            "host", "metric_name", F.posexplode("metric_array").alias("pos", "value"), "month_start"
        ).select("host", F.date_add("month_start", F.col("pos")).alias("activity_date"), "metric_name", "value")
        return arrays_from_daily(old_values.filter(F.col("value") > 0).unionByName(values), through, "zero")
    if gap != "skip":
        raise ValueError(f"gap must be one of {GAP_RULES}")
    month_end = F.last_day(F.lit(month))
    this_month = values.filter(F.col("activity_date") <= month_end)
    later = arrays_from_daily(values.filter(F.col("activity_date") > month_end), through, "skip")
    added = this_month.groupBy("host", "metric_name").agg(
        F.array_sort(F.collect_list(F.struct(F.dayofmonth("activity_date").alias("day"), F.col("value")))).alias("_days")
    )
    joined = current.join(added, ["host", "metric_name"], "full_outer")
    new_values = F.transform(F.coalesce(F.col("_days"), F.array()), lambda e: e["value"])
    arr = F.when(
        F.col("metric_array").isNull(),
        F.concat(F.array_repeat(F.lit(0), F.col("_days")[0]["day"] - 1), new_values),
    ).otherwise(F.concat(F.col("metric_array"), new_values))
    merged = joined.select("host", F.lit(month).alias("month_start"), "metric_name", arr.alias("metric_array"))
    merged = merged.select(*[F.col(f.name).cast(f.dataType) for f in HOST_ACTIVITY_REDUCED.fields])
    return merged.unionByName(later)


def late_days(events: DataFrame) -> DataFrame:
    """Distinct (host, activity_date) with an event that arrived after the midnight ending its day."""
    late = F.col("received_at") >= F.date_add(F.to_date("event_time"), 1).cast("timestamp_ntz")
    return events.filter(F.col("host").isNotNull() & late).select("host", F.to_date("event_time").alias("activity_date")).distinct()


def changed_arrays(stored: DataFrame, values: DataFrame) -> DataFrame:
    """Rows whose array ``values`` changes: the key, loaded_through, stored_array and metric_array.

    ``stored`` holds zero-rule arrays and the day that each is loaded through; ``values`` holds new values of single
    days with the same loaded_through. stored_array is null for a row that ``stored`` lacks.
    """
    key = ["host", "month_start", "metric_name"]
    days = values.withColumn("month_start", F.trunc("activity_date", "month")).groupBy(*key).agg(
        F.max("loaded_through").alias("loaded_through"),
        F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("activity_date"), "value"))).alias("days"),
    )
    old = stored.select(*key, F.col("metric_array").alias("stored_array"))
    every_day = F.sequence(F.lit(1), F.dayofmonth("loaded_through"))
    before = F.coalesce("stored_array", F.array().cast("array<int>"))
    value = lambda day: F.coalesce(F.try_element_at("days", day), F.get(before, day - 1), F.lit(0))
    new = days.join(old, key, "left").withColumn("metric_array", F.transform(every_day, value))
    return new.filter(~F.col("metric_array").eqNullSafe(F.col("stored_array"))).select(*key, "loaded_through", "stored_array", "metric_array")


def validate_monthly_arrays(reduced: DataFrame, through) -> DataFrame:
    """Violations in a zero-rule monthly array table, one row per (host, month_start, metric_name, violation).

    'duplicate_key' or 'null_key' for the (host, month_start, metric_name)
    key; 'wrong_length' when an array does not hold one element per day of
    the month up to ``through``; 'negative_value'; 'all_zero' for a row with
    no activity; 'visitors_exceed_hits' when a day's unique visitors exceed
    its hits. Empty for a table built by the stated rules.
    """
    through = as_date(through)
    key = ["host", "month_start", "metric_name"]
    n = F.least(F.dayofmonth(F.last_day("month_start")), F.datediff(F.lit(through), F.col("month_start")) + 1)
    per_key = F.count(F.lit(1)).over(Window.partitionBy(*key))
    checks = [
        ("duplicate_key", per_key > 1),
        ("null_key", F.col("host").isNull() | F.col("month_start").isNull() | F.col("metric_name").isNull()),
        ("wrong_length", F.size("metric_array") != n),
        ("negative_value", F.exists("metric_array", lambda v: v < 0)),
        ("all_zero", ~F.exists("metric_array", lambda v: v > 0)),
    ]
    flagged = reduced.select(*key, *[F.coalesce(ok, F.lit(False)).alias(f"_{name}") for name, ok in checks])
    flags = F.array(*[F.when(F.col(f"_{name}"), F.lit(name)) for name, _ in checks])
    row_level = flagged.select(*key, F.explode(F.filter(flags, lambda v: v.isNotNull())).alias("violation"))
    hits = reduced.filter(F.col("metric_name") == "hit_array").select("host", "month_start", F.col("metric_array").alias("_h"))
    visitors = reduced.filter(F.col("metric_name") == "unique_visitor").select("host", "month_start", F.col("metric_array").alias("_v"))
    paired = visitors.join(hits, ["host", "month_start"], "left").withColumn(
        "_h", F.coalesce(F.col("_h"), F.array().cast("array<int>"))
    )
    exceed = F.exists(F.arrays_zip("_v", "_h"), lambda z: z["_v"] > F.coalesce(z["_h"], F.lit(0)))
    over = paired.filter(exceed).select("host", "month_start", F.lit("unique_visitor").alias("metric_name"), F.lit("visitors_exceed_hits").alias("violation"))
    return row_level.unionByName(over).distinct()
