"""Daily web jobs: host date lists, monthly metric arrays and user date lists.

State layout under caller-given paths:

* host date lists: one partition per ``cur_date``, every known host in each;
* monthly arrays: data partitioned by (metric_name, month_start,
  loaded_through), each partition the month's rows after loading that day,
  plus an append-only load log with one row per load (metric_name and the
  range of days it covered). The log tells a day that loaded no rows from a
  day never loaded; a repeated entry after a rerun is harmless. The current
  table is, per metric and month, the partition of its latest loaded day;
* user date lists: one partition per ``snapshot_date`` (last day included).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import as_date, in_days
from tidemark.operators import host_dates, monthly_arrays, user_activity
from tidemark.operators.upsert import upsert
from tidemark.plans.state import MissingState, PeriodTable, read_stored, replace_table, scratch_folder, write_partitions
from tidemark.sources.schemas import HOST_ACTIVITY_REDUCED, HOSTS_CUMULATED, USER_DEVICES_CUMULATED

ONE_DAY = dt.timedelta(days=1)


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


# Host date lists ------------------------------------------------------------


def host_dates_table(spark: SparkSession, path: str) -> PeriodTable:
    return PeriodTable(spark, path, "cur_date", HOSTS_CUMULATED.fieldNames())


def backfill_host_dates(spark: SparkSession, events: DataFrame, path: str, start, through) -> None:
    """Write every daily snapshot from ``start`` through ``through`` in one job."""
    days = _days(as_date(start), as_date(through))
    host_dates_table(spark, path).write(host_dates.hosts_cumulated_backfill(events, start, through), days)


def load_host_dates(spark: SparkSession, events: DataFrame, path: str, day, bootstrap: bool = False) -> DataFrame:
    """Advance the host date lists to ``day`` from the stored previous day; returns ``day``'s rows."""
    day = as_date(day)
    table = host_dates_table(spark, path)
    prior = table.previous(day, day - ONE_DAY, bootstrap, spark.createDataFrame([], HOSTS_CUMULATED))
    table.write(host_dates.hosts_cumulated_step(prior, events, day), [day])
    return table.read(day)


def catch_up_host_dates(spark: SparkSession, events: DataFrame, path: str, through) -> DataFrame:
    """Load every day up to ``through`` that is not completed; returns these days' rows.

    They are computed in one job, from the lists of the day before the first of them, so the
    events are scanned once. Days that an interrupted run left out are not in the log of completed
    ones, wherever they lie, and the next run loads exactly those.
    """
    table = host_dates_table(spark, path)
    if missing := table.missing(as_date(through)):
        last = missing[0] - ONE_DAY
        new = host_dates.hosts_cumulated_extend(table.read(last), events, last, missing[-1])
        table.write(new.filter(F.col("cur_date").isin(missing)), missing)
    return table.read_all(missing)


# Monthly arrays -------------------------------------------------------------

LOG_SCHEMA = T.StructType(
    [
        T.StructField("metric_name", T.StringType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("last_day", T.DateType()),
    ]
)


class ReducedStore:
    """The host_activity_reduced table with per-day versions and a load log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.data = f"{path.rstrip('/')}/data"
        self.log = f"{path.rstrip('/')}/loads"

    def loaded_days(self, metric: str) -> list[dt.date]:
        """Days loaded for ``metric``, ascending; the log holds one small row per load."""
        log = read_stored(self.spark, self.log)
        if log is None:
            return []
        days = set()
        for r in log.filter(F.col("metric_name") == metric).collect():
            days.update(_days(r.first_day, r.last_day))
        return sorted(days)

    def _versions(self, metrics: list[str], month: dt.date, day: dt.date) -> DataFrame:
        """Rows of ``metrics`` for ``month`` as stored after loading ``day``."""
        data = read_stored(self.spark, self.data)
        if data is None:
            return self.spark.createDataFrame([], HOST_ACTIVITY_REDUCED)
        part = data.filter(
            F.col("metric_name").isin(metrics) & (F.col("month_start") == F.lit(month)) & (F.col("loaded_through") == F.lit(day))
        )
        return part.select(*HOST_ACTIVITY_REDUCED.fieldNames())

    def _version(self, metric: str, month: dt.date, day: dt.date) -> DataFrame:
        return self._versions([metric], month, day)

    def _record(self, rows: DataFrame, metrics: list[str], days: list[dt.date]) -> None:
        """Write ``rows`` (stamped with loaded_through) and log ``days`` for each of ``metrics``."""
        stamped = rows.filter(F.col("metric_name").isin(metrics)).select(*HOST_ACTIVITY_REDUCED.fieldNames(), "loaded_through")
        write_partitions(stamped, self.data, ["metric_name", "month_start", "loaded_through"])
        entries = self.spark.createDataFrame([(m, min(days), max(days)) for m in metrics], LOG_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(self.log)

    def _state_before(self, metric: str, month: dt.date, day: dt.date, gap: str) -> DataFrame:
        """The month's rows as they were before ``day``, which may have been loaded together with later days.

        Arrays with a zero for each quiet day can be cut to the days before. Without those zeros
        they can't, and the job refuses to go on.
        """
        before = day - ONE_DAY
        stored = self.spark.read.option("basePath", self.data).parquet(self.data).filter(
            (F.col("metric_name") == metric) & (F.col("month_start") == F.lit(month)) & (F.col("loaded_through") >= F.lit(before))
        )
        version = stored.agg(F.min("loaded_through")).first()[0]
        if version is None or version == before:
            return self._version(metric, month, before)
        if gap != "zero":
            raise MissingState(f"{metric} is stored as of {version}, not {before}; reload the month from its start")
        cut = self._version(metric, month, version).withColumn("metric_array", F.slice("metric_array", 1, before.day))
        return cut.filter(F.exists("metric_array", lambda n: n > 0))

    def load_day(self, events: DataFrame, day, metric: str, gap: str = "zero", bootstrap: bool = False) -> DataFrame:
        """Load ``day`` for ``metric``: an upsert of the month's rows, stored as the day's version."""
        day = as_date(day)
        month = day.replace(day=1)
        if day.day == 1:
            prior = self.spark.createDataFrame([], HOST_ACTIVITY_REDUCED)
        elif day - ONE_DAY in self.loaded_days(metric):
            prior = self._state_before(metric, month, day, gap)
        elif bootstrap:
            prior = self.spark.createDataFrame([], HOST_ACTIVITY_REDUCED)
        else:
            raise MissingState(f"{metric} was not loaded for {day - ONE_DAY}; pass bootstrap=True to start the month empty")
        rows = monthly_arrays.monthly_array_step(prior, events, day, metric, gap)
        self._record(rows.withColumn("loaded_through", F.lit(day)), [metric], [day])
        return self._version(metric, month, day)

    def backfill(self, events: DataFrame, start, through, gap: str = "zero") -> None:
        """Store the table as loaded day by day from ``start`` through ``through``, in one job."""
        start, through = as_date(start), as_date(through)
        rows = monthly_arrays.monthly_array_backfill(events, start, through, gap)
        version = F.least(F.last_day("month_start"), F.lit(through))
        self._record(rows.withColumn("loaded_through", version), list(monthly_arrays.METRICS), _days(start, through))

    def catch_up(self, events: DataFrame, through, gap: str = "zero") -> None:
        """Load every day up to ``through`` from each metric's first day on that is not in the log.

        Metrics that lack days from the same one on are advanced together: one job computes
        the month versions that day-by-day loads would end with, and logs the covered days after
        their rows are written.
        """
        through = as_date(through)
        by_last: dict[dt.date, list[str]] = {}
        for metric in monthly_arrays.METRICS:
            done = self.loaded_days(metric)
            if not done:
                raise MissingState(f"{metric} has no loaded day to continue from")
            if missing := sorted(set(_days(done[0], through)).difference(done)):
                by_last.setdefault(missing[0] - ONE_DAY, []).append(metric)
        for last, metrics in by_last.items():
            month = last.replace(day=1)
            prior = self._versions(metrics, month, last)
            rows = monthly_arrays.monthly_array_extend(prior, events, last, through, gap)
            version = F.least(F.last_day("month_start"), F.lit(through))
            self._record(rows.withColumn("loaded_through", version), metrics, _days(last + ONE_DAY, through))

    def versions(self) -> DataFrame:
        """(metric_name, month_start, loaded_through) of the current version of every metric and month."""
        latest = {}
        for metric in monthly_arrays.METRICS:
            for day in self.loaded_days(metric):
                key = (metric, day.replace(day=1))
                latest[key] = max(latest.get(key, day), day)
        rows = [(*key, day) for key, day in latest.items()]
        return self.spark.createDataFrame(rows, "metric_name string, month_start date, loaded_through date")

    def _current(self) -> DataFrame:
        """The current table, with the day that each row is loaded through."""
        data = read_stored(self.spark, self.data)
        if data is None:
            return self.spark.createDataFrame([], HOST_ACTIVITY_REDUCED).withColumn("loaded_through", F.lit(None).cast("date"))
        wanted = F.lit(False)
        for metric, month, day in self.versions().collect():
            wanted |= (F.col("metric_name") == metric) & (F.col("month_start") == F.lit(month)) & (F.col("loaded_through") == F.lit(day))
        return data.filter(wanted).select(*HOST_ACTIVITY_REDUCED.fieldNames(), "loaded_through")

    def current(self) -> DataFrame:
        """The table as of the latest load: per metric and month, its latest version."""
        return self._current().drop("loaded_through")

    def correct(self, events: DataFrame, arrived_from=None) -> DataFrame:
        """Bring events that arrived after their day was loaded into the current rows; returns the changed ones.

        Only hosts and days that a late event belongs to are computed again, from all of their events, and only rows
        whose array differs afterwards are replaced or added. Columns are those of the table and stored_array, the
        array before, null for an added row. ``arrived_from`` limits the search to events that arrived on or after that
        date, for a job that runs every night. Doing it again finds nothing to change. Needs arrays with a zero for
        each quiet day.
        """
        versions = self.versions()
        span = versions.agg(F.min("month_start"), F.max("loaded_through")).first()
        if span[0] is None:
            raise MissingState(f"{self.data} holds no loaded day to correct")
        loaded = events.filter(in_days("event_time", *span))
        new = loaded if arrived_from is None else loaded.filter(F.col("received_at") >= F.lit(as_date(arrived_from)).cast("timestamp_ntz"))
        affected = loaded.withColumn("activity_date", F.to_date("event_time")).join(
            monthly_arrays.late_days(new), ["host", "activity_date"], "left_semi"
        )
        values = monthly_arrays.daily_metric_values(affected.drop("activity_date"), *span).withColumn("month_start", F.trunc("activity_date", "month"))
        values = values.join(versions, ["metric_name", "month_start"]).filter(F.col("activity_date") <= F.col("loaded_through"))
        # Kept as the result: once they are stored, the table no longer shows what was there before.
        found = scratch_folder(self.spark, "late-corrections")
        monthly_arrays.changed_arrays(self._current(), values).write.parquet(found)
        changes = self.spark.read.parquet(found)
        touched = changes.select("metric_name", "month_start").distinct()
        key = ["host", "month_start", "metric_name"]
        before = self._current().join(touched, ["metric_name", "month_start"], "left_semi").select(*key, "metric_array", "loaded_through")
        after = upsert(before, changes, key, ["metric_array", "loaded_through"])
        write_partitions(after, self.data, ["metric_name", "month_start", "loaded_through"])
        return changes.select(*key, "stored_array", "metric_array")


def daily_host_load(spark: SparkSession, events: DataFrame, host_dates_path: str, reduced_path: str, day) -> DataFrame:
    """The daily web job: advance the host date lists and both monthly arrays to ``day``.

    Returns the month's rows of the monthly array table after the load.
    Every write replaces the day's partitions, so re-running a day changes
    nothing.
    """
    day = as_date(day)
    load_host_dates(spark, events, host_dates_path, day)
    store = ReducedStore(spark, reduced_path)
    for metric in monthly_arrays.METRICS:
        store.load_day(events, day, metric, "zero")
    return store.current().filter(F.col("month_start") == F.lit(day.replace(day=1)))


# User date lists ------------------------------------------------------------


def user_dates_table(spark: SparkSession, path: str) -> PeriodTable:
    return PeriodTable(spark, path, "snapshot_date", USER_DEVICES_CUMULATED.fieldNames() + ["snapshot_date"])


def rebuild_user_dates(spark: SparkSession, events: DataFrame, devices: DataFrame, path: str, through) -> None:
    """Store the full rebuild over events up to and including ``through`` as its snapshot."""
    through = as_date(through)
    upto = events.filter(F.to_date("event_time") <= F.lit(through))
    state = user_activity.user_devices_datelist(upto, devices).withColumn("snapshot_date", F.lit(through))
    user_dates_table(spark, path).write(state, [through])


def load_user_dates(
    spark: SparkSession, events: DataFrame, devices: DataFrame, path: str, day, bootstrap: bool = False
) -> DataFrame:
    """Advance the stored per-user browser date lists by ``day``; returns the new state."""
    day = as_date(day)
    table = user_dates_table(spark, path)
    prior = table.previous(day, day - ONE_DAY, bootstrap, spark.createDataFrame([], USER_DEVICES_CUMULATED))
    state = user_activity.user_devices_datelist_step(prior, events, devices, day)
    table.write(state.withColumn("snapshot_date", F.lit(day)), [day])
    return table.read(day).select(*USER_DEVICES_CUMULATED.fieldNames())


def extend_user_dates(spark: SparkSession, events: DataFrame, devices: DataFrame, path: str, first, last) -> DataFrame:
    """Add the matched events of ``first`` to ``last`` to the latest stored snapshot before them.

    Stores the result as the snapshot of ``last``; with no stored snapshot
    the state starts empty. Returns the new state.
    """
    first, last = as_date(first), as_date(last)
    table = user_dates_table(spark, path)
    stored = [d for d in table.periods() if d < first]
    if stored:
        prior = table.read(stored[-1]).select(*USER_DEVICES_CUMULATED.fieldNames())
    else:
        prior = spark.createDataFrame([], USER_DEVICES_CUMULATED)
    old = prior.select("user_id", F.explode("device_activity_datelist").alias("browser_type", "_d")).select(
        "user_id", "browser_type", F.explode("_d").alias("activity_date")
    )
    fresh = user_activity.user_browser_dates(events.filter(in_days("event_time", first, last)), devices)
    state = user_activity.datelist_from_pairs(old.unionByName(fresh).distinct())
    table.write(state.withColumn("snapshot_date", F.lit(last)), [last])
    return table.read(last).select(*USER_DEVICES_CUMULATED.fieldNames())


def monthly_user_load(spark: SparkSession, events: DataFrame, devices: DataFrame, path: str, month) -> DataFrame:
    """The monthly user job: rebuild the date lists at ``path`` as a whole, then read ``month``'s activity from them.

    The new table replaces the old one only once all of it is there and no user_id is null or held twice.
    Returns one row per user and browser active in the month: mask, whose bit d - 1 marks day d, and active_days.
    """
    stored = replace_table(user_activity.user_devices_datelist(events, devices), path, "user-dates", ["user_id"])
    masks = user_activity.datelist_int(stored, month).select("user_id", F.explode("datelist_int").alias("browser_type", "mask"))
    return masks.withColumn("active_days", F.bit_count("mask").cast("int"))
