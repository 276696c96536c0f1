"""Continuous web event loads with Structured Streaming.

Two shapes:

* :func:`start_ingest` appends valid rows to a Parquet table partitioned by
  event_date and rejects to a quarantine, each through Spark's file sink,
  whose commit log makes the output exactly once across restarts.
* :class:`DayCloser` lands on-time rows (received at most 48 hours after
  their event time) in a table partitioned by (event_date, batch_id) from
  ``foreachBatch``, then advances derived tables for every day no on-time
  event can still reach: a day is complete once the stream has seen an
  arrival 48 hours after the day's end. Replaying a micro-batch after a
  restart rewrites the same landing partitions and the same derived
  partitions, so nothing is lost or counted twice. The landing table is the
  only state. Derived outputs read just the partitions of the days they
  close, and these are removed afterwards, so it holds open days only. What an
  earlier run has landed is left alone and no longer read once its day is
  closed; an expiry rule of the storage can remove it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import events as E
from tidemark.plans import web_jobs
from tidemark.plans.state import PeriodTable, read_stored, remove_folder, write_partitions
from tidemark.sources.ingest import split_quarantine
from tidemark.sources.schemas import WEB_EVENTS

LATENESS = dt.timedelta(hours=48)
ONE_DAY = dt.timedelta(days=1)


def on_time(df: DataFrame) -> DataFrame:
    """Rows with an event time that arrived at most 48 hours after it."""
    limit = F.col("event_time") + F.expr("INTERVAL 48 HOURS")
    return df.filter(F.col("event_time").isNotNull() & (F.col("received_at") <= limit))


def read_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Web event files under ``source`` as a stream with the declared schema, oldest files first."""
    reader = spark.readStream.schema(WEB_EVENTS).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def by_day(events: DataFrame) -> DataFrame:
    """``events`` dealt out by ``event_date``, in tasks of limited size.

    Writing to daily partitions sorts the rows of each task. Spark splits large days and joins
    small ones, so a task has as much to sort in a large batch as in a small one, and a day gets few files.
    """
    return events.hint("rebalance", "event_date")


def start_ingest(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str, files_per_trigger=None):
    """Start the ingest streams; returns the two running queries (rows, quarantine)."""
    good, bad = split_quarantine(read_stream(spark, source, files_per_trigger), [("missing event_time", F.col("event_time").isNotNull())])
    rows = (
        by_day(good.withColumn("event_date", F.to_date("event_time")))
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", table)
        .option("checkpointLocation", f"{checkpoint}/rows")
        .trigger(availableNow=True)
        .start()
    )
    rejects = (
        bad.writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    return rows, rejects


CLOCK = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("max_received", T.TimestampNTZType())])

# close(events_of_range, first_day, last_day) replaces the outputs of those days.
CloseRange = Callable[[DataFrame, dt.date, dt.date], None]


class DayCloser:
    """Lands on-time events and closes complete days in order with ``close``.

    ``root`` holds the landing table, a clock with the latest arrival so
    far and the derived tables' folders. ``close`` receives the landed
    events of the days being closed and must replace those days' outputs, so
    closing them again changes nothing; ``closed`` returns the last closed day.
    """

    def __init__(self, spark: SparkSession, root: str, close: CloseRange, closed: Callable[[], dt.date | None]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing = f"{self.root}/landing"
        self.clock = f"{self.root}/clock"
        self.close = close
        self.closed = closed
        self.first_batch: int | None = None  # of this run; batches from here on were landed by it

    def landed(self) -> DataFrame:
        """Landed events with their ``event_date`` and ``batch_id``; no rows if none are left."""
        columns = T.StructType([*WEB_EVENTS, T.StructField("event_date", T.DateType()), T.StructField("batch_id", T.LongType())])
        stored = read_stored(self.spark, self.landing)
        return self.spark.createDataFrame([], columns) if stored is None else stored.select(*columns.fieldNames())

    def _landed_bounds(self) -> tuple[dt.date | None, dt.date | None]:
        return tuple(self.landed().select(F.min("event_date"), F.max("event_date")).first())

    def _latest_arrival(self) -> dt.datetime | None:
        return _last_value(self.spark, self.clock, "max_received")()

    def _advance_clock(self, batch: DataFrame, batch_id: int) -> None:
        """Store the latest arrival up to this batch, then remove that of the batch before."""
        seen = [t for t in (batch.select(F.max("received_at")).first()[0], self._latest_arrival()) if t]
        write_partitions(self.spark.createDataFrame([(batch_id, max(seen, default=None))], CLOCK), self.clock, ["batch_id"])
        if batch_id > self.first_batch:
            remove_folder(self.spark, f"{self.clock}/batch_id={batch_id - 1}")

    def _remove_landed(self, first: dt.date, last: dt.date) -> None:
        """Remove what this run has landed for closed days."""
        if self.first_batch is None:
            return
        mine = self.landed().filter(F.col("event_date").between(F.lit(first), F.lit(last)) & (F.col("batch_id") >= self.first_batch))
        for day, batch_id in mine.select("event_date", "batch_id").distinct().collect():  # names of partitions, no events
            remove_folder(self.spark, f"{self.landing}/event_date={day}/batch_id={batch_id}")

    def _horizon(self) -> dt.date | None:
        """Last day that no on-time event can still reach, given the latest arrival seen."""
        latest = self._latest_arrival()
        return None if latest is None else (latest - LATENESS).date() - ONE_DAY

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch body: land the batch, record its latest arrival, close complete days.

        The source is read twice, which takes less time and memory than keeping a large batch.
        """
        if self.first_batch is None:
            self.first_batch = batch_id
        accepted = on_time(batch).withColumn("event_date", F.to_date("event_time")).withColumn("batch_id", F.lit(batch_id))
        write_partitions(by_day(accepted), self.landing, ["event_date", "batch_id"])
        self._advance_clock(batch, batch_id)
        self.close_through(self._horizon())

    def close_through(self, through: dt.date | None) -> None:
        """Close the days after the last closed one up to ``through`` in one step."""
        if through is None:
            return
        last = self.closed()
        first_landed, _ = self._landed_bounds()
        first = (last + ONE_DAY) if last else first_landed
        if first is None or first > through:
            return
        days = self.landed().filter(F.col("event_date").between(F.lit(first), F.lit(through)))
        self.close(days.select(*WEB_EVENTS.fieldNames()), first, through)
        self._remove_landed(first, through)

    def start(self, source: str, files_per_trigger: int | None = None, available_now: bool = True):
        """Start the stream; ``available_now`` processes what is there and stops."""
        writer = read_stream(self.spark, source, files_per_trigger).writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def flush(self) -> None:
        """Close every landed day as if the lateness allowance had passed; for the end of input."""
        _, last = self._landed_bounds()
        self.close_through(last)


MARK = T.StructType([T.StructField("day", T.DateType()), T.StructField("closed", T.BooleanType())])


def _mark(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> None:
    days = [(first + dt.timedelta(days=i), True) for i in range((last - first).days + 1)]
    write_partitions(spark.createDataFrame(days, MARK), path, ["day"])


def _last_value(spark: SparkSession, path: str, column: str) -> Callable[[], dt.date | None]:
    """The greatest value stored at ``path``; none if nothing is stored there yet."""

    def closed():
        stored = read_stored(spark, path)
        return None if stored is None else stored.select(F.max(column)).first()[0]

    return closed


def _last_period(table: PeriodTable) -> Callable[[], dt.date | None]:
    return lambda: max(table.periods(), default=None)


def dedup_closer(spark: SparkSession, root: str) -> tuple[DayCloser, str]:
    """Deduplicated keys: the earliest-received row's user (smallest at a tie, nulls last)."""
    out, marks = f"{root.rstrip('/')}/dedup", f"{root.rstrip('/')}/closed"

    def close(events: DataFrame, first: dt.date, last: dt.date) -> None:
        keyed = events.filter(F.col("host").isNotNull())
        earliest = F.min(F.struct("received_at", F.col("user_id").isNull().alias("_anon"), "user_id"))
        keys = keyed.groupBy(*E.KEY).agg(earliest.alias("_f"), F.min("received_at").alias("first_received_at"))
        rows = keys.select(*E.KEY, F.col("_f.user_id").alias("user_id"), "first_received_at", F.to_date("event_time").alias("event_date"))
        write_partitions(rows, out, ["event_date"])
        _mark(spark, marks, first, last)

    return DayCloser(spark, root, close, _last_value(spark, marks, "day")), out


def daily_metrics_closer(spark: SparkSession, root: str) -> tuple[DayCloser, str]:
    """Per (host, activity_date): hits and visitors, written once the day is complete."""
    out, marks = f"{root.rstrip('/')}/daily", f"{root.rstrip('/')}/closed"

    def close(events: DataFrame, first: dt.date, last: dt.date) -> None:
        write_partitions(E.daily_host_metrics(events).select("host", "activity_date", "hits", "visitors"), out, ["activity_date"])
        _mark(spark, marks, first, last)

    return DayCloser(spark, root, close, _last_value(spark, marks, "day")), out


def reduced_closer(spark: SparkSession, root: str) -> tuple[DayCloser, web_jobs.ReducedStore]:
    """Monthly hit and visitor arrays, zero on quiet days, upserted as days close."""
    store = web_jobs.ReducedStore(spark, f"{root.rstrip('/')}/reduced")

    def close(events: DataFrame, first: dt.date, last: dt.date) -> None:
        if not store.loaded_days("hit_array"):
            store.backfill(events, first, last)
        else:
            store.catch_up(events, last)

    def closed():
        days = store.loaded_days("hit_array")
        return days[-1] if days else None

    return DayCloser(spark, root, close, closed), store


def host_dates_closer(spark: SparkSession, root: str) -> tuple[DayCloser, str]:
    """Cumulative host date lists, one partition per closed day."""
    path = f"{root.rstrip('/')}/hosts"

    def close(events: DataFrame, first: dt.date, last: dt.date) -> None:
        if not web_jobs.host_dates_table(spark, path).periods():
            web_jobs.backfill_host_dates(spark, events, path, first, last)
        else:
            web_jobs.catch_up_host_dates(spark, events, path, last)

    return DayCloser(spark, root, close, _last_period(web_jobs.host_dates_table(spark, path))), path


def user_dates_closer(spark: SparkSession, root: str, devices: DataFrame) -> tuple[DayCloser, str]:
    """Per-user browser date lists against a static device lookup, one snapshot per closed range."""
    path = f"{root.rstrip('/')}/user_dates"

    def close(events: DataFrame, first: dt.date, last: dt.date) -> None:
        web_jobs.extend_user_dates(spark, events, devices, path, first, last)

    return DayCloser(spark, root, close, _last_period(web_jobs.user_dates_table(spark, path))), path
