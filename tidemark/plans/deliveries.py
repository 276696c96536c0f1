"""The event log as deliveries: all rows that arrived on one calendar date.

Events arrive late, so deliveries share event dates, and each one only adds rows. A load writes its deliveries' rows
to a folder of its own and then adds them to a log. Only the rows of a delivery's latest logged load count. So a load
that was stopped leaves nothing behind, the next one takes up the deliveries that are not logged, and loading one
again replaces its rows at once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.dates import as_date, in_days
from tidemark.plans.ingest_jobs import split_events
from tidemark.plans.state import read_stored, scratch_folder
from tidemark.sources.schemas import WEB_EVENTS
from tidemark.sources.tables import read_declared, table_path


class EventDeliveries:
    """Stored events by event date, a quarantine, and the log of deliveries, under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.events, self.quarantine, self.log = (f"{path.rstrip('/')}/{name}" for name in ("events", "quarantine", "deliveries"))

    def loads(self) -> DataFrame:
        """(delivery_date, load_id) of the load that counts for each delivery: a row per day."""
        log = read_stored(self.spark, self.log)
        if log is None:
            return self.spark.createDataFrame([], "delivery_date date, load_id string")
        return log.groupBy("delivery_date").agg(F.max("load_id").alias("load_id"))

    def load(self, events: DataFrame, through=None, again: bool = False) -> list[dt.date]:
        """Load the deliveries in ``events`` that are not logged yet, up to ``through``; returns their dates.

        With ``again``, logged ones are loaded anew. Rows with an event time are stored with all
        their columns, the others go to the quarantine with a reason.
        """
        arrived = events.select(F.to_date("received_at").alias("delivery_date")).distinct()
        if through is not None:
            arrived = arrived.filter(F.col("delivery_date") <= F.lit(as_date(through)))
        if not again:
            arrived = arrived.join(self.loads(), "delivery_date", "left_anti")
        days = sorted(row[0] for row in arrived.filter("delivery_date is not null").collect())
        if not days:
            return []
        # Later loads have greater names.
        load_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        dated = events.filter(in_days("received_at", days[0], days[-1])).withColumn("delivery_date", F.to_date("received_at"))
        rows = dated.filter(F.col("delivery_date").isin(days)).withColumn("load_id", F.lit(load_id))
        good, bad = split_events(rows)
        # Rebalancing gives each event date few files, and a date with many rows several tasks.
        good = good.withColumn("event_date", F.to_date("event_time")).hint("rebalance", "event_date")
        good.write.mode("append").partitionBy("load_id", "event_date").parquet(self.events)
        bad.write.mode("append").partitionBy("load_id").parquet(self.quarantine)
        self.spark.createDataFrame([(day, load_id) for day in days], "delivery_date date, load_id string").coalesce(1).write.mode("append").parquet(self.log)
        return days

    def _counted(self, path: str, also: str) -> DataFrame:
        """Rows of the loads that count; ``also`` is the column that this table has besides those of an event."""
        columns = StructType([*WEB_EVENTS.fields, *StructType.fromDDL(f"delivery_date date, {also}").fields])
        stored = read_stored(self.spark, path)
        if stored is None:
            return self.spark.createDataFrame([], columns)
        return stored.join(self.loads(), ["load_id", "delivery_date"], "left_semi").select(columns.fieldNames())

    def stored_events(self) -> DataFrame:
        """All events with an event time, delivery_date and event_date; a filter on event_date reads only that date."""
        return self._counted(self.events, "event_date date")

    def rejects(self) -> DataFrame:
        """All other rows, with delivery_date and reason."""
        return self._counted(self.quarantine, "reason string")

    def report(self) -> DataFrame:
        """row_count per delivery_date and event_date; event_date is null for rows in the quarantine."""
        rejects = self.rejects().select("delivery_date", F.lit(None).cast("date").alias("event_date"))
        both = self.stored_events().select("delivery_date", "event_date").unionByName(rejects)
        return both.groupBy("delivery_date", "event_date").agg(F.count(F.lit(1)).alias("row_count"))


def web_events_deliveries_load(spark: SparkSession, data_dir: str, first_run_through: str = "2023-02-15") -> DataFrame:
    """Load the event log in two runs, the second taking up where the first one ended, and count what is stored."""
    events = read_declared(spark, table_path(data_dir, "web_events"), WEB_EVENTS)
    store = EventDeliveries(spark, scratch_folder(spark, "event-deliveries"))
    store.load(events, first_run_through)
    store.load(events)
    return store.report()


WEB_EVENTS_DELIVERIES_LOAD_SQL = """
SELECT CAST(received_at AS DATE) AS delivery_date, CAST(event_time AS DATE) AS event_date, count(*) AS row_count
FROM web_events GROUP BY ALL"""
