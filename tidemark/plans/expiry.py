"""Removal of personal data of users who have not been seen for long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import as_date
from tidemark.plans.state import read_stored, replace_table, scratch_folder, write_partitions


def _marked(rows: DataFrame, expired: DataFrame) -> DataFrame:
    """``rows`` with ``gone``: whether the row's user expires. Anonymous rows stay out of the join, where they share a key."""
    named = rows.filter(F.col("user_id").isNotNull()).join(expired.withColumn("gone", F.lit(True)), "user_id", "left")
    anonymous = rows.filter(F.col("user_id").isNull()).withColumn("gone", F.lit(False))
    return named.withColumn("gone", F.coalesce("gone", F.lit(False))).unionByName(anonymous)


def expire_users(spark: SparkSession, events: str, quarantine: str, date_lists: str, cutoff) -> DataFrame:
    """Forget all users without an event that arrived on or after the date ``cutoff``.

    Their rows in the stored events and the quarantine lose user_id and device_id and keep everything else; their rows
    in the date lists are deleted. Only partitions that hold such a user are written. Returns per date of the
    event time (null for the quarantine): row_count, expired_rows, users_before and users_after. Doing it again
    changes nothing.
    """
    tables = {path: table for path in (events, quarantine) if (table := read_stored(spark, path)) is not None}
    seen = [table.select("user_id", "received_at") for table in tables.values()]
    last = seen[0].unionByName(seen[1]) if len(seen) == 2 else seen[0]
    midnight = F.lit(as_date(cutoff)).cast("timestamp_ntz")
    quiet = last.filter("user_id is not null").groupBy("user_id").agg(F.max("received_at").alias("seen")).filter(F.col("seen") < midnight)
    # Written down first: once the events have changed, nothing shows any more who expired.
    folder = scratch_folder(spark, "expiry")
    quiet.select("user_id").write.parquet(f"{folder}/users")
    expired = spark.read.parquet(f"{folder}/users")

    for table in tables.values():
        users = _marked(table.groupBy(F.to_date("event_time").alias("activity_date"), "user_id").agg(F.count(F.lit(1)).alias("n")), expired)
        users.groupBy("activity_date").agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("gone"), F.col("n")).otherwise(0)).alias("expired_rows"),
            F.count("user_id").alias("users_before"),
            F.count(F.when(~F.col("gone"), F.col("user_id"))).alias("users_after"),
        ).write.mode("append").parquet(f"{folder}/report")

    if (lists := read_stored(spark, date_lists)) is not None:
        replace_table(lists.join(expired, "user_id", "left_anti"), date_lists, "user-dates", ["user_id"])
    for path, table in tables.items():
        parts = [name for name in ("load_id", "event_date") if name in table.columns]
        touched = table.join(expired, "user_id", "left_semi").select(*parts).distinct()
        rows = _marked(table.join(touched, parts, "left_semi"), expired)
        forget = {name: F.when(~F.col("gone"), F.col(name)) for name in ("user_id", "device_id")}
        write_partitions(rows.withColumns(forget).select(*table.columns), path, parts)
    return spark.read.parquet(f"{folder}/report")
