"""Validated loads: good rows to a partitioned table, the rest to quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first failed rule, null when every rule holds."""
    expr = F.lit(None).cast("string")
    for name, ok in reversed(list(rules)):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def split_quarantine(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows passing every rule and the rest with a ``reason`` column.

    A rule is ``(name, predicate)``; a null predicate counts as failed. The two
    outputs partition the input exactly: repeated rows stay repeated.
    """
    tagged = df.withColumn("_reason", _reason(rules))
    good = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def ingest(good: DataFrame, bad: DataFrame, table_path: str, quarantine_path: str, load: str, partition_by: Sequence[str]) -> None:
    """Add one load to the table at ``table_path``, and its rejects to ``quarantine_path``.

    Both are partitioned by ``load_id``, which ``load`` names, the table also by ``partition_by``. So
    other loads keep their rows, also of the same dates, and repeating a load replaces its own.

    Writing sorts the rows of each task by partition. So they are first dealt out by ``partition_by``, in tasks
    of limited size: Spark splits large partitions and joins small ones.
    """
    dealt = good.hint("rebalance", *partition_by)
    for rows, path, columns in ((dealt, table_path, partition_by), (bad, quarantine_path, ())):
        written = rows.withColumn("load_id", F.lit(load)).write.mode("overwrite")
        written.option("partitionOverwriteMode", "dynamic").partitionBy("load_id", *columns).parquet(path)


def replace_table(good: DataFrame, bad: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Replace a lookup table by the distinct rows of ``good``, and its rejects by ``bad``."""
    good.distinct().write.mode("overwrite").parquet(table_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
