"""Checks replacing primary keys and enumerated types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(cols: Sequence[str]) -> Column:
    expr = F.lit(False)
    for c in cols:
        expr = expr | F.col(c).isNull()
    return expr


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row or with a null part.

    Columns: the keys, ``row_count`` (rows, repeats included) and
    ``distinct_rows`` (distinct whole rows). Keys group null-safely. Exact
    copies are merged in a first aggregation on all columns, so a repeated
    hot key is reduced before it is shuffled on the key alone.
    """
    keys = list(keys)
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy(*keys).agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_key.filter((F.col("row_count") > 1) | any_null(keys))


def domain_violations(df: DataFrame, column: str, labels: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose non-null ``column`` is not exactly one of ``labels``."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(labels))).select(*keep, column)
