"""Upsert of one DataFrame into another on a key, for tables without MERGE."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str], set_cols: Sequence[str]) -> DataFrame:
    """``target`` with ``updates`` applied: new keys inserted, ``set_cols`` replaced on a match.

    Other columns of matched rows and all unmatched target rows stay as they
    are. A match marker, not a null test, decides which side wins, so an
    update that sets a column to null still replaces it. ``updates`` must
    hold at most one row per key. One full outer join on ``keys``.
    """
    keys, set_cols = list(keys), list(set_cols)
    t = target.alias("t")
    u = updates.select(*keys, *set_cols).withColumn("_matched", F.lit(True)).alias("u")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}").eqNullSafe(F.col(f"u.{k}"))
        cond = c if cond is None else cond & c
    joined = t.join(u, cond, "full_outer")
    hit = F.col("u._matched").isNotNull()
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.when(hit, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in set_cols:
            cols.append(F.when(hit, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    return joined.select(*cols)
