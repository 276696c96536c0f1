"""Deduplication on a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column | str] | None = None) -> DataFrame:
    """One whole input row per key; null key parts group together.

    The survivor is the row greatest in ``prefer`` (compared in order, nulls
    lowest), then in the remaining columns, so the choice is deterministic.
    It is computed as ``max`` of a struct, which Spark aggregates partially
    before the shuffle: a key holding a large share of all rows collapses on
    the map side instead of landing whole in one task as a window would.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    prefer = [F.col(p) if isinstance(p, str) else p for p in (prefer or [])]
    ranked = [p.alias(f"_prefer{i}") for i, p in enumerate(prefer)] + [F.col(c) for c in rest]
    best = df.groupBy(*keys).agg(F.max(F.struct(*ranked)).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col("_best")[c].alias(c) for c in rest]).select(*df.columns)
