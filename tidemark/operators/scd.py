"""Type 2 slowly changing dimension over yearly states.

A history row says that an actor held one (quality_class, is_active) state
from ``start_date`` through ``end_date``, both inclusive years. Rows are
stamped with ``current_year``, the year the history is valid as of; the
open row of an actor is the one ending on ``current_year``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.schemas import ACTORS_HISTORY_SCD

TRACKED = ("quality_class", "is_active")


def _same_state(a: str, b: str, tracked: Sequence[str]) -> Column:
    expr = F.lit(True)
    for c in tracked:
        expr = expr & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return expr


def _history_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in ACTORS_HISTORY_SCD.fields])


def scd2_backfill(
    states: DataFrame,
    as_of: int,
    key: str = "actorid",
    period: str = "current_year",
    tracked: Sequence[str] = TRACKED,
) -> DataFrame:
    """Collapse runs of equal tracked state into intervals, reading periods up to ``as_of``.

    ``states`` has one row per key and period (a snapshot table). States are
    compared null-safely with the previous period's, so a state that comes
    back after a change opens a new row. The lag, the running count of
    changes and the final grouping share one shuffle on ``key``.
    """
    w = Window.partitionBy(key).orderBy(period)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    flagged = states.filter(F.col(period) <= as_of).select(
        key, "actor", *tracked, period, F.when(F.lag(period).over(w).isNull() | changed, 1).otherwise(0).alias("_change")
    )
    runs = flagged.withColumn("_run", F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    hist = runs.groupBy(key, "_run").agg(
        F.max("actor").alias("actor"),
        *[F.first(c).alias(c) for c in tracked],
        F.min(period).alias("start_date"),
        F.max(period).alias("end_date"),
    )
    return _history_columns(hist.withColumn("current_year", F.lit(as_of)))


def scd2_step(history: DataFrame, snapshot: DataFrame, year: int, key: str = "actorid", tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Advance a history valid as of ``year - 1`` with the snapshot of ``year``.

    Closed rows (ending before ``year - 1``) pass through without a shuffle.
    Open rows meet the snapshot in one full outer join on ``key``: an equal
    state extends the row to ``year``; a changed state keeps the old row and
    adds a one-year row; a key only in the snapshot gets a one-year row; an
    open row whose key is missing from the snapshot is kept as it was. Every
    output row is stamped ``current_year = year``; the actor name comes from
    the snapshot when the actor is in it.
    """
    prev = year - 1
    closed = history.filter(F.col("end_date") < prev)
    open_rows = history.filter(F.col("end_date") >= prev).alias("h")
    snap = snapshot.filter(F.col("current_year") == year).select(key, "actor", *tracked).alias("s")
    joined = open_rows.join(snap, F.col(f"h.{key}") == F.col(f"s.{key}"), "full_outer")
    same = _same_state("h", "s", tracked)
    has_h = F.col(f"h.{key}").isNotNull()
    has_s = F.col(f"s.{key}").isNotNull()
    name = F.coalesce(F.col("s.actor"), F.col("h.actor"))
    old_row = F.struct(
        name.alias("actor"),
        *[F.col(f"h.{c}").alias(c) for c in tracked],
        F.col("h.start_date").alias("start_date"),
        F.when(has_s & same, F.lit(year)).otherwise(F.col("h.end_date")).alias("end_date"),
    )
    new_row = F.struct(
        name.alias("actor"),
        *[F.col(f"s.{c}").alias(c) for c in tracked],
        F.lit(year).alias("start_date"),
        F.lit(year).alias("end_date"),
    )
    rows = (
        F.when(has_h & has_s & ~same, F.array(old_row, new_row))
        .when(has_h, F.array(old_row))
        .otherwise(F.array(new_row))
    )
    advanced = joined.select(F.coalesce(F.col(f"h.{key}"), F.col(f"s.{key}")).alias(key), F.inline(rows))
    out = advanced.unionByName(closed.select(key, "actor", *tracked, "start_date", "end_date"))
    return _history_columns(out.withColumn("current_year", F.lit(year)))


def scd2_roll(
    history: DataFrame, states: DataFrame, after: int, through: int, key: str = "actorid", tracked: Sequence[str] = TRACKED
) -> DataFrame:
    """The histories as of every year after ``after`` through ``through``, in one job.

    Equal to applying :func:`scd2_step` year by year. Open rows of the
    history as of ``after`` seed each key's run detection, the yearly states
    of the later years follow, and every run is emitted once per later year
    it has begun by, ended at that year. Closed rows are repeated unchanged
    for each year. Rows carry ``current_year``.
    """
    years = F.sequence(F.lit(after + 1), F.lit(through))
    closed = history.filter(F.col("end_date") < after).select(
        key, "actor", *tracked, "start_date", "end_date", F.explode(years).alias("current_year")
    )
    seeds = history.filter(F.col("end_date") >= after).select(
        key, "actor", *tracked, F.col("start_date").alias("_start"), F.lit(after).alias("_period")
    )
    new = states.filter(F.col("current_year").between(after + 1, through)).select(
        key, "actor", *tracked, F.col("current_year").alias("_start"), F.col("current_year").alias("_period")
    )
    w = Window.partitionBy(key).orderBy("_period")
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    flagged = seeds.unionByName(new).withColumn("_change", F.when(F.lag("_period").over(w).isNull() | changed, 1).otherwise(0))
    runs = flagged.withColumn("_run", F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    grouped = runs.groupBy(key, "_run").agg(
        F.max_by("actor", "_period").alias("actor"),
        *[F.first(c).alias(c) for c in tracked],
        F.min("_start").alias("start_date"),
        F.min("_period").alias("_first"),
        F.max("_period").alias("_last"),
    )
    per_year = grouped.select(
        "*", F.explode(F.sequence(F.greatest(F.col("_first"), F.lit(after + 1)), F.lit(through))).alias("current_year")
    ).select(key, "actor", *tracked, "start_date", F.least("_last", "current_year").alias("end_date"), "current_year")
    return _history_columns(per_year.unionByName(closed))


def expand(history: DataFrame, key: str = "actorid", tracked: Sequence[str] = TRACKED) -> DataFrame:
    """One row per key and year inside each interval: the inverse of :func:`scd2_backfill`."""
    return history.select(
        key, F.explode(F.sequence(F.col("start_date"), F.col("end_date"))).alias("year"), *tracked
    )


def state_as_of(history: DataFrame, year: int, key: str = "actorid", tracked: Sequence[str] = TRACKED) -> DataFrame:
    """The row of each key whose interval contains ``year``."""
    return history.filter((F.col("start_date") <= year) & (F.col("end_date") >= year)).select(key, "actor", *tracked)


def current_state(history: DataFrame, key: str = "actorid", tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Open rows: those ending on the history's ``current_year``, with ``since_year``."""
    return history.filter(F.col("end_date") == F.col("current_year")).select(
        key, "actor", *tracked, F.col("start_date").alias("since_year")
    )


def validate_history(history: DataFrame, key: str = "actorid", tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Violations of the Type 2 invariants, one row per (key, start_date, violation).

    'duplicate_key', 'null_key', 'reversed', 'overlap' (starts on or before
    the previous row's end), 'gap' (starts more than a year after it),
    'unmerged' (directly follows a row with an equal state) and
    'future_end' (ends after current_year). Empty for a well-formed history.
    """
    w = Window.partitionBy(key).orderBy(F.col("start_date").asc_nulls_first(), F.col("end_date").asc_nulls_first())
    prev_end = F.lag("end_date").over(w)
    prev_same = F.lit(True)
    for c in tracked:
        prev_same = prev_same & F.col(c).eqNullSafe(F.lag(c).over(w))
    dup = F.count(F.lit(1)).over(Window.partitionBy(key, "start_date")) > 1
    checks = [
        ("duplicate_key", dup),
        ("null_key", F.col(key).isNull() | F.col("start_date").isNull()),
        ("reversed", F.col("start_date") > F.col("end_date")),
        ("overlap", prev_end.isNotNull() & (F.col("start_date") <= prev_end)),
        ("gap", prev_end.isNotNull() & (F.col("start_date") > prev_end + 1)),
        ("unmerged", prev_end.isNotNull() & (F.col("start_date") == prev_end + 1) & prev_same),
        ("future_end", F.col("end_date") > F.col("current_year")),
    ]
    flagged = history.select(key, "start_date", *[ok.alias(f"_{name}") for name, ok in checks])
    flags = F.array(*[F.when(F.col(f"_{name}"), F.lit(name)) for name, _ in checks])
    found = flagged.select(key, "start_date", F.explode(F.filter(flags, lambda v: v.isNotNull())).alias("violation"))
    return found.distinct()
