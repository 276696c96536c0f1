"""Yearly scores and cumulative snapshots of actors.

A snapshot row holds, for one actor and year, every film entry so far
(earlier years first), the latest known quality class, whether the actor had
any film that year, and the name from the actor's first year. Snapshots are
built either one year at a time from the previous snapshot
(:func:`cumulative_step`) or for all years at once (:func:`cumulative_backfill`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.classes import AVERAGE_ABOVE, GOOD_ABOVE, STAR_ABOVE
from tidemark.sources.schemas import ACTORS, FILM_STAT


@dataclass(frozen=True)
class CumulativeSpec:
    """Columns and thresholds of a cumulative dimension; the defaults describe actors and films.

    ``item_fields`` are the fact columns kept in each entry, ``value`` and
    ``weight`` give the weighted score, and ``thresholds`` are strict lower
    bounds of the classes, best first, with ``lowest`` for the rest.
    """

    key: str = "actorid"
    name: str = "actor"
    period: str = "year"
    item_fields: tuple[tuple[str, str], ...] = (("film", "string"), ("votes", "int"), ("rating", "float"), ("filmid", "string"))
    value: str = "rating"
    weight: str = "votes"
    items: str = "films"
    snapshot_period: str = "current_year"
    thresholds: tuple[tuple[float, str], ...] = ((STAR_ABOVE, "star"), (GOOD_ABOVE, "good"), (AVERAGE_ABOVE, "average"))
    lowest: str = "bad"

    def entry(self) -> Column:
        """One fact as an entry struct, fields in declared order."""
        return F.struct(*[F.col(c).cast(t).alias(c) for c, t in self.item_fields])

    def entries_type(self) -> str:
        """DDL type of the entry list, e.g. ``array<struct<film:string,...>>``."""
        return "array<struct<" + ",".join(f"{c}:{t}" for c, t in self.item_fields) + ">>"

    def classify(self, score: Column) -> Column:
        expr = F.when(score.isNull(), F.lit(None).cast("string"))
        for bound, label in self.thresholds:
            expr = expr.when(score > bound, F.lit(label))
        return expr.otherwise(F.lit(self.lowest))

    def snapshot_columns(self) -> list[str]:
        return [self.name, self.key, self.items, "quality_class", "is_active", self.snapshot_period]


ACTOR_SPEC = CumulativeSpec()


def _typed(df: DataFrame, spec: CumulativeSpec) -> DataFrame:
    if spec == ACTOR_SPEC:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in ACTORS.fields])
    return df.select(*spec.snapshot_columns())


def actor_year_scores(facts: DataFrame, spec: CumulativeSpec = ACTOR_SPEC) -> DataFrame:
    """Per (key, period): distinct entries, weight total, weighted score and class.

    Columns: key, period, name (greatest name that period), entries (the
    period's distinct entry structs, sorted with nulls first), film_count,
    votes_total, score, quality_class.

    The score is ``sum(value * weight) / sum(weight)``: every row counts,
    repeats included; a row with a null value adds its weight to the divisor
    only. A zero or null divisor gives a null score and class.
    """
    k, y, v, wt = spec.key, spec.period, spec.value, spec.weight
    rated = F.when(F.col(v).isNotNull() & F.col(wt).isNotNull(), F.col(v).cast("double") * F.col(wt))
    grouped = facts.filter(F.col(y).isNotNull()).groupBy(k, y).agg(
        F.max(spec.name).alias(spec.name),
        F.array_sort(F.collect_set(spec.entry())).alias("entries"),
        F.sum(F.col(wt).cast("long")).alias("votes_total"),
        F.sum(rated).alias("_weighted"),
    )
    score = F.when(F.col("votes_total") != 0, F.col("_weighted") / F.col("votes_total"))
    return grouped.select(
        k,
        F.col(y).cast("int").alias(y),
        spec.name,
        "entries",
        F.size("entries").cast("long").alias("film_count"),
        "votes_total",
        score.alias("score"),
    ).withColumn("quality_class", spec.classify(F.col("score")))


def _yearly_runs(yearly: DataFrame, through: int, with_films: bool, spec: CumulativeSpec = ACTOR_SPEC) -> DataFrame:
    """Snapshot rows from per-period rows: one window per key, then fill idle periods.

    Each period row is followed by idle periods up to the key's next active
    one (or ``through``); those repeat its cumulative state with
    ``is_active`` false. No join is needed and the single shuffle is on the
    key.
    """
    k, y = spec.key, spec.period
    w = Window.partitionBy(k).orderBy(y)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [
        F.first(spec.name).over(running).alias(spec.name),
        k,
        F.last("quality_class", ignorenulls=True).over(running).alias("quality_class"),
        y,
        (F.coalesce(F.lead(y).over(w), F.lit(through + 1)) - 1).alias("_last"),
    ]
    if with_films:
        cols.insert(2, F.flatten(F.collect_list("entries").over(running)).alias(spec.items))
    runs = yearly.filter(F.col(y) <= through).select(*cols)
    out = runs.select("*", F.explode(F.sequence(F.col(y), F.col("_last"))).alias(spec.snapshot_period)).withColumn(
        "is_active", F.col(spec.snapshot_period) == F.col(y)
    )
    names = [spec.name, k] + ([spec.items] if with_films else []) + ["quality_class", "is_active", spec.snapshot_period]
    return out.select(*names)


def cumulative_backfill(facts: DataFrame, through: int, spec: CumulativeSpec = ACTOR_SPEC) -> DataFrame:
    """All snapshots from each key's first fact period through ``through``.

    Equal to folding :func:`cumulative_step` over every period, computed in
    one job. With the default spec the columns follow the ``actors`` table.
    """
    return _typed(_yearly_runs(actor_year_scores(facts, spec), through, True, spec), spec)


def year_states(facts: DataFrame, through: int, spec: CumulativeSpec = ACTOR_SPEC) -> DataFrame:
    """Snapshot rows without the entry lists: name, key, quality_class, is_active, snapshot period.

    The tracked state of every key and period, cheaper than
    :func:`cumulative_backfill` because no arrays are carried.
    """
    return _yearly_runs(actor_year_scores(facts, spec), through, False, spec)


def cumulative_step(prior: DataFrame, facts: DataFrame, year: int, spec: CumulativeSpec = ACTOR_SPEC) -> DataFrame:
    """The snapshot of ``year`` from the snapshot of ``year - 1`` and that period's facts.

    Idle keys are carried forward inactive; new keys start with the
    period's entries; returning keys append them, keep their first name and
    take the period's class when it is not null. An empty ``prior``
    bootstraps.
    """
    k = spec.key
    new = actor_year_scores(facts.filter(F.col(spec.period) == year), spec).alias("n")
    old = prior.filter(F.col(spec.snapshot_period) == year - 1).alias("o")
    empty = F.array().cast(spec.entries_type())
    joined = old.join(new, F.col(f"o.{k}") == F.col(f"n.{k}"), "full_outer")
    out = joined.select(
        F.coalesce(F.col(f"o.{spec.name}"), F.col(f"n.{spec.name}")).alias(spec.name),
        F.coalesce(F.col(f"o.{k}"), F.col(f"n.{k}")).alias(k),
        F.concat(F.coalesce(F.col(f"o.{spec.items}"), empty), F.coalesce(F.col("n.entries"), empty)).alias(spec.items),
        F.coalesce(F.col("n.quality_class"), F.col("o.quality_class")).alias("quality_class"),
        F.col(f"n.{k}").isNotNull().alias("is_active"),
        F.lit(year).cast("int").alias(spec.snapshot_period),
    )
    return _typed(out, spec)


def cumulative_extend(prior: DataFrame, facts: DataFrame, after: int, through: int, spec: CumulativeSpec = ACTOR_SPEC) -> DataFrame:
    """Snapshots of every period after ``after`` through ``through`` from the snapshot of ``after``.

    Equal to applying :func:`cumulative_step` period by period, computed in
    one job: each stored row seeds its key's window as a row of period
    ``after`` carrying the stored entries, class and name, followed by the
    new periods' rows.
    """
    k, y = spec.key, spec.period
    new = actor_year_scores(facts.filter(F.col(y).between(after + 1, through)), spec).select(
        k, y, spec.name, "entries", "quality_class"
    )
    seeds = prior.filter(F.col(spec.snapshot_period) == after).select(
        k, F.lit(after).cast("int").alias(y), spec.name, F.col(spec.items).alias("entries"), "quality_class"
    )
    snap = _yearly_runs(seeds.unionByName(new), through, True, spec).filter(F.col(spec.snapshot_period) > after)
    return _typed(snap, spec)


def empty_snapshot(spark) -> DataFrame:
    """An empty ``actors`` table, the state before the first year."""
    return spark.createDataFrame([], ACTORS)


__all__ = [
    "actor_year_scores",
    "cumulative_backfill",
    "cumulative_step",
    "cumulative_extend",
    "year_states",
    "empty_snapshot",
    "FILM_STAT",
]
