"""Whitening of embeddings: rotated and scaled so that their components are uncorrelated and have a variance of one.

Entries are counted in steps of 1/64, so equal vectors are found exactly and sums are exact. Equal vectors form one
group. Mean and covariance are taken over the groups, each weighing one or as many rows as it has; each group is
whitened once, and its result joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import add_fields, free_name, stored

STEPS = 64  # per unit
SHIFT = 1_000_000  # keeps usual entries positive
LARGEST = 2.0**24  # no embedding has larger entries, and sums over billions of them fit a long
RESULT = "n long, deviation long, whitened array<double>, explained array<double>, identity_error double"


def grid_vector(vector: Column) -> Column:
    """floor(64 * entry) + 1000000 of each entry; null for no vector, an empty one, or null, non-finite or huge entries."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    # nan counts as greater than all numbers, so it fails the test, too.
    sound = F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    steps = F.transform(entries, lambda c: F.floor(c * STEPS).cast("long") + F.lit(SHIFT).cast("long"))
    return F.when(sound & (F.size(vector) > 0), steps)


def _matrix(lists: pa.Array) -> np.ndarray:
    """A column of lists of one length, as a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _added(groups: DataFrame, vector: str, weight: str, product: Callable, kind: str) -> np.ndarray:
    """The sum of ``product(vectors, weights)`` over all batches of rows, as a flat array.

    Each task adds up its own batches and Spark adds up the tasks, so the driver receives one array, however many rows
    there are.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(product(_matrix(batch[0]), batch[1].to_numpy()) for batch in batches if len(batch))
        if np.ndim(total):
            cells = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "total"])

    parts = groups.select(vector, weight).mapInArrow(add, f"cell long, total {kind}")
    return parts.groupBy("cell").agg(F.sum("total").alias("total")).toPandas().sort_values("cell")["total"].to_numpy()


def _covariance(groups: DataFrame, vector: str, weight: str, n: int, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The weighted covariance with divisor ``n``; rows are centred before they are multiplied."""

    def multiply(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = centre(rows)
        return (centred * weights[:, None]).T @ centred

    cells = _added(groups, vector, weight, multiply, "double")
    return cells.reshape(round(len(cells) ** 0.5), -1) / n


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 16, by_rows: bool = False) -> DataFrame:
    """``vectors`` with n, deviation, whitened, explained and identity_error; these replace columns of the same name.

    n is the total weight of the groups: each counts once, or, with ``by_rows``, as often as it has rows. deviation is
    the squared distance from the mean times n squared, exact; null where it does not fit a long. whitened has up to
    ``components`` components by falling variance, explained their shares of the variance. identity_error says how far
    the covariance of the whitened groups is from the identity at most.

    Left out are rows without a vector, with an empty one, or with null, non-finite or huge entries; and, where lengths
    differ, all but those of the most common length (the greatest of several). Components that hold under a
    1,000,000,000,000th of the variance are rounding errors and left out as well: if all vectors are equal, whitened is
    empty and identity_error 0.
    """
    x, key, result = (free_name(vectors, name) for name in ("grid", "group_key", "result"))
    digest = lambda grid: F.unhex(F.sha2(F.array_join(grid.cast("array<string>"), ","), 256))
    gridded = vectors.withColumn(x, grid_vector(F.col(vector))).filter(F.col(x).isNotNull())
    groups = stored(gridded.groupBy(F.col(x).alias("x")).agg(F.count(F.lit(1)).alias("rows")), "vector-groups")
    weighed = groups.withColumn("weight", F.col("rows") if by_rows else F.lit(1).cast("long"))
    lengths = weighed.groupBy(F.size("x").alias("length")).agg(F.sum("rows").alias("rows"), F.sum("weight").alias("n"))
    usual = lengths.orderBy(F.desc("rows"), F.desc("length")).first()
    if usual is None:
        return add_fields(gridded.drop(x), F.lit(None).cast(f"struct<{RESULT.replace(' ', ':').replace(',:', ',')}>"), _names())

    n, weighed = usual["n"], weighed.filter(F.size("x") == usual["length"])
    sums = _added(weighed, "x", "weight", lambda rows, weights: weights @ rows, "long")
    whole, rest = sums // n, (sums % n) / n
    centre = lambda rows: (rows - whole) - rest
    variance, directions = np.linalg.eigh(_covariance(weighed, "x", "weight", n, centre))
    order = [i for i in np.argsort(-variance)[:components] if variance[i] > 1e-12 * variance.sum()]
    scaled = directions[:, order] / np.sqrt(variance[order])

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = _matrix(batch[0])
                centred = centre(rows)
                # Where the sum of squares fits a long, so do all differences, even if n * rows wraps around.
                fits = float(n) ** 2 * (centred**2).sum(axis=1) < 2.0**62
                deviation = pa.array(((n * rows - sums) ** 2).sum(axis=1), mask=~fits)
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(order))
                whitened = pa.ListArray.from_arrays(offsets, pa.array((centred @ scaled).ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, deviation, whitened], ["x", "weight", "deviation", "whitened"])

    shape = "x array<long>, weight long, deviation long, whitened array<double>"
    done = stored(weighed.select("x", "weight").mapInArrow(project, shape), "whitened-groups")
    error = 0.0
    if order:
        mean = _added(done, "whitened", "weight", lambda rows, weights: weights @ rows, "double") / n
        covariance = _covariance(done, "whitened", "weight", n, lambda rows: rows - mean)
        error = float(np.abs(covariance - np.eye(len(order))).max())
    explained = F.array(*[F.lit(float(variance[i] / variance.sum())) for i in order]).cast("array<double>")
    fields = [F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error")]
    by_group = done.select(digest(F.col("x")).alias(key), F.struct(*fields).alias(result))
    joined = gridded.withColumn(key, digest(F.col(x))).drop(x).join(by_group, key).drop(key)
    return add_fields(joined, F.col(result), _names()).drop(result)


def _names() -> list[str]:
    return [field.split()[0] for field in RESULT.split(", ")]
