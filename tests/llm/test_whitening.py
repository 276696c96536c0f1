"""Whitening against a plain computation with exact sums."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from tidemark.llm import whitening


def made_up(seed: int, rows: int, size: int) -> list[list[float]]:
    draw = random.Random(seed)
    mix = [[draw.gauss(0, 1) for _ in range(size)] for _ in range(size)]
    return [[sum(draw.gauss(0, 1) * m for m in line) / size for line in mix] for _ in range(rows)]


@pytest.mark.parametrize("by_rows", [False, True])
def test_against_a_plain_computation(spark, by_rows):
    vectors = made_up(1, 150, 6)
    vectors += vectors[:40] + [vectors[0]] * 60
    rows = [(i, v, "x", 0) for i, v in enumerate(vectors)]
    odd = [(900, None, "x", 0), (901, [0.1, None, 0.2, 0.3, 0.1, 0.5], "x", 0), (902, [math.nan] * 6, "x", 0), (903, [math.inf] * 6, "x", 0), (904, [], "x", 0), (905, [1.0] * 3, "x", 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, Whitened string, n int")
    found = {r["vec_id"]: r for r in whitening.whiten(df, components=4, by_rows=by_rows).collect()}
    assert set(found) == set(range(len(vectors)))

    grid = [tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v) for v in vectors]
    fit = grid if by_rows else sorted(set(grid))
    n, sums = len(fit), [sum(column) for column in zip(*fit, strict=True)]
    centred = np.array([[float(x - Fraction(s, n)) for x, s in zip(row, sums, strict=True)] for row in fit])
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    for i, row in enumerate(grid):
        r = found[i]
        assert (r["n"], r["deviation"]) == (n, sum((n * x - s) ** 2 for x, s in zip(row, sums, strict=True)))
        own = np.array([float(x - Fraction(s, n)) for x, s in zip(row, sums, strict=True)])
        expected = own @ directions[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
        assert np.allclose(np.abs(r["whitened"]), np.abs(expected), atol=1e-9)
        assert np.allclose(r["explained"], variance[::-1][:4] / variance.sum(), rtol=1e-9)
        assert r["identity_error"] < 1e-9


def test_vectors_without_variance(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5]), (None, [0.5, 0.5])], "vec_id long, embedding array<float>")
    found = whitening.whiten(df).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["identity_error"]) for r in found] == [(1, 0, [], 0.0)] * 3
    line = spark.createDataFrame([(i, [i / 4, 1.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert {len(r["whitened"]) for r in whitening.whiten(line).collect()} == {1}
    nothing = whitening.whiten(df.where("false"))
    assert nothing.count() == 0 and nothing.columns == whitening.whiten(df).columns
