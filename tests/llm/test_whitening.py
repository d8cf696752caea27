"""Whitened vectors against numpy on exact whole numbers."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwright.llm.whitening import fixed_point, principal_axes, whiten

SCHEMA = "vec_id long, vector array<long>, n string, whitened int"


def test_whitened_vectors(spark):
    draw = np.random.default_rng(2)
    rows = np.round(draw.normal(size=(400, 12)) @ draw.normal(size=(12, 12)) * 20).astype(int) + 10_000_000
    rows[:, 5] = 7
    odd = [(-1, None, "x", 0), (-2, [1, None] * 6, "x", 0), (-3, [1, 2], "x", 0), (-4, [], "x", 0)]
    table = spark.createDataFrame([(i, r.tolist(), "x", 0) for i, r in enumerate(rows)] + odd, SCHEMA).repartition(5)
    got = whiten(table, 12).orderBy("vec_id").toPandas()
    assert got.vec_id.tolist() == list(range(400)) and set(got.n) == {400}
    sums = rows.sum(axis=0)
    assert [int(d) for d in got.deviation] == ((400 * rows - sums) ** 2).sum(axis=1).tolist()

    apart = rows - sums / 400
    values = np.linalg.eigvalsh(apart.T @ apart / 400)[::-1]
    assert np.allclose(np.array(got.explained[0], float), values / values.sum(), atol=1e-12)
    white = np.array(got.whitened.tolist(), float)
    assert np.isnan(white[:, 11]).all()
    white = white[:, :11]
    assert np.abs(white.T @ white / 400 - np.eye(11)).max() < 1e-9
    assert got.identity_error[0] < 1e-9
    # Distances within all components are those that the covariance gives.
    inverse = np.linalg.pinv(apart.T @ apart / 400, rcond=1e-12)
    assert np.allclose((white**2).sum(axis=1), np.einsum("ni,ij,nj->n", apart, inverse, apart))


def test_large_numbers_stay_exact(spark):
    rows = [[2**39 - 5, 1], [3 - 2**39, 2], [2**39 - 5, 1]]
    got = whiten(spark.createDataFrame([(i, r, "x", 0) for i, r in enumerate(rows)], SCHEMA)).orderBy("vec_id").collect()
    sums = [sum(c) for c in zip(*rows)]
    assert [int(r.deviation) for r in got] == [sum((3 * x - s) ** 2 for x, s in zip(row, sums)) for row in rows]


def test_no_vectors(spark):
    assert whiten(spark.createDataFrame([(1, None, "x", 0)], SCHEMA)).count() == 0
    one = whiten(spark.createDataFrame([(1, [4, 5], "x", 0)] * 2, SCHEMA)).collect()
    assert [r.whitened for r in one] == [[None, None]] * 2 and one[0].explained == [0.0, 0.0]


@pytest.mark.parametrize("gap", [1.0, 1e-6, 1e-9, 1e-13, 0.0])
def test_axes_of_close_eigenvalues(gap):
    """Three eigenvalues lie ``gap`` apart; single precision can't tell them apart."""
    draw = np.random.default_rng(5)
    turn = np.linalg.qr(draw.normal(size=(20, 20)))[0].astype(np.longdouble)
    for _ in range(3):
        turn = turn @ (1.5 * np.eye(20) - 0.5 * turn.T @ turn)
    values = np.concatenate(([5 + 2 * gap, 5 + gap, 5], np.linspace(3, 1e-3, 17))).astype(np.longdouble)
    found = principal_axes((turn * values) @ turn.T)
    assert np.allclose(found.values, values.astype(float), atol=1e-14)
    assert np.abs(found.vectors.T @ found.vectors - np.eye(20)).max() < 1e-14
    alike = np.abs(found.vectors.T @ turn.astype(float))
    assert np.abs(np.diag(alike)[3:] - 1).max() < 1e-13
    if gap > 1e-10:
        assert np.abs(np.diag(alike)[:3] - 1).max() < 1e-13


def test_fixed_point(spark):
    rows = [([0.5, -0.26, 1.0],), ([float("nan"), 1.0],), ([float("inf")],), ([None, 1.0],), (None,), ([1e30],), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(fixed_point(F.col("v"), 4).alias("x")).collect()
    assert [r.x for r in got] == [[2, -2, 4], None, None, None, None, None, []]
    assert Fraction(got[0].x[0], 4) == Fraction(1, 2)
