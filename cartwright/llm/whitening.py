"""Whiten vectors: turn and scale them so that their components are uncorrelated with variance one.

Vectors come as whole numbers, which makes every sum exact: it does not matter how rows are dealt
to tasks or which task runs twice. Tasks subtract a common centre before they multiply, so that
vectors far from zero lose no digits, and only sums over all rows leave them.

The axes are the eigenvectors of the covariance. They are first found in single precision and then
refined by matrix products in a higher one (Ogita and Aishima, 2018). That step divides by the distance of two
eigenvalues, so it can't tell apart those that lie closer than the errors left. Such a cluster is
solved by itself: the covariance is restricted to the cluster's axes, shifted by its mean
eigenvalue, and the small matrix that remains gives the turn within the cluster (part II, 2019).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.staging import staged

COMPONENTS = 32
#: Entries of a vector stay below this, so that their sums over billions of rows fit.
LARGEST = 2**40
#: Refinement doubles the number of right digits each time; single precision needs three steps.
MOST_STEPS = 12


def fixed_point(vector: Column, scale: float) -> Column:
    """A vector's entries as whole multiples of 1 / ``scale``, rounded down; null without a vector or with entries that are null, not finite or too large."""
    entries = F.transform(vector, lambda c: c.cast("double") * scale)
    return F.when(F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))), F.transform(entries, lambda c: F.floor(c)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sums(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size, np.int64)
    for batch in batches:
        total += _matrix(batch["vector"], size).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["i", "total"])


def _products(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of the products of each two entries, less their ``centre``."""
    i, j = np.triu_indices(len(centre))
    total = np.zeros((len(centre), len(centre)))
    for batch in batches:
        apart = (_matrix(batch["vector"], len(centre)) - centre).astype(np.float64)
        total += apart.T @ apart
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "total"])


def _added(parts: DataFrame, *keys: str) -> dict[tuple, int]:
    """Sums of ``total``, exact as long as the parts are."""
    rows = parts.groupBy(*keys).agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    return {tuple(row[k] for k in keys): int(row["total"]) for row in rows}


class Axes(NamedTuple):
    """Eigenvalues in falling order, and the unit eigenvectors as columns."""

    values: np.ndarray
    vectors: np.ndarray


def _clusters(values: np.ndarray, apart: float) -> list[np.ndarray]:
    """Numbers of the values that lie no further than ``apart`` from the next, for groups of two or more."""
    order = np.argsort(-values)
    cuts = np.flatnonzero(-np.diff(values[order]) > apart) + 1
    return [part for part in np.split(order, cuts) if len(part) > 1]


def principal_axes(matrix: np.ndarray) -> Axes:
    """Eigenvectors of a symmetric matrix of extended precision, right to double precision.

    Eigenvalues that are equal have no axes of their own; any that span the same space are returned.
    """
    matrix = matrix.astype(np.longdouble)
    size, scale = len(matrix), float(np.abs(matrix).max(initial=0))
    if not scale:
        return Axes(np.zeros(size), np.eye(size))
    matrix = matrix / scale
    axes = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    norm, unit, solved = float(np.linalg.norm(matrix.astype(float), 2)), np.eye(size), False
    for _ in range(MOST_STEPS):
        lean = unit - axes.T @ axes
        seen = axes.T @ matrix @ axes
        # Rounding that differs on the two sides would be divided by small gaps, and the axes would no longer be at right angles.
        seen = (seen + seen.T) / 2
        values = np.diag(seen) / (1 - np.diag(lean))
        off = float(np.linalg.norm((seen - np.diag(values)).astype(float), 2))
        apart = 2 * (off + norm * float(np.linalg.norm(lean.astype(float), 2)))
        if apart < 1e-17 * size * norm:
            break
        gaps = values[None, :] - values[:, None]
        clear = np.abs(gaps) > apart
        turn = np.where(clear, (seen + values[None, :] * lean) / np.where(clear, gaps, 1), lean / 2)
        axes = axes + axes @ turn
        for part in _clusters(values, apart):
            inner = axes[:, part]
            shift = np.eye(size) * values[part].mean()
            small = (inner.T @ (matrix - shift) @ inner).astype(float)
            axes[:, part] = inner @ np.linalg.eigh((small + small.T) / 2)[1]
    values = np.diag(axes.T @ matrix @ axes) / (axes**2).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return Axes((values[order] * scale).astype(float), axes[:, order].astype(float))


def _whitened(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, turn: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = _matrix(batch["vector"], len(sums))
        # Python's own numbers take over where 64 bits are too few.
        apart = (rows if n * LARGEST < 2**62 or n * int(np.abs(rows).max(initial=0)) < 2**62 else rows.astype(object)) * n - sums
        exact = apart if len(sums) * int(np.abs(apart).max(initial=0)) ** 2 < 2**63 else apart.astype(object)
        deviation = pa.array([d if d < 10**38 else None for d in (exact**2).sum(axis=1).tolist()], pa.decimal128(38, 0))
        found = (apart / n).astype(float) @ turn
        offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * turn.shape[1])
        rows = pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))
        yield pa.RecordBatch.from_arrays([batch["vec_id"], deviation, rows], ["vec_id", "deviation", "vector"])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vectors`` (``vec_id``, ``vector`` of whole numbers) along their first ``components`` axes, each scaled to variance one.

    Returns vec_id, n (vectors used), deviation (summed squares of n times the distance from the
    mean, exact), whitened and explained (an entry per component, by falling variance: the
    vector's coordinate, and the component's share of the total variance), and identity_error,
    the largest difference between the covariance of whitened and the identity. Only sums over all
    rows reach the driver, one for each two entries of a vector.

    Rows with a null vector or a null entry are left out, and so are vectors of another
    length than most have (of equally frequent lengths, the greatest counts). Repeated rows count as often as
    they come. A component without variance has whitened null, and a deviation of more than 38
    digits is null. Other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector"))
    rows = staged(rows.where(F.forall("vector", lambda c: c.isNotNull()) & (F.size("vector") > 0)), "whole-vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    size, n = sizes[0] if sizes else (0, 0)
    rows = rows.where(F.size("vector") == size)
    entries = rows.select("vector")
    if not n:
        empty = rows.select("vec_id", F.lit(0).cast("long").alias("n"), F.lit(None).cast("decimal(38,0)").alias("deviation"))
        none = F.lit(None).cast("array<double>")
        return empty.where("false").select("*", none.alias("whitened"), none.alias("explained"), F.lit(0.0).alias("identity_error"))

    totals = _added(entries.mapInArrow(lambda part: _sums(part, size), "i long, total long"), "i")
    sums = [totals[(i,)] for i in range(size)]
    centre = np.array([round(s / n) for s in sums], np.int64)
    products = _added(entries.mapInArrow(lambda part: _products(part, centre), "i long, j long, total double"), "i", "j")
    covariance = np.zeros((size, size), np.longdouble)
    rests = [s - n * int(c) for s, c in zip(sums, centre)]
    for (i, j), total in products.items():
        covariance[i, j] = covariance[j, i] = np.longdouble(n * total - rests[i] * rests[j]) / np.longdouble(n) ** 2

    values, axes = principal_axes(covariance)
    trace = float(np.trace(covariance))
    live = int((values[:components] > 1e-15 * size * trace).sum())
    turn = axes[:, :live] / np.sqrt(values[:live])
    all_sums = np.array(sums)
    schema = "vec_id long, deviation decimal(38,0), vector array<double>"
    found = staged(rows.mapInArrow(lambda part: _whitened(part, n, all_sums, turn), schema), "whitened-vectors")
    error = _identity_error(found.select("vector"), n, live) if live else 0.0
    dead = F.array_repeat(F.lit(None).cast("double"), min(components, size) - live)
    shares = F.array(*[F.lit(float(v / trace) if trace else 0.0) for v in values[:components]])
    whitened = F.concat("vector", dead).alias("whitened")
    return found.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", whitened, shares.alias("explained"), F.lit(error).alias("identity_error"))


def _identity_error(vectors: DataFrame, n: int, size: int) -> float:
    """How far the covariance of ``vectors`` (``vector``) is from the identity, measured over all rows."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, products = np.zeros(size), np.zeros((size, size))
        for batch in batches:
            rows = _matrix(batch["vector"], size)
            total, products = total + rows.sum(axis=0), products + rows.T @ rows
        i, j = np.triu_indices(size)
        i, j = np.concatenate((np.full(size, -1), i)), np.concatenate((np.arange(size), j))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(np.concatenate((total, products[np.triu_indices(size)])))], ["i", "j", "total"])

    found = vectors.mapInArrow(parts, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    sums = {(r.i, r.j): r.total / n for r in found}
    return max(abs(v - sums[-1, i] * sums[-1, j] - (i == j)) for (i, j), v in sums.items() if i >= 0)
