"""Whitening of embeddings by their principal components, found with Jacobi-Davidson.

The covariance matrix is never built. Spark multiplies it with a few
directions at a time, by one pass over the centred vectors that adds up
``(x - mean) ((x - mean) . direction)``. Small matrices, of the vector length by
the number of directions, are all that the driver holds.

The eigenvectors come from a growing subspace. Its best approximations
(Rayleigh-Ritz) are locked once their residual is down to rounding. For each of
the others, a few steps of MINRES solve the correction equation, projected away
from the approximations found so far, and the corrections widen the subspace.
All corrections advance together, so a step costs one pass for all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.storage import written
from reeltally.llm.vectors import is_finite, matrix

SCALE, SHIFT = 64, 1_000_000
SPARE = 8  # directions beyond the wanted ones, so that none of those is missed
INNER_STEPS = 5
MAX_STEPS = 60
LARGEST_LONG = 9.2e18

Product = Callable[[np.ndarray], np.ndarray]


def minres(apply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions t of ``apply(t) = right``, each column a symmetric system of its own."""
    solution = np.zeros_like(right)
    length = np.linalg.norm(right, axis=0)
    safe = lambda x: np.where(x == 0, 1, x)
    before, basis = np.zeros_like(right), right / safe(length)
    beta, rest = np.zeros_like(length), length
    direction, older = np.zeros_like(right), np.zeros_like(right)
    c, s, c_old, s_old = np.ones_like(length), np.zeros_like(length), np.ones_like(length), np.zeros_like(length)
    for _ in range(steps):
        image = apply(basis)  # the next Lanczos vector
        alpha = (basis * image).sum(axis=0)
        image = image - alpha * basis - beta * before
        next_beta = np.linalg.norm(image, axis=0)
        # Two earlier rotations, then a new one, make the tridiagonal matrix triangular.
        upper, middle = s_old * beta, c_old * beta
        diagonal, middle = c * alpha - s * middle, s * alpha + c * middle
        root = safe(np.hypot(diagonal, next_beta))
        c_old, s_old, c, s = c, s, diagonal / root, next_beta / root
        direction, older = (basis - middle * direction - upper * older) / root, direction
        solution = solution + c * rest * direction
        rest = -s * rest
        before, basis, beta = basis, image / safe(next_beta), next_beta
    return solution


def _new_directions(basis: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Orthonormal directions that the candidates add to the basis."""
    lengths = np.linalg.norm(candidates, axis=0)
    added = candidates[:, lengths > 0] / lengths[lengths > 0]
    for _ in range(2):  # once more, against rounding
        added = added - basis @ (basis.T @ added)
        left, sizes, _ = np.linalg.svd(added, full_matrices=False)
        added = left[:, sizes > 1e-10]
    return added


def leading_eigenvectors(apply: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``apply`` multiplies the matrix with the columns it is given.
    """
    width = min(size, count + SPARE)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    images = apply(basis)
    for _ in range(MAX_STEPS):
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        vectors, products = basis @ turns[:, :width], images @ turns[:, :width]
        residuals = products - values[:width] * vectors
        rounding = max(size, 100) * np.finfo(float).eps * max(abs(values[0]), np.finfo(float).tiny)
        open_ones = np.flatnonzero(np.linalg.norm(residuals[:, :count], axis=0) > rounding)
        if not len(open_ones):
            return values[:count], vectors[:, :count]
        if basis.shape[1] > 4 * width:  # start again from the best part of the subspace
            basis, images = basis @ turns[:, : 2 * width], images @ turns[:, : 2 * width]
        away = lambda t: t - vectors @ (vectors.T @ t)
        corrections = minres(lambda t: away(apply(t) - values[open_ones] * t), -away(residuals[:, open_ones]), INNER_STEPS)
        added = _new_directions(basis, corrections)
        if not added.shape[1]:  # the corrections are exhausted: look elsewhere
            added = _new_directions(basis, np.random.default_rng(basis.shape[1]).standard_normal((size, width)))
        if not added.shape[1]:
            return values[:count], vectors[:, :count]  # the subspace is the whole space
        basis, images = np.hstack([basis, added]), np.hstack([images, apply(added)])
    raise RuntimeError(f"{len(open_ones)} eigenvectors did not reach double precision in {MAX_STEPS} steps")


@dataclass
class Whitening:
    """The fit: row count, sums per dimension, eigenvalues, eigenvectors as columns, and the trace of the covariance."""

    rows: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def scaled(self) -> np.ndarray:
        return self.vectors / np.sqrt(self.values)


def _whole(column: pa.Array, size: int) -> np.ndarray:
    return np.floor(SCALE * matrix(column, size)).astype(np.int64) + SHIFT


def _summed(table: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """Add up ``part(whole numbers of a batch)``, a matrix of one shape, over all vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_whole(batch.column("embedding"), size)) for batch in batches)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    cells = table.select("embedding").mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return cells.orderBy("place").toPandas()["value"].to_numpy()


def _centred(whole: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    return (rows * whole - sums) / rows


def fit(table: DataFrame, size: int, count: int) -> Whitening:
    """Fit up to ``count`` components to the finite vectors in column ``embedding``.

    Components without variance can't be scaled to one and are left out.
    """
    totals = _summed(table, lambda x: np.append(x.sum(axis=0), len(x)), size, "long")
    sums, rows = totals[:-1], int(totals[-1])

    def apply(directions: np.ndarray) -> np.ndarray:
        def part(whole: np.ndarray) -> np.ndarray:
            centred = _centred(whole, rows, sums)
            return centred.T @ (centred @ directions)

        return _summed(table, part, size, "double").reshape(directions.shape) / rows

    trace = float(_summed(table, lambda x: np.square(_centred(x, rows, sums)).sum(keepdims=True), size, "double")[0]) / rows
    values, vectors = leading_eigenvectors(apply, size, min(count, size))
    varied = values > max(size, 100) * np.finfo(float).eps * trace
    return Whitening(rows, sums, values[varied], vectors[:, varied], trace)


def identity_error(table: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    rows, sums, scaled = model.rows, model.sums, model.scaled()

    def part(whole: np.ndarray) -> np.ndarray:
        white = _centred(whole, rows, sums) @ scaled
        return np.vstack([white.T @ white, white.sum(axis=0)])

    moments = _summed(table, part, len(sums), "double").reshape(-1, scaled.shape[1]) / rows
    return float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(scaled.shape[1])).max())


def whiten(vectors: DataFrame, count: int = 32) -> DataFrame:
    """Whiten embeddings: uncorrelated components of variance one, by falling share of the variance.

    ``vectors`` needs ``vec_id`` and ``embedding``. Components become whole
    numbers first, ``floor(64 * component) + 1000000``. Returns a row for each
    vector and component: ``vec_id``, ``component`` (from 1), ``n`` (vectors in the
    fit), ``deviation`` (the sum over dimensions of ``(n * x - sum)`` squared; null
    beyond 64 bits), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (see there). Vectors that are null or hold null, NaN or
    infinity are left out; shorter ones count as ending in zeros. Repeated rows
    count as often as they stand there. Without any variance there are no rows.
    """
    usable = written(vectors.select("vec_id", "embedding").where(is_finite(F.col("embedding"))), "vectors")
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    size = usable.agg(F.max(F.size("embedding"))).first()[0]
    if not size:
        return usable.sparkSession.createDataFrame([], schema)
    model = fit(usable, size, count)
    kept = len(model.values)
    if not kept:
        return usable.sparkSession.createDataFrame([], schema)
    error, scaled, explained = identity_error(usable, model), model.scaled(), model.values / model.trace
    rows, sums = model.rows, model.sums

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(batch.column("embedding"), size)
            spread = rows * whole - sums
            fits = np.square(spread.astype(np.float64)).sum(axis=1) < LARGEST_LONG
            deviation = pa.array(np.square(spread).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(whole)), kept))
            columns = [
                batch.column("vec_id").take(each),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(whole))),
                pa.array(np.full(len(each), rows)),
                deviation.take(each),
                pa.array((_centred(whole, rows, sums) @ scaled).ravel()),
                pa.array(np.tile(explained, len(whole))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, schema)
