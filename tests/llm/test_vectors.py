"""Vector operators against plain numpy on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.llm import vector_search, whitening

ODD_VECTORS = [None, [], [0.5], [float("nan")] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("inf")] + [0.0] * 5]


@pytest.fixture(scope="module")
def vectors():
    chance = np.random.default_rng(3)
    plain = (chance.standard_normal((900, 6)) * [1, 2, 3, 0.1, 5, 1]).astype(np.float32).tolist()
    return ODD_VECTORS + plain + plain[:40] + [plain[7]] * 300


def _table(spark, vectors):
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, row string, rank int").repartition(5)


def _usable(vectors):
    padded = {i: (v + [0.0] * 6)[:6] for i, v in enumerate(vectors) if v is not None and None not in v and np.isfinite(v).all()}
    return np.array(list(padded)), np.array(list(padded.values()), np.float32).astype(np.float64)


def test_nearest_vectors(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 300)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 100)
    found = vector_search.nearest(_table(spark, vectors), F.col("vec_id") % 3 == 0).orderBy("query_id", "rank").collect()
    ids, values = _usable(vectors)
    whole = np.floor(256 * values).astype(np.int64)
    expected = []
    for i, row in zip(ids, whole):
        if i % 3 == 0:
            ranked = sorted((-score, other) for score, other in zip((whole @ row).tolist(), ids.tolist()) if other != i)
            expected += [(i, k + 1, other, -score) for k, (score, other) in enumerate(ranked[:5])]
    assert [tuple(r) for r in found] == expected


def test_nearest_of_few_or_no_vectors(spark):
    table = _table(spark, [[1.0, 2.0], [3.0, 4.0], None])
    found = vector_search.nearest(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 11 * 256 * 256)]
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0
    assert vector_search.nearest(table.where("vec_id = 2"), F.lit(True)).count() == 0


def test_whitening(spark, vectors):
    rows = whitening.whiten(_table(spark, vectors), count=4).toPandas()
    ids, values = _usable(vectors)
    whole = np.floor(64 * values).astype(np.int64) + 1_000_000
    n = len(whole)
    centred = whole - whole.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, ::-1][:, :4]
    found = rows.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    assert np.allclose(np.abs((found * expected).mean(axis=0)), 1, atol=1e-9)
    assert np.allclose(found.T @ found / n, np.eye(4), atol=1e-9)
    assert set(rows.n) == {n} and set(rows.vec_id) == set(ids.tolist()) and len(rows) == 4 * n
    one = rows[rows.component == 1].set_index("vec_id")
    assert one.deviation.loc[ids].tolist() == ((n * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()
    shares = rows.groupby("component").explained.first()
    assert np.allclose(shares, eigenvalues[::-1][:4] / eigenvalues.sum())
    assert rows.identity_error.nunique() == 1 and rows.identity_error[0] < 1e-9


def test_whitening_without_variance(spark):
    same = _table(spark, [[1.0, 2.0]] * 5 + [None])
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
    line = _table(spark, [[1.0, 2.0], [3.0, 6.0], [5.0, 10.0]])
    assert whitening.whiten(line).count() == 3  # one direction only


def test_eigenvectors_of_a_larger_matrix():
    chance = np.random.default_rng(5)
    rows = chance.standard_normal((800, 150)) * np.linspace(1, 4, 150)
    matrix = rows.T @ rows / 800
    values, found = whitening.leading_eigenvectors(lambda t: matrix @ t, 150, 12)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:12], rtol=1e-12)
    assert np.linalg.norm(matrix @ found - values * found, axis=0).max() < 1e-11


def test_minres_solves_indefinite_systems():
    chance = np.random.default_rng(6)
    turned = np.linalg.qr(chance.standard_normal((12, 12)))[0]
    matrix = turned @ np.diag([-3, -2, -1, 1, 2, 3, 4, 5, 6, 7, 8, 9]) @ turned.T
    right = chance.standard_normal((12, 3))
    assert np.allclose(matrix @ whitening.minres(lambda t: matrix @ t, right, 12), right, atol=1e-6)
