"""Whitening against NumPy's eigendecomposition of the exact covariance."""

from __future__ import annotations

import numpy as np
import pytest

from rotapanel.llm import whitening


@pytest.mark.parametrize("size, count", [(1, 4), (6, 3), (24, 200)])
def test_updates_equal_a_full_decomposition(size, count):
    random = np.random.default_rng(size)
    rows = random.normal(size=(count, size)) * np.linspace(1, 50, size)
    rows = np.vstack([rows, rows[:2], np.zeros((1, size)), np.eye(size)[:1]])  # repeated, empty and axis-parallel rows
    values, vectors = whitening.empty(size)
    for row in rows[rows.any(axis=1)]:
        values, vectors = whitening.rank_one_update(values, vectors, row)
    scatter = rows.T @ rows
    assert np.allclose(values, np.linalg.eigvalsh(scatter), atol=1e-12 * values[-1])
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-12)
    assert np.allclose(vectors * values @ vectors.T, scatter, atol=1e-12 * values[-1])
    batch = whitening.updated(rows, *whitening.empty(size))
    assert np.allclose(batch[0], values, atol=1e-12 * values[-1])


def table(spark, rows, parts=20):
    return spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], "vec_id long, embedding array<float>, n string").repartition(parts)


def test_components(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(500, 12)) @ np.diag(1 + np.arange(12)) @ random.normal(size=(12, 12)) / 50).astype(np.float32)
    rows = vectors.tolist() + [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0]]
    found = {r["vec_id"]: r for r in whitening.whiten(table(spark, rows)).collect()}
    assert sorted(found) == list(range(500))
    x = np.floor(1024 * vectors.astype(float)).astype(int) + 100_000
    centred = (500 * x - x.sum(axis=0)) / 500
    values, axes = np.linalg.eigh(centred.T @ centred / 500)
    expected = (centred @ axes / np.sqrt(values))[:, ::-1][:, :8]
    whitened = np.array([found[i]["whitened"] for i in range(500)])
    assert np.allclose(whitened * np.sign(whitened[0]), expected * np.sign(expected[0]), atol=1e-9)
    assert np.allclose(found[0]["explained"], values[::-1][:8] / values.sum(), rtol=1e-9)
    assert found[0]["identity_error"] < 1e-9 and found[0]["n"] == 500
    assert [found[i]["deviation"] for i in range(500)] == [sum(int(d) ** 2 for d in row) for row in 500 * x - x.sum(axis=0)]


def test_vectors_without_variance_and_empty_tables(spark):
    line = [[float(i), 2.0 * i, 1.0] for i in range(4)] + [[0.0, 0.0, 1.0]]
    found = whitening.whiten(table(spark, line)).collect()
    assert all(r["whitened"][0] is not None and r["whitened"][1:] == [None, None] for r in found) and len(found) == 5
    same = whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert [r["whitened"] for r in same] == [[None, None]] * 3 and same[0]["explained"] == [None, None] and same[0]["deviation"] == 0
    none = whitening.whiten(table(spark, [None]))
    assert none.collect() == [] and none.columns == whitening.whiten(table(spark, line)).columns
