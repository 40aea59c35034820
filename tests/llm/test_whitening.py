"""Whitened embeddings against NumPy's dense eigenvectors."""

import math

import numpy as np

from quarry.llm import whitening


def _restated(vectors, wanted):
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    held = x - sums / n
    values, axes = np.linalg.eigh(held.T @ held / n)
    values, axes = values[::-1][:wanted], axes[:, ::-1][:, :wanted]
    return ((n * x - sums) ** 2).sum(axis=1), held @ axes / np.sqrt(values), values / np.square(held).sum() * n


def test_equals_dense_eigenvectors(spark):
    draw = np.random.default_rng(5)
    vectors = np.round(draw.standard_normal((300, 20)) * np.linspace(3, 1, 20), 3)
    rows = [(k, v.tolist(), "kept out") for k, v in enumerate(vectors)]
    odd = [(900, None, ""), (901, [1.0] * 19 + [None], ""), (902, [math.nan] * 20, ""), (903, [math.inf] * 20, ""), (904, [], ""), (905, [1.0] * 3, "")]
    table = spark.createDataFrame([*rows, *odd, rows[0]], "vec_id long, embedding array<double>, component string")
    for wanted in (4, 32):  # a filtered part of the axes, and all of them
        got = whitening.whitened(table.repartition(3), wanted).toPandas().sort_values("vec_id", kind="stable")
        k = min(wanted, 20)
        deviation, projected, explained = _restated(np.vstack([vectors[:1], vectors]), k)
        found = got.whitened.to_numpy().reshape(-1, k)
        assert len(found) == 301 and set(got.n) == {301} and got.component.tolist() == list(range(1, k + 1)) * 301
        assert got.deviation.tolist()[::k] == deviation.tolist()
        assert np.abs(found * np.sign((found * projected).sum(axis=0)) - projected).max() < 1e-9
        assert np.abs(got.explained.to_numpy()[:k] - explained).max() < 1e-12 and got.identity_error.max() < 1e-9


def test_tables_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whitened(spark.createDataFrame(rows, schema)).count() == 0
    flat = [(k, [float(k % 2), 5.0]) for k in range(10)]
    found = whitening.whitened(spark.createDataFrame(flat, schema)).collect()
    assert {r.component for r in found} == {1} and {round(abs(r.whitened), 9) for r in found} == {1.0}


def test_equal_variances_converge(spark):
    corners = [(k, [float(k == 2 * d) - float(k == 2 * d + 1) for d in range(12)]) for k in range(24)]
    found = whitening.whitened(spark.createDataFrame(corners, "vec_id long, embedding array<double>"), 3).collect()
    assert len(found) == 72 and max(r.identity_error for r in found) < 1e-9
