"""Matrix products, transposes, reshapes and least squares."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import matrix as mx
from quarry.operators import regression as rg


def _cells(spark, m, row="i", col="j"):
    data = [(int(a), int(b), float(m[a][b])) for a in range(len(m)) for b in range(len(m[0]))]
    return spark.createDataFrame(data, f"{row} bigint, {col} bigint, value double")


def test_worked_product(spark):
    a = _cells(spark, [[1, 2, 3], [4, 5, 6]])
    b = _cells(spark, [[7, 8], [9, 10], [11, 12]], "j", "k")
    got = sorted((r.i, r.k, r.value) for r in mx.multiply(a, b).collect())
    assert got == [(0, 0, 58.0), (0, 1, 64.0), (1, 0, 139.0), (1, 1, 154.0)]


def test_shape_mismatch_raises(spark):
    a = _cells(spark, [[1, 2, 3], [4, 5, 6]])
    with pytest.raises(mx.ShapeError):
        mx.multiply(a, a.withColumnRenamed("j", "k").withColumnRenamed("i", "j"))


def test_zero_fill(spark):
    a = spark.createDataFrame([(0, 0, 1.0), (1, 1, 2.0)], "i bigint, j bigint, value double")
    b = spark.createDataFrame([(0, 0, 3.0), (1, 1, 4.0)], "j bigint, k bigint, value double")
    got = sorted((r.i, r.k, r.value) for r in mx.multiply(a, b).collect())
    assert got == [(0, 0, 3.0), (0, 1, 0.0), (1, 0, 0.0), (1, 1, 8.0)]


@pytest.mark.parametrize("shape", [(40, 3, 5), (5, 60, 4), (1, 90, 1), (23, 17, 31)])
def test_blocks_of_sparse_matrices(spark, shape):
    """Tall, wide and square products in small blocks; some rows and columns have no term in common."""
    draw = np.random.default_rng(sum(shape))
    rows, inner, columns = (2**33 + 7 * np.arange(n) for n in shape)
    left = [(int(i), int(j), float(draw.integers(-9, 9))) for i in rows for j in inner if draw.random() < 0.3]
    right = [(int(j), int(k), float(draw.integers(-9, 9))) for j in inner for k in columns if j == inner[0] or draw.random() < 0.3]
    right += [(int(j), int(columns[0]), 0.0) for j in inner]
    a = spark.createDataFrame([*left, left[0], (left[0][0], left[0][1], None)], "i bigint, j bigint, value double")
    b = spark.createDataFrame(right, "j bigint, k bigint, value double")
    want = {(i, k): 0.0 for i, _, _ in left for _, k, _ in right}
    for i, j, x in [*left, left[0]]:
        for inner_index, k, y in right:
            if j == inner_index:
                want[i, k] += x * y
    got = mx.multiply(a, b, block_size=8).collect()
    assert len(got) == len(want) and {(r.i, r.k): r.value for r in got} == want


def test_product_joins_no_cells(spark):
    a, b = _cells(spark, np.ones((3, 2))), _cells(spark, np.ones((2, 3)), "j", "k")
    assert "Join" not in mx.multiply(a, b)._jdf.queryExecution().executedPlan().toString()
    assert mx.multiply(a.limit(0), b).count() == 0


def test_transpose_of_product(spark):
    rng = np.random.default_rng(3)
    am = rng.uniform(0, 10, (5, 4))
    bm = rng.uniform(-2, 2, (4, 3))
    a = _cells(spark, am)
    b = _cells(spark, bm, "j", "k")
    ab = {(r.i, r.k): r.value for r in mx.multiply(a, b).collect()}
    assert np.allclose(np.array([[ab[(i, k)] for k in range(3)] for i in range(5)]), am @ bm)
    # transpose() keeps the column names and swaps their contents.
    bt = mx.transpose(b, "j", "k").select(F.col("j").alias("i"), F.col("k").alias("j"), "value")
    at = mx.transpose(a).select(F.col("i").alias("j"), F.col("j").alias("k"), "value")
    bt_at = {(r.i, r.k): r.value for r in mx.multiply(bt, at).collect()}
    assert bt_at.keys() == {(k, i) for (i, k) in ab}
    assert all(abs(bt_at[(k, i)] - v) < 1e-9 for (i, k), v in ab.items())
    twice = mx.transpose(mx.transpose(a))
    assert sorted(twice.collect()) == sorted(a.collect())


def test_reshape_round_trip(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [4.0, 5.0, 6.0])], "id bigint, v array<double>")
    back = mx.cells_to_rows(mx.rows_to_cells(rows, "id", "v"), "id", "v")
    assert sorted(back.collect()) == sorted(rows.collect())
    col = mx.vector_to_column(spark.createDataFrame([(1, 2.0), (2, None)], "id bigint, y double"), "id", "y")
    assert [tuple(r) for r in mx.column_to_vector(col, "id", "y").collect()] == [(1, 2.0)]
    with pytest.raises(mx.ShapeError):
        mx.column_to_vector(mx.rows_to_cells(rows, "id", "v"))


def _training(spark, x, y):
    return spark.createDataFrame(
        [(n, [float(v) for v in row], float(t)) for n, (row, t) in enumerate(zip(x, y))],
        "row_id bigint, features array<double>, label double",
    )


def test_ols_worked_cases(spark):
    df = _training(spark, [[0, 0], [1, 0], [0, 1], [1, 1]], [1.5, 3.5, 0.5, 2.5])
    assert rg.fit_ols(df, True).weights == pytest.approx((1.5, 2.0, -1.0))
    assert rg.fit_ols(df, False).weights == pytest.approx((3.0, 0.0))


def test_singular_raises(spark):
    df = _training(spark, [[1, 2], [2, 4], [3, 6]], [1.0, 2.0, 3.0])
    with pytest.raises(rg.SingularSystemError):
        rg.fit_ols(df, False)


def test_planted_weights_recovered(spark):
    rng = np.random.default_rng(7)
    x = rng.uniform(0, 1, (400, 5))
    rows = spark.createDataFrame(
        [(n, [float(v) for v in r], None) for n, r in enumerate(x)],
        "row_id bigint, features array<double>, label double",
    )
    targets, w = rg.synthetic_targets(rows, seed=11)
    t = {r.row_id: r.target for r in targets.collect()}
    assert all(abs(t[n] - 1.5 - float(np.dot(w, x[n]))) <= 0.05 + 1e-12 for n in range(400))
    labelled = spark.createDataFrame(
        [(n, [float(v) for v in x[n]], t[n]) for n in range(400)], "row_id bigint, features array<double>, label double"
    )
    fit = rg.fit_ols(labelled.repartition(7), True)
    assert fit.weights[0] == pytest.approx(1.5, abs=0.02)
    assert np.allclose(fit.weights[1:], w, atol=0.03)
    gram = {(r.a, r.b): r.value for r in rg.gram_matrix(rg.add_intercept(labelled)).collect()}
    assert gram[(0, 0)] == 400.0 and gram[(1, 2)] == pytest.approx(gram[(2, 1)])


def test_random_matrix_is_seeded_and_bounded(spark):
    m1 = {(r.i, r.j): r.value for r in mx.random_matrix(spark, 40, 25, -2.0, 2.0, seed=5).collect()}
    again = mx.random_matrix(spark, 40, 25, -2.0, 2.0, seed=5).repartition(7)
    m2 = {(r.i, r.j): r.value for r in again.collect()}
    other = {(r.i, r.j): r.value for r in mx.random_matrix(spark, 40, 25, -2.0, 2.0, seed=6).collect()}
    assert m1 == m2 and len(m1) == 1000 and m1 != other
    values = np.array(list(m1.values()))
    assert values.min() >= -2.0 and values.max() < 2.0 and abs(values.mean()) < 0.15


def test_predictions_beside_their_labels(spark):
    """Labels on the plane 2 + 3a - b are fitted exactly; a row without a label is scored too."""
    points = [(1, [0.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, [2.0, 5.0]), (5, [4.0, 1.0])]
    rows = spark.createDataFrame([(k, x, None if k == 5 else 2 + 3 * x[0] - x[1]) for k, x in points], "row_id long, features array<double>, label double")
    scored = rg.predict(rows, rg.fit_ols(rows, True)).toPandas().sort_values("row_id")
    assert np.allclose(scored["prediction"], [2 + 3 * x[0] - x[1] for _, x in points])
    assert np.allclose(scored["residual"][:4], 0) and np.isnan(scored["residual"].iloc[4])
