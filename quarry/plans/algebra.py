"""Matrix and regression jobs over ``lhs_cells``, ``rhs_cells`` and ``sample_features``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import matrix as mx
from quarry.operators import regression as rg
from quarry.session import read_table


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sample_features").select("row_id", "features", "label")


def matrix_multiply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A·B for the left and right matrices given as cells: (i, k, value)."""
    a = read_table(spark, tables_dir, "lhs_cells").select("i", "j", "value")
    b = read_table(spark, tables_dir, "rhs_cells").select("j", "k", "value")
    return mx.multiply(a, b).select("i", F.col("k").cast("int").alias("k"), "value")


def matrix_transpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aᵀ of the left matrix: (i, j, value) with i and j swapped."""
    a = read_table(spark, tables_dir, "lhs_cells").select("i", "j", "value")
    return mx.transpose(a).select(
        F.col("i").cast("bigint").alias("i"), F.col("j").cast("bigint").alias("j"), "value"
    )


def matrix_reshape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature arrays as cells ('features') and labels as an n×1 matrix ('label')."""
    rows = _samples(spark, tables_dir)
    feats = mx.rows_to_cells(rows, "row_id", "features").select(F.lit("features").alias("matrix"), "*")
    labels = mx.vector_to_column(rows, "row_id", "label").select(F.lit("label").alias("matrix"), "*")
    return feats.unionByName(labels)


def random_matrix(spark: SparkSession, tables_dir: str, seed: int = 92133) -> DataFrame:
    """A seeded uniform matrix in [0, 10) with the cell positions of the left matrix."""
    positions = read_table(spark, tables_dir, "lhs_cells").select("i", "j")
    return mx.random_cells(positions, 0.0, 10.0, seed).select("i", F.col("j").cast("int").alias("j"), "value")


def add_intercept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with 1.0 prepended to their features."""
    return rg.add_intercept(_samples(spark, tables_dir))


def gram_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """XᵀX and Xᵀy of the training set with an intercept column: (a, b, value)."""
    return rg.gram_matrix(rg.add_intercept(_samples(spark, tables_dir)))


def ols_fit(spark: SparkSession, tables_dir: str, intercept: bool = True) -> DataFrame:
    """Least-squares weights: (j, weight), j = 0 the intercept."""
    return rg.fit_ols(_samples(spark, tables_dir), intercept).to_frame(spark)


def ols_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training row scored with the fitted weights, beside its label."""
    rows = _samples(spark, tables_dir)
    return rg.predict(rows, rg.fit_ols(rows, True))


def ols_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-fold cross-validation of the least-squares fit: its error on seen and unseen rows."""
    return rg.cross_validate(_samples(spark, tables_dir))


def synthetic_targets(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Planted targets 1.5 + w·x + e for the training features."""
    targets, _ = rg.synthetic_targets(_samples(spark, tables_dir), seed)
    return targets


# Reference SQL (DuckDB dialect) stating what the jobs above return.
MATRIX_TRANSPOSE_SQL = "SELECT CAST(j AS BIGINT) AS i, CAST(i AS BIGINT) AS j, value FROM lhs_cells"

MATRIX_MULTIPLY_SQL = """
WITH product AS (
  SELECT a.i, b.k, sum(a.value * b.value) AS value
  FROM lhs_cells a JOIN rhs_cells b ON a.j = b.j GROUP BY a.i, b.k)
SELECT r.i, c.k, coalesce(p.value, 0.0) AS value
FROM (SELECT DISTINCT i FROM lhs_cells) r CROSS JOIN (SELECT DISTINCT k FROM rhs_cells) c
LEFT JOIN product p ON p.i = r.i AND p.k = c.k
"""

ADD_INTERCEPT_SQL = "SELECT row_id, list_prepend(1.0::DOUBLE, features) AS features, label FROM sample_features"

MATRIX_RESHAPE_SQL = """
SELECT 'features' AS matrix, row_id AS i, CAST(n - 1 AS INTEGER) AS j, features[n] AS value
FROM sample_features, LATERAL (SELECT unnest(generate_series(1, len(features))) AS n)
UNION ALL
SELECT 'label', row_id, 0, label FROM sample_features WHERE label IS NOT NULL
"""

GRAM_MATRIX_SQL = """
WITH x AS (SELECT list_prepend(1.0::DOUBLE, features) AS x, label FROM sample_features WHERE label IS NOT NULL)
SELECT CAST(a AS INTEGER) AS a, CAST(b AS INTEGER) AS b,
       sum(x[a + 1] * CASE WHEN b = len(x) THEN label ELSE x[b + 1] END) AS value
FROM x, range(0, 31) ra(a), range(0, 32) rb(b)
GROUP BY a, b
"""

RANDOM_MATRIX_SQL = """
SELECT i, CAST(j AS INTEGER) AS j,
       0.0 + 10.0 * (CAST('0x' || substr(md5('92133:' || CAST(i AS VARCHAR) || ':' || CAST(j AS VARCHAR)), 1, 13) AS BIGINT)
                     / 4503599627370496.0) AS value
FROM lhs_cells
"""
