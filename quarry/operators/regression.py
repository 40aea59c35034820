"""Ordinary least squares by the normal equations, with the Gram sums computed on the cluster.

Every task folds its rows into a (p × (p+1)) block of partial sums with NumPy; one small
aggregation adds the blocks. Only that block reaches the driver, where NumPy solves the
p × p system. Row count never touches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.matrix import seeded_uniform

GRAM_SCHEMA = "a int, b int, value double"


class SingularSystemError(ValueError):
    """XᵀX has no inverse: the features are collinear or too few rows were given."""


@dataclass(frozen=True)
class LinearModel:
    """Fitted weights; with ``intercept`` the first weight is the bias."""

    weights: tuple[float, ...]
    intercept: bool

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """(j, weight): j = 0 is the bias; feature f (0-based) has j = f + 1."""
        first = 0 if self.intercept else 1
        rows = [(first + n, float(w)) for n, w in enumerate(self.weights)]
        return spark.createDataFrame(rows, "j int, weight double")


def add_intercept(rows: DataFrame, features: str = "features") -> DataFrame:
    """Prepend 1.0 to every feature array."""
    return rows.withColumn(features, F.concat(F.array(F.lit(1.0)), F.col(features)))


def _partial_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, rows in batch.groupby("part"):
            x = np.stack(rows["x"].to_numpy())
            block = x.T @ np.column_stack([x, rows["y"].to_numpy(dtype=float)])
            totals[part] = totals[part] + block if part in totals else block
    for part, total in totals.items():
        a, b = np.indices(total.shape, dtype="int32")
        yield pd.DataFrame({"part": np.int32(part), "a": a.ravel(), "b": b.ravel(), "value": total.ravel()})


def gram_by_part(rows: DataFrame, part: Column, features: str = "features", label: str = "label") -> DataFrame:
    """(part, a, b, value): the cells of ``gram_matrix`` for the rows of each (small, int) part."""
    data = rows.where(F.col(label).isNotNull()).select(
        part.cast("int").alias("part"), F.col(features).alias("x"), F.col(label).cast("double").alias("y")
    )
    partials = data.mapInPandas(_partial_grams, f"part int, {GRAM_SCHEMA}")
    return partials.groupBy("part", "a", "b").agg(F.sum("value").alias("value"))


def gram_matrix(rows: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """(a, b, value): Σ x[a]·x[b] for b < p (XᵀX) and Σ x[a]·y for b = p (Xᵀy).

    Rows with a null label are left out.
    """
    return gram_by_part(rows, F.lit(0), features, label).drop("part")


def solve_normal_equations(cells: list) -> np.ndarray:
    """Weights solving XᵀX w = Xᵀy from collected Gram cells, summed over parts; raises when singular."""
    if not cells:
        raise SingularSystemError("no rows to fit")
    p = max(r["a"] for r in cells) + 1
    m = np.zeros((p, p + 1))
    for r in cells:
        m[r["a"], r["b"]] += r["value"]
    xtx, xty = m[:, :p], m[:, p]
    if np.linalg.matrix_rank(xtx) < p:
        raise SingularSystemError("XᵀX is singular: the features are linearly dependent")
    return np.linalg.solve(xtx, xty)


def fit_ols(rows: DataFrame, intercept: bool = True, features: str = "features", label: str = "label") -> LinearModel:
    """Least-squares fit without regularisation."""
    data = add_intercept(rows, features) if intercept else rows
    weights = solve_normal_equations(gram_matrix(data, features, label).collect())
    return LinearModel(tuple(float(w) for w in weights), intercept)


def linear_score(features: Column, weights: tuple[float, ...], intercept: bool) -> Column:
    """w0 + Σ wj·x[j-1] (or Σ wj·x[j] without intercept), summed in feature order."""
    if intercept:
        bias, slope = weights[0], weights[1:]
    else:
        bias, slope = 0.0, weights
    w = F.array(*[F.lit(float(v)) for v in slope])
    return F.aggregate(
        F.zip_with(features, w, lambda x, c: x * c), F.lit(float(bias)), lambda acc, t: acc + t
    )


def predict(rows: DataFrame, model: LinearModel, features: str = "features", label: str = "label") -> DataFrame:
    """(row_id, label, prediction, residual) for every row; residual is null without a label."""
    prediction = linear_score(F.col(features), model.weights, model.intercept)
    return rows.select("row_id", F.col(label).alias("label"), prediction.alias("prediction")).withColumn(
        "residual", F.col("label") - F.col("prediction")
    )


def cross_validate(rows: DataFrame, folds: int = 10, features: str = "features", label: str = "label") -> DataFrame:
    """(fold, test_rows, train_rmse, test_rmse) of least squares fitted without each fold in turn.

    A row's fold is ``row_id`` modulo ``folds``. One pass sums the Gram block of every fold, a second
    one the errors of all fits; only these sums reach the driver. Raises when a fit is singular.
    """
    labelled = rows.where(F.col(label).isNotNull()).withColumn("_fold", F.pmod("row_id", F.lit(folds)))
    cells = gram_by_part(add_intercept(labelled, features), F.col("_fold"), features, label).collect()
    sums = [F.count(F.lit(1)).alias("n")]
    present = sorted({r["part"] for r in cells})
    for fold in present:
        weights = tuple(float(w) for w in solve_normal_equations([r for r in cells if r["part"] != fold]))
        error = F.pow(F.col(label) - linear_score(F.col(features), weights, True), 2)
        sums.append(F.sum(error).alias(f"e{fold}"))
    errors = {r["_fold"]: r for r in labelled.groupBy("_fold").agg(*sums).collect()}
    scores = []
    for fold in present:
        others = [errors[f] for f in present if f != fold]
        train = sum(r[f"e{fold}"] for r in others) / sum(r["n"] for r in others)
        test = errors[fold][f"e{fold}"] / errors[fold]["n"]
        scores.append((fold, errors[fold]["n"], train**0.5, test**0.5))
    return rows.sparkSession.createDataFrame(scores, "fold int, test_rows bigint, train_rmse double, test_rmse double")


def fit_within_groups(rows: DataFrame, group: str, traits: list[str], label: str) -> DataFrame:
    """(trait, weight, standard_error) of least squares with an intercept of its own for every group.

    Such a fit only sees how rows differ from the mean of their group. So one aggregation by group,
    combined before the shuffle, gives the centred sums of products; their totals over all groups are the
    normal equations. Rows with nulls must be left out before. The error is null without degrees of
    freedom. Raises when the rows don't determine the weights.
    """
    names = [*traits, label]
    cells = [(a, b) for a in range(len(names)) for b in range(a, len(names))]
    n = F.count(F.lit(1))
    products = [(n * F.covar_pop(names[a], names[b])).alias(f"c{a}_{b}") for a, b in cells]
    totals = (
        rows.select(group, *[F.col(name).cast("double").alias(name) for name in names])
        .groupBy(group)
        .agg(n.alias("n"), *products)
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("groups"), *[F.sum(f"c{a}_{b}").alias(f"c{a}_{b}") for a, b in cells])
        .first()
    )
    m = np.zeros((len(names), len(names)))
    for a, b in cells:
        m[a, b] = m[b, a] = totals[f"c{a}_{b}"] or 0.0
    p = len(traits)
    scale = np.sqrt(np.diag(m)[:p])
    # Traits on one scale, so that the test for dependence doesn't follow their units.
    if not scale.all() or np.linalg.matrix_rank(m[:p, :p] / np.outer(scale, scale), tol=1e-10, hermitian=True) < p:
        raise SingularSystemError("within groups, the traits are constant or linearly dependent")
    inverse = np.linalg.inv(m[:p, :p] / np.outer(scale, scale)) / np.outer(scale, scale)
    weights = inverse @ m[:p, p]
    freedom = totals["rows"] - totals["groups"] - p
    rest = max(m[p, p] - weights @ m[:p, p], 0.0)
    errors = np.sqrt(rest / freedom * np.diag(inverse)).tolist() if freedom > 0 else [None] * p
    fitted = list(zip(traits, weights.tolist(), errors))
    return rows.sparkSession.createDataFrame(fitted, "trait string, weight double, standard_error double")


def planted_weights(width: int, seed: int = 42, low: float = -2.0, high: float = 2.0) -> np.ndarray:
    """``width`` weights drawn uniformly from [low, high] with a seeded generator."""
    return np.random.default_rng(seed).uniform(low, high, width)


def synthetic_targets(
    rows: DataFrame, seed: int = 42, bias: float = 1.5, noise: float = 0.05, features: str = "features"
) -> tuple[DataFrame, np.ndarray]:
    """(row_id, target) with target = bias + w·x + e, e uniform in [-noise, noise]; returns w too."""
    width = rows.agg(F.max(F.size(features))).first()[0] or 0
    w = planted_weights(width, seed)
    signal = linear_score(F.col(features), (bias, *map(float, w)), True)
    e = (seeded_uniform(seed, "row_id") * F.lit(2.0) - F.lit(1.0)) * F.lit(noise)
    return rows.select("row_id", (signal + e).alias("target")), w
