"""Choice of labelled training rows, and the scale from model margins to scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id", folds: int = 5) -> F.Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``text`` and ``label`` (0.0 or 1.0) of at most ``limit`` labelled ids outside the held-out fold.

    The ids are taken in hash order, half of the limit from each class, so the sample neither
    depends on how the tables are partitioned nor grows with them.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out()).groupBy(F.col("doc_id").cast("long")).agg(F.max(label).alias("label"))
    classes = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit // 2) for k in (0, 1)]
    chosen = classes[0].union(classes[1])  # `limit` rows of two numbers: small enough for every task
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.join(F.broadcast(chosen), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("double").alias("label"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def fit_scale(margins: np.ndarray, labels: np.ndarray, balanced: bool = True) -> tuple[float, float]:
    """(slope, shift) so that ``sigmoid(slope * margin + shift)`` estimates the chance of label 1.

    Newton steps on the logistic loss with smoothed targets and a small ridge, which keeps the
    scale finite when the margins separate the classes. If ``balanced``, the classes weigh the same.
    """
    n1, n0 = max(1.0, labels.sum()), max(1.0, (1 - labels).sum())
    target = np.where(labels > 0, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    weight = np.where(labels > 0, 0.5 / n1, 0.5 / n0)
    if not balanced:
        weight = np.full(len(labels), 1 / max(1, len(labels)))
    x = np.column_stack([margins, np.ones(len(margins))])
    at = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ at)
        slope = x.T @ (weight * (p - target)) + 1e-4 * at
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        at -= step * min(1.0, 2.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0]), float(at[1])
