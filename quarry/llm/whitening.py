"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The covariance matrix is never formed: a pass over the vectors multiplies it with a block of
directions, task by task. Between two Rayleigh-Ritz steps a Chebyshev polynomial of the covariance,
built by its recurrence from such passes, damps the part of the spectrum that is not wanted. The
iteration ends when the residuals certify the eigenvectors.

Entries are rounded to whole steps first, so counts, sums and deviations are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import saved
from quarry.session import ship_package

#: Entries are counted in steps of 1 / STEPS, from OFFSET on.
STEPS, OFFSET = 64, 1_000_000
#: Directions that are iterated for each one wanted; more make every filter step sharper.
SPARE = 1.5
#: Largest residual of a certified eigenvector, relative to the largest eigenvalue.
TOLERANCE = 1e-13
#: A filter may strengthen one direction over another by this much before they are made orthogonal.
GROWTH = 1e8
#: Filter steps before the iteration is given up as not converging.
MOST_FILTERS = 200


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    column = batch["x"]
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the array ``part`` (of SQL type ``kind``) over blocks of vectors, added by position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(_rows(batch)).reshape(-1)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["position", "value"])

    parts = vectors.select("x").mapInArrow(run, f"position int, value {kind}")
    sums = parts.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    return sums["value"].to_numpy()[np.argsort(sums["position"].to_numpy())]


class Centre:
    """Exact sums of whole-numbered vectors, and deviations from their mean without cancellation."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, np.array(sums, np.int64)
        self.base = self.sums // n
        self.rest = (self.sums - self.base * n) / n

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.base) - self.rest

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sum of ``(n * x - sums) ** 2`` of every vector; null where it does not fit a long."""
        off = self.n * (x - self.base) - (self.sums - self.base * self.n)
        return pa.array((off * off).sum(axis=1), mask=(off.astype(np.float64) ** 2).sum(axis=1) >= 2.0**63)


def principal_directions(vectors: DataFrame, centre: Centre, wanted: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Largest eigenvalues of the covariance of ``x``, their unit eigenvectors (columns), and its trace.

    Directions without variance are left out, so fewer than ``wanted`` may return.
    """
    d = len(centre.base)
    trace = float(_summed(vectors, "double", lambda x: np.array([np.square(centre.centred(x)).sum()]))[0]) / centre.n
    block = min(d, math.ceil(SPARE * wanted))

    def times_covariance(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            held = centre.centred(x)
            return held.T @ (held @ directions)

        return _summed(vectors, "double", part).reshape(d, -1) / centre.n

    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((d, block)))[0]
    low = math.inf
    for _ in range(MOST_FILTERS):
        product = times_covariance(basis)
        inner = basis.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, product = basis @ turn, product @ turn
        kept = int((values[:wanted] > 1e-12 * max(values[0], 0)).sum())
        residual = np.linalg.norm(product - basis * values, axis=0)[:wanted].max()
        if residual <= TOLERANCE * values[0] or block == d or kept == 0:
            return values[:kept], basis[:, :kept], trace
        # the polynomial stays within 1 between the lowest value seen and the lowest of the block
        high, low = values[-1], min(low, values[-1])
        half = max(high - low, 1e-3 * values[0]) / 2
        middle = high - half
        degree = int(np.clip(math.log(GROWTH) / max(1e-3, math.acosh(max(1.0, (values[0] - middle) / half))), 2, 12))
        before, now = basis, (product - middle * basis) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (times_covariance(now) - middle * now) / half - before
        basis = np.linalg.qr(now)[0]
    raise ArithmeticError(f"the eigenvectors did not converge: residual {residual} at eigenvalue {values[0]}")


def rounded(vectors: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole steps, of all rows with a full and finite vector."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(math.inf)))
    x = F.transform(vector, lambda c: F.floor(STEPS * c).cast("long") + OFFSET)
    return vectors.where(vector.isNotNull() & (F.size(vector) > 0) & finite).select(F.col("vec_id").cast("long"), x.alias("x"))


def whitened(vectors: DataFrame, wanted: int = 32, vector_column: str = "embedding") -> DataFrame:
    """Vectors on the main axes of their covariance, each scaled to variance 1.

    ``vectors`` needs ``vec_id`` and a column of arrays; other columns are ignored. Every entry c
    becomes the whole number ``floor(64 * c) + 1000000``. The result has a row per vector and
    component, ``wanted`` at most, numbered from 1 by falling variance: ``vec_id``, ``component``,
    ``n`` (vectors), ``deviation`` (exact: squared distance of the vector from the mean, times n²;
    null beyond 64 bits), ``whitened``, ``explained`` (share of all variance) and ``identity_error``
    (how far the covariance of ``whitened``, measured over all rows, is from the identity).

    Rows whose vector is null, empty, or holds a null or a number that is not finite are left out,
    and so are vectors of another length than most (of equally common lengths the longest counts).
    Repeated rows count as often as they occur. Axes without variance are no components: a single
    vector, equal vectors or an empty table give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    whole = saved(rounded(vectors, vector_column), "whole-vectors")
    lengths = whole.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).take(2)
    if not lengths:
        return spark.createDataFrame([], schema)
    d, n = lengths[0]
    whole = whole.where(F.size("x") == d) if len(lengths) > 1 else whole
    centre = Centre(n, _summed(whole, "long", lambda x: x.sum(axis=0)).tolist())
    values, axes, trace = principal_directions(whole, centre, wanted)
    k = len(values)
    if k == 0:
        return spark.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        own = centre.centred(x) @ scaled
        return np.vstack([own.T @ own, own.sum(axis=0)])

    seen = _summed(whole, "double", moments).reshape(k + 1, k) / n
    error = float(np.abs(seen[:k] - np.outer(seen[k], seen[k]) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch) if len(batch) else np.zeros((0, d), np.int64)
            of = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [
                batch["vec_id"].take(of), np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(of), n),
                centre.deviations(x).take(of), (centre.centred(x) @ scaled).reshape(-1), np.tile(values / trace, len(x)), np.full(len(of), error),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(project, schema)
