"""Distributed matrices stored as cells ``(row, column, value)``.

A product is made in blocks: the cells of both factors are dealt to the blocks of the result that
need them and multiplied there as dense NumPy matrices. Absent cells are zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

#: Rows, inner indices or columns of a block of a product, about.
BLOCK_SIZE = 1000


class ShapeError(ValueError):
    """The inner dimensions of a product do not agree."""


def transpose(cells: DataFrame, row: str = "i", col: str = "j") -> DataFrame:
    """Swap the row and column index of every present cell."""
    return cells.select(F.col(col).alias(row), F.col(row).alias(col), "value")


def check_inner(a: DataFrame, b: DataFrame, a_col: str = "j", b_row: str = "j") -> None:
    """Raise ShapeError when a column index of ``a`` is not a row index of ``b``."""
    missing = (
        a.select(F.col(a_col).alias("_x")).distinct()
        .join(b.select(F.col(b_row).alias("_x")).distinct(), "_x", "left_anti")
        .limit(1)
        .count()
    )
    if missing:
        raise ShapeError("inner dimensions differ: a column of the left matrix has no row on the right")


def multiply(a: DataFrame, b: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """C = A·B for A as (i, j, value) and B as (j, k, value); returns (i, k, value).

    Every (i, k) for a row i of A and a column k of B is present, 0.0 when no term exists. A null
    value counts as 0, and cells that repeat an index add up.

    Rows, inner indices and columns are dealt into blocks of about ``block_size``. The cells of both
    factors meet where their block of C is made and are multiplied there inner block by inner block,
    so a task holds three blocks at most. If C has fewer blocks than the session has shuffle
    partitions, several tasks make a block from different inner indices, and their shares are summed.
    """
    check_inner(a, b)
    ship_package(a.sparkSession)
    sizes = [*a.agg(F.approx_count_distinct("i"), F.approx_count_distinct("j")).first(), b.agg(F.approx_count_distinct("k")).first()[0]]
    n_i, n_j, n_k = (max(1, math.ceil(n / block_size)) for n in sizes)
    tasks = int(a.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = min(n_j, math.ceil(tasks / (n_i * n_k)))
    block = lambda column, n: F.pmod(F.xxhash64(F.col(column).cast("bigint")), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def placed(cells: DataFrame, outer: str, right: bool) -> DataFrame:
        own, other = (block("k", n_k), every(n_i)) if right else (block("i", n_i), every(n_k))
        cells = cells.withColumn("_own", own).withColumn("_other", other)
        x, y = ("_other", "_own") if right else ("_own", "_other")
        return cells.select(
            F.col(x).alias("x"), F.col(y).alias("y"), F.pmod(F.col("z"), F.lit(shares)).alias("share"), "z", F.lit(right).alias("right"),
            F.col(outer).cast("bigint").alias("outer"), F.col("j").cast("bigint").alias("inner"), F.coalesce(F.col("value").cast("double"), F.lit(0.0)).alias("value"),
        )

    cells = placed(a.withColumn("z", block("j", n_j)), "i", False).union(placed(b.withColumn("z", block("j", n_j)), "k", True))
    if shares > 1:  # each share needs all rows and columns, also those without a term in it
        edges = [placed(side.select(outer).distinct().select(outer, F.lit(None).alias("j"), F.lit(0.0).alias("value"), every(shares).alias("z")), outer, right) for side, outer, right in ((a, "i", False), (b, "k", True))]
        cells = cells.union(edges[0]).union(edges[1])
    keys = ["x", "y", "share"]
    product = cells.repartition(*keys).sortWithinPartitions(*keys, "z", "right").mapInArrow(_block_products, "i bigint, k bigint, value double")
    if shares > 1:
        product = product.groupBy("i", "k").agg(F.sum("value").alias("value"))
    return product.select(F.col("i").cast(a.schema["i"].dataType), F.col("k").cast(b.schema["k"].dataType), "value")


class _Block:
    """A dense block of C that grows with the rows and columns it meets."""

    def __init__(self) -> None:
        self.rows, self.columns, self.values = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 0))

    def add(self, left: list[np.ndarray], right: list[np.ndarray]) -> None:
        """Add the product of the cells ``(outer, inner, value)`` of both factors."""
        rows, row = np.unique(left[0], return_inverse=True)
        columns, column = np.unique(right[0], return_inverse=True)
        inner = np.unique(np.concatenate([left[1], right[1]]))
        factors = np.zeros((len(rows), len(inner))), np.zeros((len(inner), len(columns)))
        np.add.at(factors[0], (row, np.searchsorted(inner, left[1])), left[2])
        np.add.at(factors[1], (np.searchsorted(inner, right[1]), column), right[2])
        all_rows, all_columns = np.union1d(self.rows, rows), np.union1d(self.columns, columns)
        if (len(all_rows), len(all_columns)) != self.values.shape:
            grown = np.zeros((len(all_rows), len(all_columns)))
            grown[np.ix_(np.searchsorted(all_rows, self.rows), np.searchsorted(all_columns, self.columns))] = self.values
            self.rows, self.columns, self.values = all_rows, all_columns, grown
        self.values[np.ix_(np.searchsorted(all_rows, rows), np.searchsorted(all_columns, columns))] += factors[0] @ factors[1]

    def cells(self) -> pa.RecordBatch:
        values = [np.repeat(self.rows, len(self.columns)), np.tile(self.columns, len(self.rows)), self.values.reshape(-1)]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["i", "k", "value"])


def _block_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of C from cells that come sorted by block of C, inner block and factor."""
    block, at, held = _Block(), None, ([], [])

    def multiply_held() -> None:
        if at is not None:
            block.add(*[[np.concatenate(v) for v in zip(*side)] if side else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)] for side in held])
            held[0].clear()
            held[1].clear()

    for batch in batches:
        keys = np.stack([batch[name].to_numpy() for name in ("x", "y", "share", "z")] + [batch["right"].to_numpy(zero_copy_only=False)], axis=1).astype(np.int64)
        inner = batch["inner"].fill_null(-1).to_numpy()
        values = batch["outer"].to_numpy(), inner, batch["value"].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1 if len(keys) else []
        for lo, hi in zip([0, *cuts], [*cuts, len(keys)]):
            if lo == hi:
                continue
            key = tuple(keys[lo].tolist())
            if at is not None and key[:4] != at[:4]:
                multiply_held()
                if key[:3] != at[:3]:
                    yield block.cells()
                    block = _Block()
            at = key
            held[key[4]].append([v[lo:hi] for v in values])
    if at is not None:
        multiply_held()
        yield block.cells()


def rows_to_cells(rows: DataFrame, id_col: str, array_col: str) -> DataFrame:
    """(i, j, value) cells of row arrays: i = the row id, j = the position from 0."""
    return rows.select(
        F.col(id_col).alias("i"), F.posexplode(array_col).alias("j", "value")
    ).select("i", F.col("j").cast("int").alias("j"), "value")


def cells_to_rows(cells: DataFrame, id_col: str = "i", array_col: str = "values") -> DataFrame:
    """Row arrays from cells, each row's values in column order."""
    return cells.groupBy(F.col("i").alias(id_col)).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("j", "value"))), lambda s: s["value"]).alias(array_col)
    )


def vector_to_column(vector: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """An n×1 matrix from a vector: (i, j=0, value) per non-null entry."""
    return vector.where(F.col(value_col).isNotNull()).select(
        F.col(id_col).alias("i"), F.lit(0).alias("j"), F.col(value_col).alias("value")
    )


def column_to_vector(cells: DataFrame, id_col: str = "i", value_col: str = "value") -> DataFrame:
    """The vector of an n×1 matrix; any other width is a ShapeError."""
    if cells.where(F.col("j") != 0).limit(1).count():
        raise ShapeError("only a matrix of width 1 turns back into a vector")
    return cells.select(F.col("i").alias(id_col), F.col("value").alias(value_col))


def seeded_uniform(seed: int, *keys: str) -> Column:
    """A uniform value in [0, 1) hashed from (seed, keys); the same for any partitioning."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(2**52))


def random_cells(positions: DataFrame, low: float = 0.0, high: float = 1.0, seed: int = 42) -> DataFrame:
    """(i, j, value) with a seeded uniform value in [low, high) at every (i, j) of ``positions``."""
    u = seeded_uniform(seed, "i", "j")
    return positions.select("i", "j", (F.lit(low) + F.lit(high - low) * u).alias("value"))


def random_matrix(spark, rows: int, cols: int, low: float = 0.0, high: float = 1.0, seed: int = 42) -> DataFrame:
    """A dense rows × cols matrix of seeded uniform cells, generated in parallel."""
    ids = spark.range(rows * cols)
    positions = ids.select((F.col("id") / cols).cast("bigint").alias("i"), (F.col("id") % cols).alias("j"))
    return random_cells(positions, low, high, seed)
