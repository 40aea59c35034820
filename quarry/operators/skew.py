"""Splitting the rows of heavy keys over several tasks.

A join sends all rows of one key to one task. These helpers deal the rows of a heavy key into
shares (column ``_share``) and repeat the other side's row once for each share, so a join on
(key, ``_share``) gives the same rows with bounded tasks. Keys that are not heavy have one share.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SHARE = 100_000
MAX_HEAVY_KEYS = 500_000


def heavy_keys(counts: DataFrame, key: str, rows_per_share: int = ROWS_PER_SHARE) -> DataFrame:
    """(key, _shares) of the keys that have more than one share; ``counts`` is (key, n).

    Shares grow with the table once it has more than MAX_HEAVY_KEYS of them, so that no more keys
    than that can exceed one: the result may be broadcast whatever the size of the table.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    per_share = max(rows_per_share, math.ceil(total / MAX_HEAVY_KEYS))
    return counts.where(F.col("n") > per_share).select(
        key, F.ceil(F.col("n") / F.lit(per_share)).cast("int").alias("_shares")
    )


def with_shares(rows: DataFrame, heavy: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_shares``, the number of shares of their key."""
    shares = F.coalesce(F.col("_shares"), F.lit(1)).alias("_shares")
    return rows.join(F.broadcast(heavy), key, "left").select(*rows.columns, shares)


def deal_rows(rows: DataFrame, heavy: DataFrame, key: str, by: str) -> DataFrame:
    """``rows`` with their ``_share``, dealt by the hash of column ``by``."""
    share = F.pmod(F.xxhash64(by), F.col("_shares")).cast("int")
    return with_shares(rows, heavy, key).withColumn("_share", share).drop("_shares")


def repeat_rows(rows: DataFrame) -> DataFrame:
    """Rows of ``with_shares``, once for each ``_share`` of their key."""
    return rows.withColumn("_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))).drop("_shares")
