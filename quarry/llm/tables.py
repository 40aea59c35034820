"""Intermediate tables that survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's checkpoint folder and read it back.

    Later steps read the files instead of running the plan again, whichever executors are left.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
