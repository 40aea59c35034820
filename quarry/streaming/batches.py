"""Tables written batch by batch, so that a batch opens few of the earlier ones.

The rows of one batch, or of several merged ones, are a folder ``from-<first>-batches-<number>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import matching_paths


def span_path(folder: str, first: int, batches: int = 1) -> str:
    return f"{folder}/from-{first}-batches-{batches}"


def covering_spans(spark: SparkSession, folder: str, below: int | None = None) -> list[tuple[int, int]]:
    """(first batch, number of batches) of the fewest complete folders that hold all batches under ``below``."""
    names = (path.rsplit("/", 2)[-2].split("-") for path in matching_paths(spark, f"{folder}/from-*/_SUCCESS"))
    chosen, after = [], 0
    for first, batches in sorted(((int(n[1]), int(n[3])) for n in names), key=lambda s: (s[0], -s[1])):
        if first >= after and (below is None or first + batches <= below):
            chosen.append((first, batches))
            after = first + batches
    return chosen


def read_spans(spark: SparkSession, folder: str, spans: list[tuple[int, int]]) -> DataFrame:
    return spark.read.parquet(*[span_path(folder, *span) for span in spans])
