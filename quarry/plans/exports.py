"""Jobs over the raw CSV export files in ``review_exports``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import reviews as review_ops
from quarry.session import durable, read_table, scratch_path
from quarry.sources import exports as src


def _positional(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    exports = read_table(spark, tables_dir, "review_exports")
    return exports, src.positional_records(src.export_records(exports))


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four named fields of every data record of every export file."""
    exports = read_table(spark, tables_dir, "review_exports")
    return src.scan_named_fields(src.export_records(exports))


def ingest(spark: SparkSession, tables_dir: str, report_dir: str) -> DataFrame:
    """Flagged reviews that the positional ingest emits.

    Rejected records go to ``quarantine`` and the counts of every file to ``counts``, both new
    Parquet folders below ``report_dir``. The records are parsed once for all three.
    """
    exports, positional = _positional(spark, tables_dir)
    positional = durable(positional)
    src.rejected(positional).write.parquet(f"{report_dir}/quarantine")
    src.ingest_counts(exports, positional).write.parquet(f"{report_dir}/counts")
    return src.emitted(positional)


def csv_scan_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the export files, with the reports in a fresh folder; the emitted reviews."""
    return ingest(spark, tables_dir, scratch_path(spark, "ingest"))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    exports, positional = _positional(spark, tables_dir)
    return src.ingest_counts(exports, positional)


def helpful_reviews_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the export files; any-copy statistics over the emitted reviews."""
    rows = csv_scan_positional(spark, tables_dir).select(
        "app_id",
        "app_name",
        "review_id",
        (F.col("is_helpful") == 1).alias("is_helpful"),
        F.struct("export_id", "record_no").alias("_order"),
    )
    return review_ops.any_copy_stats_from_reviews(review_ops.dedup_any_rows(rows, "_order"))
