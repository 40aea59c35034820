"""Publishing jobs: dated review marts, a single sorted CSV report and TSV hand-off files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import reviews as ops
from quarry.plans.reviews import load_reviews
from quarry.session import path_exists, scratch_path

MART_SCHEMA = (
    "app_id string, app_name string, total_reviews bigint, helpful_reviews_count bigint, "
    "helpful_percentage double, source string, calc_date date"
)
STATS_SCHEMA = (
    "app_id string, app_name string, total_reviews bigint, helpful_reviews_count bigint, "
    "helpful_percentage double"
)
FLAGGED_SCHEMA = "app_id string, app_name string, review_id string, is_helpful string"
DEFAULT_RUN_DATE = "2025-12-14"


def build_marts(reviews: DataFrame, run_date: str) -> DataFrame:
    """Both policies' statistics of one input, tagged 'Spark' (raw) and 'Hadoop' (any-copy)."""
    spark_mart = ops.stamp_mart(ops.raw_stats(reviews), "Spark", run_date)
    hadoop_mart = ops.stamp_mart(ops.any_copy_stats(reviews), "Hadoop", run_date)
    return spark_mart.unionByName(hadoop_mart)


def read_mart(spark: SparkSession, mart_dir: str) -> DataFrame:
    """All rows of a mart that has been written."""
    return spark.read.schema(MART_SCHEMA).parquet(mart_dir)


def _marker(mart_dir: str, run_date: str) -> str:
    """Where a finished date is recorded; readers of the mart skip names with an underscore."""
    return f"{mart_dir.rstrip('/')}/_published/{run_date}"


def report_path(mart_dir: str, run_date: str) -> str:
    """Where the report of a date is written, as JSON lines."""
    return f"{mart_dir.rstrip('/')}/_reports/{run_date}"


def is_published(spark: SparkSession, mart_dir: str, run_date: str) -> bool:
    """True when all partitions of ``run_date`` were written; a run that stopped halfway does not count."""
    return path_exists(spark, f"{_marker(mart_dir, run_date)}/_SUCCESS")


def publish_marts(reviews: DataFrame, mart_dir: str, run_date: str = DEFAULT_RUN_DATE) -> bool:
    """Write the run date's partitions (source, calc_date); skip a date already published.

    Dynamic partition overwrite replaces only the partitions being written, so a retried run
    cannot duplicate rows and other dates stay untouched. The top games of each source are then
    written as the date's report. Returns True when it wrote.
    """
    spark = reviews.sparkSession
    if is_published(spark, mart_dir, run_date):
        return False
    (
        build_marts(reviews, run_date)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", "calc_date")
        .parquet(mart_dir)
    )
    report = mart_report(published_rows(spark, mart_dir, run_date))
    report.coalesce(1).write.mode("overwrite").json(report_path(mart_dir, run_date))
    spark.range(1).write.mode("overwrite").parquet(_marker(mart_dir, run_date))
    return True


def published_rows(spark: SparkSession, mart_dir: str, run_date: str) -> DataFrame:
    return read_mart(spark, mart_dir).where(F.col("calc_date") == F.lit(run_date).cast("date"))


def mart_report(mart: DataFrame, k: int = 10) -> DataFrame:
    """Top k rows per source and date in ranking order; Spark cuts each task to k rows first."""
    order = Window.partitionBy("source", "calc_date").orderBy(*ops.rank_order())
    return mart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def review_marts_published(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Publish the marts of ``run_date`` into a fresh folder and return the published rows."""
    mart_dir = scratch_path(spark, "review-mart")
    publish_marts(load_reviews(spark, tables_dir), mart_dir, run_date)
    return published_rows(spark, mart_dir, run_date)


def write_single_csv(stats: DataFrame, out_dir: str) -> None:
    """One CSV file with a header, rows in ranking order, replacing earlier output.

    Fields with commas, quotes or line breaks are quoted with inner quotes doubled; null is an
    empty field; leading and trailing white space is kept (Spark trims it unless told not to).
    The input is one row per game, so a single sorted partition is small.
    """
    (
        stats.repartition(1)
        .sortWithinPartitions(*ops.rank_order())
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out_dir)
    )


def read_single_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the report back by its header with ``position`` = record order from 1.

    The file is read whole (multi-line records make it unsplittable), so ids follow file order.
    A folder without a data file is an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(out_dir).select("path")
    if files.limit(1).count() == 0:
        raise FileNotFoundError(f"no CSV data file in {out_dir}")
    rows = (
        spark.read.schema(STATS_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out_dir)
    )
    return rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"), *rows.columns
    )


def csv_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw statistics written as one sorted CSV file and read back."""
    out_dir = scratch_path(spark, "stats-csv")
    write_single_csv(ops.raw_stats(load_reviews(spark, tables_dir)), out_dir)
    return read_single_csv(spark, out_dir)


def flagged_reviews(reviews: DataFrame) -> DataFrame:
    """Any-policy valid rows as (app_id, app_name, review_id, is_helpful 0/1), cleaned."""
    rows = ops.valid_any(reviews)
    flag = ops.is_helpful(ops.lenient_votes("votes_helpful")).cast("int")
    return rows.select("app_id", "app_name", "review_id", flag.alias("is_helpful"))


def write_tsv(flagged: DataFrame, out_dir: str) -> None:
    """Headerless tab-separated lines, one per row."""
    line = F.concat_ws("\t", "app_id", "app_name", "review_id", F.col("is_helpful").cast("string"))
    flagged.select(line.alias("value")).write.mode("overwrite").text(out_dir)


def read_tsv(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reducer's lenient reader: skip blank lines, short lines and non-integer flags."""
    rows = (
        spark.read.schema(FLAGGED_SCHEMA)
        .option("sep", "\t")
        .option("quote", "")
        .option("nullValue", "\u0000")
        .option("mode", "PERMISSIVE")
        .csv(out_dir)
    )
    flag = F.col("is_helpful").try_cast("int")
    return rows.where(flag.isNotNull()).select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("app_id", "app_name", "review_id")],
        flag.alias("is_helpful"),
    )


def tsv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged reviews written as TSV and read back."""
    out_dir = scratch_path(spark, "flagged-tsv")
    write_tsv(flagged_reviews(load_reviews(spark, tables_dir)), out_dir)
    return read_tsv(spark, out_dir)
