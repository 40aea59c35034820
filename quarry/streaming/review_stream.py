"""Any-copy review statistics maintained while review rows arrive as a stream.

The stream keeps its per-review memory in Structured Streaming's state store, so a batch
costs work in proportion to its own rows, not to everything seen before:

* ``dropDuplicates(app_id, review_id)`` over the valid rows passes each review's first
  sighting once: +1 to its game's total;
* the same over the helpful rows passes the first helpful copy once: +1 to the helpful count;
* every valid row also passes (statelessly) with its row_idx and name, so the game keeps the
  name of its latest row.

``foreachBatch`` folds each batch's deltas into the per-game table (one row per game) and
publishes it as a folder of its own below ``games``. State, offsets and the batch id advance together in the
stream checkpoint, and a replayed batch rewrites its own folder from the previous version, so
stops and restarts neither lose nor double count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.reviews import is_helpful, lenient_votes, pct_even
from quarry.operators import reviews as ops
from quarry.plans.reviews import REVIEW_COLUMNS
from quarry.session import read_table, scratch_path, stream_location
from quarry.streaming.batches import covering_spans, read_spans, span_path

KEYS = ["app_id", "review_id"]
GAME_SCHEMA = "app_id string, app_name string, last_row_idx bigint, total_reviews bigint, helpful_reviews_count bigint"


def review_deltas(rows: DataFrame) -> DataFrame:
    """Per valid row: (app_id, d_total, d_helpful, row_idx, app_name) contributions."""
    valid = ops.valid_any(rows).withColumn("is_helpful", is_helpful(lenient_votes("votes_helpful")))
    firsts = valid.dropDuplicates(KEYS).select(
        "app_id", F.lit(1).alias("d_total"), F.lit(0).alias("d_helpful"), "row_idx", "app_name"
    )
    helpful = valid.where("is_helpful").dropDuplicates(KEYS).select(
        "app_id", F.lit(0).alias("d_total"), F.lit(1).alias("d_helpful"), "row_idx", "app_name"
    )
    names = valid.select("app_id", F.lit(0).alias("d_total"), F.lit(0).alias("d_helpful"), "row_idx", "app_name")
    return firsts.unionByName(helpful).unionByName(names)


class GameTable:
    """Per-game statistics published after every batch below ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self.games_dir = f"{state_dir.rstrip('/')}/games"

    def before(self, batch_id: int | None = None) -> DataFrame:
        """The table as the last batch under ``batch_id`` left it; no other version is opened."""
        versions = covering_spans(self.spark, self.games_dir, batch_id)
        if not versions:
            return self.spark.createDataFrame([], GAME_SCHEMA)
        return read_spans(self.spark, self.games_dir, versions[-1:])

    def apply(self, deltas: DataFrame, batch_id: int) -> None:
        per_game = deltas.groupBy("app_id").agg(
            F.sum("d_total").alias("d_total"),
            F.sum("d_helpful").alias("d_helpful"),
            F.max_by("app_name", "row_idx").alias("d_name"),
            F.max("row_idx").alias("d_last"),
        )
        prev = self.before(batch_id)
        newer = F.coalesce(F.col("d_last") > F.col("last_row_idx"), F.col("last_row_idx").isNull())
        games = prev.join(per_game, "app_id", "full_outer").select(
            "app_id",
            F.when(newer, F.col("d_name")).otherwise(F.col("app_name")).alias("app_name"),
            F.greatest("last_row_idx", "d_last").alias("last_row_idx"),
            (F.coalesce("total_reviews", F.lit(0)) + F.coalesce("d_total", F.lit(0))).alias("total_reviews"),
            (F.coalesce("helpful_reviews_count", F.lit(0)) + F.coalesce("d_helpful", F.lit(0))).alias(
                "helpful_reviews_count"
            ),
        )
        games.write.mode("overwrite").parquet(span_path(self.games_dir, batch_id))

    def latest(self) -> DataFrame:
        """The statistics published after the last committed batch."""
        return self.before().select(
            "app_id",
            "app_name",
            F.col("total_reviews").cast("bigint").alias("total_reviews"),
            F.col("helpful_reviews_count").cast("bigint").alias("helpful_reviews_count"),
            pct_even("helpful_reviews_count", "total_reviews").alias("helpful_percentage"),
        )


def review_source(
    spark: SparkSession, folder: str, schema, file_glob: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """A stream of review rows from the Parquet files of ``folder`` matching ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder).select(*REVIEW_COLUMNS)


def run_review_stream(source: DataFrame, state_dir: str) -> DataFrame:
    """Process everything available in ``source`` and return the published statistics."""
    table = GameTable(source.sparkSession, state_dir)
    query = (
        review_deltas(source)
        .writeStream.foreachBatch(table.apply)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.latest()


def helpful_reviews_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``game_reviews`` from the tables folder into fresh state; return the final statistics."""
    schema = read_table(spark, tables_dir, "game_reviews").schema
    folder, glob = stream_location(spark, tables_dir, "game_reviews")
    source = review_source(spark, folder, schema, glob)
    return run_review_stream(source, scratch_path(spark, "review-stream"))
