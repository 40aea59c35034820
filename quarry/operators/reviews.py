"""Review analytics: validity, deduplication, helpful counts and rankings under three policies.

Policies, as the export's three historical jobs defined them:

* ``first`` - the first copy of each review id in file order wins, whatever its game; groups
  are exact (app_id, app_name) pairs; lenient vote parsing; ties to even at 2 decimals.
* ``any`` - fields are cleaned; one row per (game, review id), helpful if any copy is; groups
  are games, named by their latest row; lenient vote parsing; ties to even.
* ``raw`` - every row counts; groups are exact (app_id, app_name) pairs; strict integer votes;
  halves up at 2 decimals.

Input frames carry ``row_idx`` (file order) and the text fields app_id, app_name, review_id and
votes_helpful. Aggregations combine partially before every shuffle, so a game holding a large
share of all rows costs one partial row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.reviews import (
    finite_votes_helpful,
    HELPFUL_THRESHOLD,
    clean_field,
    compact_decimal,
    empty_as_null,
    is_helpful,
    lenient_votes,
    pct_even,
    pct_half_up,
    shortest_decimal,
    strict_votes,
    votes_infinite,
)
from quarry.operators.ordering import number_in_order

FIELDS = ["app_id", "app_name", "review_id", "votes_helpful"]
STATS_COLUMNS = ["app_id", "app_name", "total_reviews", "helpful_reviews_count", "helpful_percentage"]


def raw_fields(reviews: DataFrame) -> DataFrame:
    """row_idx and the four fields, empty text read as null."""
    return reviews.select("row_idx", *[empty_as_null(c).alias(c) for c in FIELDS])


def clean_fields(reviews: DataFrame, *others: str) -> DataFrame:
    """row_idx, the ``others`` as they are, and the four fields cleaned as the positional mapper does."""
    return reviews.select("row_idx", *others, *[clean_field(c).alias(c) for c in FIELDS])


def parse_votes(reviews: DataFrame) -> DataFrame:
    """Raw vote text with its lenient (bigint) and strict (int) readings."""
    return reviews.select(
        "row_idx",
        "votes_helpful",
        lenient_votes("votes_helpful").alias("lenient"),
        strict_votes("votes_helpful").alias("strict"),
    )


def flag_helpful(reviews: DataFrame, threshold: int = HELPFUL_THRESHOLD) -> DataFrame:
    """row_idx and is_helpful from the lenient votes."""
    return reviews.select(
        "row_idx", is_helpful(lenient_votes("votes_helpful"), threshold).alias("is_helpful")
    )


def valid_first(reviews: DataFrame) -> DataFrame:
    """Rows the ``first`` policy accepts: a review id that is neither null nor empty."""
    return reviews.where(empty_as_null("review_id").isNotNull()).select("row_idx", *FIELDS)


def accepted_by_any():
    """Whether the ``any`` policy accepts a cleaned row: non-empty game and review id, finite votes."""
    return (F.col("app_id") != "") & (F.col("review_id") != "") & ~votes_infinite("votes_helpful")


def valid_any(reviews: DataFrame, *others: str) -> DataFrame:
    """Rows the ``any`` policy accepts, cleaned, with the columns ``others`` as they are."""
    return clean_fields(reviews, *others).where(accepted_by_any())


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Both policies' valid rows, tagged with the policy name."""
    first = valid_first(reviews).select(F.lit("first").alias("policy"), "row_idx", *FIELDS)
    anyp = valid_any(reviews).select(F.lit("any").alias("policy"), "row_idx", *FIELDS)
    return first.unionByName(anyp)


def dedup_first(reviews: DataFrame) -> DataFrame:
    """First row of each review id in file order, across games, with its number of copies."""
    rows = raw_fields(reviews).where(F.col("review_id").isNotNull())
    first = F.min_by(F.struct("row_idx", "app_id", "app_name", "votes_helpful"), F.col("row_idx"))
    return rows.groupBy("review_id").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("copies")
    ).select(
        "review_id",
        "_first.row_idx",
        "_first.app_id",
        "_first.app_name",
        "_first.votes_helpful",
        "copies",
    )


def dedup_any(reviews: DataFrame, threshold: int = HELPFUL_THRESHOLD) -> DataFrame:
    """One row per cleaned (app_id, review_id): helpful if any copy is; name of the last copy."""
    rows = valid_any(reviews).withColumn(
        "is_helpful", is_helpful(lenient_votes("votes_helpful"), threshold)
    )
    return dedup_any_rows(rows, "row_idx")


def dedup_any_rows(rows: DataFrame, order_col: str) -> DataFrame:
    """Collapse flagged, cleaned rows to one per (app_id, review_id); ``order_col`` orders copies."""
    return rows.groupBy("app_id", "review_id").agg(
        F.max_by("app_name", order_col).alias("app_name"),
        F.bool_or("is_helpful").alias("is_helpful"),
        F.max(order_col).alias("last_row_idx"),
    )


def _with_percent(counts: DataFrame, rounding: str) -> DataFrame:
    pct = pct_even if rounding == "even" else pct_half_up
    return counts.withColumn(
        "helpful_percentage", pct("helpful_reviews_count", "total_reviews")
    ).select(*STATS_COLUMNS)


def first_copy_stats(reviews: DataFrame, threshold: int = HELPFUL_THRESHOLD) -> DataFrame:
    """Statistics under the ``first`` policy."""
    rows = raw_fields(reviews).where(F.col("review_id").isNotNull()).withColumn(
        "is_helpful", finite_votes_helpful("votes_helpful", threshold)
    )
    # Flag before the shuffle: the first copy travels as two names and a boolean.
    first = rows.groupBy("review_id").agg(
        F.min_by(F.struct("app_id", "app_name", "is_helpful"), F.col("row_idx")).alias("_r")
    ).select("_r.*")
    counts = first.groupBy("app_id", "app_name").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if("is_helpful").alias("helpful_reviews_count"),
    )
    return _with_percent(counts, "even")


def any_copy_stats_from_reviews(per_review: DataFrame) -> DataFrame:
    """Per-game statistics from one row per (app_id, review_id) with is_helpful and last_row_idx."""
    counts = per_review.groupBy("app_id").agg(
        F.max_by("app_name", "last_row_idx").alias("app_name"),
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if("is_helpful").alias("helpful_reviews_count"),
    )
    return _with_percent(counts, "even")


def any_copy_stats(reviews: DataFrame, threshold: int = HELPFUL_THRESHOLD) -> DataFrame:
    """Statistics under the ``any`` policy."""
    return any_copy_stats_from_reviews(dedup_any(reviews, threshold))


def monthly_history(reviews: DataFrame, threshold: int = HELPFUL_THRESHOLD) -> DataFrame:
    """Running ``any`` statistics per game and month (its first day, UTC).

    A review counts from its earliest copy, and as helpful from its earliest helpful copy. A month
    in which neither happens has no row.
    """
    rows = valid_any(reviews, "timestamp_created").withColumn(
        "helpful_at",
        F.when(is_helpful(lenient_votes("votes_helpful"), threshold), F.col("timestamp_created")),
    )
    starts = rows.groupBy("app_id", "review_id").agg(
        F.min("timestamp_created").alias("created"), F.min("helpful_at").alias("helpful")
    )

    def month(c: str):
        return F.trunc(F.to_utc_timestamp(c, F.current_timezone()), "month").alias("month")

    events = starts.select(
        "app_id",
        F.explode(
            F.array(
                F.struct(month("created"), F.lit(1).alias("new"), F.lit(0).alias("helpful")),
                F.struct(month("helpful"), F.lit(0).alias("new"), F.lit(1).alias("helpful")),
            )
        ).alias("e"),
    ).where(F.col("e.month").isNotNull())
    months = events.groupBy("app_id", "e.month").agg(
        F.sum("e.new").alias("new_reviews"), F.sum("e.helpful").alias("new_helpful")
    )
    so_far = Window.partitionBy("app_id").orderBy("month")
    return (
        months.withColumn("total_reviews", F.sum("new_reviews").over(so_far))
        .withColumn("helpful_reviews_count", F.sum("new_helpful").over(so_far))
        .withColumn("helpful_percentage", pct_even("helpful_reviews_count", "total_reviews"))
    )


def reconcile_policies(reviews: DataFrame, threshold: int = HELPFUL_THRESHOLD) -> DataFrame:
    """Per cleaned game id, the counts of the ``raw`` and the ``any`` policy and what parts them.

    spark_reviews = rejected_rows + repeated_rows + hadoop_reviews in every row, named like the
    sources of the published marts.
    """
    strict = is_helpful(strict_votes(empty_as_null("votes_helpful")), threshold)
    rows = clean_fields(reviews.withColumn("raw_helpful", strict), "raw_helpful")
    every = rows.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("spark_reviews"),
        F.count_if(~accepted_by_any()).alias("rejected_rows"),
        F.count_if("raw_helpful").alias("spark_helpful"),
    )
    distinct = any_copy_stats(reviews, threshold).select(
        "app_id", F.col("total_reviews").alias("_total"), F.col("helpful_reviews_count").alias("_helpful")
    )
    total = F.coalesce("_total", F.lit(0))
    return every.join(distinct, "app_id", "left").select(
        "app_id",
        "spark_reviews",
        "rejected_rows",
        (F.col("spark_reviews") - F.col("rejected_rows") - total).alias("repeated_rows"),
        total.alias("hadoop_reviews"),
        "spark_helpful",
        F.coalesce("_helpful", F.lit(0)).alias("hadoop_helpful"),
    )


def raw_group_counts(reviews: DataFrame, votes: str = "strict", threshold: int = HELPFUL_THRESHOLD) -> DataFrame:
    """Total and helpful rows per exact (app_id, app_name), every row counted."""
    parse = strict_votes if votes == "strict" else lenient_votes
    rows = reviews.select(
        empty_as_null("app_id").alias("app_id"),
        empty_as_null("app_name").alias("app_name"),
        is_helpful(parse(empty_as_null("votes_helpful")), threshold).alias("is_helpful"),
    )
    return rows.groupBy("app_id", "app_name").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if("is_helpful").alias("helpful_reviews_count"),
    )


def raw_stats(reviews: DataFrame, threshold: int = HELPFUL_THRESHOLD) -> DataFrame:
    """Statistics under the ``raw`` policy."""
    return _with_percent(raw_group_counts(reviews, "strict", threshold), "half_up")


def helpful_counts(reviews: DataFrame, threshold: int = HELPFUL_THRESHOLD) -> DataFrame:
    """Total and leniently helpful rows per exact (app_id, app_name)."""
    return raw_group_counts(reviews, "lenient", threshold)


def helpful_percentage(reviews: DataFrame, threshold: int = HELPFUL_THRESHOLD) -> DataFrame:
    """Raw-policy groups with the percentage under both rounding rules."""
    counts = raw_group_counts(reviews, "strict", threshold)
    return counts.select(
        "app_id",
        "app_name",
        F.col("helpful_reviews_count").alias("helpful"),
        F.col("total_reviews").alias("total"),
        pct_even("helpful_reviews_count", "total_reviews").alias("pct_even"),
        pct_half_up("helpful_reviews_count", "total_reviews").alias("pct_half_up"),
    )


def rank_order() -> list:
    """Helpful count and percentage descending, then name and id ascending, nulls first."""
    return [
        F.col("helpful_reviews_count").desc(),
        F.col("helpful_percentage").desc(),
        F.col("app_name").asc_nulls_first(),
        F.col("app_id").asc_nulls_first(),
    ]


def rank_apps(stats: DataFrame, k: int = 10) -> DataFrame:
    """Top k games by helpful count, then percentage, name and id; ``rank`` from 1.

    The limit plans as a top-k (TakeOrderedAndProject), so only k rows leave each task.
    """
    top = stats.orderBy(*rank_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*rank_order())).cast("int").alias("rank"), *STATS_COLUMNS
    )


def ranked_stats(stats: DataFrame) -> DataFrame:
    """Every game in ranking order with ``position`` from 1 (distributed numbering)."""
    return number_in_order(stats, rank_order(), "position").withColumn(
        "position", F.col("position").cast("int")
    )


def report_lines(any_stats: DataFrame) -> DataFrame:
    """Compact reducer line per game: ``Name (ID7) - 5 (50%)``."""
    line = F.concat(
        F.col("app_name"),
        F.lit(" (ID"),
        F.col("app_id"),
        F.lit(") - "),
        F.col("helpful_reviews_count").cast("string"),
        F.lit(" ("),
        compact_decimal(F.col("helpful_percentage")),
        F.lit("%)"),
    )
    return any_stats.select("app_id", line.alias("line"))


def helpful_report_lines(first_stats: DataFrame) -> DataFrame:
    """Every game of the first-copy statistics as ``Name (ID: 7) - 5 (50.0%)``, in rank order."""
    line = F.concat(
        F.coalesce(F.col("app_name"), F.lit("<NA>")),
        F.lit(" (ID: "),
        F.coalesce(F.col("app_id"), F.lit("<NA>")),
        F.lit(") - "),
        F.col("helpful_reviews_count").cast("string"),
        F.lit(" ("),
        shortest_decimal(F.col("helpful_percentage")),
        F.lit("%)"),
    )
    return ranked_stats(first_stats).select("position", line.alias("line"))


def approx_distinct_reviews(reviews: DataFrame, log_size: int = 12) -> DataFrame:
    """Per cleaned game, an estimate of distinct cleaned review ids from a HyperLogLog sketch.

    A sketch lists its first values and is exact for small games; it grows to 2^log_size
    registers only for games with thousands of reviews (about 2% error).
    """
    return valid_any(reviews).groupBy("app_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("review_id", log_size)).cast("double").alias("approx_reviews")
    )


def stamp_mart(stats: DataFrame, source: str, run_date: str) -> DataFrame:
    """Add constant ``source`` and ``calc_date`` columns."""
    return stats.select(
        *STATS_COLUMNS,
        F.lit(source).alias("source"),
        F.lit(run_date).cast("date").alias("calc_date"),
    )
