"""Review jobs over the ``game_reviews`` table, one function per published result.

Each job takes a SparkSession and the folder holding the input tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.reviews import clean_field, empty_as_null, lenient_votes
from quarry.operators import reviews as ops
from quarry.operators.keywords import distinctive_words
from quarry.operators.regression import fit_within_groups
from quarry.session import read_table
from quarry.sources.csv_files import read_csv_folder

REVIEW_COLUMNS = ["row_idx", "app_id", "app_name", "review_id", "votes_helpful"]


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review export, pruned to the columns the review jobs read."""
    return read_table(spark, tables_dir, "game_reviews").select(*REVIEW_COLUMNS)


def helpful_reviews_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (app_id, app_name): reviews and helpful reviews, first copy of each review id wins."""
    return ops.first_copy_stats(load_reviews(spark, tables_dir))


def helpful_reviews_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned app_id: distinct reviews, helpful when any copy is."""
    return ops.any_copy_stats(load_reviews(spark, tables_dir))


def helpful_reviews_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (app_id, app_name): every row, strictly parsed votes, halves rounded up."""
    return ops.raw_stats(load_reviews(spark, tables_dir))


def statistics_of_files(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of all three policies over a folder of CSV export files, tagged by ``policy``."""
    rows = read_csv_folder(spark, folder, *ops.FIELDS)
    first, any_copy, raw = (
        stats.select(F.lit(policy).alias("policy"), *ops.STATS_COLUMNS)
        for policy, stats in (
            ("first", ops.first_copy_stats(rows)),
            ("any", ops.any_copy_stats(rows)),
            ("raw", ops.raw_stats(rows)),
        )
    )
    return first.unionByName(any_copy).unionByName(raw)


def helpful_reviews_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game and month: new reviews and the statistics up to that month."""
    return ops.monthly_history(read_table(spark, tables_dir, "game_reviews"))


def game_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set the reviews of each game apart; of a review exported again, its last row counts."""
    table = read_table(spark, tables_dir, "game_reviews")
    cleaned = table.select("row_idx", "review", *[clean_field(c).alias(c) for c in ("app_id", "review_id")])
    texts = (
        cleaned.where((F.col("app_id") != "") & (F.col("review_id") != ""))
        .groupBy("app_id", "review_id")
        .agg(F.max_by("review", "row_idx").alias("text"))
    )
    return distinctive_words(texts, "app_id")


def helpful_votes_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which traits of a review go with more helpful votes than other reviews of the same game get.

    The first row of every review id counts. Votes, counts, minutes and lengths are taken as ln(1 + x).
    Rows without a game, or with a null or negative value, are left out.
    """
    flags = ["recommended", "purchased", "received_for_free", "written_during_early_access"]
    amounts = ["author_playtime_at_review", "author_num_reviews", "review_length", "votes"]
    table = read_table(spark, tables_dir, "game_reviews")
    values = table.where(empty_as_null("review_id").isNotNull()).select(
        "row_idx",
        "review_id",
        clean_field("app_id").alias("app_id"),
        *[F.col(name).cast("int").alias(name) for name in flags],
        *amounts[:2],
        F.length("review").alias("review_length"),
        lenient_votes("votes_helpful").alias("votes"),
    )
    kept = F.min_by(F.struct("app_id", *flags, *amounts), "row_idx").alias("first")
    first = values.groupBy("review_id").agg(kept).select("first.*").where(F.col("app_id") != "").dropna()
    logs = first.where(F.least(*amounts) >= 0).select("app_id", *flags, *[F.log1p(name).alias(name) for name in amounts])
    return fit_within_groups(logs, "app_id", [*flags, *amounts[:3]], "votes")


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game: why counts over every row differ from counts over distinct valid reviews."""
    return ops.reconcile_policies(load_reviews(spark, tables_dir))


def clean_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's four fields cleaned as the positional mapper does."""
    return ops.clean_fields(load_reviews(spark, tables_dir))


def parse_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's vote text with its lenient and strict readings."""
    return ops.parse_votes(load_reviews(spark, tables_dir))


def valid_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows passing the first-copy and the any-copy validity rules, tagged by policy."""
    return ops.valid_reviews(load_reviews(spark, tables_dir))


def flag_helpful(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row flagged helpful when its lenient votes reach 3."""
    return ops.flag_helpful(load_reviews(spark, tables_dir))


def helpful_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-policy groups with the helpful share under both rounding rules."""
    return ops.helpful_percentage(load_reviews(spark, tables_dir))


def dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first row of every review id in file order, with its number of copies."""
    return ops.dedup_first(load_reviews(spark, tables_dir))


def dedup_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned row per (game, review id), helpful if any copy is."""
    return ops.dedup_any(load_reviews(spark, tables_dir))


def helpful_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and leniently helpful rows per exact (app_id, app_name)."""
    return ops.helpful_counts(load_reviews(spark, tables_dir))


def rank_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 games of the raw statistics."""
    return ops.rank_apps(helpful_reviews_raw(spark, tables_dir), 10)


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact text line per game of the any-copy statistics."""
    return ops.report_lines(helpful_reviews_any(spark, tables_dir))


def helpful_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text report of the first-copy statistics in ranking order."""
    return ops.helpful_report_lines(helpful_reviews_first(spark, tables_dir))


def approx_distinct_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game, an HLL estimate of its distinct cleaned review ids."""
    return ops.approx_distinct_reviews(load_reviews(spark, tables_dir))


def stamp_mart(spark: SparkSession, tables_dir: str, source: str = "Spark", run_date: str = "2025-12-14") -> DataFrame:
    """Raw statistics tagged with a source name and calculation date."""
    return ops.stamp_mart(helpful_reviews_raw(spark, tables_dir), source, run_date)


# Reference SQL (DuckDB dialect) over ``game_reviews``, stating what the jobs above return.
# White space as Python's str.strip() sees it, as an RE2 character class.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_STRIP = "regexp_replace(@C@, '^" + _WS + "+|" + _WS + "+$', '', 'g')"
_PLAIN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_LENIENT = (
    "CASE WHEN regexp_full_match(@T@, '" + _PLAIN + "') THEN "
    "CASE WHEN TRY_CAST(@T@ AS DOUBLE) IS NULL OR isinf(TRY_CAST(@T@ AS DOUBLE)) THEN NULL "
    "ELSE TRY_CAST(trunc(TRY_CAST(@T@ AS DOUBLE)) AS BIGINT) END "
    "WHEN regexp_full_match(lower(@T@), '[+-]?(inf|infinity)') THEN NULL ELSE 0 END"
)
_STRICT = (
    "CASE WHEN regexp_full_match(regexp_replace(@C@, '^[ \\t\\n\\r\\x0B\\f]+|[ \\t\\n\\r\\x0B\\f]+$', '', 'g'), "
    "'[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(@C@, '^[ \\t\\n\\r\\x0B\\f]+|[ \\t\\n\\r\\x0B\\f]+$', '', 'g') "
    "AS INTEGER) END"
)


def _lenient_sql(c: str) -> str:
    return _LENIENT.replace("@T@", _STRIP.replace("@C@", c))


def _lenient_of_stripped(t: str) -> str:
    return _LENIENT.replace("@T@", t)


def _strict_sql(c: str) -> str:
    return _STRICT.replace("@C@", c)


def _clean_sql(c: str) -> str:
    stripped = _STRIP.replace("@C@", f"coalesce({c}, '')")
    return f"replace(replace(replace({stripped}, chr(9), ' '), chr(10), ' '), chr(13), '')"


def _even(h: str, t: str) -> str:
    return f"coalesce(CAST(printf('%.2f', {h}::DOUBLE / {t}::DOUBLE * 100) AS DOUBLE), 0.0)"


def _half_up(h: str, t: str) -> str:
    shortest = f"CAST({h}::DOUBLE / {t}::DOUBLE * 100 AS VARCHAR)"
    return f"coalesce(CAST(round(CAST({shortest} AS DECIMAL(38, 12)), 2) AS DOUBLE), 0.0)"

HELPFUL_REVIEWS_RAW_SQL = f"""
SELECT app_id, app_name, count(*) AS total_reviews,
       count(*) FILTER (WHERE helpful) AS helpful_reviews_count,
       {_half_up("count(*) FILTER (WHERE helpful)", "count(*)")} AS helpful_percentage
FROM (SELECT nullif(app_id, '') AS app_id, nullif(app_name, '') AS app_name,
             coalesce(({_strict_sql("nullif(votes_helpful, '')")}) >= 3, false) AS helpful
      FROM game_reviews)
GROUP BY app_id, app_name
"""

HELPFUL_COUNTS_SQL = f"""
SELECT app_id, app_name, count(*) AS total_reviews, count(*) FILTER (WHERE helpful) AS helpful_reviews_count
FROM (SELECT nullif(app_id, '') AS app_id, nullif(app_name, '') AS app_name,
             coalesce(({_lenient_sql("nullif(votes_helpful, '')")}) >= 3, false) AS helpful
      FROM game_reviews)
GROUP BY app_id, app_name
"""

HELPFUL_REVIEWS_FIRST_SQL = f"""
WITH rows AS (
  SELECT row_idx, nullif(app_id, '') AS app_id, nullif(app_name, '') AS app_name,
         nullif(review_id, '') AS review_id,
         coalesce(({_lenient_sql("nullif(votes_helpful, '')")}) >= 3, false) AS helpful
  FROM game_reviews),
firsts AS (
  SELECT * FROM rows WHERE review_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY row_idx) = 1)
SELECT app_id, app_name, count(*) AS total_reviews, count(*) FILTER (WHERE helpful) AS helpful_reviews_count,
       {_even("count(*) FILTER (WHERE helpful)", "count(*)")} AS helpful_percentage
FROM firsts GROUP BY app_id, app_name
"""

HELPFUL_REVIEWS_ANY_SQL = f"""
WITH cleaned AS (
  SELECT row_idx, {_clean_sql("app_id")} AS app_id, {_clean_sql("app_name")} AS app_name,
         {_clean_sql("review_id")} AS review_id, {_clean_sql("votes_helpful")} AS votes
  FROM game_reviews),
valid AS (
  SELECT *, coalesce(({_lenient_of_stripped("votes")}) >= 3, false) AS helpful FROM cleaned
  WHERE app_id <> '' AND review_id <> ''
    AND NOT (regexp_full_match(lower(votes), '[+-]?(inf|infinity)')
             OR (regexp_full_match(votes, '{_PLAIN}')
                 AND (TRY_CAST(votes AS DOUBLE) IS NULL OR isinf(TRY_CAST(votes AS DOUBLE)))))),
per_review AS (
  SELECT app_id, review_id, bool_or(helpful) AS helpful, max(row_idx) AS last_row_idx,
         arg_max(app_name, row_idx) AS app_name
  FROM valid GROUP BY app_id, review_id)
SELECT app_id, arg_max(app_name, last_row_idx) AS app_name, count(*) AS total_reviews,
       count(*) FILTER (WHERE helpful) AS helpful_reviews_count,
       {_even("count(*) FILTER (WHERE helpful)", "count(*)")} AS helpful_percentage
FROM per_review GROUP BY app_id
"""

PARSE_VOTES_SQL = f"""
SELECT row_idx, votes_helpful, {_lenient_sql("votes_helpful")} AS lenient, {_strict_sql("votes_helpful")} AS strict
FROM game_reviews
"""

FLAG_HELPFUL_SQL = f"""
SELECT row_idx, coalesce(({_lenient_sql("votes_helpful")}) >= 3, false) AS is_helpful FROM game_reviews
"""

CLEAN_FIELDS_SQL = f"""
SELECT row_idx, {_clean_sql("app_id")} AS app_id, {_clean_sql("app_name")} AS app_name,
       {_clean_sql("review_id")} AS review_id, {_clean_sql("votes_helpful")} AS votes_helpful
FROM game_reviews
"""

RANK_APPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY helpful_reviews_count DESC, helpful_percentage DESC,
                              app_name ASC NULLS FIRST, app_id ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM ({HELPFUL_REVIEWS_RAW_SQL})
ORDER BY rank LIMIT 10
"""

HELPFUL_PERCENTAGE_SQL = f"""
SELECT app_id, app_name, count(*) FILTER (WHERE helpful) AS helpful, count(*) AS total,
       {_even("count(*) FILTER (WHERE helpful)", "count(*)")} AS pct_even,
       {_half_up("count(*) FILTER (WHERE helpful)", "count(*)")} AS pct_half_up
FROM (SELECT nullif(app_id, '') AS app_id, nullif(app_name, '') AS app_name,
             coalesce(({_strict_sql("nullif(votes_helpful, '')")}) >= 3, false) AS helpful
      FROM game_reviews)
GROUP BY app_id, app_name
"""

DEDUP_FIRST_SQL = """
SELECT review_id, row_idx, app_id, app_name, votes_helpful, copies FROM (
  SELECT nullif(review_id, '') AS review_id, row_idx, nullif(app_id, '') AS app_id,
         nullif(app_name, '') AS app_name, nullif(votes_helpful, '') AS votes_helpful,
         count(*) OVER (PARTITION BY nullif(review_id, '')) AS copies,
         row_number() OVER (PARTITION BY nullif(review_id, '') ORDER BY row_idx) AS n
  FROM game_reviews WHERE nullif(review_id, '') IS NOT NULL)
WHERE n = 1
"""

_VALID_ANY = f"""
  SELECT row_idx, {_clean_sql("app_id")} AS app_id, {_clean_sql("app_name")} AS app_name,
         {_clean_sql("review_id")} AS review_id, {_clean_sql("votes_helpful")} AS votes_helpful
  FROM game_reviews
  WHERE {_clean_sql("app_id")} <> '' AND {_clean_sql("review_id")} <> ''
    AND NOT (regexp_full_match(lower({_clean_sql("votes_helpful")}), '[+-]?(inf|infinity)')
             OR (regexp_full_match({_clean_sql("votes_helpful")}, '{_PLAIN}')
                 AND (TRY_CAST({_clean_sql("votes_helpful")} AS DOUBLE) IS NULL
                      OR isinf(TRY_CAST({_clean_sql("votes_helpful")} AS DOUBLE)))))
"""

VALID_REVIEWS_SQL = f"""
SELECT 'first' AS policy, row_idx, app_id, app_name, review_id, votes_helpful
FROM game_reviews WHERE nullif(review_id, '') IS NOT NULL
UNION ALL
SELECT 'any', * FROM ({_VALID_ANY})
"""

DEDUP_ANY_SQL = f"""
SELECT app_id, review_id, arg_max(app_name, row_idx) AS app_name,
       bool_or(coalesce(({_lenient_of_stripped("votes_helpful")}) >= 3, false)) AS is_helpful,
       max(row_idx) AS last_row_idx
FROM ({_VALID_ANY}) GROUP BY app_id, review_id
"""

TSV_ROUNDTRIP_SQL = f"""
SELECT app_id, app_name, review_id,
       CAST(coalesce(({_lenient_of_stripped("votes_helpful")}) >= 3, false) AS INTEGER) AS is_helpful
FROM ({_VALID_ANY})
"""

STAMP_MART_SQL = f"""
SELECT *, 'Spark' AS source, DATE '2025-12-14' AS calc_date FROM ({HELPFUL_REVIEWS_RAW_SQL})
"""

REVIEW_MARTS_SQL = f"""
SELECT *, 'Spark' AS source, DATE '2025-12-14' AS calc_date FROM ({HELPFUL_REVIEWS_RAW_SQL})
UNION ALL
SELECT *, 'Hadoop' AS source, DATE '2025-12-14' AS calc_date FROM ({HELPFUL_REVIEWS_ANY_SQL})
"""

CSV_SINK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY helpful_reviews_count DESC, helpful_percentage DESC,
                              app_name ASC NULLS FIRST, app_id ASC NULLS FIRST) AS INTEGER) AS position, *
FROM ({HELPFUL_REVIEWS_RAW_SQL})
"""
