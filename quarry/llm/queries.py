"""The corpus operators on a folder of tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import alignment, bpe, contamination, language_model, ngram_join, personal_data, quality, secrets, token_counts, toxicity, whitening
from quarry.session import read_table


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near copies."""
    return ngram_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    return quality.quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and keys in every document."""
    return secrets.secret_digests(read_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document after encoding and decoding it."""
    return bpe.round_trip_digests(read_table(spark, tables_dir, "documents"))


def perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of the documents outside the held-out fold."""
    return language_model.held_out_scores(read_table(spark, tables_dir, "documents"), order=3)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    return toxicity.toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, verbatim or with other numbers, names and units."""
    return contamination.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_digests(read_table(spark, tables_dir, "documents"))


def text_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 512 tokens."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings on the 32 main axes of their covariance, scaled to variance 1."""
    return whitening.whitened(read_table(spark, tables_dir, "embeddings"))


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary overlap in every document."""
    return alignment.aligned_tokens(read_table(spark, tables_dir, "documents"))
