"""Each job with reference SQL returns the same rows as DuckDB running that SQL at sf0.01."""

from __future__ import annotations

import os

import duckdb
import pytest

from quarry.plans import algebra, crawl, reviews, workflows

CASES = {
    "helpful_reviews_raw": (reviews.helpful_reviews_raw, reviews.HELPFUL_REVIEWS_RAW_SQL),
    "helpful_reviews_first": (reviews.helpful_reviews_first, reviews.HELPFUL_REVIEWS_FIRST_SQL),
    "helpful_reviews_any": (reviews.helpful_reviews_any, reviews.HELPFUL_REVIEWS_ANY_SQL),
    "helpful_counts": (reviews.helpful_counts, reviews.HELPFUL_COUNTS_SQL),
    "parse_votes": (reviews.parse_votes, reviews.PARSE_VOTES_SQL),
    "flag_helpful": (reviews.flag_helpful, reviews.FLAG_HELPFUL_SQL),
    "clean_fields": (reviews.clean_fields, reviews.CLEAN_FIELDS_SQL),
    "rank_apps": (reviews.rank_apps, reviews.RANK_APPS_SQL),
    "helpful_percentage": (reviews.helpful_percentage, reviews.HELPFUL_PERCENTAGE_SQL),
    "dedup_first": (reviews.dedup_first, reviews.DEDUP_FIRST_SQL),
    "dedup_any": (reviews.dedup_any, reviews.DEDUP_ANY_SQL),
    "valid_reviews": (reviews.valid_reviews, reviews.VALID_REVIEWS_SQL),
    "stamp_mart": (reviews.stamp_mart, reviews.STAMP_MART_SQL),
    "review_marts": (workflows.review_marts_published, reviews.REVIEW_MARTS_SQL),
    "csv_sink": (workflows.csv_sink_roundtrip, reviews.CSV_SINK_SQL),
    "tsv_roundtrip": (workflows.tsv_roundtrip, reviews.TSV_ROUNDTRIP_SQL),
    "fetched_pages": (crawl.fetched_pages, crawl.FETCHED_PAGES_SQL),
    "has_documents": (crawl.has_documents, crawl.HAS_DOCUMENTS_SQL),
    "unregister_documents": (crawl.unregister_documents, crawl.UNREGISTER_DOCUMENTS_SQL),
    "random_matrix": (algebra.random_matrix, algebra.RANDOM_MATRIX_SQL),
    "matrix_multiply": (algebra.matrix_multiply, algebra.MATRIX_MULTIPLY_SQL),
    "matrix_transpose": (algebra.matrix_transpose, algebra.MATRIX_TRANSPOSE_SQL),
    "matrix_reshape": (algebra.matrix_reshape, algebra.MATRIX_RESHAPE_SQL),
    "add_intercept": (algebra.add_intercept, algebra.ADD_INTERCEPT_SQL),
    "gram_matrix": (algebra.gram_matrix, algebra.GRAM_MATRIX_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.exists(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    got = _rows(job(spark, folder).collect())
    expected = _rows(con.execute(sql).fetchall())
    assert got == expected
