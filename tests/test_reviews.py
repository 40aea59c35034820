"""Review policies on the worked example, vote parsing, rounding and report lines."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.functions.reviews import lenient_votes, pct_even, pct_half_up, strict_votes
from quarry.operators import reviews as ops
from quarry.plans import reviews as plans

WORKED = [
    (1, "10", "Alpha", "r1", "0"),
    (2, "10", "Alpha", "r1", "5"),
    (3, "10", "Alpha", "r2", "3"),
    (4, "10", "Alpha", "r3", "2"),
    (5, "20", "Beta", "r2", "9"),
    (6, "20", "Beta", "r4", "1"),
    (7, "20", "Beta", None, "7"),
    (8, "20", "Beta II", "r5", "4"),
]
SCHEMA = "row_idx bigint, app_id string, app_name string, review_id string, votes_helpful string"


@pytest.fixture
def worked(spark):
    return spark.createDataFrame(WORKED, SCHEMA)


def stats(df):
    return sorted((r.app_name, r.total_reviews, r.helpful_reviews_count, r.helpful_percentage) for r in df.collect())


def test_first_policy(worked):
    assert stats(ops.first_copy_stats(worked)) == sorted(
        [("Beta II", 1, 1, 100.0), ("Alpha", 3, 1, 33.33), ("Beta", 1, 0, 0.0)]
    )


def test_any_policy(worked):
    assert stats(ops.any_copy_stats(worked)) == sorted([("Alpha", 3, 2, 66.67), ("Beta II", 3, 2, 66.67)])


def test_raw_policy(worked):
    assert stats(ops.raw_stats(worked)) == sorted(
        [("Beta", 3, 2, 66.67), ("Alpha", 4, 2, 50.0), ("Beta II", 1, 1, 100.0)]
    )


def test_rank_order_is_total(worked):
    ranked = ops.rank_apps(ops.raw_stats(worked), 2).collect()
    assert [(r["rank"], r.app_name) for r in ranked] == [(1, "Beta"), (2, "Alpha")]


VOTES = [
    ("3", 3, 3), ("3.0", 3, None), ("2.9", 2, None), ("1e1", 10, None),
    ("4294967295", 4294967295, None), (" 5 ", 5, 5), ("abc", 0, None), ("nan", 0, None),
    ("NaN", 0, None), ("inf", None, None), ("-Infinity", None, None), ("1e400", None, None),
    ("3d", 0, None), ("1_0", 0, None), ("", 0, None), (None, 0, None), ("-1", -1, -1),
    ("0x10", 0, None), ("1,000", 0, None), ("٣", 0, None), (".5", 0, None), ("+7", 7, 7),
    ("99999999999999999999", None, None), (" 4　", 4, None),
]


def test_vote_parsing(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in VOTES], "v string")
    got = df.select("v", lenient_votes("v").alias("l"), strict_votes("v").alias("s")).collect()
    assert [(r.v, r.l, r.s) for r in got] == VOTES


def test_rounding_rules(spark):
    df = spark.createDataFrame([(1, 32), (1, 4000), (3, 4000), (2, 3), (0, 0)], "h bigint, t bigint")
    got = df.select(pct_even("h", "t").alias("e"), pct_half_up("h", "t").alias("u")).collect()
    assert [(r.e, r.u) for r in got] == [(3.12, 3.13), (0.03, 0.03), (0.07, 0.08), (66.67, 66.67), (0.0, 0.0)]


def test_rounding_matches_python_on_many_ratios(spark):
    pairs = [(h, t) for t in range(1, 120) for h in range(0, t + 1)]
    df = spark.createDataFrame(pairs, "h bigint, t bigint")
    got = df.select("h", "t", pct_even("h", "t").alias("e")).collect()
    assert all(r.e == round(r.h / r.t * 100, 2) for r in got)


def test_report_lines(spark):
    df = spark.createDataFrame(
        [("7", "Name", 4, 2, 50.0), ("8", "Other, \"q\"", 3, 2, 66.67), ("9", "Z", 32, 1, 3.1)],
        "app_id string, app_name string, total_reviews bigint, helpful_reviews_count bigint, helpful_percentage double",
    )
    lines = dict((r.app_id, r.line) for r in ops.report_lines(df).collect())
    assert lines == {"7": "Name (ID7) - 2 (50%)", "8": 'Other, "q" (ID8) - 2 (66.67%)', "9": "Z (ID9) - 1 (3.1%)"}


def test_helpful_report_lines_order_and_nulls(spark):
    df = spark.createDataFrame(
        [("1", "A", 2, 1, 50.0), (None, "B", 2, 1, 50.0), ("3", None, 1, 1, 100.0), ("4", "C", 3, 0, 0.0)],
        "app_id string, app_name string, total_reviews bigint, helpful_reviews_count bigint, helpful_percentage double",
    )
    got = [(r.position, r.line) for r in ops.helpful_report_lines(df).orderBy("position").collect()]
    assert got == [
        (1, "<NA> (ID: 3) - 1 (100.0%)"),
        (2, "A (ID: 1) - 1 (50.0%)"),
        (3, "B (ID: <NA>) - 1 (50.0%)"),
        (4, "C (ID: 4) - 0 (0.0%)"),
    ]


def test_clean_fields_is_idempotent(spark):
    # Made-up field values with padding, tabs, CR/LF and Unicode spaces.
    df = spark.createDataFrame(
        [(1, " \t730\n", "A\tB\r\nC ", None, "  5 ")], SCHEMA
    )
    once = ops.clean_fields(df)
    twice = ops.clean_fields(once)
    assert once.collect() == twice.collect()
    r = once.first()
    assert (r.app_id, r.app_name, r.review_id, r.votes_helpful) == ("730", "A B C", "", "5")


# Independent pure-Python statement of the three policies, used on the real tables.
_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
_PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _lenient(s):
    if s is None:
        return 0
    t = s.strip(_WS)
    if _PLAIN.match(t):
        v = float(t)
        if math.isinf(v):
            return None
        v = int(v)
        return v if -(2**63) <= v < 2**63 else None
    if re.match(r"^[+-]?(inf|infinity)$", t, re.I):
        return None
    return 0


def _nn(x):
    return None if x is None or x == "" else x


def _first_policy(df: pd.DataFrame):
    seen, groups = set(), {}
    for r in df.sort_values("row_idx").itertuples():
        rid = _nn(r.review_id)
        if rid is None or rid in seen:
            continue
        seen.add(rid)
        k = (_nn(r.app_id), _nn(r.app_name))
        v = _lenient(_nn(r.votes_helpful))
        t, h = groups.get(k, (0, 0))
        groups[k] = (t + 1, h + (v is not None and v >= 3))
    return {k: (t, h, round(h / t * 100, 2)) for k, (t, h) in groups.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_first_policy_matches_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.exists(tables):
        pytest.skip(f"no {folder} tables")
    expected = _first_policy(pd.read_parquet(os.path.join(tables, "game_reviews.parquet")))
    got = {
        (r.app_id, r.app_name): (r.total_reviews, r.helpful_reviews_count, r.helpful_percentage)
        for r in plans.helpful_reviews_first(spark, tables).collect()
    }
    assert got == expected


def test_counts_sum_to_rows(spark, sf_small):
    counts = plans.helpful_counts(spark, sf_small).agg(F.sum("total_reviews")).first()[0]
    assert counts == spark.read.parquet(f"{sf_small}/game_reviews.parquet").count()


def test_approx_within_tolerance(spark, sf_small):
    exact = {r.app_id: r.total_reviews for r in plans.helpful_reviews_any(spark, sf_small).collect()}
    approx = {r.app_id: r.approx_reviews for r in plans.approx_distinct_reviews(spark, sf_small).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.15 * v for k, v in exact.items())


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    reviews = plans.load_reviews(spark, sf_small)
    original = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            shuffled = reviews.repartition(int(parts))
            results.append(
                [
                    sorted(map(tuple, ops.any_copy_stats(shuffled).collect()), key=repr),
                    sorted(map(tuple, ops.first_copy_stats(shuffled).collect()), key=repr),
                    sorted(map(tuple, ops.helpful_report_lines(ops.first_copy_stats(shuffled)).collect())),
                ]
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)
    assert results[0] == results[1]
