"""Mart publication, the single-file CSV report, TSV hand-off and row numbering."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from quarry.operators import reviews as ops
from quarry.plans import workflows as wf
from quarry.plans.reviews import load_reviews


def test_marts_dates_and_reruns(spark, sf_small, scratch_dir):
    reviews = load_reviews(spark, sf_small)
    mart_dir = os.path.join(scratch_dir, "mart")
    assert wf.publish_marts(reviews, mart_dir, "2025-12-14")
    first = Counter(map(tuple, wf.published_rows(spark, mart_dir, "2025-12-14").collect()))
    assert not wf.publish_marts(reviews, mart_dir, "2025-12-14")
    assert Counter(map(tuple, wf.published_rows(spark, mart_dir, "2025-12-14").collect())) == first
    assert wf.publish_marts(reviews, mart_dir, "2025-12-15")
    mart = wf.read_mart(spark, mart_dir)
    assert mart.select("calc_date").distinct().count() == 2
    by_source = {r.source: r["count"] for r in mart.where("calc_date = '2025-12-14'").groupBy("source").count().collect()}
    assert by_source["Spark"] == ops.raw_stats(reviews).count()
    assert by_source["Hadoop"] == ops.any_copy_stats(reviews).count()
    report = wf.mart_report(mart.where("calc_date = '2025-12-14'"))
    assert report.groupBy("source").count().where("count > 10").count() == 0


def test_csv_report_round_trip(spark, scratch_dir):
    # Made-up names with separators, quotes and line breaks.
    stats = spark.createDataFrame(
        [
            ("1", 'A "quoted", name', 10, 5, 50.0),
            ("2", "Line\nbreak", 10, 7, 70.0),
            (None, "Tab\there", 3, 7, 33.33),
            ("4", None, 1, 0, 0.0),
            ("5", " padded\t", 1, 0, 0.0),
        ],
        "app_id string, app_name string, total_reviews bigint, helpful_reviews_count bigint, helpful_percentage double",
    )
    out = os.path.join(scratch_dir, "csv")
    wf.write_single_csv(stats, out)
    wf.write_single_csv(stats, out)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    back = wf.read_single_csv(spark, out).orderBy("position").collect()
    assert [r.position for r in back] == [1, 2, 3, 4, 5]
    assert [r.app_name for r in back] == ["Line\nbreak", "Tab\there", 'A "quoted", name', None, " padded\t"]
    assert back[1].app_id is None
    with pytest.raises(FileNotFoundError):
        os.makedirs(os.path.join(scratch_dir, "empty"))
        wf.read_single_csv(spark, os.path.join(scratch_dir, "empty"))


def test_tsv_round_trip(spark, sf_small, scratch_dir):
    flagged = wf.flagged_reviews(load_reviews(spark, sf_small))
    out = os.path.join(scratch_dir, "tsv")
    wf.write_tsv(flagged, out)
    back = wf.read_tsv(spark, out)
    assert back.exceptAll(flagged).count() == 0 and flagged.exceptAll(back).count() == 0


def test_mart_report_matches_ranking(spark, sf_small):
    reviews = load_reviews(spark, sf_small)
    mart = wf.build_marts(reviews, "2025-12-14")
    report = wf.mart_report(mart).where("source = 'Spark'").orderBy("rank")
    ranked = ops.rank_apps(ops.raw_stats(reviews), 10).orderBy("rank")
    cols = ["app_id", "app_name", "total_reviews", "helpful_reviews_count", "helpful_percentage"]
    assert [tuple(r) for r in report.select("rank", *cols).collect()] == [tuple(r) for r in ranked.select("rank", *cols).collect()]


def test_half_written_date_is_completed(spark, sf_small, scratch_dir):
    reviews = load_reviews(spark, sf_small)
    mart_dir = os.path.join(scratch_dir, "mart")
    whole = wf.build_marts(reviews, "2025-12-14")
    whole.where("source = 'Spark'").write.partitionBy("source", "calc_date").parquet(mart_dir)
    assert wf.publish_marts(reviews, mart_dir, "2025-12-14")
    assert wf.published_rows(spark, mart_dir, "2025-12-14").count() == whole.count()
