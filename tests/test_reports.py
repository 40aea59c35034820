"""Crawl reports, index refreshes, review history and CSV folders."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import index as ix
from quarry.operators import regression
from quarry.plans import crawl, crawl_reports, exports, reviews, workflows
from quarry.session import scratch_path

FETCHES = "fetch_id long, url string, fetched_at timestamp, status int, html string"


def _day(n):
    return datetime.datetime(2024, 1, n, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def site(spark):
    # A made-up site: page 1 changes, page 2 only fails, page 3 is never fetched, page 4 becomes empty.
    registry = spark.createDataFrame([(n, f"https://s.example/{n}") for n in (1, 2, 3, 4)], "doc_id long, url string")
    fetches = [
        (10, "https://s.example/1", _day(1), 200, "one two two <a href='/2'>x</a><a href='/2'>x</a><a href='/9#a'>x</a>"),
        (11, "https://s.example/1", _day(2), 500, "down"),
        (12, "https://s.example/1", _day(3), 200, "two six <a href='/2'>x</a><a href='HTTP://other.example/#b'>x</a>"),
        (13, "https://s.example/2", _day(1), 200, "ok <a href='mailto:a'>x</a><a href='/9#b'>x</a>"),
        (14, "https://s.example/2", _day(2), 404, "gone"),
        (15, "https://s.example/4", _day(1), 200, "four <a href='/1'>x</a>"),
        (16, "https://s.example/4", _day(2), 200, "<p></p>"),
    ]
    return registry, spark.createDataFrame(fetches, FETCHES)


def test_urls_to_fetch(site):
    links = ix.page_links(ix.latest_pages(*site))
    got = {r.url: (r.reason, r.linking_documents) for r in crawl_reports.urls_to_fetch(*site, links).collect()}
    assert got == {
        "https://s.example/2": ("failed", 1),
        "https://s.example/3": ("unfetched", 0),
        "https://s.example/9": ("new", 1),
        "HTTP://other.example/": ("new", 1),
    }


def test_page_changes(site):
    got = {tuple(r) for r in crawl_reports.changes_between_fetches(*site).collect()}
    # Adjacent link texts join to one word: "xxx" became "xx".
    assert got == {(1, 12, 10, 2, 2, 1, 1, 2), (4, 16, 15, 0, 2, 0, 0, 1)}


def test_refreshed_index_equals_a_new_one(spark, site):
    registry, fetches = site
    whole = ix.index_pages(registry, ix.latest_pages(registry, fetches))
    expected = sorted(map(tuple, crawl_reports.list_contents(whole).collect()))
    first = scratch_path(spark, "first")
    early = ix.latest_pages(registry, fetches.where(F.col("fetched_at") < F.lit(_day(2))))
    crawl_reports.index_tables.write_index(ix.index_pages(registry, early), first)
    ids = {r.word: r.word_id for r in spark.read.parquet(f"{first}/words").collect()}
    later = fetches.where(F.col("fetched_at") >= F.lit(_day(2)))
    second, third = scratch_path(spark, "second"), scratch_path(spark, "third")
    index = crawl_reports.refresh_index_tables(first, registry, later, second)
    assert sorted(map(tuple, crawl_reports.list_contents(index).collect())) == expected
    assert ids.items() <= {r.word: r.word_id for r in index.words.collect()}.items()
    again = crawl_reports.refresh_index_tables(second, registry, later, third)
    assert sorted(map(tuple, crawl_reports.list_contents(again).collect())) == expected


def test_degrees_add_up(spark, sf_small):
    rows = crawl_reports.link_graph_hubs(spark, sf_small).collect()
    n_links = crawl.link_graph(spark, sf_small).agg(F.sum("links")).first()[0]
    for direction in ("in", "out"):
        part = sorted((r for r in rows if r.direction == direction), key=lambda r: r.degree)
        assert sum(r.documents for r in part) == crawl.load_registry(spark, sf_small).count()
        assert sum(r.links for r in part) == n_links
        assert part[0].tail_share == 1.0


def test_history_ends_at_the_statistics(spark, sf_small):
    last = {}
    for r in reviews.helpful_reviews_history(spark, sf_small).orderBy("month").collect():
        last[r.app_id] = (r.total_reviews, r.helpful_reviews_count, r.helpful_percentage)
    stats = reviews.helpful_reviews_any(spark, sf_small).collect()
    assert last == {r.app_id: (r.total_reviews, r.helpful_reviews_count, r.helpful_percentage) for r in stats}


def test_reconciliation_accounts_for_every_row(spark, sf_small):
    rows = reviews.mart_reconciliation(spark, sf_small).collect()
    assert sum(r.spark_reviews for r in rows) == reviews.load_reviews(spark, sf_small).count()
    assert all(r.spark_reviews == r.rejected_rows + r.repeated_rows + r.hadoop_reviews for r in rows)
    assert all(r.repeated_rows >= 0 for r in rows)
    assert sum(r.spark_helpful for r in rows) == reviews.helpful_reviews_raw(spark, sf_small).agg(F.sum("helpful_reviews_count")).first()[0]


def test_cross_validation_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(size=(60, 3))
    y = 1 + x @ [2.0, -1.0, 0.5] + rng.normal(scale=0.1, size=60)
    rows = [(i, x[i].tolist(), float(y[i])) for i in range(60)] + [(60, [9.0, 9.0, 9.0], None)]
    table = spark.createDataFrame(rows, "row_id long, features array<double>, label double")
    got = regression.cross_validate(table, 10).collect()
    ones = np.column_stack([np.ones(60), x])
    for r in got:
        test = np.arange(60) % 10 == r.fold
        w = np.linalg.lstsq(ones[~test], y[~test], rcond=None)[0]
        errors = (y - ones @ w) ** 2
        assert (r.test_rows, r.train_rmse, r.test_rmse) == (6, pytest.approx(errors[~test].mean() ** 0.5), pytest.approx(errors[test].mean() ** 0.5))
    assert len(got) == 10
    with pytest.raises(regression.SingularSystemError):
        regression.cross_validate(table.where("row_id % 10 = 3"), 10)


def test_statistics_of_csv_files(spark, scratch_dir):
    # Made-up records: the first copy of a review is in the first file, with a quoted line break.
    files = {
        "a.csv": 'row,app_id,app_name,review_id,votes_helpful\n1,7,"A ""b"",\r\nc ",r1,5\n2,7,,,9\n',
        "b.csv": "row,app_id,app_name,review_id,votes_helpful\n3,8,B,r1,0\n4,8,B,r2,3.0\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    got = sorted(map(tuple, reviews.statistics_of_files(spark, scratch_dir).na.fill("").collect()))
    named = 'A "b",\r\nc '
    assert got == [
        ("any", "7", 'A "b", c', 1, 1, 100.0),
        ("any", "8", "B", 2, 1, 50.0),
        ("first", "7", named, 1, 1, 100.0),
        ("first", "8", "B", 1, 1, 100.0),
        ("raw", "7", "", 1, 1, 100.0),
        ("raw", "7", named, 1, 1, 100.0),
        ("raw", "8", "B", 2, 0, 0.0),
    ]


def test_ingest_reports(spark, sf_small):
    out = scratch_path(spark, "ingest")
    emitted = exports.ingest(spark, sf_small, out).count()
    totals = spark.read.parquet(f"{out}/counts").agg(F.sum("emitted"), F.sum("rejected")).first()
    assert tuple(totals) == (emitted, spark.read.parquet(f"{out}/quarantine").count())


def test_mart_publishes_its_report(spark, sf_small):
    mart = scratch_path(spark, "mart")
    workflows.publish_marts(reviews.load_reviews(spark, sf_small), mart, "2024-05-01")
    report = spark.read.json(workflows.report_path(mart, "2024-05-01"))
    assert Counter(r.source for r in report.collect()) == {"Spark": 10, "Hadoop": 10}
    assert workflows.read_mart(spark, mart).select("source").distinct().count() == 2
