"""Searches in the index of their time, against a plain restatement."""

from __future__ import annotations

import collections
import math

from pyspark.sql import functions as F

from quarry.functions.html import parse_page
from quarry.functions.text import tokens
from quarry.operators import history
from quarry.plans import crawl_reports


def _restated(registry, fetches, searches, k):
    """Results of every search, made by building the whole index of its moment."""
    results = {}
    for query_id, at, terms in searches:
        pages = {}
        for r in sorted(fetches, key=lambda r: (r.fetched_at, r.fetch_id)):
            if r.fetched_at <= at:
                pages[r.url] = r.counts
        index = {r.doc_id: pages[r.url] for r in registry if r.registered_at <= at and r.url in pages}
        n = sum(r.registered_at <= at for r in registry)
        df = collections.Counter(w for counts in index.values() for w in counts)
        scores = {d: sum(c[w] * math.log(n / df[w]) for w in terms if w in c) for d, c in index.items() if any(w in c for w in terms)}
        results[query_id] = [d for d, _ in sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:k]]
    return results


def test_stability_matches_whole_indexes(spark, sf_small):
    read = lambda name: spark.read.parquet(f"{sf_small}/{name}.parquet")
    ok = read("page_recrawls").where("status < 400 and html is not null").collect()
    text = spark.createDataFrame([(r.fetch_id, parse_page(r.url, r.html)[0]) for r in ok], "fetch_id long, text string")
    words = {r.fetch_id: collections.Counter(r.words) for r in text.select("fetch_id", tokens("text").alias("words")).collect()}
    page = collections.namedtuple("page", "url fetched_at fetch_id counts")
    fetches = [page(r.url, r.fetched_at, r.fetch_id, words[r.fetch_id]) for r in ok]
    searches = [tuple(r) for r in read("search_queries").select("query_id", "issued_at", tokens("query_text").alias("terms")).where("size(terms) > 0").collect()]
    results = _restated(read("site_registry").collect(), fetches, searches, 10)
    texts = collections.defaultdict(list)
    for query_id, _, terms in searches:
        texts[" ".join(terms)].append(set(results[query_id]))
    want = {(t, len(found), len(set.union(*found)), len(set.intersection(*found))) for t, found in texts.items()}
    got = crawl_reports.search_click_depth(spark, sf_small)
    assert got.columns == ["terms", "searches", "documents", "constant_documents"]
    assert {tuple(r) for r in got.collect()} == want and any(t[2] > t[3] > 0 for t in want)


def test_common_words_are_met_by_several_tasks(spark):
    postings = spark.range(300).select(F.lit("w").alias("word"), F.col("id").alias("doc_id"), (F.col("id") % 7 + 1).alias("tf"), F.timestamp_seconds(F.col("id")).alias("since"), F.when(F.col("id") % 2 == 0, F.timestamp_seconds(F.col("id") + 50)).alias("until"))
    registry = spark.range(400).select(F.col("id").alias("doc_id"), F.timestamp_seconds(F.col("id")).alias("registered_at"))
    searches = spark.range(5).select(F.col("id").alias("query_id"), F.timestamp_seconds(F.col("id") * 80).alias("at"), F.array(F.lit("w"), F.lit("w"), F.lit("x")).alias("terms"))
    rows = [sorted(history.search_over_time(searches, postings, registry, 4, share).collect()) for share in (20, 10_000)]
    assert [tuple(r)[:3] for r in rows[0]] == [tuple(r)[:3] for r in rows[1]] and len(rows[0]) == 17
