"""Index, search and link ranking on small made-up crawls."""

from __future__ import annotations

import pandas as pd
import pytest
from quarry.operators import index as ix
from quarry.plans import crawl as plans
from tests.helpers import table_dir

T0 = pd.Timestamp("2024-01-01", tz="UTC")


def _fetches(rows):
    return pd.DataFrame(
        {
            "fetch_id": [r[0] for r in rows],
            "url": [r[1] for r in rows],
            "fetched_at": [T0 + pd.Timedelta(minutes=r[2]) for r in rows],
            "status": pd.array([r[3] for r in rows], dtype="Int32"),
            "content_type": ["text/html"] * len(rows),
            "html": [r[4] for r in rows],
        }
    )


def _registry(n):
    return pd.DataFrame(
        {"doc_id": list(range(1, n + 1)), "url": [f"https://s.example/{i}" for i in range(1, n + 1)],
         "registered_at": [T0] * n}
    )


@pytest.fixture(scope="module")
def search_tables():
    fetches = _fetches(
        [
            (1, "https://s.example/1", 5, 200, "<p>spark spark graph</p>"),
            (2, "https://s.example/2", 5, 200, "<p>spark index</p>"),
            (3, "https://s.example/3", 5, 200, "<p>graph graph graph index</p>"),
            (4, "https://s.example/3", 1, 200, "<p>old words</p>"),
            (5, "https://s.example/2", 9, 500, None),
        ]
    )
    queries = pd.DataFrame(
        {
            "query_id": [1, 2, 3, 4, 5, 6],
            "query_text": ["spark spark graph", "Spark\tGRAPH", "", None, "unknown", "spark graph"],
            "issued_at": [T0] * 6,
            "result_size": pd.array([None, 2, None, None, None, 0], dtype="Int32"),
        }
    )
    return table_dir(site_registry=_registry(4), page_fetches=fetches, search_queries=queries)


def _answers(df):
    return sorted((r.query_id, r["rank"], r.doc_id, round(r.score, 6)) for r in df.collect())


def test_search_taat(spark, search_tables):
    got = _answers(plans.search_taat(spark, search_tables))
    assert got == [
        (1, 1, 1, 3.465736), (1, 2, 3, 2.079442), (1, 3, 2, 1.386294),
        (2, 1, 1, 2.079442), (2, 2, 3, 2.079442),
    ]


def test_search_daat(spark, search_tables):
    got = _answers(plans.search_daat(spark, search_tables))
    assert [x for x in got if x[0] == 1] == [(1, 1, 1, 2.079442), (1, 2, 3, 2.079442), (1, 3, 2, 0.693147)]


def test_latest_successful_page_wins(spark, search_tables):
    pages = {r.doc_id: r.fetch_id for r in plans.fetched_pages(spark, search_tables).collect()}
    assert pages == {1: 1, 2: 2, 3: 3}
    idf = {r.word: (r.df, round(r.idf, 6)) for r in plans.term_idf(spark, search_tables).collect()}
    assert idf["graph"] == (2, 0.693147) and "old" not in idf


def test_index_maintenance(spark, search_tables):
    merged = {(r.doc_id, r.word): r.tf for r in plans.upsert_postings(spark, search_tables).collect()}
    assert merged[(3, "old")] == 1 and merged[(3, "graph")] == 3
    refreshed = {(r.doc_id, r.word): r.tf for r in plans.refresh_index_merge(spark, search_tables).collect()}
    assert refreshed == merged
    words = plans.register_words(spark, search_tables)
    new = {r.word for r in words.where("is_new").collect()}
    assert new == {"unknown"}
    assert words.select("word_id").distinct().count() == words.count()


PR_EDGES = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 3), (3, 4)]


def test_pagerank_matches_power_iteration_on_crawl(spark, sf_small):
    import numpy as np

    ranks = {r.doc_id: r["rank"] for r in plans.pagerank(spark, sf_small).collect()}
    edges = plans.link_graph(spark, sf_small).collect()
    ids = sorted(ranks)
    pos = {d: i for i, d in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for e in edges:
        m[pos[e.dst], pos[e.src]] += e.links
        out[pos[e.src]] += e.links
    r = np.full(n, 1 / n)
    for _ in range(20):
        share = np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = (1 - 0.85) / n + 0.85 * r[out == 0].sum() / n + 0.85 * (m @ share)
    assert max(abs(ranks[d] - r[pos[d]]) for d in ids) < 1e-10
    assert sum(ranks.values()) == pytest.approx(1.0)


def _brute_force_search(counts, n_docs, queries, repeats):
    import math
    import re

    df = {}
    for (doc, word), _tf in counts.items():
        df[word] = df.get(word, 0) + 1
    by_word = {}
    for (doc, word), tf in counts.items():
        by_word.setdefault(word, []).append((doc, tf))
    answers = {}
    for qid, text, size in queries:
        k = 10 if size is None else size
        terms = re.findall("[а-яa-z0-9]+", (text or "").lower())
        if repeats == "once":
            terms = list(dict.fromkeys(terms))
        if k <= 0 or not terms:
            continue
        scores = {}
        for t in terms:
            for doc, tf in by_word.get(t, []):
                scores[doc] = scores.get(doc, 0.0) + tf * math.log(n_docs / df[t])
        ranked = sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:k]
        for rank, (doc, score) in enumerate(ranked, start=1):
            answers[(qid, rank)] = (doc, round(score, 6))
    return answers


@pytest.mark.parametrize("repeats", ["count", "once"])
def test_search_matches_brute_force(spark, sf_small, repeats):
    counts = {(r.doc_id, r.word): r.tf for r in plans.term_counts(spark, sf_small).collect()}
    n_docs = spark.read.parquet(f"{sf_small}/site_registry.parquet").count()
    queries = [
        (r.query_id, r.query_text, r.result_size)
        for r in spark.read.parquet(f"{sf_small}/search_queries.parquet").collect()
    ]
    expected = _brute_force_search(counts, n_docs, queries, repeats)
    job = plans.search_taat if repeats == "count" else plans.search_daat
    got = {(r.query_id, r["rank"]): (r.doc_id, round(r.score, 6)) for r in job(spark, sf_small).collect()}
    assert got == expected


def test_registration_is_idempotent(spark):
    from quarry.operators import index as ix

    registry = spark.createDataFrame([(5, "https://a.example/"), (9, "https://b.example/")], "doc_id bigint, url string")
    # Made-up submissions: repeats, a case variant, a trailing space and a null.
    subs = spark.createDataFrame(
        [("https://a.example/",), ("HTTPS://a.example/",), ("https://c.example/ ",), ("https://c.example/ ",), (None,)],
        "url string",
    )
    first = ix.register_urls(registry, subs)
    rows = {r.url: (r.doc_id, r.is_new) for r in first.collect()}
    assert rows["https://a.example/"] == (5, False) and rows["https://b.example/"] == (9, False)
    new_ids = {v[0] for k, v in rows.items() if v[1]}
    assert len(new_ids) == 2 and min(new_ids) > 9
    again = ix.register_urls(first.select("doc_id", "url"), subs)
    assert again.where("is_new").count() == 0 and again.count() == first.count()


@pytest.fixture(scope="module")
def churn_tables():
    # Made-up crawl: doc 1 goes away (404 after a good fetch), doc 2 is fetched twice with the
    # same links, doc 3 is never fetched, and an unregistered URL is fetched.
    page = '<p>alpha beta</p><a href="/2">two</a><a href="https://s.example/3">three</a><a href="#x">self</a>'
    fetches = _fetches(
        [
            (10, "https://s.example/1", 1, 200, "<p>gone soon</p>"),
            (11, "https://s.example/1", 5, 404, "<p>not found</p>"),
            (20, "https://s.example/2", 2, 200, page),
            (21, "https://s.example/2", 6, 200, page),
            (30, "https://other.example/", 3, 200, "<p>unregistered</p>"),
        ]
    )
    return table_dir(site_registry=_registry(3), page_fetches=fetches)


def test_unregister_and_append(spark, churn_tables):
    remaining = sorted(r.doc_id for r in plans.unregister_documents(spark, churn_tables).collect())
    assert remaining == [2, 3]
    links = {(r.from_doc_id, r.to_url): r.copies for r in plans.append_links(spark, churn_tables).collect()}
    assert links == {
        (2, "https://s.example/2"): 2,
        (2, "https://s.example/3"): 2,
        (2, "https://s.example/2#x"): 2,
    }
    edges = {(r.src, r.dst): (r.links, r.out_degree) for r in plans.link_graph(spark, churn_tables).collect()}
    assert edges == {(2, 2): (1, 2), (2, 3): (1, 2)}


def test_index_stream_ignores_older_late_fetch(spark, scratch_dir):
    import os

    from quarry.streaming import index_stream

    registry = spark.createDataFrame([(1, "https://s.example/1")], "doc_id bigint, url string")
    newer = _fetches([(2, "https://s.example/1", 9, 200, "<p>new words</p>")])
    older = _fetches([(1, "https://s.example/1", 1, 200, "<p>old text</p>")])
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    state = os.path.join(scratch_dir, "state")
    newer.to_parquet(os.path.join(folder, "a.parquet"), index=False, coerce_timestamps="us")
    schema = spark.read.parquet(os.path.join(folder, "a.parquet")).schema
    index_stream.run_index_stream(index_stream.fetch_source(spark, folder, schema), registry, state)
    older.to_parquet(os.path.join(folder, "b.parquet"), index=False, coerce_timestamps="us")
    got = index_stream.run_index_stream(index_stream.fetch_source(spark, folder, schema), registry, state)
    assert sorted((r.word, r.tf) for r in got.collect()) == [("new", 1), ("words", 1)]


def test_saved_index_search_equals_direct_search(spark, sf_small):
    direct = plans.search_taat(spark, sf_small)
    saved = plans.search_taat_saved(spark, sf_small)
    assert direct.exceptAll(saved).count() == 0 and saved.exceptAll(direct).count() == 0


def test_replace_modes_clear_pages_that_became_empty(spark):
    old = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "doc_id long, word string, tf long")
    new = old.limit(0)
    assert [r.doc_id for r in ix.upsert_postings(old, new, mode="replace", parsed=spark.createDataFrame([(1,)], "doc_id long")).collect()] == [2]
    links = spark.createDataFrame([(1, "u"), (2, "v")], "from_doc_id long, to_url string")
    assert [r.to_url for r in ix.append_links(links, links.limit(0), "replace", spark.createDataFrame([(1,)], "from_doc_id long")).collect()] == ["v"]


def test_inverted_lists_listings_and_removed_words(spark, search_tables):
    lists = {r.word: [tuple(p) for p in r.postings] for r in plans.inverted_index(spark, search_tables).collect()}
    assert lists == {"spark": [(1, 2), (2, 1)], "graph": [(1, 1), (3, 3)], "index": [(2, 1), (3, 1)]}
    words = plans.index_tables_listing(spark, search_tables, "words")
    assert {r.word for r in words.collect()} == set(lists) and words.columns == ["word", "word_id"]
    pages = _fetches([(1, "https://s.example/1", 5, 200, "<a href='https://s.example/2'>graph</a> <a href='https://s.example/2'>index</a>"), (2, "https://s.example/2", 5, 200, "<a href='/1'>graph</a>"), (3, "https://s.example/2", 7, 200, "graph <a href='/3'></a>")])
    folder = table_dir(site_registry=_registry(3), page_fetches=pages)
    links = sorted(tuple(r) for r in plans.index_tables_listing(spark, folder, "links").collect())
    assert links == [(1, "https://s.example/2"), (1, "https://s.example/2"), (2, "https://s.example/3")]
    remaining = plans.unregister_words(spark, folder).collect()
    assert [(r.word, r.df) for r in remaining] == [("graph", 2)]
    appended = sorted(tuple(r) for r in plans.append_links(spark, folder).collect())
    assert appended == [(1, "https://s.example/2", 2), (2, "https://s.example/1", 1), (2, "https://s.example/3", 1)]
    assert sorted(tuple(r) for r in plans.append_links(spark, folder, "replace").collect()) == [appended[0], appended[2]]
