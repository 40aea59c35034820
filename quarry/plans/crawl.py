"""Crawl, index, search and link-ranking jobs over ``site_registry``, ``page_fetches``,
``url_submissions`` and ``search_queries``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as g
from quarry.operators import index as ix
from quarry.functions.text import tokens
from quarry.operators import search as se
from quarry.session import durable, read_table, scratch_path
from quarry.sources import index_tables

FETCH_COLUMNS = ["fetch_id", "url", "fetched_at", "status", "html"]


def load_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "site_registry").select("doc_id", "url")


def load_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_fetches").select(*FETCH_COLUMNS)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_registry(spark, tables_dir), load_fetches(spark, tables_dir)


def _parsed(spark: SparkSession, tables_dir: str, reused: bool = False) -> DataFrame:
    """Each registered document's latest page, parsed.

    When several branches of one job read the pages, they are materialised once in the
    checkpoint folder, so the HTML is parsed a single time.
    """
    registry, fetches = _inputs(spark, tables_dir)
    parsed = ix.latest_pages(registry, fetches)
    return durable(parsed) if reused else parsed


def _index(spark: SparkSession, tables_dir: str) -> ix.Index:
    registry = load_registry(spark, tables_dir)
    return ix.index_pages(registry, _parsed(spark, tables_dir, reused=True))


def fetched_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registered document's latest successful fetch."""
    return ix.fetched_pages(*_inputs(spark, tables_dir))


def has_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per submission with a URL: whether that exact URL is registered."""
    registry = load_registry(spark, tables_dir)
    subs = read_table(spark, tables_dir, "url_submissions").where(F.col("url").isNotNull())
    known = registry.select("url", F.lit(True).alias("_hit")).distinct()
    return subs.join(known, "url", "left").select(
        "submission_id", "url", F.coalesce(F.col("_hit"), F.lit(False)).alias("registered")
    )


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of each registered document's latest successful page."""
    return _parsed(spark, tables_dir).select("doc_id", "text")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each page text with their positions."""
    return ix.page_tokens(_parsed(spark, tables_dir)).select(
        "doc_id", F.col("position").cast("int").alias("position"), "token"
    )


def page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved links of each page with their positions, repeats kept."""
    return ix.page_links(_parsed(spark, tables_dir)).select(
        "doc_id", F.col("position").cast("int").alias("position"), "url"
    )


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw term frequency of every word in every indexed document."""
    return ix.term_counts(_parsed(spark, tables_dir))


def term_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and ln(N / df) of every indexed word."""
    registry = load_registry(spark, tables_dir)
    counts = ix.term_counts(_parsed(spark, tables_dir))
    return ix.term_idf(counts, registry.count())


def build_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the index tables to a fresh folder; the saved postings with their words."""
    return ix.postings_by_word(build_and_save_index(spark, tables_dir, scratch_path(spark, "index")))


def build_and_save_index(spark: SparkSession, tables_dir: str, out_dir: str) -> ix.Index:
    """Build the index and write its four tables below ``out_dir``; returns the reloaded index."""
    index = _index(spark, tables_dir)
    index_tables.write_index(index, out_dir)
    return index_tables.read_index(spark, out_dir)


def index_tables_listing(spark: SparkSession, tables_dir: str, table: str = "documents") -> DataFrame:
    """Save the index tables to a fresh folder, reload them and list the documents, words or links."""
    reloaded = build_and_save_index(spark, tables_dir, scratch_path(spark, "index"))
    if table == "documents":
        return index_tables.list_documents(reloaded, include_id=True)
    return {"words": index_tables.list_words, "links": index_tables.list_links}[table](reloaded)


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, its posting list of (doc_id, tf) sorted by doc_id."""
    counts = durable(ix.term_counts(_parsed(spark, tables_dir)))
    return ix.inverted_index(counts.join(ix.vocabulary(counts.select("word")), "word"))


def search_taat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top documents per logged query; a repeated query term counts each time."""
    counts = durable(ix.term_counts(_parsed(spark, tables_dir)))
    queries = read_table(spark, tables_dir, "search_queries").select("query_id", "query_text", "result_size")
    return se.search(queries, counts, load_registry(spark, tables_dir), "count")


def search_daat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top documents per logged query; each distinct query term counts once.

    Answered from posting blocks written to a fresh folder, of which only promising ones are read.
    """
    registry = load_registry(spark, tables_dir)
    out_dir = scratch_path(spark, "posting-blocks")
    blocks = se.posting_blocks(ix.term_counts(ix.latest_pages(*_inputs(spark, tables_dir))), registry.count())
    blocks.write.parquet(out_dir)
    queries = read_table(spark, tables_dir, "search_queries").select("query_id", "query_text", "result_size")
    return se.search_blocks(queries, spark.read.parquet(out_dir), registry, "once")


def search_saved_index(spark: SparkSession, index_dir: str, queries: DataFrame, repeats: str = "count") -> DataFrame:
    """Answer ``queries`` (query_id, query_text, result_size) from index tables saved below ``index_dir``.
    """
    index = index_tables.read_index(spark, index_dir)
    return se.search(queries, ix.postings_by_word(index), index.documents, repeats)


def search_taat_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """search_taat answered from index tables saved to (and reloaded from) a fresh folder."""
    out_dir = scratch_path(spark, "index")
    build_and_save_index(spark, tables_dir, out_dir)
    queries = read_table(spark, tables_dir, "search_queries").select("query_id", "query_text", "result_size")
    return search_saved_index(spark, out_dir, queries, "count")


def register_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the next registry after the submissions and return it: (url, doc_id, is_new)."""
    registry = load_registry(spark, tables_dir)
    subs = read_table(spark, tables_dir, "url_submissions").select("url")
    out_dir = scratch_path(spark, "registry")
    ix.register_urls(registry, subs).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def register_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page vocabulary extended with the query-log terms: (word, word_id, is_new)."""
    index = _index(spark, tables_dir)
    queries = read_table(spark, tables_dir, "search_queries")
    terms = queries.select(F.explode(tokens("query_text")).alias("word"))
    return ix.vocabulary(terms, index.words)


def _counts_of(pages: DataFrame) -> DataFrame:
    return ix.term_counts(ix.parse_pages(pages))


def upsert_postings(spark: SparkSession, tables_dir: str, mode: str = "merge") -> DataFrame:
    """Postings of each document's earliest page, upserted with those of its latest page."""
    registry, fetches = _inputs(spark, tables_dir)
    ok = ix.registered_fetches(registry, fetches)
    order = F.struct("fetched_at", "fetch_id")
    per_doc = ok.groupBy("doc_id", "url").agg(
        F.min_by("fetch_id", order).alias("first_id"),
        F.max_by("fetch_id", order).alias("last_id"),
        F.count(F.lit(1)).alias("n"),
    )
    first = per_doc.select("doc_id", "url", F.col("first_id").alias("fetch_id"))
    last = per_doc.where(F.col("n") >= 2).select("doc_id", "url", F.col("last_id").alias("fetch_id"))
    old = _counts_of(ix.with_html(first, fetches))
    new = _counts_of(ix.with_html(last, fetches))
    return ix.upsert_postings(old, new, ("doc_id", "word"), mode, parsed=last)


def _all_parsed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    registry, fetches = _inputs(spark, tables_dir)
    ok = ix.registered_fetches(registry, fetches).select("doc_id", "url", "fetch_id", "fetched_at")
    return ix.parse_pages(ix.with_html(ok, fetches))


def append_links(spark: SparkSession, tables_dir: str, mode: str = "append") -> DataFrame:
    """Links of all earlier fetches, then those of each document's latest: (from_doc_id, to_url, copies).

    ``append`` keeps both; ``replace`` first removes the links of the documents that were fetched again.
    """
    parsed = durable(_all_parsed_fetches(spark, tables_dir))
    latest = parsed.groupBy("doc_id").agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
    newest = parsed.join(latest, ["doc_id", "fetch_id"], "left_semi")
    earlier = parsed.join(latest, ["doc_id", "fetch_id"], "left_anti")
    sources = newest.select(F.col("doc_id").alias("from_doc_id"))
    links = ix.append_links(ix.outgoing_links(earlier), ix.outgoing_links(newest), mode, sources)
    return links.groupBy("from_doc_id", "to_url").agg(F.count(F.lit(1)).alias("copies"))


def refresh_index_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every successful fetch in time order, save the index; its postings (doc_id, word, tf)."""
    out_dir = scratch_path(spark, "index")
    index_tables.write_index(_merged_index(spark, tables_dir), out_dir)
    return ix.postings_by_word(index_tables.read_index(spark, out_dir)).select("doc_id", "word", "tf")


def _merged_index(spark: SparkSession, tables_dir: str) -> ix.Index:
    """The index after upserting the postings and appending the links of every successful fetch.

    Replaying upserts in order leaves, per (doc_id, word), the tf of the latest page that
    holds the word, so one aggregation gives the final postings without a loop.
    """
    parsed = durable(_all_parsed_fetches(spark, tables_dir))
    counts = ix.term_counts(parsed, ("doc_id", "fetched_at", "fetch_id"))
    merged = counts.groupBy("doc_id", "word").agg(F.max_by("tf", F.struct("fetched_at", "fetch_id")).alias("tf"))
    return ix.index_counts(load_registry(spark, tables_dir), merged, parsed)


def unregister_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove documents whose latest fetch answered 404 or 410, save the index; its documents."""
    registry, fetches = _inputs(spark, tables_dir)
    remaining = ix.unregister_documents(_index(spark, tables_dir), ix.gone_documents(registry, fetches))
    out_dir = scratch_path(spark, "index")
    index_tables.write_index(remaining, out_dir)
    return index_tables.read_index(spark, out_dir).documents


def unregister_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary after removing words found in one document only: (word, word_id, df)."""
    index = _index(spark, tables_dir)
    remaining = ix.unregister_words(index, ix.single_document_words(index))
    df = remaining.postings.groupBy("word_id").agg(F.count(F.lit(1)).alias("df"))
    return remaining.words.join(df, "word_id", "left").select(
        "word", "word_id", F.coalesce(F.col("df"), F.lit(0)).alias("df")
    )


def _graph(spark: SparkSession, tables_dir: str, reused: bool = False) -> tuple[DataFrame, DataFrame]:
    registry = load_registry(spark, tables_dir)
    links = ix.page_links(_parsed(spark, tables_dir))
    edges, vertices = g.link_graph(registry, links)
    if not reused:
        return edges, vertices
    edges = durable(edges)
    return edges, durable(g.vertices_of(registry, edges))


def link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges between registered documents with link counts and out-degrees."""
    edges, _ = _graph(spark, tables_dir)
    return edges


def _ranked(spark: SparkSession, tables_dir: str, updates: int) -> DataFrame:
    edges, vertices = _graph(spark, tables_dir, reused=True)
    ranks = g.pagerank(vertices, edges, updates)
    return ranks.join(vertices.select("doc_id", "url"), "doc_id").select("doc_id", "url", "rank")


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of registered documents: 20 power-iteration updates."""
    return _ranked(spark, tables_dir, g.PAGERANK_ROUNDS)


def pagerank_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank by rank messages: the first superstep only sends, which leaves 19 updates."""
    return _ranked(spark, tables_dir, g.PAGERANK_ROUNDS - 1)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 documents by PageRank with their URLs."""
    ranks = pagerank(spark, tables_dir)
    return g.top_ranked(ranks.select("doc_id", "rank"), load_registry(spark, tables_dir), 10)


def min_id_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest document id spread along links for five rounds."""
    edges, vertices = _graph(spark, tables_dir, reused=True)
    return g.min_label_spread(vertices, edges, 5)


def propagate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected components of the link graph: (doc_id, component = smallest doc_id)."""
    edges, vertices = _graph(spark, tables_dir, reused=True)
    return g.connected_components(vertices, edges)


# Reference SQL (DuckDB dialect) for the jobs that need no HTML parsing.
FETCHED_PAGES_SQL = """
SELECT doc_id, url, fetch_id, fetched_at FROM (
  SELECT r.doc_id, r.url, f.fetch_id, f.fetched_at,
         row_number() OVER (PARTITION BY r.doc_id ORDER BY f.fetched_at DESC, f.fetch_id DESC) AS n
  FROM site_registry r JOIN page_fetches f ON f.url = r.url
  WHERE f.status IS NOT NULL AND f.status < 400 AND f.html IS NOT NULL)
WHERE n = 1
"""

HAS_DOCUMENTS_SQL = """
SELECT s.submission_id, s.url, s.url IN (SELECT url FROM site_registry) AS registered
FROM url_submissions s WHERE s.url IS NOT NULL
"""


UNREGISTER_DOCUMENTS_SQL = """
SELECT r.doc_id, r.url FROM site_registry r
WHERE r.doc_id NOT IN (
  SELECT doc_id FROM (
    SELECT r2.doc_id, f.status,
           row_number() OVER (PARTITION BY r2.doc_id ORDER BY f.fetched_at DESC, f.fetch_id DESC) AS n
    FROM site_registry r2 JOIN page_fetches f ON f.url = r2.url)
  WHERE n = 1 AND status IN (404, 410))
"""
