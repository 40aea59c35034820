"""Crawl results to a search index: documents, vocabulary, postings and links.

Inputs are a registry ``(doc_id, url)`` and crawl results ``(fetch_id, url, fetched_at, status,
html)``. URLs always match as exact strings. Index tables are immutable DataFrames: each
maintenance operator takes the current version and returns the next one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.html import page_struct
from quarry.functions.text import tokens
from quarry.operators.ordering import assign_new_ids

GONE_STATUSES = (404, 410)


@dataclass(frozen=True)
class Index:
    """The four index tables."""

    documents: DataFrame  # doc_id, url
    words: DataFrame  # word, word_id
    postings: DataFrame  # doc_id, word_id, tf
    links: DataFrame  # from_doc_id, to_url (repeats kept)


def is_success() -> Column:
    return F.col("status").isNotNull() & (F.col("status") < 400) & F.col("html").isNotNull()


def registered_fetches(registry: DataFrame, fetches: DataFrame, only_success: bool = True) -> DataFrame:
    """Fetches of registered URLs, without the html: doc_id, url, fetch_id, fetched_at, status."""
    meta = fetches.where(is_success()) if only_success else fetches
    return registry.select("doc_id", "url").join(
        meta.select("url", "fetch_id", "fetched_at", "status"), "url"
    )


def latest_fetch(registry: DataFrame, fetches: DataFrame, only_success: bool = True) -> DataFrame:
    """Per registered document its latest fetch by fetched_at, ties to the larger fetch_id."""
    chosen = F.max_by(
        F.struct("fetch_id", "fetched_at", "status"), F.struct("fetched_at", "fetch_id")
    )
    return (
        registered_fetches(registry, fetches, only_success)
        .groupBy("doc_id", "url")
        .agg(chosen.alias("_f"))
        .select("doc_id", "url", "_f.fetch_id", "_f.fetched_at", "_f.status")
    )


def fetched_pages(registry: DataFrame, fetches: DataFrame) -> DataFrame:
    """doc_id, url, fetch_id, fetched_at of each document's latest successful fetch."""
    return latest_fetch(registry, fetches).select("doc_id", "url", "fetch_id", "fetched_at")


def with_html(chosen: DataFrame, fetches: DataFrame) -> DataFrame:
    """Attach the html of the chosen fetches (the only step that moves page bodies)."""
    return chosen.join(fetches.select("fetch_id", "html"), "fetch_id")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``text`` and ``links`` parsed from their html in one pass."""
    keep = [c for c in pages.columns if c != "html"]
    return pages.select(*keep, page_struct("url", "html").alias("_page")).select(
        *keep, "_page.text", "_page.links"
    )


def latest_pages(registry: DataFrame, fetches: DataFrame) -> DataFrame:
    """doc_id, url, fetch_id, fetched_at, text, links of each document's latest successful page."""
    return parse_pages(with_html(fetched_pages(registry, fetches), fetches))


def page_tokens(parsed: DataFrame) -> DataFrame:
    """(doc_id, position, token) for every token of every parsed page."""
    return parsed.select("doc_id", F.posexplode(tokens("text")).alias("position", "token"))


def page_links(parsed: DataFrame) -> DataFrame:
    """(doc_id, position, url) for every resolved link of every parsed page."""
    return parsed.select("doc_id", F.posexplode("links").alias("position", "url"))


def term_counts(parsed: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(keys..., word, tf): occurrences of each token per page."""
    return (
        parsed.select(*keys, F.explode(tokens("text")).alias("word"))
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def vocabulary(words: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Extend ``known`` (word, word_id) with the distinct ``word`` values of ``words``.

    Returns (word, word_id, is_new). Known words keep their ids; new words get fresh ids.
    """
    if known is None:
        known = words.sparkSession.createDataFrame([], "word string, word_id bigint")
    fresh = assign_new_ids(known, words, "word", "word_id")
    return known.select("word", "word_id", F.lit(False).alias("is_new")).unionByName(
        fresh.select("word", "word_id", F.lit(True).alias("is_new"))
    )


def outgoing_links(parsed: DataFrame) -> DataFrame:
    """(from_doc_id, to_url) for every link of every parsed page, repeats kept."""
    return parsed.select(F.col("doc_id").alias("from_doc_id"), F.explode("links").alias("to_url"))


def index_pages(registry: DataFrame, parsed: DataFrame) -> Index:
    """The index of parsed pages (doc_id, text, links) of the registered documents."""
    return index_counts(registry, term_counts(parsed), parsed)


def index_counts(
    registry: DataFrame, counts: DataFrame, parsed: DataFrame, known_words: DataFrame | None = None
) -> Index:
    """The index of term counts (doc_id, word, tf) and of the links of ``parsed``.

    Words of ``known_words`` (word, word_id) stay in the vocabulary with their ids.
    """
    words = vocabulary(counts.select("word"), known_words).select("word", "word_id")
    postings = counts.join(words, "word").select("doc_id", "word_id", "tf")
    return Index(registry.select("doc_id", "url"), words, postings, outgoing_links(parsed))


def refreshed(index: Index, registry: DataFrame, parsed: DataFrame) -> Index:
    """The next index after newer pages replace all postings and links of their documents.

    ``parsed`` (doc_id, text, links) has one page for each document that was fetched again; a page
    without words or links leaves its document with none. Known words keep their ids.
    """
    newer = index_counts(registry, term_counts(parsed), parsed, index.words)
    sources = parsed.select(F.col("doc_id").alias("from_doc_id"))
    return Index(
        newer.documents,
        newer.words,
        upsert_postings(index.postings, newer.postings, ("doc_id", "word_id"), "replace", parsed),
        append_links(index.links, newer.links, "replace", sources),
    )


def postings_by_word(index: Index) -> DataFrame:
    """(doc_id, word, word_id, tf) postings with their words."""
    return index.postings.join(index.words, "word_id").select("doc_id", "word", "word_id", "tf")


def term_idf(counts: DataFrame, n_documents: int) -> DataFrame:
    """(word, df, idf) with idf = ln(N / df), N the number of registered documents."""
    return counts.groupBy("word").agg(F.count(F.lit(1)).alias("df")).select(
        "word", "df", F.log(F.lit(float(n_documents)) / F.col("df")).alias("idf")
    )


def inverted_index(postings: DataFrame) -> DataFrame:
    """Per word its posting list of (doc_id, tf), sorted by doc_id."""
    return postings.groupBy("word", "word_id").agg(
        F.array_sort(F.collect_list(F.struct("doc_id", "tf"))).alias("postings")
    )


def register_urls(registry: DataFrame, urls: DataFrame) -> DataFrame:
    """Next registry: (url, doc_id, is_new); unseen non-null URLs get fresh ids."""
    fresh = assign_new_ids(registry.select("url", "doc_id"), urls.select("url"), "url", "doc_id")
    return registry.select("url", "doc_id", F.lit(False).alias("is_new")).unionByName(
        fresh.select("url", "doc_id", F.lit(True).alias("is_new"))
    )


def upsert_postings(
    old: DataFrame, new: DataFrame, keys=("doc_id", "word"), mode: str = "merge", parsed: DataFrame | None = None
) -> DataFrame:
    """Insert or replace postings.

    ``merge``: new pairs replace old ones with the same keys, old pairs the new page lacks stay.
    ``replace``: every document of ``parsed`` (its ids; by default those in ``new``) first loses all
    its old pairs. A page that no longer has any words is only in ``parsed``.
    """
    drop_on = list(keys) if mode == "merge" else [keys[0]]
    gone = new if mode == "merge" or parsed is None else parsed
    return old.join(gone.select(*drop_on).distinct(), drop_on, "left_anti").unionByName(new)


def append_links(links: DataFrame, new_links: DataFrame, mode: str = "append", parsed: DataFrame | None = None) -> DataFrame:
    """Append links; ``replace`` first removes the links of the re-parsed sources.

    ``parsed`` has their ``from_doc_id``, also of pages without links; by default those in ``new_links``.
    """
    if mode == "replace":
        gone = new_links if parsed is None else parsed
        links = links.join(gone.select("from_doc_id").distinct(), "from_doc_id", "left_anti")
    return links.unionByName(new_links)


def gone_documents(registry: DataFrame, fetches: DataFrame) -> DataFrame:
    """doc_id of documents whose latest fetch, successful or not, answered 404 or 410."""
    latest = latest_fetch(registry, fetches, only_success=False)
    return latest.where(F.col("status").isin(*GONE_STATUSES)).select("doc_id")


def unregister_documents(index: Index, gone: DataFrame) -> Index:
    """Remove documents with their postings and outgoing links (incoming links stay as URLs)."""
    gone_ids = gone.select("doc_id").distinct()
    return Index(
        index.documents.join(gone_ids, "doc_id", "left_anti"),
        index.words,
        index.postings.join(gone_ids, "doc_id", "left_anti"),
        index.links.join(gone_ids.withColumnRenamed("doc_id", "from_doc_id"), "from_doc_id", "left_anti"),
    )


def single_document_words(index: Index) -> DataFrame:
    """Words that occur in exactly one document."""
    df = index.postings.groupBy("word_id").agg(F.count(F.lit(1)).alias("df"))
    return df.where(F.col("df") == 1).join(index.words, "word_id").select("word")


def unregister_words(index: Index, words: DataFrame) -> Index:
    """Remove words (exact match) from the vocabulary with all their postings."""
    removed = index.words.join(words.select("word").distinct(), "word").select("word_id")
    return Index(
        index.documents,
        index.words.join(removed, "word_id", "left_anti"),
        index.postings.join(removed, "word_id", "left_anti"),
        index.links,
    )
