"""What to fetch next, what changed between fetches, how links spread, and index refreshes."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import tokens
from quarry.operators import graph as g
from quarry.operators import history
from quarry.operators import index as ix
from quarry.operators import related
from quarry.plans import crawl
from quarry.session import durable, read_table, scratch_path
from quarry.sources import index_tables

FIRST_CRAWL_END = datetime.datetime(2023, 1, 1, tzinfo=datetime.timezone.utc)


def urls_to_fetch(registry: DataFrame, fetches: DataFrame, page_links: DataFrame) -> DataFrame:
    """(url, reason, linking_documents) of every URL that a crawler should fetch next.

    'new': an http(s) link target, without its fragment, that is not registered; 'unfetched': a
    registered URL without any fetch; 'failed': one whose latest fetch failed.
    """
    linked = (
        page_links.select("doc_id", F.substring_index("url", "#", 1).alias("url"))
        .where(F.col("url").rlike("^(?i)https?://"))
        .groupBy("url")
        .agg(F.count_distinct("doc_id").alias("linking_documents"))
    )
    latest = fetches.groupBy("url").agg(
        F.max_by(ix.is_success(), F.struct("fetched_at", "fetch_id")).alias("fetched")
    )
    registered = registry.select("url").distinct().join(latest, "url", "left").select(
        "url",
        F.when(F.col("fetched").isNull(), "unfetched").when(~F.col("fetched"), "failed").otherwise("done").alias("reason"),
    )
    return (
        registered.join(linked, "url", "full_outer")
        .select(
            "url",
            F.coalesce("reason", F.lit("new")).alias("reason"),
            F.coalesce("linking_documents", F.lit(0)).alias("linking_documents"),
        )
        .where(F.col("reason") != "done")
    )


def crawl_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URLs to fetch next, with the reason and the number of documents that link to them."""
    registry, fetches = crawl.load_registry(spark, tables_dir), crawl.load_fetches(spark, tables_dir)
    return urls_to_fetch(registry, fetches, crawl.page_links(spark, tables_dir))


def degree_distribution(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(direction, degree, documents, links, tail_share) of a link graph.

    ``tail_share`` is the share of all links that belong to documents of this degree or more.
    """
    into = edges.groupBy(F.col("dst").alias("doc_id")).agg(F.sum("links").alias("in_degree"))
    ends = vertices.join(into, "doc_id", "left").select(
        F.explode(
            F.array(
                F.struct(F.lit("in").alias("direction"), F.coalesce("in_degree", F.lit(0)).alias("degree")),
                F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
            )
        ).alias("end")
    )
    counts = ends.select("end.*").groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("documents"))
    # One row per distinct degree: few, however large the graph.
    whole = Window.partitionBy("direction")
    tail = whole.orderBy(F.col("degree").desc())
    return counts.withColumn("links", F.col("degree") * F.col("documents")).withColumn(
        "tail_share",
        F.coalesce(F.try_divide(F.sum("links").over(tail).cast("double"), F.sum("links").over(whole)), F.lit(0.0)),
    )


def link_graph_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In- and out-degrees of the registered documents, with the links that hubs take."""
    edges = durable(crawl.link_graph(spark, tables_dir))
    return degree_distribution(g.vertices_of(crawl.load_registry(spark, tables_dir), edges), edges)


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every registered document, the ten that are most often linked from the same pages."""
    return related.related_documents(crawl.link_graph(spark, tables_dir))


def load_recrawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_recrawls").select(*crawl.FETCH_COLUMNS)


def changes_between_fetches(registry: DataFrame, fetches: DataFrame) -> DataFrame:
    """What each successful fetch of a document changed since the one before it.

    Every word and link of a page counts once for its own fetch and once for the following fetch,
    where it is what was there before; one aggregation then compares the two.
    """
    in_order = Window.partitionBy("doc_id").orderBy("fetched_at", "fetch_id")
    steps = durable(
        ix.registered_fetches(registry, fetches).select(
            "doc_id",
            "url",
            "fetch_id",
            F.lag("fetch_id").over(in_order).alias("previous_fetch_id"),
            F.lead("fetch_id").over(in_order).alias("next_fetch_id"),
        )
    )
    # A page fetched only once has nothing to compare and is not parsed.
    compared = steps.where(F.coalesce("previous_fetch_id", "next_fetch_id").isNotNull())
    pages = ix.parse_pages(ix.with_html(compared, fetches))
    items = F.concat(
        F.transform(tokens("text"), lambda w: F.struct(F.lit("word").alias("kind"), w.alias("item"))),
        F.transform("links", lambda u: F.struct(F.lit("link").alias("kind"), u.alias("item"))),
    )
    counts = (
        pages.select("doc_id", "fetch_id", "next_fetch_id", F.explode(items).alias("i"))
        .groupBy("doc_id", "fetch_id", "next_fetch_id", "i.kind", "i.item")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("fetch_id").alias("fetch_id"), F.col("n").alias("now"), none.alias("before")),
        F.struct(F.col("next_fetch_id").alias("fetch_id"), none.alias("now"), F.col("n").alias("before")),
    )
    both = (
        counts.select("doc_id", "kind", "item", F.explode(sides).alias("s"))
        .where(F.col("s.fetch_id").isNotNull())
        .groupBy("doc_id", "s.fetch_id", "kind", "item")
        .agg(F.sum("s.now").alias("now"), F.sum("s.before").alias("before"))
    )
    word, link = F.col("kind") == "word", F.col("kind") == "link"
    now, before = F.col("now"), F.col("before")
    changes = {
        "words_added": F.count_if(word & (before == 0)),
        "words_removed": F.count_if(word & (now == 0)),
        "words_recounted": F.count_if(word & (now > 0) & (before > 0) & (now != before)),
        "links_added": F.sum(F.when(link, F.greatest(now - before, none))),
        "links_removed": F.sum(F.when(link, F.greatest(before - now, none))),
    }
    found = both.groupBy("doc_id", "fetch_id").agg(*[c.alias(name) for name, c in changes.items()])
    return (
        steps.where(F.col("previous_fetch_id").isNotNull())
        .join(found, ["doc_id", "fetch_id"], "left")
        .select("doc_id", "fetch_id", "previous_fetch_id", *[F.coalesce(name, none).alias(name) for name in changes])
    )


def page_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and links that each repeated fetch added, removed or counted anew."""
    return changes_between_fetches(crawl.load_registry(spark, tables_dir), load_recrawls(spark, tables_dir))


def refresh_index_tables(index_dir: str, registry: DataFrame, fetches: DataFrame, out_dir: str) -> ix.Index:
    """Apply later ``fetches`` to the index saved in ``index_dir`` and save the next one in ``out_dir``."""
    spark = registry.sparkSession
    pages = durable(ix.latest_pages(registry, fetches))
    index_tables.write_index(ix.refreshed(index_tables.read_index(spark, index_dir), registry, pages), out_dir)
    return index_tables.read_index(spark, out_dir)


def list_contents(index: ix.Index) -> DataFrame:
    """(doc_id, kind, item, copies): each document's URL, its words and its link targets."""
    one = F.lit(1).cast("bigint").alias("copies")
    documents = index.documents.select("doc_id", F.lit("document").alias("kind"), F.col("url").alias("item"), one)
    words = ix.postings_by_word(index).select("doc_id", F.lit("word"), "word", "tf")
    links = index.links.groupBy("from_doc_id", F.lit("link"), "to_url").agg(F.count(F.lit(1)))
    return documents.union(words).union(links)


def refresh_saved_index(spark: SparkSession, tables_dir: str, cutoff: datetime.datetime = FIRST_CRAWL_END) -> DataFrame:
    """Save the index of the fetches before ``cutoff``, refresh it with the later ones, list it."""
    registry, fetches = crawl.load_registry(spark, tables_dir), load_recrawls(spark, tables_dir)
    first_dir = scratch_path(spark, "index")
    pages = durable(ix.latest_pages(registry, fetches.where(F.col("fetched_at") < F.lit(cutoff))))
    index_tables.write_index(ix.index_pages(registry, pages), first_dir)
    later = fetches.where(F.col("fetched_at") >= F.lit(cutoff))
    return list_contents(refresh_index_tables(first_dir, registry, later, scratch_path(spark, "index")))


def search_click_depth(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """How stable the best results of every query text were over its searches, each in the index of its time."""
    registry = read_table(spark, tables_dir, "site_registry").select("doc_id", "url", "registered_at")
    fetches = read_table(spark, tables_dir, "page_recrawls").select(*crawl.FETCH_COLUMNS)
    periods = durable(history.page_periods(registry, fetches))
    counts = ix.term_counts(ix.parse_pages(ix.with_html(periods, fetches)), ("doc_id", "since", "until"))
    log = read_table(spark, tables_dir, "search_queries")
    searches = log.select("query_id", F.col("issued_at").alias("at"), tokens("query_text").alias("terms")).where(F.size("terms") > 0)
    return history.result_stability(searches, history.search_over_time(searches, durable(counts), registry, k))


def pagerank_history(spark: SparkSession, tables_dir: str, years: Sequence[int] = range(2019, 2026)) -> DataFrame:
    """How important each document was at the end of every year (1 is the average), beside the year before."""
    registry = read_table(spark, tables_dir, "site_registry").select("doc_id", "url", "registered_at")
    ends = {year: datetime.datetime(year + 1, 1, 1, tzinfo=datetime.timezone.utc) for year in years}
    edges, vertices = history.link_graphs_over_time(registry, load_recrawls(spark, tables_dir), ends)
    ranks = g.pagerank_of_graphs(durable(vertices), edges)
    by_year = Window.partitionBy("doc_id").orderBy("year")
    return ranks.select(F.col("graph").alias("year"), "doc_id", (F.col("rank") * F.col("documents")).alias("importance")).withColumn(
        "previous_importance", F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("importance").over(by_year))
    )
