"""Searching the index as it was: postings that hold for a period of time.

A page is in the index from its fetch, or from the registration of its document if that is later,
until the next successful fetch replaces it. A search at some moment meets the postings of all
periods that hold then, and counts documents and word frequencies at that moment.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators import index as ix
from quarry.operators.scoring import best_in_parts
from quarry.operators.skew import ROWS_PER_SHARE, deal_rows, heavy_keys, repeat_rows, with_shares
from quarry.session import durable

SCORE_DECIMALS = 9


def page_periods(registry: DataFrame, fetches: DataFrame) -> DataFrame:
    """(doc_id, url, fetch_id, since, until) of every successful fetch that was ever a document's current page.

    ``registry`` has ``registered_at`` too. ``until`` is exclusive, and null for pages that are still current.
    """
    found = ix.registered_fetches(registry, fetches).join(registry.select("doc_id", "registered_at"), "doc_id")
    following = F.lead("fetched_at").over(Window.partitionBy("doc_id").orderBy("fetched_at", "fetch_id"))
    periods = found.select("doc_id", "url", "fetch_id", F.greatest("fetched_at", "registered_at").alias("since"), following.alias("until"))
    return periods.where(F.col("until").isNull() | (F.col("since") < F.col("until")))


def link_graphs_over_time(registry: DataFrame, fetches: DataFrame, ends: Mapping[int, datetime.datetime]) -> tuple[DataFrame, DataFrame]:
    """(edges, vertices) of the link graph as it was right before each of a few moments, numbered by ``graph``.

    edges: (graph, src, dst, links); vertices: (graph, doc_id, out_degree). Every page is parsed once,
    however many graphs it is part of.
    """
    moments = F.array(*[F.struct(F.lit(n).alias("graph"), F.lit(end).alias("end")) for n, end in ends.items()])

    def graphs(since: Column, until: Column) -> Column:
        return F.explode(F.filter(moments, lambda m: (since < m["end"]) & (until.isNull() | (m["end"] <= until))))

    pages = ix.parse_pages(ix.with_html(page_periods(registry, fetches), fetches))
    targets = registry.select(F.col("url").alias("to_url"), F.col("doc_id").alias("dst"), "registered_at")
    links = pages.select(F.col("doc_id").alias("src"), "since", "until", F.explode("links").alias("to_url")).join(targets, "to_url")
    edges = durable(
        links.select("src", "dst", graphs(F.greatest("since", "registered_at"), F.col("until")).alias("m"))
        .groupBy("m.graph", "src", "dst")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    out = edges.groupBy("graph", F.col("src").alias("doc_id")).agg(F.sum("links").alias("out_degree"))
    documents = registry.select("doc_id", graphs(F.col("registered_at"), F.lit(None).cast("timestamp")).alias("m")).select("m.graph", "doc_id")
    return edges, documents.join(out, ["graph", "doc_id"], "left").withColumn("out_degree", F.coalesce("out_degree", F.lit(0).cast("bigint")))


def documents_at(registry: DataFrame, moments: DataFrame) -> DataFrame:
    """(at, documents): how many documents were registered by each distinct moment ``at``.

    Whole days are added up in order, one row for each; only the documents of the day itself are compared one by one.
    """
    day = lambda column: F.to_date(column).alias("day")
    days = registry.groupBy(day("registered_at")).agg(F.count(F.lit(1)).alias("n"))
    asked = moments.select("at", day("at")).distinct()
    every = days.join(asked.select("day").distinct(), "day", "full_outer").select("day", F.coalesce("n", F.lit(0)).alias("n"))
    before = every.select("day", F.coalesce(F.sum("n").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    same_day = asked.join(registry.select(day("registered_at"), "registered_at"), "day").where("registered_at <= at").groupBy("at").agg(F.count(F.lit(1)).alias("n"))
    return asked.join(before, "day").join(same_day, "at", "left").select("at", (F.col("before") + F.coalesce("n", F.lit(0))).alias("documents"))


def search_over_time(searches: DataFrame, postings: DataFrame, registry: DataFrame, k: int, rows_per_share: int = ROWS_PER_SHARE) -> DataFrame:
    """(query_id, rank, doc_id, score): the ``k`` best documents of each search in the index of its time.

    ``searches`` is (query_id, at, terms); ``postings`` is (word, doc_id, tf, since, until). Scores
    sum ``tf * ln(N / df)`` over all terms, repeated ones too; they tie when they agree to 9 decimals,
    and the smaller id is then first. Common words are met by several tasks.
    """
    terms = searches.select("query_id", "at", F.explode("terms").alias("word")).groupBy("query_id", "at", "word").agg(F.count(F.lit(1)).alias("qtf"))
    asked = postings.join(terms.select("word").distinct(), "word", "left_semi").where(F.col("until").isNull() | (F.col("since") < F.col("until")))
    counts = durable(asked.groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    weight = F.col("qtf") * F.log(F.col("documents").cast("double") / F.col("df"))
    weighted = frequencies_at(terms, asked, heavy_keys(counts, "word", rows_per_share)).join(documents_at(registry, searches), "at").select(
        F.col("query_id").alias("bag"), F.lit(k).alias("k_max"), F.lit(1.0).alias("scale"), "word", weight.alias("weight"), "at"
    )
    n_postings = counts.agg(F.sum("n")).first()[0] or 0
    return best_in_parts(weighted, asked, n_postings, SCORE_DECIMALS).withColumnRenamed("bag", "query_id")


def frequencies_at(terms: DataFrame, postings: DataFrame, heavy: DataFrame) -> DataFrame:
    """``terms`` (query_id, at, word, qtf) with ``df``, the postings of the word that hold at ``at``, if there are any.

    A running sum over time counts postings that begin and end, so searches and postings aren't paired.
    """
    none = [F.lit(None).cast(terms.schema[name].dataType).alias(name) for name in ("query_id", "qtf")]
    ends = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))
    steps = (
        deal_rows(postings, heavy, "word", "doc_id").select("word", "_share", F.explode(ends).alias("e")).where(F.col("e.at").isNotNull())
        .groupBy("word", "_share", "e.at").agg(F.sum("e.step").alias("step")).select("word", "_share", "at", "step", *none)
    )
    asked = repeat_rows(with_shares(terms, heavy, "word")).select("word", "_share", "at", F.lit(0).cast("bigint").alias("step"), "query_id", "qtf")
    so_far = F.sum("step").over(Window.partitionBy("word", "_share").orderBy("at"))
    counted = steps.union(asked).withColumn("df", so_far).where(F.col("query_id").isNotNull())
    return counted.groupBy("query_id", "at", "word", "qtf").agg(F.sum("df").alias("df")).where(F.col("df") > 0)


def result_stability(searches: DataFrame, results: DataFrame) -> DataFrame:
    """(terms, searches, documents, constant_documents) of every text that was searched.

    ``searches`` is (query_id, terms) and ``results`` is (query_id, doc_id). ``constant_documents`` are
    in the results of every search of the text.
    """
    texts = searches.select("query_id", F.array_join("terms", " ").alias("terms"))
    totals = texts.groupBy("terms").agg(F.count(F.lit(1)).alias("searches"))
    found = texts.join(results, "query_id").groupBy("terms", "doc_id").agg(F.count(F.lit(1)).alias("times"))
    counted = found.join(totals, "terms").groupBy("terms").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(F.col("times") == F.col("searches")).alias("constant_documents")
    )
    none = F.lit(0).cast("bigint")
    return totals.join(counted, "terms", "left").select(
        "terms", "searches", F.coalesce("documents", none).alias("documents"), F.coalesce("constant_documents", none).alias("constant_documents")
    )
