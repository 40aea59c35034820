"""Documents that the same pages link to.

Counting the common sources of two documents pairs the links of every source, and a page with a
million links has too many pairs. Such broad sources are counted by groups instead: documents linked
from exactly the same broad sources are alike to them, so only pairs of groups are counted, and the
smallest ids of a group stand for its members. The result is the same as from all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import durable

LINKS_OF_A_BROAD_SOURCE = 200


def _counts_by_pair(links: DataFrame) -> DataFrame:
    """(doc_id, related_doc_id, n): in how many sources of ``links`` both documents are linked."""
    targets = links.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("targets"))
    # Each pair is counted once, smaller id first, and turned round after the shuffle.
    pairs = (
        targets.select("targets", F.posexplode("targets").alias("at", "a"))
        .select("a", F.explode(F.slice("targets", F.col("at") + 2, F.size("targets"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ends = F.array(
        F.struct(F.col("a").alias("doc_id"), F.col("b").alias("related_doc_id")),
        F.struct(F.col("b").alias("doc_id"), F.col("a").alias("related_doc_id")),
    )
    return pairs.select(F.explode(ends).alias("e"), "n").select("e.*", "n")


def _best(rows: DataFrame, key: str, score: str, k: int) -> DataFrame:
    """The ``k`` rows of each key with the highest score, ties to the smaller id, with their rank."""
    order = Window.partitionBy(key).orderBy(F.col(score).desc(), "related_doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def related_documents(edges: DataFrame, k: int = 10, broad: int = LINKS_OF_A_BROAD_SOURCE) -> DataFrame:
    """(doc_id, rank, related_doc_id, common_sources): the ``k`` documents most often linked together with each.

    ``edges`` is (src, dst); repeats count once. Ties go to the smaller related id; documents that
    share no source with another have no rows. Sources with more than ``broad`` targets are counted by
    groups of documents, which changes the work and not the result: rows grow with the links times
    ``broad``, plus the pairs of different groups that a broad source links to.
    """
    links = durable(edges.select("src", "dst").distinct())
    # Counted with partial sums and joined back, so no task has to hold all links of one source.
    broad_sources = durable(links.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > broad).select("src"))
    near = _counts_by_pair(links.join(broad_sources, "src", "left_anti"))

    wide = links.join(broad_sources, "src", "left_semi")
    # A set of sources is told by two independent hashes of its members and their number.
    same = F.struct(
        F.bit_xor(F.xxhash64("src")).alias("x"), F.bit_xor(F.xxhash64("src", F.lit(1))).alias("y"), F.count(F.lit(1)).alias("n")
    )
    members = durable(wide.groupBy("dst").agg(same.alias("grp")))
    first = F.row_number().over(Window.partitionBy("grp").orderBy("dst"))
    smallest = durable(members.withColumn("place", first).where(F.col("place") <= k + 1))
    sources = wide.join(smallest.where(F.col("place") == 1), "dst").select("src", "grp")
    overlaps = durable(
        sources.join(sources.withColumnRenamed("grp", "other"), "src")
        .groupBy("grp", "other")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    # One more than k for each group, as a document isn't related to itself.
    stand_ins = smallest.select(F.col("grp").alias("other"), F.col("dst").alias("related_doc_id"))
    candidates = _best(overlaps.join(stand_ins, "other"), "grp", "shared", k + 1)
    far = members.join(candidates, "grp").where(F.col("dst") != F.col("related_doc_id")).select(
        F.col("dst").alias("doc_id"), "related_doc_id", F.lit(0).cast("bigint").alias("n")
    )

    of_doc = members.select(F.col("dst").alias("doc_id"), "grp")
    of_related = members.select(F.col("dst").alias("related_doc_id"), F.col("grp").alias("other"))
    counted = (
        near.union(far)
        .groupBy("doc_id", "related_doc_id")
        .agg(F.sum("n").alias("n"))
        .join(of_doc, "doc_id", "left")
        .join(of_related, "related_doc_id", "left")
        .join(overlaps, ["grp", "other"], "left")
        .select("doc_id", "related_doc_id", (F.col("n") + F.coalesce("shared", F.lit(0))).alias("common_sources"))
    )
    return _best(counted, "doc_id", "common_sources", k).select("doc_id", "rank", "related_doc_id", "common_sources")
