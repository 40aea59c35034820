"""Connected components of a link table by alternating star contractions.

Every round replaces links so that all members of a component move towards its smallest id; the
number of links never grows and the number of rounds is logarithmic in practice. Both steps are
joins and aggregations with partial sums, so a hub with millions of links costs one partial row
per task, and adaptive execution splits the join on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import saved


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Connect the larger (or the smaller) neighbours of every id to its smallest neighbour."""
    if larger:
        pairs = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*")
    else:
        pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = pairs.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Component of every linked id.

    ``links`` has two long columns ``a`` and ``b``; their order and repeats do not matter. The
    result has one row ``(id, root)`` per id that has a link to another id, ``root`` being the
    smallest id of its component. Rows with a null are ignored; no links give no rows.
    """
    links = saved(links.select("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        links = saved(_star(_star(links, larger=True), larger=False), "links")
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = now
