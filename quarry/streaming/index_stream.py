"""Postings kept current while page fetches arrive as a stream, in any order.

Per micro-batch (``foreachBatch``), against Parquet state:

* ``docs`` - (doc_id, fetched_at, fetch_id) of documents re-indexed by the batch;
* ``postings`` - their postings, tagged with the indexed fetch.

A document is re-indexed only from a successful fetch newer (by fetched_at, then fetch_id)
than the one it was indexed from, so a late-arriving older fetch is ignored. The current
index is each document's newest version, which replaces (not merges with) its older postings.

Every eighth batch merges the last eight into one folder, every 64th the last eight of those, and so
on; replaced postings are left out. So a batch opens few folders, however many came before it, and a
row is rewritten a few times at most. A batch reads only lower batches and overwrites its own folders,
so replays are harmless. Folders that were merged stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import index as ix
from quarry.session import read_table, scratch_path, stream_location
from quarry.streaming.batches import covering_spans, read_spans, span_path

VERSION = ["fetched_at", "fetch_id"]
MERGED_BATCHES = 8


class PostingsState:
    def __init__(self, spark: SparkSession, registry: DataFrame, state_dir: str, merged: int = MERGED_BATCHES) -> None:
        self.spark = spark
        self.registry = registry.select("doc_id", "url")
        self.docs_dir = f"{state_dir.rstrip('/')}/docs"
        self.postings_dir = f"{state_dir.rstrip('/')}/postings"
        self.merged = merged

    def versions(self, spans: list[tuple[int, int]]) -> DataFrame:
        """(doc_id, fetched_at, fetch_id): the newest version of each document in ``spans``."""
        newest = F.max(F.struct(*VERSION)).alias("_v")
        return read_spans(self.spark, self.docs_dir, spans).groupBy("doc_id").agg(newest).select("doc_id", "_v.*")

    def postings(self, spans: list[tuple[int, int]]) -> DataFrame:
        """(doc_id, fetched_at, fetch_id, word, tf) of the newest version of each document in ``spans``."""
        return read_spans(self.spark, self.postings_dir, spans).join(self.versions(spans), ["doc_id", *VERSION])

    def save(self, versions: DataFrame, postings: DataFrame, first: int, batches: int = 1) -> None:
        # Versions last: their folder tells that the postings are complete.
        postings.write.mode("overwrite").parquet(span_path(self.postings_dir, first, batches))
        versions.write.mode("overwrite").parquet(span_path(self.docs_dir, first, batches))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fetches = batch.persist()
        try:
            latest = ix.latest_fetch(self.registry, fetches).select("doc_id", "url", *VERSION)
            earlier = covering_spans(self.spark, self.docs_dir, batch_id)
            if earlier:
                old = self.versions(earlier).select("doc_id", F.struct(*VERSION).alias("_old"))
                latest = latest.join(old, "doc_id", "left").where(
                    F.col("_old").isNull() | (F.struct(*VERSION) > F.col("_old"))
                ).drop("_old")
            chosen = latest.persist()
            counts = ix.term_counts(ix.parse_pages(ix.with_html(chosen, fetches)), ("doc_id", *VERSION))
            self.save(chosen.select("doc_id", *VERSION), counts, batch_id)
            chosen.unpersist()
        finally:
            fetches.unpersist()
        self.merge(batch_id + 1)

    def merge(self, done: int) -> None:
        """Merge the last folders into larger ones where ``done`` batches fill them."""
        size = self.merged
        while done % size == 0:
            part = size // self.merged
            spans = [(first, part) for first in range(done - size, done, part)]
            self.save(self.versions(spans), self.postings(spans), done - size, size)
            size *= self.merged

    def current_postings(self) -> DataFrame:
        """(doc_id, word, tf) of each document's newest indexed page."""
        spans = covering_spans(self.spark, self.docs_dir)
        if not spans:
            return self.spark.createDataFrame([], "doc_id bigint, word string, tf bigint")
        return self.postings(spans).select("doc_id", "word", "tf")


def fetch_source(spark: SparkSession, folder: str, schema, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """A stream of page fetches from the Parquet files of ``folder`` matching ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder).select("fetch_id", "url", "fetched_at", "status", "html")


def run_index_stream(source: DataFrame, registry: DataFrame, state_dir: str, merged: int = MERGED_BATCHES) -> DataFrame:
    """Process everything available in ``source``; return the current postings.

    ``merged`` is how many folders of state become one; it stays the same for a ``state_dir``.
    """
    state = PostingsState(source.sparkSession, registry, state_dir, merged)
    query = (
        source.writeStream.foreachBatch(state.process)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.current_postings()


def index_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``page_fetches`` from the tables folder into fresh state; return the postings."""
    registry = read_table(spark, tables_dir, "site_registry")
    schema = read_table(spark, tables_dir, "page_fetches").schema
    folder, glob = stream_location(spark, tables_dir, "page_fetches")
    source = fetch_source(spark, folder, schema, glob)
    return run_index_stream(source, registry, scratch_path(spark, "index-stream"))
