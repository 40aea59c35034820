"""Streams over split copies of the tables: results equal the batch jobs across a restart."""

from __future__ import annotations

import os
import time

import numpy as np
import pandas as pd

from quarry.operators import index as ix
from quarry.plans import crawl, reviews
from quarry.streaming import index_stream, review_stream
from quarry.streaming.batches import covering_spans


def _write_chunks(frame: pd.DataFrame, order: str, folder: str, parts: range, n_parts: int) -> None:
    chunks = np.array_split(frame.sort_values(order), n_parts)
    for p in parts:
        chunks[p].to_parquet(os.path.join(folder, f"part-{p:03d}.parquet"), index=False, coerce_timestamps="us")
        time.sleep(0.05)


def test_review_stream_resumes(spark, sf_small, scratch_dir):
    frame = pd.read_parquet(os.path.join(sf_small, "game_reviews.parquet"))
    frame = frame[["row_idx", "app_id", "app_name", "review_id", "votes_helpful"]]
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    state = os.path.join(scratch_dir, "state")
    schema = spark.createDataFrame(frame.head(1)).schema
    _write_chunks(frame, "row_idx", folder, range(0, 3), 6)
    review_stream.run_review_stream(review_stream.review_source(spark, folder, schema, max_files=1), state)
    _write_chunks(frame, "row_idx", folder, range(3, 6), 6)
    got = review_stream.run_review_stream(review_stream.review_source(spark, folder, schema, max_files=2), state)
    expected = reviews.helpful_reviews_any(spark, sf_small)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_index_stream_matches_rebuild(spark, sf_small, scratch_dir):
    frame = pd.read_parquet(os.path.join(sf_small, "page_fetches.parquet"))
    frame["status"] = frame["status"].astype("Int32")
    folder = os.path.join(scratch_dir, "fetches")
    os.makedirs(folder)
    state = os.path.join(scratch_dir, "state")
    registry = crawl.load_registry(spark, sf_small)
    schema = spark.read.parquet(os.path.join(sf_small, "page_fetches.parquet")).schema
    _write_chunks(frame, "fetch_id", folder, range(0, 2), 5)
    index_stream.run_index_stream(index_stream.fetch_source(spark, folder, schema, max_files=1), registry, state, merged=2)
    _write_chunks(frame, "fetch_id", folder, range(2, 5), 5)
    got = index_stream.run_index_stream(index_stream.fetch_source(spark, folder, schema, max_files=1), registry, state, merged=2)
    # Five batches, merged by twos, are two folders.
    assert covering_spans(spark, f"{state}/docs") == [(0, 4), (4, 1)]
    assert covering_spans(spark, f"{state}/docs", below=3) == [(0, 2), (2, 1)]
    expected = ix.term_counts(ix.latest_pages(registry, crawl.load_fetches(spark, sf_small)))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
