"""Near-duplicate documents by an exact Jaccard join on word n-grams.

The join is partitioned vertically: the global n-gram order is cut into fragments, each task sees
the pieces of all documents that fall into its fragment, and what the fragments count is summed
per document, then per pair.

1. Equal n-gram sets share a signature and count as one set from here on, so thousands of exact
   copies cost no more than one document.
2. Fragments find the n-grams that several sets share. A set can only reach the threshold if that
   share of its own n-grams is shared, which rules out nearly every document, also those that
   hold a passage found everywhere.
3. The rarest shared n-grams of the remaining sets (a prefix that two similar sets must have in
   common) join them into clusters of candidates.
4. Clusters are compared in blocks of bounded size: overlaps are counted fragment by fragment and
   summed per pair, and a block returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.tables import saved
from quarry.llm.words import shingles, words
from quarry.session import ship_package

#: N-grams that one fragment task holds in memory, about.
FRAGMENT_SIZE = 1_500_000
#: N-grams (plus 500 for each set) in one block of a comparison.
BLOCK_SIZE = 1_000_000

#: Features of every text of an array.
Sets = Callable[[pa.Array], Iterator[np.ndarray]]

_PIECES = "part int, sets binary, sizes binary, counts binary, ngrams binary, weights binary"


def _signature(ngrams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(ngrams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _pieces(part: np.ndarray, owner: np.ndarray, sets: np.ndarray, sizes: np.ndarray, ngrams: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    """Pack n-grams by part: one row per part with the pieces of all sets in it."""
    order = np.argsort(part, kind="stable")
    part, owner = part[order], owner[order]
    edge = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])]) if len(part) else np.zeros(0, int)
    counts = np.diff(np.r_[edge, len(part)]).astype(np.uint32)
    piece_part, piece_owner = part[edge], owner[edge]
    rows = np.flatnonzero(np.r_[True, piece_part[1:] != piece_part[:-1]]) if len(edge) else np.zeros(0, int)
    ngrams, weights = ngrams[order], weights[order]
    columns: list[list] = [[] for _ in range(6)]
    for lo, hi in zip(rows, [*rows[1:], len(edge)]):
        a, b = edge[lo], edge[hi] if hi < len(edge) else len(part)
        own = piece_owner[lo:hi]
        for column, value in zip(columns, (int(piece_part[lo]), sets[own].tobytes(), sizes[own].tobytes(), counts[lo:hi].tobytes(), ngrams[a:b].tobytes(), weights[a:b].tobytes())):
            column.append(value)
    kinds = [pa.int32(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "sets", "sizes", "counts", "ngrams", "weights"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, ...]:
    """(sets, sizes, counts, ngrams, weights) of all rows, each set's piece once."""
    kinds = {"sets": np.int64, "sizes": np.uint32, "counts": np.uint32, "ngrams": np.uint64, "weights": np.uint8}
    return tuple(np.frombuffer(b"".join(x.as_py() for x in table[name]), dtype=kind) for name, kind in kinds.items())


def _set_sizes(docs: DataFrame, sets_of: Sets) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``set_id``, equal for equal sets (null if empty)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = [], []
            for own in sets_of(batch["text"]):
                sizes.append(len(own))
                ids.append(_signature(own) if len(own) else None)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())], ["doc_id", "n_shingles", "set_id"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, "doc_id long, n_shingles long, set_id long")


def _shared_ngrams(docs: DataFrame, sets_of: Sets, percent: int, parts: int) -> DataFrame:
    """Sets that may have a partner, with the n-grams they share with any other set.

    Returns ``set_id``, its full ``size``, the sorted ``ngrams`` (packed 64-bit values) and the
    ``prefix``: its rarest shared n-grams, of which similar sets have at least one in common.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            ngrams, sizes = np.concatenate(held), np.array([len(x) for x in held])
            sets = np.array([_signature(x) for x in held], np.int64)
            held.clear()
            return _pieces((ngrams % np.uint64(parts)).astype(np.int32), np.repeat(np.arange(len(sets)), sizes), sets, sizes.astype(np.uint32), ngrams, np.zeros(len(ngrams), np.uint8))

        total = 0
        for batch in batches:
            for own in sets_of(batch["text"]):
                if len(own):
                    held.append(own)
                    total += len(own)
                if total > 1_000_000:
                    yield flush()
                    total = 0
        if held:
            yield flush()

    def count(table: pa.Table) -> pa.Table:
        sets, sizes, counts, ngrams, _ = _unpacked(table)
        _, first = np.unique(sets, return_index=True)
        once = np.zeros(len(sets), bool)
        once[first] = True
        keep = np.repeat(once, counts)
        owner, ngrams = np.repeat(np.arange(len(sets), dtype=np.int32), counts)[keep], ngrams[keep]
        del keep
        order = np.argsort(ngrams, kind="stable").astype(np.uint32)
        ordered = ngrams[order]
        edge = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, int)
        frequency = np.diff(np.r_[edge, len(ordered)]).astype(np.uint32)
        del ordered, edge
        common = np.repeat(frequency, frequency)
        where, common = order[common > 1], common[common > 1]
        del order
        # frequency as a rank: 8 steps for each doubling, enough to tell rare from common
        weight = np.minimum(255, 8 * np.log2(common)).astype(np.uint8)
        back = np.argsort(where, kind="stable")
        where, weight = where[back], weight[back]
        owner = owner[where]
        return pa.Table.from_batches([_pieces((sets[owner] % parts).astype(np.int32), owner, sets, sizes, ngrams[where], weight)])

    def gather(table: pa.Table) -> pa.Table:
        sets, sizes, counts, ngrams, weights = _unpacked(table)
        order = np.argsort(sets, kind="stable")
        ends = np.cumsum(counts, dtype=np.int64)
        edge = np.flatnonzero(np.r_[True, sets[order][1:] != sets[order][:-1], True]) if len(sets) else np.zeros(1, int)
        out: list[list] = [[], [], [], []]
        for lo, hi in zip(edge[:-1], edge[1:]):
            own = order[lo:hi]
            size, shared = int(sizes[own[0]]), int(counts[own].sum())
            need = -(-size * percent // 100)
            if shared < need:
                continue
            grams = np.concatenate([ngrams[ends[i] - counts[i] : ends[i]] for i in own])
            rank = np.concatenate([weights[ends[i] - counts[i] : ends[i]] for i in own])
            prefix = grams[np.lexsort((grams, rank))[: shared - need + 1]]
            for column, value in zip(out, (int(sets[own[0]]), size, np.sort(grams).tobytes(), prefix.view(np.int64))):
                column.append(value)
        return pa.table({"set_id": pa.array(out[0], pa.int64()), "size": pa.array(out[1], pa.int64()), "ngrams": pa.array(out[2], pa.binary()), "prefix": pa.array(out[3], pa.list_(pa.int64()))})

    cut_up = docs.select(F.col("text").cast("string")).mapInArrow(cut, _PIECES)
    shared = cut_up.groupBy("part").applyInArrow(count, _PIECES)
    return shared.groupBy("part").applyInArrow(gather, "set_id long, size long, ngrams binary, prefix array<long>")


def _clusters(sets: DataFrame) -> DataFrame:
    """``(set_id, cluster)`` for sets that have a prefix n-gram in common with another set."""
    keys = sets.select("set_id", F.explode("prefix").alias("key"))
    heads = keys.groupBy("key").agg(F.min("set_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    links = keys.join(heads, "key").select(F.col("set_id").alias("a"), F.col("head").alias("b"))
    found = components(links)
    return found.union(found.select(F.col("root").alias("id"), "root").distinct()).toDF("set_id", "cluster")


def _blocks(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Deal every cluster into blocks by set size and repeat each set for the blocks it meets."""
    by_size = Window.partitionBy("cluster").orderBy("size", "set_id")
    placed = saved(
        sets.select("set_id", "size").join(clusters, "set_id")
        .withColumn("block", F.floor((F.sum(F.col("size") + 500).over(by_size) - 1) / BLOCK_SIZE)),
        "blocks",
    )
    ranges = placed.groupBy("cluster", "block").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    other = ranges.toDF("cluster", "other", "other_low", "other_high")
    # sizes further apart than the threshold allows cannot be similar
    meets = ranges.join(other, "cluster").where((F.col("block") <= F.col("other")) & (F.col("other_low") * percent <= F.col("high") * 100))
    roles = meets.select("cluster", F.col("block").alias("x"), F.col("other").alias("y"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    return placed.join(roles, ["cluster", "block"]).join(sets.select("set_id", "ngrams"), "set_id")


def _overlaps(owner: np.ndarray, ngrams: np.ndarray, n: int) -> np.ndarray:
    """Common n-grams of every pair of ``n`` sets, summed over fragments of the n-gram order."""
    order = np.argsort(ngrams, kind="stable")
    owner, ngrams = owner[order], ngrams[order]
    edge = np.flatnonzero(np.r_[True, ngrams[1:] != ngrams[:-1]])
    counts = np.diff(np.r_[edge, len(ngrams)])
    total = np.zeros((n, n), np.float32)
    dense = np.flatnonzero(counts > max(2, n // 16))
    for lo in range(0, len(dense), 1024):
        columns = dense[lo : lo + 1024]
        held = np.zeros((len(columns), n), np.float32)
        for k, c in enumerate(columns):
            held[k, owner[edge[c] : edge[c] + counts[c]]] = 1
        total += held.T @ held
    flat = total.reshape(-1)
    for size in np.unique(counts[(counts > 1) & (counts <= max(2, n // 16))]):
        starts = edge[counts == size]
        for lo in range(0, len(starts), max(1, 1_000_000 // int(size) ** 2)):
            rows = owner[starts[lo : lo + max(1, 1_000_000 // int(size) ** 2), None] + np.arange(size)]
            np.add.at(flat, (rows[:, :, None] * n + rows[:, None, :]).reshape(-1), np.float32(1))
    return total


def _links(blocks: DataFrame, percent: int) -> DataFrame:
    """Links that span every group of similar sets found in a block, or between two blocks."""

    def compare(table: pa.Table) -> pa.Table:
        ids, sizes = table["set_id"].to_numpy(), table["size"].to_numpy().astype(np.float64)
        held = [np.frombuffer(x.as_py(), np.uint64) for x in table["ngrams"]]
        n = len(ids)
        common = _overlaps(np.repeat(np.arange(n), [len(x) for x in held]), np.concatenate(held), n)
        similar = 100.0 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(similar, False)
        a, b, left = [], [], np.ones(n, bool)
        while left.any():  # breadth first: each set is reached once
            start = int(np.argmax(left))
            left[start], queue = False, [start]
            while queue:
                at = queue.pop()
                new = np.flatnonzero(similar[at] & left)
                left[new] = False
                a += [ids[at]] * len(new)
                b += ids[new].tolist()
                queue += new.tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return blocks.select("cluster", "x", "y", "set_id", "size", "ngrams").groupBy("cluster", "x", "y").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word n-grams are similar.

    Two documents are linked when their intersection is at least ``percent`` percent of their
    union (integers are compared, so ties are exact). ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored. The result has one row per row of ``docs``: ``doc_id``, ``n_shingles``
    (size of its set) and ``component_id``, the smallest ``doc_id`` reachable by links, its own
    included.

    A text with fewer than ``width`` words has its whole sequence as its only n-gram. Null and
    empty texts have an empty set and no links. Rows that repeat a ``doc_id`` are judged by their
    own text; a null ``doc_id`` takes part but never names a group. An empty table gives an empty
    result. Sets are told apart by 64-bit signatures.
    """
    return similar_sets(docs, lambda texts: (own for part in words(texts) for own in shingles(part, width)), percent)


def similar_sets(docs: DataFrame, sets_of: Sets, percent: int) -> DataFrame:
    """:func:`near_duplicates` on sets of any features.

    ``sets_of`` gives the sorted distinct unsigned 64-bit features of every text of an array.
    """
    ship_package(docs.sparkSession)
    sizes = saved(_set_sizes(docs, sets_of), "ngram-sizes")
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    sets = saved(_shared_ngrams(docs, sets_of, percent, 1 + total // FRAGMENT_SIZE), "ngram-sets")
    links = _links(_blocks(sets, saved(_clusters(sets), "clusters"), percent), percent)
    roots = components(links).select(F.col("id").alias("set_id"), "root")
    smallest = sizes.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    rooted = smallest.join(roots, "set_id", "left").select("set_id", "least", F.coalesce("root", "set_id").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("set_id", "component_id")
    return sizes.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without near copies: the smallest id of a group stays.

    Of rows that repeat an id, one stays. Rows with a null ``doc_id`` cannot be named and all stay.
    """
    stay = saved(near_duplicates(docs, width, percent).where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("n")), "kept-ids")
    named = lambda ids: docs.join(ids.select(F.col("doc_id").alias("_kept")).hint("shuffle_hash"), F.col("doc_id") == F.col("_kept"), "left_semi")
    kept = named(stay.where("n = 1")).union(docs.where("doc_id is null"))
    repeated = stay.where("n > 1")
    return kept if repeated.isEmpty() else kept.union(named(repeated).dropDuplicates(["doc_id"]))
