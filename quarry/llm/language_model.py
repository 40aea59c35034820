"""Interpolated modified Kneser-Ney language model of any order from 2 on, counted by Spark.

Counting leaves a model of sorted arrays in a folder that all executors mount: the word hashes
with their counts, the word pairs with theirs, and longer runs of words (grams) as contexts with the
words that follow them, all cut into parts by ranges of keys. The key of a pair is exact, that of a
context of three words or more is a hash. Keys are sorted, so their first bits are kept once for a
bucket of keys. Most contexts have one follower, seen once, and need no counts. Pairs and grams below
the highest order count the distinct words before them. Scoring tasks memory-map the arrays, so the
pages in use are shared between the workers of a machine and the model may be larger than their
memory. Each file is written by one task, under a temporary name first, so a task that runs twice
does no harm.

A text is its words and one end mark; its first word follows end marks. Word numbers are places
in the sorted hashes, which allows for 2^32 distinct words.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import mix, words
from quarry.session import brief_shuffles, scratch_path, ship_package

#: Hash of the end mark.
END = np.uint64(0x2545F4914F6CDD1D)
#: Tokens that a task counts before it passes them on.
HELD_TOKENS = 2_000_000
#: Tokens that a task scores at once, about; every lookup goes through all parts of the arrays.
SCORED_TOKENS = 400_000
#: Tokens for each part of the arrays, about.
PART_TOKENS = 4_000_000

_ROWS = "part int, keys binary, counts binary"
#: What is kept for every word: words before it, and words after it by their counts (1, 2, more, sum).
_SUMS = ("follows", "single", "double", "several", "followed")


def mounted_folder(path: str) -> str:
    """The local path of a folder that executors mount; other stores cannot be memory-mapped."""
    if "://" not in path and not path.startswith("file:"):
        return path
    if not path.startswith("file:"):
        raise ValueError(f"a model folder must be mounted on all executors, not {path}")
    return "/" + path.removeprefix("file:").lstrip("/")


def _write(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    path = os.path.join(folder, name)
    draft = f"{path}.{uuid.uuid4().hex}"
    table = pa.table({key: pa.LargeListArray.from_arrays(pa.array([0, len(x)], pa.int64()), pa.array(x)) for key, x in arrays.items()})
    with pa.ipc.new_file(draft, table.schema) as out:
        out.write_table(table)
    os.replace(draft, path)


def _read(folder: str, name: str) -> dict[str, np.ndarray]:
    """Memory-mapped arrays of a file."""
    table = pa.ipc.open_file(pa.memory_map(os.path.join(folder, name))).read_all()
    return {key: table[key].chunk(0).values.to_numpy() for key in table.column_names}


def _small(values: np.ndarray) -> np.ndarray:
    """The same values (0 or more) in the narrowest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _halves(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    """32-bit values as two arrays; the upper one is often a single byte wide."""
    return {f"{name}-low": (values & 0xFFFF).astype(np.uint16), f"{name}-high": _small(values >> 16)}


def _whole(arrays: dict[str, np.ndarray], name: str, at: np.ndarray) -> np.ndarray:
    return arrays[f"{name}-low"][at] | arrays[f"{name}-high"][at].astype(np.int64) << 16


def _search(arrays: dict[str, np.ndarray], name: str, wanted: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Places of wanted values, each in its own sorted range from ``lo`` to ``hi``; -1 if missing."""
    out = np.full(len(wanted), -1, np.int64)
    own = np.flatnonzero(lo < hi)
    wanted, lo, last = wanted[own].astype(np.int64), lo[own].astype(np.int64), hi[own].astype(np.int64) - 1
    hi = last
    for _ in range(int((hi - lo).max(initial=0)).bit_length()):
        middle = (lo + hi) >> 1
        less = _whole(arrays, name, middle) < wanted
        lo, hi = np.where(less, np.minimum(middle + 1, last), lo), np.where(less, hi, middle)
    hit = _whole(arrays, name, lo) == wanted
    out[own[hit]] = lo[hit]
    return out


def _keyed(name: str, keys: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """Sorted keys, of which the first ``width`` bits count, as starts of buckets and up to 32 more bits."""
    bits = max(1, (len(keys) // 8).bit_length())
    starts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    return {f"{name}-starts": starts.astype(np.uint32)} | _halves(name, _rest(keys, bits, width))


def _rest(keys: np.ndarray, bits: int, width: int) -> np.ndarray:
    return (keys << np.uint64(bits)) >> np.uint64(64 - min(32, max(1, width - bits)))


def _find(arrays: dict[str, np.ndarray], name: str, keys: np.ndarray, width: int) -> np.ndarray:
    """Places of keys that ``_keyed`` has written; -1 if missing."""
    starts = arrays[f"{name}-starts"]
    bits = (len(starts) - 1).bit_length() - 1
    bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
    return _search(arrays, name, _rest(keys, bits, width), starts[bucket], starts[bucket + 1])


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers, their first bytes first; sorted ones are kept as differences."""
    if values.ndim == 1:
        values = np.diff(values, prepend=values.dtype.type(0))
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(column: pa.ChunkedArray, kind: type, width: int = 0) -> np.ndarray:
    """Numbers of all rows, or rows of ``width`` numbers."""
    found = [np.zeros((0, width) if width else 0, kind)]
    for x in column:
        data = x.as_py()
        planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8)
        values = np.ascontiguousarray(planes.reshape((width or 1) * np.dtype(kind).itemsize, -1).T).view(kind)
        found.append(values if width else np.cumsum(values[:, 0], dtype=kind))
    return np.concatenate(found)


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, tokens, texts + 1 bounds) of slices of the texts; every text ends with END."""
    for batch in words(texts):
        places = batch.bounds[1:]
        yield batch.first, np.insert(batch.hash, places, END), batch.bounds + np.arange(batch.texts + 1)


def _rows(part: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row per part; ``part`` need not be sorted."""
    order = np.argsort(part, kind="stable")
    part, keys, counts = part[order], keys[order], counts[order]
    edge = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else np.zeros(1, int)
    pairs = list(zip(edge[:-1], edge[1:]))
    return pa.RecordBatch.from_arrays(
        [pa.array([int(part[a]) for a, _ in pairs], pa.int32()), pa.array([_packed(keys[a:b]) for a, b in pairs], pa.binary()), pa.array([_packed(counts[a:b].astype(np.uint32)) for a, b in pairs], pa.binary())],
        ["part", "keys", "counts"],
    )


def _summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of all rows, and the sums of their counts."""
    keys, counts = _unpacked(table["keys"], np.uint64), _unpacked(table["counts"], np.uint32)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    edge = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    return keys[edge], np.add.reduceat(counts.astype(np.int64), edge) if len(edge) else np.zeros(0, np.int64)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


class Shape(NamedTuple):
    """What a model's folder holds."""

    folder: str
    bits: int  # words, pairs and contexts are cut into 2^bits parts by the first bits of their keys
    first: tuple[int, ...]  # number of the first word of every part, and of all words
    total: int  # tokens
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    pairs: int  # distinct pairs
    gram_discounts: tuple[tuple[float, float, float], ...] = ()  # of three words and more


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """What is taken from counts of 1, 2, and 3 or more, given how many counts are 1, 2, 3 and 4."""
    if min(n) == 0:
        return 0.5, 0.75, 0.9  # too few counts to estimate from
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(k - 0.01, max(0.01, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))


class Vocabulary:
    """Memory-mapped words of a model."""

    def __init__(self, shape: Shape):
        self.shape = shape
        self.words = [_read(shape.folder, f"words-{k}") for k in range(1 << shape.bits)]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers of sorted hashes; -1 for unknown words."""
        out = np.full(len(hashes), -1, np.int64)
        cuts = np.searchsorted(hashes, np.arange(1 << self.shape.bits, dtype=np.uint64) << np.uint64(64 - self.shape.bits)) if self.shape.bits else np.zeros(1, int)
        for k, (lo, hi) in enumerate(zip(cuts, [*cuts[1:], len(hashes)])):
            known = self.words[k]["hashes"]
            if hi > lo and len(known):
                at = np.minimum(np.searchsorted(known, hashes[lo:hi]), len(known) - 1)
                out[lo:hi] = np.where(known[at] == hashes[lo:hi], at + self.shape.first[k], -1)
        return out

    def values(self, columns: list[np.ndarray], numbers: np.ndarray) -> np.ndarray:
        """Entries of sorted known word numbers in a column that is cut into parts."""
        cuts = np.searchsorted(numbers, self.shape.first)
        return np.concatenate([columns[k][numbers[lo:hi] - self.shape.first[k]] for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:]))])


_open: dict[str, object] = {}


def _opened(shape: Shape, kind):
    key = f"{kind.__name__}:{shape.folder}"
    if key not in _open:
        _open.clear()
        _open[key] = kind(shape)
    return _open[key]


def _by_part(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(keys), np.int32)


def _histories(numbers: np.ndarray, end: int, order: int) -> np.ndarray:
    """Every token with the ``order - 1`` before it, one row each; only end marks precede a text."""
    columns = [numbers]
    for back in range(1, order):
        before = np.r_[np.full(back, end, numbers.dtype), numbers][: len(numbers)]
        columns.append(before if back == 1 else np.where(columns[-1] == end, columns[-1], before))
    return np.stack(columns[::-1], axis=1)


def _keys(runs: np.ndarray, words: int) -> tuple[np.ndarray, int]:
    """(keys, bits of them that count) of runs of two or more numbers of ``words`` words, one row each.

    Keys are spread evenly, so a very common word has pairs in every part. Different pairs have
    different keys, longer runs have 64-bit hashes.
    """
    if runs.shape[1] > 2:
        key = np.zeros(len(runs), np.uint64)
        for column in runs.T:
            key = mix(key * np.uint64(3) + column.astype(np.uint64) + np.uint64(1))
        return key, 64
    half = max(1, words.bit_length())
    rest, half_bits = np.uint64(64 - 2 * half), np.uint64(half)
    key = runs[:, 0].astype(np.uint64) << half_bits | runs[:, 1].astype(np.uint64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15):  # odd, so each step can be undone
        key = (key ^ key >> half_bits) * np.uint64(factor) << rest >> rest
    return (key ^ key >> half_bits) << rest, 2 * half


def _pair_columns(pairs: np.ndarray) -> np.ndarray:
    return np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], axis=1)


def _distinct_grams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct rows, and how often each occurs."""
    size, width = grams.shape[1], max(1, int(grams.max(initial=0)).bit_length())
    if size * width <= 64:  # rows that fit into one number sort several times as fast
        packed = np.zeros(len(grams), np.uint64)
        for column in grams.T:
            packed = packed << np.uint64(width) | column.astype(np.uint64)
        packed, counts = _counted(packed)
        return np.stack([(packed >> np.uint64(width * k) & np.uint64((1 << width) - 1)).astype(np.uint32) for k in range(size - 1, -1, -1)], axis=1), counts
    grams = grams[np.lexsort(grams.T[::-1])]
    edge = np.flatnonzero(np.r_[True, (grams[1:] != grams[:-1]).any(axis=1)][: len(grams)])
    return grams[edge], np.diff(np.r_[edge, len(grams)])


def _gram_rows(grams: np.ndarray, counts: np.ndarray, words: int, bits: int) -> pa.RecordBatch:
    """Distinct grams. Pairs are packed; longer ones are dealt by their context, which stays in one part."""
    if grams.shape[1] == 2:
        return _rows(_by_part(_keys(grams, words)[0], bits), grams[:, 0].astype(np.uint64) << np.uint64(32) | grams[:, 1].astype(np.uint64), counts)
    return _rows(_by_part(_keys(grams[:, :-1], words)[0], bits), grams, counts)


def _pair_arrays(pairs: np.ndarray, counts: np.ndarray, words: int, bits: int) -> dict[str, np.ndarray]:
    """Arrays of a part's distinct pairs; those counted once need no count."""
    keys, width = _keys(_pair_columns(pairs), words)
    order = np.argsort(keys)
    keys, counts = keys[order] << np.uint64(bits), counts[order]
    return _keyed("once", keys[counts == 1], width - bits) | _keyed("more", keys[counts > 1], width - bits) | {"counts": _small(counts[counts > 1])}


def _context_arrays(keys: np.ndarray, width: int, last: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays of a part's distinct grams, sorted by the key of their context and their last word."""
    edge = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    size = np.diff(np.r_[edge, len(keys)])
    single = (size == 1) & (counts[edge] == 1)
    shared, rest = edge[~single], np.repeat(~single, size)
    followers, counted = last[rest], counts[rest]
    first = np.r_[0, np.cumsum(size[~single])]
    sums = lambda x: _small(np.add.reduceat(x.astype(np.int64), first[:-1]) if len(shared) else np.zeros(0, np.int64))
    return (
        _keyed("single", keys[edge[single]], width)
        | _halves("next", last[edge[single]])
        | _keyed("shared", keys[shared], width)
        | {"first": first.astype(np.uint32), "total": sums(counted), "ones": sums(counted == 1), "twos": sums(counted == 2), "others": sums(counted > 2)}
        | _halves("follower", followers)
        | {"counts": _small(counted), "frequency": np.bincount(np.minimum(counts, 5), minlength=6)[1:5]}
    )


def _gathered(batches: Iterator[pa.RecordBatch], most: int = HELD_TOKENS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(tokens, tokens in each text) of whole texts, about ``most`` tokens at a time."""
    held, sizes, size = [], [], 0
    for batch in batches:
        for _, found, bounds in tokens(batch["text"]):
            held.append(found)
            sizes.append(np.diff(bounds))
            size += len(found)
            if size >= most:
                yield np.concatenate(held), np.concatenate(sizes)
                held, sizes, size = [], [], 0
    if size:
        yield np.concatenate(held), np.concatenate(sizes)


def fit(docs: DataFrame, folder: str | None = None, order: int = 2) -> Shape:
    """Count the texts of ``docs`` and write a model of runs of up to ``order`` words below ``folder``.

    ``folder`` must be mounted on all executors; by default it is the shared checkpoint folder.
    Null texts count as empty: one end mark each. No texts give an empty model, for which every
    word is unknown.
    """
    if order < 2:
        raise ValueError(f"a model needs an order of 2 or more, not {order}")
    spark = docs.sparkSession
    ship_package(spark)
    folder = mounted_folder(f"{folder.rstrip('/')}/{uuid.uuid4().hex}" if folder else scratch_path(spark, "language-model"))
    os.makedirs(folder, exist_ok=True)
    texts = docs.select(F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(size // 8 // PART_TOKENS).bit_length())

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, _ in _gathered(batches):
            keys, counts = _counted(found)
            yield _rows(_by_part(keys, bits), keys, counts)

    def write_words(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        keys, counts = _summed(table)
        _write(folder, f"words-{part}", {"hashes": keys, "seen": _small(counts)})
        return pa.table({"part": pa.array([part], pa.int32()), "n": pa.array([len(keys)], pa.int64()), "total": pa.array([int(counts.sum())], pa.int64())})

    with brief_shuffles(spark):
        sizes = {r["part"]: r for r in texts.mapInArrow(count_words, _ROWS).groupBy("part").applyInArrow(write_words, "part int, n long, total long").collect()}
    for k in range(1 << bits):
        if k not in sizes:
            _write(folder, f"words-{k}", {"hashes": np.zeros(0, np.uint64), "seen": np.zeros(0, np.uint8)})
    first = np.cumsum([0] + [sizes[k]["n"] if k in sizes else 0 for k in range(1 << bits)]).tolist()
    if first[-1] >= 1 << 32:
        raise ValueError("more than 2^32 distinct words")
    shape = Shape(folder, bits, tuple(first), sum(r["total"] for r in sizes.values()), (0.5, 0.75, 0.9), (0.5, 0.75, 0.9), 0)

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _opened(shape, Vocabulary)
        for found, _ in _gathered(batches):  # every text ends with the mark that the next one follows
            hashes, index = np.unique(np.r_[END, found], return_inverse=True)
            grams, counts = _distinct_grams(_histories(index[1:].astype(np.uint32), index[0], order))
            yield _gram_rows(vocabulary.numbers(hashes).astype(np.uint32)[grams], counts, first[-1], bits)

    def write_grams(size: int):
        def write(table: pa.Table) -> pa.Table:
            part = table["part"][0].as_py()
            grams, counts = _unpacked(table["keys"], np.uint32, size), _unpacked(table["counts"], np.uint32)
            keys, width = _keys(grams[:, :-1], first[-1])
            order = np.lexsort((grams[:, -1], keys))
            grams, counts, keys = grams[order], counts[order], keys[order]
            edge = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (grams[1:, -1] != grams[:-1, -1])])
            grams, counts, keys = grams[edge], np.add.reduceat(counts.astype(np.int64), edge), keys[edge]
            _write(folder, f"grams{size}-{part}", _context_arrays(keys << np.uint64(bits), width - bits, grams[:, -1], counts))
            return pa.Table.from_batches([_gram_rows(*_distinct_grams(grams[:, 1:]), first[-1], bits)])

        return write

    def write_pairs(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        pairs, counts = _summed(table)
        _write(folder, f"pairs-{part}", _pair_arrays(pairs, counts, first[-1], bits))
        kind = np.minimum(counts, 3).astype(np.uint64)
        before = (pairs >> np.uint64(32)) << np.uint64(3)  # the word before, with the kind of its count
        after = (pairs & np.uint64(0xFFFFFFFF)) << np.uint64(3)
        keys, sums = _counted(np.r_[before | kind, after])
        words_before, index = np.unique(before, return_inverse=True)
        keys, sums = np.r_[keys, words_before | np.uint64(4)], np.r_[sums, np.bincount(index, counts).astype(np.int64)]
        ranges = np.searchsorted(np.array(first[1:], np.int64), (keys >> np.uint64(3)).astype(np.int64), side="right")
        rows = pa.Table.from_batches([_rows(ranges, keys, sums)])
        frequency = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        most = pa.array([frequency.tolist()] + [None] * (len(rows) - 1), pa.list_(pa.int64()))
        return rows.append_column("frequency", most)

    def write_contexts(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        keys, sums = _summed(table)
        word, kind = (keys >> np.uint64(3)).astype(np.int64) - first[part], keys & np.uint64(7)
        n = first[part + 1] - first[part]
        columns = {name: np.zeros(n, np.int64) for name in _SUMS}
        for k, column in enumerate(columns.values()):
            column[word[kind == k]] = sums[kind == k]
        _write(folder, f"sums-{part}", {name: _small(column) for name, column in columns.items()})
        frequency = np.bincount(np.minimum(columns["follows"], 5), minlength=6)[1:5].tolist()
        frequencies = [f for f in table["frequency"].to_pylist() if f]
        pairs = np.sum(frequencies, axis=0).tolist() if frequencies else [0] * 4
        return pa.table({"words": pa.array([frequency], pa.list_(pa.int64())), "pairs": pa.array([pairs], pa.list_(pa.int64())), "n": pa.array([int(sums[kind == 0].sum())], pa.int64())})

    with brief_shuffles(spark):
        grams = texts.mapInArrow(count_grams, _ROWS)
        for size in range(order, 2, -1):  # saved, so that longer grams need not stay on disk while shorter ones are counted
            path = scratch_path(spark, "grams")
            grams.groupBy("part").applyInArrow(write_grams(size), _ROWS).write.parquet(path)
            grams = spark.read.schema(_ROWS).parquet(path)
        counted = grams.groupBy("part").applyInArrow(write_pairs, _ROWS + ", frequency array<long>")
        found = counted.groupBy("part").applyInArrow(write_contexts, "words array<long>, pairs array<long>, n long").collect()
    made, none = set(os.listdir(folder)), np.zeros(0, np.int64)
    for k in range(1 << bits):
        if f"pairs-{k}" not in made:
            _write(folder, f"pairs-{k}", _pair_arrays(none.astype(np.uint64), none, first[-1], bits))
        if f"sums-{k}" not in made:
            _write(folder, f"sums-{k}", dict.fromkeys(_SUMS, np.zeros(first[k + 1] - first[k], np.uint8)))
        for size in range(3, order + 1):
            if f"grams{size}-{k}" not in made:
                _write(folder, f"grams{size}-{k}", _context_arrays(none.astype(np.uint64), 64, none, none))
    discounts = [_discounts(np.sum([_read(folder, f"grams{size}-{k}")["frequency"] for k in range(1 << bits)], axis=0).tolist()) for size in range(3, order + 1)]
    sums = lambda name: [int(x) for x in np.sum([r[name] for r in found] or [[0] * 4], axis=0)]
    return shape._replace(pair_discounts=_discounts(sums("pairs")), word_discounts=_discounts(sums("words")), pairs=sum(r["n"] for r in found), gram_discounts=tuple(discounts))


class Model:
    """Memory-mapped arrays of a model, and the probabilities they give."""

    def __init__(self, shape: Shape):
        self.shape, self.vocabulary = shape, Vocabulary(shape)
        load = lambda name: [_read(shape.folder, f"{name}-{k}") for k in range(1 << shape.bits)]
        self.pairs, sums = load("pairs"), load("sums")
        self.columns = {"seen": [part["seen"] for part in self.vocabulary.words]} | {name: [part[name] for part in sums] for name in _SUMS}
        self.grams = [load(f"grams{size}") for size in range(3, 3 + len(shape.gram_discounts))]

    def of_words(self, hashes: np.ndarray) -> dict[str, np.ndarray]:
        """Number, count, own chance and back-off of sorted distinct word hashes."""
        shape = self.shape
        numbers = self.vocabulary.numbers(hashes)
        known = numbers >= 0
        look = lambda name: self.vocabulary.values(self.columns[name], numbers[known]).astype(np.float64)
        seen, followed, backoff = np.zeros(len(hashes)), np.zeros(len(hashes)), np.ones(len(hashes))
        seen[known], followed[known] = look("seen"), look("followed")
        d, pairs, size = np.array([0.0, *shape.word_discounts]), max(1, shape.pairs), shape.first[-1]
        follows = np.zeros(len(hashes))
        follows[known] = look("follows")
        taken = d[np.minimum(follows, 3).astype(int)]
        # what is taken from all words is spread over them and the unknown word
        chance = (follows - taken) / pairs + self._spread() / (size + 1)
        d = shape.pair_discounts
        with np.errstate(divide="ignore", invalid="ignore"):
            backoff[known] = (d[0] * look("single") + d[1] * look("double") + d[2] * look("several")) / followed[known]
        return {"number": numbers, "seen": seen, "followed": followed, "chance": chance, "backoff": backoff}

    def _spread(self) -> float:
        if not hasattr(self, "_left"):
            if not self.shape.pairs:
                self._left = 1.0
            else:
                taken = 0.0
                for column in self.columns["follows"]:
                    kinds = np.bincount(np.minimum(column, 3), minlength=4)
                    taken += float(kinds[1:] @ np.array(self.shape.word_discounts))
                self._left = taken / self.shape.pairs
        return self._left

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        """Counts of distinct sorted pairs of word numbers."""
        out = np.zeros(len(pairs), np.int64)
        keys, width = _keys(_pair_columns(pairs), self.shape.first[-1])
        for arrays, own, local in self._parts(self.pairs, keys, np.arange(len(keys))):
            out[own[_find(arrays, "once", local, width - self.shape.bits) >= 0]] = 1
            at = _find(arrays, "more", local, width - self.shape.bits)
            out[own[at >= 0]] = arrays["counts"][at[at >= 0]]
        return out

    def _parts(self, parts: list[dict[str, np.ndarray]], keys: np.ndarray, chosen: np.ndarray) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
        """(arrays, places, keys within the part) of the chosen keys, sorted, part by part."""
        order = chosen[np.argsort(keys[chosen])]
        cuts = np.searchsorted(_by_part(keys[order], self.shape.bits), np.arange(len(parts) + 1))
        for arrays, lo, hi in zip(parts, cuts[:-1], cuts[1:]):
            if hi > lo:
                yield arrays, order[lo:hi], keys[order[lo:hi]] << np.uint64(self.shape.bits)

    def _with_grams(self, chance: np.ndarray, grams: np.ndarray, discounts: tuple[float, float, float], parts: list[dict[str, np.ndarray]]) -> np.ndarray:
        """Chances by grams, given those by grams that are one word shorter."""
        keys, width = _keys(grams[:, :-1], self.shape.first[-1])
        width -= self.shape.bits
        out, d = chance.copy(), np.array([0.0, *discounts])
        known = np.flatnonzero((grams[:, :-1] >= 0).all(axis=1))  # unknown words precede nothing
        for arrays, own, local in self._parts(parts, keys, known):
            at = _find(arrays, "single", local, width)
            hit = at >= 0
            n = _whole(arrays, "next", at[hit]) == grams[own[hit], -1]
            out[own[hit]] = n - d[n.astype(int)] + d[1] * chance[own[hit]]
            own, local = own[~hit], local[~hit]
            at = _find(arrays, "shared", local, width)
            own, at = own[at >= 0], at[at >= 0]
            place = _search(arrays, "follower", grams[own, -1], arrays["first"][at], arrays["first"][at + 1])
            n = np.zeros(len(own), np.int64)
            n[place >= 0] = arrays["counts"][place[place >= 0]]
            left = np.stack([arrays[name][at] for name in ("ones", "twos", "others")], axis=1) @ d[1:]
            out[own] = (n - d[np.minimum(n, 3)] + left * chance[own]) / arrays["total"][at]
        return out

    def log_chances(self, found: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log10 chance, training count) of every token, given the token before it."""
        hashes, index = np.unique(np.r_[found, before], return_inverse=True)
        info = self.of_words(hashes)
        now, last = index[: len(found)], index[len(found) :]
        number, seen = info["number"], info["seen"]
        known = np.flatnonzero((number[now] >= 0) & (number[last] >= 0))
        pairs, place = np.unique(number[last[known]].astype(np.uint64) << np.uint64(32) | number[now[known]].astype(np.uint64), return_inverse=True)
        counts = np.zeros(len(found))
        counts[known] = self.pair_counts(pairs)[place]
        taken = np.array([0.0, *self.shape.pair_discounts])[np.minimum(counts, 3).astype(int)]
        chance = (counts - taken) / np.maximum(info["followed"][last], 1) + info["backoff"][last] * info["chance"][now]
        for size, (discounts, parts) in enumerate(zip(self.shape.gram_discounts, self.grams), 3):
            grams = _histories(number[now], number[np.searchsorted(hashes, END)], size)
            chance = self._with_grams(chance, grams, discounts, parts)
        return np.log10(chance), seen[now]


def perplexity_scores(docs: DataFrame, shape: Shape, keep: F.Column | None = None) -> DataFrame:
    """Score every text of ``docs`` by a fitted model.

    Returns ``doc_id``, ``held_out`` (``keep``, or false), ``n_tokens`` (words and the end mark),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    add-one word frequencies), ``score`` (log10 probability by the model) and ``perplexity``
    (10 ^ (-score / n_tokens)), one row per row of ``docs``. A null text counts as empty: one end
    mark. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _opened(shape, Model)
        for batch in batches:
            out: list[list[np.ndarray]] = [[], [], [], []]
            for found, sizes in _gathered(iter([batch]), SCORED_TOKENS):
                scores, seen = model.log_chances(found, np.r_[END, found[:-1]])
                base = np.log10((seen + 1) / (shape.total + shape.first[-1] + 1))
                starts = np.cumsum(sizes) - sizes
                for column, value in zip(out, (sizes, np.add.reduceat((seen > 0).astype(np.int64), starts), np.add.reduceat(base, starts), np.add.reduceat(scores, starts))):
                    column.append(value)
            n, known, base, score = (np.concatenate(x) if x else np.zeros(0) for x in out)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(np.full(len(n), shape.total), pa.int64()), pa.array(base, pa.float64()), pa.array(score, pa.float64()), pa.array(10 ** np.minimum(300, -score / np.maximum(n, 1)), pa.float64())],
                names,
            )

    texts = docs.select(F.col("doc_id").cast("long"), (F.lit(False) if keep is None else keep).alias("held_out"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")


def held_out_scores(docs: DataFrame, folder: str | None = None, order: int = 2) -> DataFrame:
    """Learn from six sevenths of the documents (by a checksum of the id) and score all of them."""
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return perplexity_scores(docs, fit(docs.where(~out), folder, order), out)
