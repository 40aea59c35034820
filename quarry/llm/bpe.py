"""Byte-level byte-pair encoding of whole texts, and decoding.

A split pattern cuts a text into pieces, each encoded by itself. Pieces that a task has not seen
yet are encoded together: padded into matrices of rows of similar length, every row merges its
leftmost pair of lowest rank in each round, and rows without a pair left are taken out.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import slices, string_buffers
from quarry.session import ship_package

#: How byte_bpe_*.tiktoken vocabularies split a text into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer pieces (bytes) are merged one by one from a heap instead of as rows of a matrix.
LONG_PIECE = 512
#: Pieces whose ids a worker remembers, about; beyond that, it forgets those that the texts at hand lack.
REMEMBERED = 150_000
#: Texts are encoded in slices of about this many bytes (a longer text is one slice).
SLICE_BYTES = 1 << 20
_NONE = np.int32(2**31 - 1)
#: The same pieces as SPLIT_PATTERN: words, by far the most common ones, are tried first.
_SPLIT = regex.compile(r" ?\p{L}++| ?\p{N}++|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")


class Encoder:
    """Encodes pieces with the merge ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        keys, values = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    values.append(rank)
        # open addressing: a pair lies in the first free slot after its hash
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.keys = np.full((1 << self.bits) + 64, -1, np.int64)
        self.ranks = np.full((1 << self.bits) + 64, _NONE, np.int32)
        self.pairs = dict(zip(keys, values))
        self.probes = 1
        for key, rank, slot in zip(keys, values, self._slots(np.array(keys, np.int64)).tolist()):
            step = 0
            while self.keys[slot + step] != -1:
                step += 1
            self.keys[slot + step], self.ranks[slot + step] = key, rank
            self.probes = max(self.probes, step + 1)
        self.known: dict[str, str] = {}
        self.decimal = [str(k) for k in range(max(self.tokens) + 1)]

    @classmethod
    def from_file(cls, path: str) -> Encoder:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())})

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        found = np.where(self.keys[slots] == keys, self.ranks[slots], _NONE)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = slots[open_] + step
            hit = self.keys[at] == keys[open_]
            found[open_[hit]] = self.ranks[at[hit]]
            open_ = open_[~hit & (self.keys[at] != -1)]
        return found

    def _merge_rows(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of pieces of similar length."""
        width = max(map(len, pieces))
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        length = np.array([len(p) for p in pieces])
        ids = self.single[data]
        rows, out = np.arange(len(pieces)), [None] * len(pieces)
        columns = np.arange(width)
        pair = np.full((len(pieces), width), _NONE, np.int32)
        inner = columns[None, :-1] + 1 < length[:, None]
        pair[:, :-1][inner] = self._pair_ranks(ids[:, :-1][inner], ids[:, 1:][inner])
        while len(rows):
            at = pair.argmin(axis=1)
            every = np.arange(len(rows))
            rank = pair[every, at]
            done = rank == _NONE
            if done.any():
                for k in np.flatnonzero(done):
                    out[rows[k]] = ids[k, : length[k]].tolist()
                keep = ~done
                rows, ids, pair, length, at, rank = rows[keep], ids[keep], pair[keep], length[keep], at[keep], rank[keep]
                every = every[: len(rows)]
                if not len(rows):
                    break
            # the merged token takes the left place, and what follows moves up by one
            tail = columns[None, :] > at[:, None]
            ids[every, at] = rank
            ids[:, :-1] = np.where(tail[:, :-1], ids[:, 1:], ids[:, :-1])
            pair[:, :-1] = np.where(tail[:, :-1], pair[:, 1:], pair[:, :-1])
            pair[:, -1] = _NONE
            length = length - 1
            after = at + 1 < length
            pair[every, at] = _NONE
            pair[every[after], at[after]] = self._pair_ranks(ids[every[after], at[after]], ids[every[after], at[after] + 1])
            before = at > 0
            pair[every[before], at[before] - 1] = self._pair_ranks(ids[every[before], at[before] - 1], ids[every[before], at[before]])
            longest = int(length.max())
            ids, pair, columns = ids[:, :longest], pair[:, :longest], columns[:longest]
        return out

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, with its pairs in a heap."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i in range(n - 1) if (r := self.pairs.get(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or self.pairs.get(ids[i] << 32 | ids[j]) != rank:
                continue
            ids[i], ids[j] = rank, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := self.pairs.get(rank << 32 | ids[k])) is not None:
                    heapq.heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := self.pairs.get(ids[h] << 32 | rank)) is not None:
                heapq.heappush(heap, (r, h))
        return [x for x in ids if x >= 0]

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each piece (not empty), in order."""
        out: list[list[int]] = [[]] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            if len(piece) > LONG_PIECE:
                out[k] = self._merge_long(piece)
            else:
                buckets.setdefault(len(piece) if len(piece) <= 16 else 16 << (len(piece) // 17).bit_length(), []).append(k)
        for size, members in buckets.items():
            step = max(1, 400_000 // size)
            for lo in range(0, len(members), step):
                for k, ids in zip(members[lo : lo + step], self._merge_rows([pieces[k] for k in members[lo : lo + step]])):
                    out[k] = ids
        return out

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are new and remember their ids as text."""
        if len(self.known) > REMEMBERED:
            self.known = {p: self.known[p] for p in pieces if p in self.known}
        new = [p for p in pieces if p not in self.known]
        decimal = self.decimal
        for piece, ids in zip(new, self.encode_pieces([p.encode() for p in new])):
            self.known[piece] = " ".join([decimal[k] for k in ids])

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, made once per process."""
    if path not in _encoders:
        _encoders[path] = Encoder.from_file(path)
    return _encoders[path]


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with a bounded size of ``text``."""
    for batch in batches:
        for i, j in slices(string_buffers(batch["text"])[0], SLICE_BYTES) if len(batch) else ():
            yield batch.slice(i, j - i)


def _encoded(vocabulary: Encoder, texts: pa.Array) -> Iterator[str]:
    """The ids of every text, in decimal and joined by spaces; null counts as empty."""
    split = [_SPLIT.findall(x) if x else [] for x in texts.to_pylist()]
    vocabulary.learn(set().union(*split))
    for pieces in split:
        yield " ".join(map(vocabulary.known.__getitem__, pieces))


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of token ids) of every text, without special tokens.

    ``vocabulary`` is the path of a file of base64 tokens and ranks that every executor can open;
    by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names. A null text counts
    as empty and has no ids. Other columns are ignored; an empty table gives an empty result.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            ids = [np.array(s.split(), np.int32) for s in _encoded(encoder(path), batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` (binary: the decoded bytes) of every row of ``ids``; null counts as none."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ship_package(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [encoder(path).decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text binary")


def round_trip_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Digests of every text's token ids and of what they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one space) and
    ``decoded_sha256`` (of the decoded bytes), one row per row of ``docs``. Nulls, empty texts and
    ``vocabulary`` are treated as by :func:`encode`. Ids are decoded as they were written, in the
    same pass, so no array of ids leaves a task.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {str(k).encode(): v for k, v in encoder(path).tokens.items()}
        for batch in _sliced(batches):
            out: list[list] = [[], [], []]
            for text in _encoded(encoder(path), batch["text"]):
                ids = text.encode()
                single = ids.split()
                decoded = b"".join(map(tokens.__getitem__, single))
                for column, value in zip(out, (len(single), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest())):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out[0], pa.int64()), pa.array(out[1], pa.string()), pa.array(out[2], pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
