"""Alignment of the tokens that two tokenizers make of the same text.

Both sides are laid out by byte position. An as-of merge gives for every token start the token of
the other side that covers it; both directions together are all overlaps. Where tokens of both sides
end together, a group ends. How often two tokens are linked anywhere in the corpus then tells which
link of a token is its usual one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bpe import SPLIT_PATTERN
from quarry.llm.tables import saved
from quarry.llm.vocabulary import read_byte_vocabulary
from quarry.session import ship_package

#: Characters that are aligned together, about; longer texts are cut between words.
BLOCK = 300_000
#: Words whose pieces a task remembers, at most; the store starts afresh beyond that.
REMEMBERED = 500_000
#: Distinct linked pairs of ids (about 50 bytes each) that may be sent to all executors; more are joined by shuffling.
BROADCAST_PAIRS = 2_000_000

_DIGITS = 6


def _written(ids: int) -> np.ndarray:
    """Decimal digits of every id below ``ids`` as bytes, with zeros behind and room for a sign."""
    table = np.zeros((ids, _DIGITS + 1), np.uint8)
    for k in range(ids):
        text = b"%d" % k
        table[k, : len(text)] = list(text)
    return table


class ByteSide:
    """Tokens of a byte-level BPE vocabulary."""

    def __init__(self, path: str):
        ids = read_byte_vocabulary(path)
        ranks = [ids.ids[a + b] for a, b in ids.merges]
        if ranks != sorted(ranks):
            raise ValueError(f"the ids of {path} do not follow its merges")
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ids.ids, special_tokens={})
        self.width = np.zeros(max(ids.ids.values()) + 1, np.int64)
        for token, k in ids.ids.items():
            self.width[k] = len(token)
        self.written = _written(len(self.width))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has."""
        found = [self.encoding.encode_to_numpy(text, disallowed_special=()) for text in texts]
        return np.concatenate(found).astype(np.int64), np.array([len(x) for x in found])


class PieceSide:
    """Pieces of a sentencepiece vocabulary, which puts a space before every text.

    No piece joins a space to a character before it, so texts are cut there and each word is encoded once.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        if any(regex.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError(f"{path} has pieces that reach over spaces")
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.width = np.array([len(b) for b in self.bytes])
        self.written = _written(len(pieces))
        self.space = self.model.piece_to_id("▁")
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.sizes, self.exact = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts (each beginning with a space) in a row, how many each has, and whether their bytes are the text's."""
        if len(self.known) > REMEMBERED:
            self.forget()
        words = [_WORD.findall(text) for text in texts]
        new = list(set().union(*words).difference(self.known))
        if new:
            found = self.model.encode([word[1:] for word in new], num_threads=1)
            found = [[self.space] if word == " " else ids for word, ids in zip(new, found)]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids.append(np.array([k for ids in found for k in ids], np.int64))
            self.sizes.append(np.array([len(ids) for ids in found]))
            self.exact.append(np.array([b"".join(map(self.bytes.__getitem__, ids)) == word.encode() for word, ids in zip(new, found)]))
            self.ids, self.sizes, self.exact = ([np.concatenate(x)] for x in (self.ids, self.sizes, self.exact))
        ids, sizes, exact = self.ids[0], self.sizes[0], self.exact[0]
        per_text = np.array([len(w) for w in words])
        which = np.fromiter((k for own in words for k in map(self.known.__getitem__, own)), np.int64, per_text.sum())
        begin = (np.cumsum(sizes) - sizes)[which]
        n = sizes[which]
        at = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())
        text_of = np.repeat(np.arange(len(texts)), per_text)
        return ids[at], np.bincount(text_of, n, len(texts)).astype(np.int64), np.bincount(text_of, ~exact[which], len(texts)) == 0


_WORD = regex.compile("[ ▁]+[^ ▁]*")
_sides: dict[tuple[str, str], tuple[ByteSide, PieceSide]] = {}


def _tools(paths: tuple[str, str]) -> tuple[ByteSide, PieceSide]:
    if paths not in _sides:
        _sides[paths] = (ByteSide(paths[0]), PieceSide(paths[1]))
    return _sides[paths]


def _covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For every token the other side's token that covers its first byte."""
    return pd.merge_asof(tokens, others, on="start", by="text")["place_y"].to_numpy()


class Alignment:
    """Tokens of both sides for some texts (each beginning with a space), their links and their groups.

    Texts that the pieces do not spell out byte by byte are not ``exact`` and have no tokens here.
    """

    def __init__(self, texts: list[str], tools: tuple[ByteSide, PieceSide]):
        b_ids, b_sizes, exact = tools[1].encode(texts)
        a_ids, a_sizes = tools[0].encode(texts)
        sides = []
        for ids, sizes, tool in ((a_ids, a_sizes, tools[0]), (b_ids, b_sizes, tools[1])):
            text = np.repeat(np.arange(len(texts)), sizes)
            ids, text = ids[exact[text]], text[exact[text]]
            sides.append((ids, text, np.cumsum(tool.width[ids]), tool))
        self.n, self.exact, self.tools = len(texts), exact, tools
        (self.a, self.a_text, a_end, _), (self.b, self.b_text, b_end, _) = sides
        self.a_last, self.b_last = np.isin(a_end, b_end, assume_unique=True), np.isin(b_end, a_end, assume_unique=True)
        left, right = (pd.DataFrame({"text": text, "start": end - tool.width[ids], "place": np.arange(len(ids))}) for ids, text, end, tool in sides)
        # a start that both sides share is found from the left
        inner = right[~np.r_[True, self.b_last[:-1]]] if len(right) else right
        self.links = np.r_[left["place"], _covering(inner, left)], np.r_[_covering(left, right), inner["place"]]

    def groups(self) -> list[bytes]:
        """Ids of all groups of every text: ``a1,a2|b1;a3|b2,b3``."""
        a_group, b_group = (np.cumsum(last) - last for last in (self.a_last, self.b_last))
        count = int(self.a_last.sum())
        a_before, b_before = (np.cumsum(np.bincount(g, minlength=count)) for g in (a_group, b_group))
        out = np.zeros((len(self.a) + len(self.b), _DIGITS + 1), np.uint8)
        text_ends = np.r_[self.b_text[1:] != self.b_text[:-1], True] if len(self.b) else self.b_last
        places = np.arange(len(self.a)) + np.r_[0, b_before][a_group], np.arange(len(self.b)) + a_before[b_group]
        for place, ids, tool, sign in (
            (places[0], self.a, self.tools[0], np.where(self.a_last, ord("|"), ord(","))),
            (places[1], self.b, self.tools[1], np.where(text_ends, 0, np.where(self.b_last, ord(";"), ord(",")))),
        ):
            rows = tool.written[ids]
            rows[:, -1] = sign
            out[place] = rows
        text = np.zeros(len(out), np.int64)
        text[places[0]], text[places[1]] = self.a_text, self.b_text
        ends = np.cumsum(np.bincount(text, (out > 0).sum(axis=1), self.n).astype(np.int64))
        data = out[out > 0].tobytes()
        return [data[lo:hi] for lo, hi in zip([0, *ends[:-1]], ends)]

    def sizes(self) -> np.ndarray:
        """Tokens of the left side, of the right side, groups and links: one row per text."""
        of = (self.a_text, self.b_text, self.a_text[self.a_last], self.a_text[self.links[0]])
        return np.stack([np.bincount(x, minlength=self.n) for x in of], axis=1)

    def pairs(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Distinct linked pairs of ids of every text, each as one number, and how often they are linked."""
        span = len(self.tools[0].width) * len(self.tools[1].width)
        keys = (self.a_text[self.links[0]] * span) + self.a[self.links[0]] * len(self.tools[1].width) + self.b[self.links[1]]
        found, times = np.unique(keys, return_counts=True)
        cuts = np.searchsorted(found // span, np.arange(1, self.n))
        return list(zip(np.split(found % span, cuts), np.split(times, cuts)))


class _Document:
    """What the parts of one text add up to."""

    def __init__(self) -> None:
        self.exact, self.sizes, self.digest = True, np.zeros(4, np.int64), None
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, exact: bool, sizes: np.ndarray, groups: bytes, pairs: tuple[np.ndarray, np.ndarray]) -> None:
        self.exact &= exact
        self.sizes = self.sizes + sizes
        if self.digest is None:
            self.digest = hashlib.sha256(groups)
        else:
            self.digest.update(b";" + groups)
        self.pairs.append(pairs)

    def row(self) -> tuple:
        if not self.exact or self.digest is None:
            return 0, 0, 0, 0, "", _NO_PAIRS, _NO_PAIRS
        pairs, times = self.pairs[0]
        if len(self.pairs) > 1:
            pairs, where = np.unique(np.concatenate([p for p, _ in self.pairs]), return_inverse=True)
            times = np.bincount(where, np.concatenate([t for _, t in self.pairs])).astype(np.int64)
        return *self.sizes.tolist(), self.digest.hexdigest(), pairs, times


_NO_PAIRS = np.zeros(0, np.int64)
#: Both sides begin a token at a space after a character that is none.
_BETWEEN_WORDS = regex.compile(r"(?<=[^\s▁])(?= )")


def _blocks(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of texts and whose they are, in lists of about BLOCK characters."""
    owners, parts, size = [], [], 0
    for k, text in enumerate(texts):
        spaced, at = " " + text if text else "", 0
        while at < len(spaced):
            cut = _BETWEEN_WORDS.search(spaced, at + BLOCK) if len(spaced) - at > BLOCK else None
            end = cut.start() if cut else len(spaced)
            if parts and size + end - at > BLOCK:
                yield owners, parts
                owners, parts, size = [], [], 0
            owners.append(k)
            parts.append(spaced[at:end])
            size, at = size + end - at, end
    if parts:
        yield owners, parts


def _aligned_texts(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Sizes, digest of the groups and linked pairs of ids of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _tools(paths)
        for batch in batches:
            found = [_Document() for _ in range(len(batch))]
            for owners, parts in _blocks(batch["text"].to_pylist()):
                both = Alignment(parts, tools)
                for owner, *values in zip(owners, both.exact.tolist(), both.sizes(), both.groups(), both.pairs()):
                    found[owner].add(*values)
            columns = list(zip(*(document.row() for document in found))) or [()] * 7
            kinds = [*[pa.int64()] * 4, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, kinds)], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def aligned_tokens(docs: DataFrame, bytes_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies overlap in every text.

    Side A is a byte-level BPE file of the tokenizers library, side B a sentencepiece model; by default
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. Both read
    the text behind one space. Special tokens written in a text are plain text.

    Returns a row per row of ``docs``: ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups`` (stretches
    between places where both sides end a token), ``n_links`` (overlapping pairs of tokens), ``n_best``
    (links to the id that the A id is linked to in most documents, ties included), ``count_sum`` (documents
    that link the two ids, summed over links) and ``groups_sha256`` (of ``a1,a2|b1;a3|b2,b3``).

    Texts that are null or empty, or that side B does not reproduce byte by byte, have no tokens: all
    numbers are 0 and the digest is empty. Rows that repeat a document count as documents of their own.
    Other columns are ignored; an empty table gives an empty result.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = bytes_path or os.path.join(folder, "byte_bpe_50k.json"), pieces_path or os.path.join(folder, "piece_bpe_32k.model")
    ship_package(docs.sparkSession)
    texts = saved(_aligned_texts(docs, paths), "aligned-texts")
    right_ids = sentencepiece.SentencePieceProcessor(model_file=paths[1]).get_piece_size()
    counts = texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = saved(counts.withColumn("a", F.floor(F.col("pair") / right_ids)), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    judged = counts.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    if counts.count() <= BROADCAST_PAIRS:
        judged = F.broadcast(judged)
    own = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    # rows are numbered before their links are spread out
    linked = texts.withColumn("row", F.monotonically_increasing_id()).select("row", *own, F.explode_outer(F.arrays_zip("pairs", "times")).alias("link")).select("row", *own, "link.*")
    sums = linked.withColumnRenamed("pairs", "pair").join(judged, "pair", "left").groupBy("row", *own).agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("times"))), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(F.col("documents") * F.col("times")), F.lit(0)).alias("count_sum"),
    )
    return sums.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
