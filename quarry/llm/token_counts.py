"""Token counts by a tokenizer compiled to finite-state transducers, without making the tokens.

Two deterministic transducers replace the tokenizer of a byte-level BPE vocabulary:

* The cutter reads characters and says where a piece (a word, a number, a run of signs or of white
  space) begins. It has twelve states, so what a stretch of text does to all of them at once is one
  element of a small set of state maps. All stretches are mapped side by side, and a parallel prefix
  scan over the composed maps then gives the true state at every character.
* The merger reads the bytes of a piece. Each transition carries by how much the token count
  changes, which is negative where a longer token takes in earlier ones. A state holds what later
  merges can still depend on: the bytes that may begin a longer token, and which token ends before
  each of them. Transitions are compiled when a text first needs them, for all pieces at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from quarry.llm.vocabulary import read_byte_vocabulary
from quarry.session import ship_package

#: Characters that are read at once; longer texts are cut before white space.
BLOCK = 500_000
#: Merger states kept from one block to the next; compilation starts afresh beyond that.
KEPT_STATES = 150_000
#: Pieces that are still being read when the merger goes on with one piece at a time.
FEW = 12

_STRETCH = 256
# Character classes of the cutter. Apostrophes begin the endings 's 't 'm 'd 're 've 'll.
_CLASSES = ["other", "quote", "space", "white", "number", "letter", "stmd", "rv", "e", "l", "end"]
_LETTERS = ("letter", "stmd", "rv", "e", "l")
_STATES = ["fresh", "letters", "numbers", "others", "quote", "quote-rv", "quote-l", "space", "white", "spaces", "whites"]
_HERE, _BEFORE = 1, 2


def _cut(state: str, kind: str) -> tuple[str, int]:
    """Next state of the cutter, and whether a piece begins at this character or at the one before."""
    run = {"other": "others", "quote": "others", "number": "numbers", **dict.fromkeys(_LETTERS, "letters")}.get(kind)
    if kind == "end":
        return "fresh", _HERE | (_BEFORE if state in ("quote-rv", "quote-l") else 0)
    if state in ("quote-rv", "quote-l"):
        if kind == ("e" if state == "quote-rv" else "l"):
            return "fresh", 0
        after, begins = _cut("letters", kind)  # no ending after all: its letter began a word
        return after, begins | _BEFORE
    if state == "quote" and kind in ("stmd", "rv", "l"):
        return {"stmd": "fresh", "rv": "quote-rv", "l": "quote-l"}[kind], 0
    if state in ("space", "white", "spaces", "whites"):
        if run is None:
            return kind + "s", 0
        begins = _BEFORE if state in ("spaces", "whites") else 0  # the last white space stands alone
        if state in ("space", "spaces"):
            return run, begins  # a space belongs to what follows
        return ("quote" if kind == "quote" else run), begins | _HERE
    if run is not None and run == (state if state != "quote" else "others"):
        return (run, 0) if state != "quote" or kind in ("other", "quote") else (run, _HERE)
    return ("quote" if kind == "quote" else run or kind), _HERE


class Cutter:
    """Finds where pieces begin."""

    def __init__(self) -> None:
        moves = [[_cut(s, k) for s in _STATES] for k in _CLASSES]
        self.begins = np.array([[b for _, b in row] for row in moves], np.uint8)
        same = tuple(range(len(_STATES)))
        maps = {same: 0}
        for row in moves:
            maps.setdefault(tuple(_STATES.index(s) for s, _ in row), len(maps))
        self.of_class = np.array([maps[tuple(_STATES.index(s) for s, _ in row)] for row in moves], np.uint16)
        known = list(maps)
        steps = known[1:]
        for a in known:  # grows until every composed map is known
            for b in steps:
                both = tuple(b[s] for s in a)
                if both not in maps:
                    maps[both] = len(maps)
                    known.append(both)
        self.maps = np.array(known, np.uint8)
        code = {m.tobytes(): k for k, m in enumerate(self.maps)}
        self.then = np.array([[code[second[first].tobytes()] for second in self.maps] for first in self.maps], np.uint16)
        self.kinds = np.full(0x110000, 255, np.uint8)
        for text, name in (("stmd", "stmd"), ("rv", "rv"), ("e", "e"), ("l", "l"), ("'", "quote"), (" ", "space")):
            for c in text:
                self.kinds[ord(c)] = _CLASSES.index(name)
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)

    def classes(self, points: np.ndarray) -> np.ndarray:
        """Classes of code points; a new one is looked up in the tokenizer's own Unicode tables."""
        kinds = self.kinds[points]
        if (kinds == 255).any():
            for c in np.unique(points[kinds == 255]).tolist():
                joins = [len(self.splitter.pre_tokenize_str(before + chr(c))) == 1 for before in "a1!"]
                name = ["letter", "number", "other"][joins.index(True)] if any(joins) else "white"
                self.kinds[c] = _CLASSES.index(name)
            kinds = self.kinds[points]
        return kinds

    def beginnings(self, kinds: np.ndarray) -> np.ndarray:
        """Whether a piece begins at each character."""
        n = len(kinds)
        width = -(-n // _STRETCH)
        maps = np.zeros(width * _STRETCH, np.uint16)
        maps[:n] = self.of_class[kinds]
        maps = np.ascontiguousarray(maps.reshape(width, _STRETCH).T)
        for k in range(1, _STRETCH):  # what each stretch does up to its k-th character
            maps[k] = self.then[maps[k - 1], maps[k]]
        upto, reach = maps[-1].copy(), 1
        while reach < width:  # and all stretches up to each one
            upto[reach:] = self.then[upto[:-reach], upto[reach:]]
            reach *= 2
        first = np.r_[np.uint8(0), self.maps[upto[:-1], 0]]
        before = np.concatenate([first[None], self.maps[maps[:-1], first]]).T.reshape(-1)[:n]
        told = self.begins[kinds, before]
        begins = (told & _HERE) > 0
        begins[:-1] |= (told[1:] & _BEFORE) > 0
        return begins


class Merger:
    """Counts the tokens of pieces."""

    def __init__(self, tokens: dict[bytes, int], merges: dict[tuple[int, int], int], made: dict[int, tuple[int, int, int]]):
        self.tokens, self.merges, self.made = tokens, merges, made
        self.open = {t[:k] for t in tokens for k in range(1, len(t))}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.restart()

    def restart(self) -> None:
        start = (b"", (-1,), (0,))
        self.states, self.ids = [start], {start: 0}
        self.table = np.full((4096, 256), -1, np.int32)

    def _apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay apart: no merge across their border ever came first.

        Merges are undone from the last one back, and each pair that met at the border is checked
        against the merge that ended its meeting. Of equal merges the left one comes first.
        """
        key, until = (left, right), len(self.merges) + 1
        if key not in self.neighbours:
            while True:
                if self.merges.get((left, right), until) < until:
                    self.neighbours[key] = False
                    break
                a, b = self.made.get(left), self.made.get(right)
                if a is None and b is None:
                    self.neighbours[key] = True
                    break
                if b is None or (a is not None and a[0] > b[0]):
                    until, left = a[0], a[2]
                else:
                    until, right = b[0] + 1, b[1]
        return self.neighbours[key]

    def _compile(self, state: int, byte: int) -> int:
        tail, last, count = self.states[state]
        text = tail + bytes([byte])
        for k in range(len(text)):
            token = self.tokens.get(text[k:])
            if token is not None and (last[k] == -1 or self._apart(last[k], token)):
                break
        change = count[k] + 1
        # a longer token can only begin where the rest of the text begins one
        live = [text[k:] in self.open for k in range(len(text))]
        keep = live.index(True) if True in live else len(text)
        held = [(last[k], count[k] - change) if live[k] else (-2, 0) for k in range(keep, len(text))]
        new = (text[keep:], (*[t for t, _ in held], token), (*[c for _, c in held], 0))
        to = self.ids.setdefault(new, len(self.states))
        if to == len(self.states):
            self.states.append(new)
            if to == len(self.table):
                self.table = np.concatenate([self.table, np.full((16384, 256), -1, np.int32)])
        self.table[state, byte] = move = to << 8 | (change + 128)
        return move

    def counts(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Tokens of each piece ``data[start : start + length]``."""
        if len(self.states) > KEPT_STATES:
            self.restart()
        order = np.argsort(-length, kind="stable")
        at, longest = start[order], length[order]
        reading = np.searchsorted(-longest, -np.arange(longest[0] if len(longest) else 0), "left")
        state, total = np.zeros(len(at), np.int32), np.zeros(len(at), np.int64)
        for k, n in enumerate(reading.tolist()):
            if n <= FEW:
                break
            byte = data[at[:n] + k]
            move = self.table[state[:n], byte]
            new = np.flatnonzero(move < 0)
            if len(new):
                pairs, where = np.unique(state[new].astype(np.int64) << 8 | byte[new], return_inverse=True)
                move[new] = np.array([self._compile(p >> 8, p & 255) for p in pairs.tolist()], np.int32)[where]
            state[:n] = move >> 8
            total[:n] += (move & 255) - 128
        else:
            k = len(reading)
        for lane in range(int((longest > k).sum())):
            now, sum_ = int(state[lane]), 0
            for byte in data[at[lane] + k : at[lane] + longest[lane]].tolist():
                move = self.table.item(now, byte)
                if move < 0:
                    move = self._compile(now, byte)
                now = move >> 8
                sum_ += (move & 255) - 128
            total[lane] += sum_
        out = np.empty_like(total)
        out[order] = total
        return out


class Counter:
    """Both transducers of one vocabulary file."""

    def __init__(self, path: str):
        vocabulary = read_byte_vocabulary(path)
        ids = vocabulary.ids
        merges = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(vocabulary.merges)}
        made = {ids[a + b]: (rank, ids[a], ids[b]) for rank, (a, b) in enumerate(vocabulary.merges)}
        reachable = {token: k for token, k in ids.items() if len(token) == 1 or k in made}
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")
        self.cutter, self.merger = Cutter(), Merger(reachable, merges, made)

    def _units(self, texts: list[str | None]) -> Iterator[tuple[int, str]]:
        """Texts, cut where a piece begins in any case: at special tokens and, if long, before white space."""
        for k, text in enumerate(texts):
            for part in self.special.splititer(text) if text else ():
                at = 0
                while len(part) - at > BLOCK and (cut := _GAP.search(part, at + BLOCK)):
                    yield k, part[at : cut.end()]
                    at = cut.end()
                yield k, part[at:]

    def _block(self, parts: list[str]) -> np.ndarray:
        """Tokens of each part."""
        text = "\n".join([*parts, ""])
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        kinds = self.cutter.classes(points)
        kinds[ends] = _CLASSES.index("end")
        begins = np.flatnonzero(self.cutter.beginnings(kinds))
        width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        offset = (np.cumsum(width) - width)[begins]
        length = np.diff(np.r_[offset, offset[-1] + 1])
        piece = kinds[begins] != _CLASSES.index("end")
        tokens = self.merger.counts(np.frombuffer(text.encode(), np.uint8), offset[piece], length[piece])
        return np.bincount(np.searchsorted(ends, begins[piece]), tokens, len(parts)).astype(np.int64)

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of every text; special tokens in a text count as one each, null as none."""
        total = np.array([sum(1 for _ in self.special.finditer(t)) if t else 0 for t in texts], np.int64)
        owners: list[int] = []
        parts: list[str] = []
        size = 0

        def flush() -> None:
            if parts:
                np.add.at(total, owners, self._block(parts))
            owners.clear()
            parts.clear()

        for owner, part in self._units(texts):
            if size + len(part) > BLOCK:
                flush()
                size = 0
            owners.append(owner)
            parts.append(part)
            size += len(part)
        flush()
        return total


_GAP = regex.compile(r"\S(?=\s)")
_counters: dict[str, Counter] = {}


def counter(path: str) -> Counter:
    """The compiled vocabulary of a file, made once per process."""
    if path not in _counters:
        _counters[path] = Counter(path)
    return _counters[path]


def token_counts(docs: DataFrame, limit: int = 512, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, one row per row of
    ``docs``, repeated rows included. A null text counts as empty and has no tokens; a null
    ``doc_id`` stays null. Other columns are ignored; an empty table gives an empty result.

    ``vocabulary`` is the path of a byte-level BPE file of the tokenizers library that every executor
    can open; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. Special tokens
    written in a text count as one token, as in that library; none are added.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = counter(path).count(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes")).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
