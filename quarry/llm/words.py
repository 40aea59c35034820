"""Words of many texts as 64-bit hashes, computed with NumPy on Arrow string buffers.

A word is a run of bytes other than the white space characters 0x20 and 0x09-0x0D. The letters
A-Z count as a-z. Nothing is decoded and no Python string is made per word, so a task hashes
hundreds of megabytes of text in seconds; the work happens in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes (a longer text is one slice).
SLICE_BYTES = 1 << 19

_U64 = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection, so distinct stays distinct)."""
    h = h ^ (h >> _U64(30))
    h = h * _U64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> _U64(27))
    h = h * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=_U64) * _U64(0x9E3779B97F4A7C15))
    values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_VALUES = _byte_values()
#: Values with every ASCII character but letters and digits as white space.
_PLAIN = np.where([x > 127 or chr(x).isalnum() for x in range(256)], _VALUES, _U64(0))
_BASE = 0x5851F42D4C957F2D
_UNBASE = pow(_BASE, -1, 1 << 64)


def separators(data: np.ndarray) -> np.ndarray:
    """Which bytes separate plain words; the zero byte does too."""
    return _PLAIN[data] == 0


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=_U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Words(NamedTuple):
    """Words of a slice of texts, in order."""

    first: int  # position of the slice's first text in the batch
    texts: int  # number of texts in the slice
    text: np.ndarray  # per word: position of its text in the slice
    hash: np.ndarray  # per word: its hash
    bounds: np.ndarray  # texts + 1 positions: the words of text i are bounds[i]:bounds[i + 1]
    start: np.ndarray  # per word: position of its first byte in the slice
    data: np.ndarray  # the bytes of the slice


_cache: dict[str, np.ndarray] = {}


def _position_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _cache or len(_cache["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        up, down = _powers(_BASE, size), _powers(_UNBASE, size)
        if size > 8 * SLICE_BYTES:
            return up, down
        _cache.update(up=up, down=down)
    return _cache["up"], _cache["down"]


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string array; null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``limit`` bytes each, one text at least."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1
        j = min(max(j, i + 1), n)
        yield i, j
        i = j


def words(texts: pa.Array, plain: bool = False) -> Iterator[Words]:
    """Hash every word of every text, slice by slice.

    If ``plain``, ASCII punctuation separates words as white space does.
    """
    table = _PLAIN if plain else _VALUES
    if not len(texts):
        return
    offsets, data = string_buffers(texts)
    for i, j in slices(offsets):
        lo, hi = int(offsets[i]), int(offsets[j])
        part = data[lo:hi]
        edges = offsets[i : j + 1] - lo
        space = table[part] == 0
        starts = ~space
        starts[1:] &= space[:-1]
        inner = edges[:-1][edges[:-1] < hi - lo]
        starts[inner] = ~space[inner]
        starts = np.flatnonzero(starts)
        if len(starts):
            up, down = _position_powers(hi - lo)
            values = table[part]
            values *= up[: hi - lo]
            hashes = mix(np.add.reduceat(values, starts) * down[starts])
        else:
            hashes = np.zeros(0, _U64)
        bounds = np.searchsorted(starts, edges)
        text = np.repeat(np.arange(j - i), np.diff(bounds))
        yield Words(i, j - i, text, hashes, bounds, starts, part)


def chain(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive hashes (``len(hashes) - width + 1`` runs)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, _U64)
    total = hashes[:n].copy()
    for k in range(1, width):
        total *= _U64(_BASE)
        total += hashes[k : n + k]
    return mix(total)


def shingles(batch: Words, width: int) -> Iterator[np.ndarray]:
    """Per text, its sorted distinct shingles of ``width`` words.

    A text with fewer words, but at least one, has its whole sequence as its only shingle; a text
    without words has none.
    """
    runs = chain(batch.hash, width)
    bounds = batch.bounds
    for i in range(batch.texts):
        lo, hi = int(bounds[i]), int(bounds[i + 1])
        if hi - lo >= width:
            own = np.sort(runs[lo : hi - width + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            yield own[keep]
        elif hi > lo:
            yield mix(chain(batch.hash[lo:hi], hi - lo) + _U64(hi - lo))
        else:
            yield np.zeros(0, _U64)
