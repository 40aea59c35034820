"""Character spans of pattern matches, with SQL functions only.

Spark returns the matches of a pattern as strings, without places. Splitting the text by the same
pattern gives what lies between them, and the lengths of both add up to the places. Lengths count
code points.

Patterns repeat groups possessively (``(...)++``), because Java would otherwise recurse once for each
repetition and fail on very long matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_EMPTY = "array<struct<start:int,stop:int,found:string>>"
#: Characters in a piece of a text that is cut for quick access.
PIECE = 1000


def held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """What ``merge`` makes of every whole number (0 or more) of an array and all before it.

    Blocks of about the root of the array's length are merged by themselves, then with what came
    before them, so long arrays are not copied once for each element.
    """

    def scan(block: Column) -> Column:
        start = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("all"))

        def step(state: Column, number: Column) -> Column:
            now = merge(state["last"], number)
            return F.struct(now.alias("last"), F.concat(state["all"], F.array(now)).alias("all"))

        return F.aggregate(block, start, step, lambda state: state["all"])

    def blocks(all_: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(all_))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.ceil(F.size(all_) / width).cast("int") - 1), lambda b: scan(F.slice(all_, b * width + 1, width)))

    def join(parts: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), scan(F.transform(parts, lambda p: F.element_at(p, -1))))
        return F.flatten(F.zip_with(parts, F.slice(before, 1, F.size(parts)), lambda part, so_far: F.transform(part, lambda x: merge(so_far, x))))

    return held(numbers, lambda all_: F.when(F.size(all_) > 0, held(blocks(all_), join)).otherwise(F.array().cast("array<int>")))


def spans(text: Column, pattern: str) -> Column:
    """Array of ``(start, stop, found)`` of the leftmost non-overlapping matches, stop exclusive.

    A null text has no matches.
    """

    def placed(found: Column) -> Column:
        steps = F.zip_with(found, F.slice(F.split(text, pattern, -1), 1, F.size(found)), lambda match, gap: F.length(gap) + F.length(match))
        return F.zip_with(found, running(steps, lambda a, b: a + b), lambda match, stop: F.struct((stop - F.length(match)).alias("start"), stop.alias("stop"), match.alias("found")))

    matched = held(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    return F.when(F.regexp_like(text, F.lit(pattern)), matched).otherwise(F.array().cast(_EMPTY))


def pieces(text: Column) -> Column:
    """The text in pieces, for :func:`between`; finding a place in one long string takes longer the later it is."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def between(cut: Column, start: Column, stop: Column) -> Column:
    """The characters from ``start`` to ``stop`` (exclusive) of a text cut by :func:`pieces`."""
    first = F.floor(start / PIECE).cast("int")
    near = F.array_join(F.slice(cut, first + 1, F.floor(F.greatest(stop - 1, start) / PIECE).cast("int") - first + 1), "")
    return F.substring(near, start - first * PIECE + 1, F.greatest(stop - start, F.lit(0)))


def listing(found: Column, kinds: list[str], kind_first: bool) -> Column:
    """``kind:start:stop`` of an array of ``(kind, start, stop)`` structs, without repeats and joined by commas.

    They are ordered by start and then by the place of the kind in ``kinds``, or the other way
    round if ``kind_first``.
    """

    def ranked(s: Column) -> Column:
        rank, start = F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("rank"), s["start"].alias("start")
        return F.struct(*((rank, start) if kind_first else (start, rank)), s["stop"].alias("stop"), s["kind"].alias("kind"))

    written = F.transform(F.array_sort(F.transform(found, ranked)), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string")))
    return F.array_join(F.array_distinct(written), ",")
