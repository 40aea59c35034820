"""Chat formatting with any template, and the character spans of every turn in its output.

A template is only called, never read: it is rendered for successive prefixes of a conversation,
and what a longer prefix adds to the output is the span of its last turn. A second rendering with
a mark in place of the turn's text shows where in the span the text lies. A template that changes
earlier output when a turn is added is reported, because its spans would not hold.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

Message = dict[str, str]
#: Stands in for a turn's text where its place is looked for (a private-use character).
MARK = "\ue000"

TURNS = (
    "conv_id long, position long, role string, text string, formatted string, start long, text_start long, "
    "text_end long, learn boolean, rewrites_history boolean"
)


def escape(text: str) -> str:
    """Keep control strings out of a text: afterwards it holds no ``<|``."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"\\([\\|])", r"\1", text)


def marked_turns(messages: list[Message]) -> str:
    """The default template: role and text of each turn between control strings."""
    return "".join(f"<|turn|>{escape(m['role'])}<|text|>{escape(m['text'])}<|end|>" for m in messages)


def read_back(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in the output of :func:`marked_turns`."""
    found = re.findall(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", formatted, re.DOTALL)
    return [(unescape(role), unescape(text)) for role, text in found]


def locate(template: Callable[[list[Message]], str], before: list[Message], turn: Message, rendered: str) -> tuple[str, str, int, int, bool]:
    """(whole output, what the turn adds, its text's start and end in that, rewrites history)."""
    whole = template([*before, turn])
    kept = whole.startswith(rendered)
    size = len(rendered) if kept else next((k for k, (a, b) in enumerate(zip(whole, rendered)) if a != b), min(len(whole), len(rendered)))
    added = whole[size:]
    probe = template([*before, turn | {"text": MARK}])
    at = probe.rfind(MARK)
    if at < size:  # the template drops the text or moves it into earlier output
        return whole, added, 0, 0, not kept
    return whole, added, at - size, len(added) - (len(probe) - at - len(MARK)), not kept


def format_turns(turns: DataFrame, template: Callable[[list[Message]], str] = marked_turns, learn_from: str = "assistant", turns_alone: bool = False) -> DataFrame:
    """Format conversations and locate every turn.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. The result has one row per turn:
    its ``position`` in the conversation, what it adds to the output (``formatted``) from character
    ``start`` on, the span of its text (``text_start`` to ``text_end``, end exclusive), whether a
    model learns from it, and whether the template rewrote earlier output.

    Turns are ordered by ``turn``, then role and text; nulls come first and count as empty; rows
    with a null ``conv_id`` form one conversation. Other columns are ignored; an empty table gives an
    empty result.

    Rows stream through a task in that order. The template gets all turns up to the one at hand, so
    its work grows with the square of a conversation's length. ``turns_alone`` declares that it formats
    each turn by itself, as :func:`marked_turns` does; prefixes then begin at the turn before the one at
    hand, and a template that changes that turn's output after all is still reported.
    """
    turns_alone = turns_alone or template is marked_turns
    ship_package(turns.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, before, rendered, position, start = object(), [], "", 0, 0
        for frame in frames:
            rows = []
            for conv, role, text in zip(frame["conv_id"].tolist(), frame["role"], frame["text"]):
                conv = None if pd.isna(conv) else int(conv)
                if conv != current:
                    current, before, rendered, position, start = conv, [], "", 0, 0
                turn = {"role": role, "text": text}
                rendered, added, lo, hi, rewrites = locate(template, before, turn, rendered)
                rows.append((conv, position, role, text, added, start, start + lo, start + hi, role == learn_from, rewrites))
                position, start = position + 1, start + len(added)
                if turns_alone:
                    before, rendered = [turn], template([turn])
                else:
                    before.append(turn)
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in TURNS.split(", ")])
            yield out.astype({"conv_id": "Int64"})

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    chosen = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
    ordered = chosen.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInPandas(run, TURNS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with the default template and digest what is read back from the output.

    One row per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text,
    line feed of every turn), ``loss_chars`` and ``loss_sha256`` (length and digest of all text that a
    model learns from, without escapes), ``formatted_chars``, ``rewrites_history``. Nulls and order
    are treated as by :func:`format_turns`.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, rewrites_history boolean"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None  # of the conversation at hand: rows arrive in order
        close = lambda s: (s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5], s[6])
        for frame in frames:
            rows = []
            for conv, position, formatted, start, lo, hi, learn, rewrites in frame.itertuples(index=False):
                if position == 0:
                    if state:
                        rows.append(close(state))
                    state = [None if pd.isna(conv) else int(conv), 0, hashlib.sha256(), 0, hashlib.sha256(), 0, False]
                for role, text in read_back(formatted):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                if learn:
                    text = unescape(formatted[lo - start : hi - start])
                    state[3] += len(text)
                    state[4].update(text.encode())
                state[5] += len(formatted)
                state[6] |= bool(rewrites)
            yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
        if state:
            yield pd.DataFrame([close(state)], columns=names).astype({"conv_id": "Int64"})

    spans = format_turns(turns).select("conv_id", "position", "formatted", "start", "text_start", "text_end", "learn", "rewrites_history")
    return spans.mapInPandas(run, schema)
