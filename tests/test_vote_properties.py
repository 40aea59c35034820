"""Property test: Spark's vote parsing equals a direct Python statement of the rules."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions.reviews import finite_votes_helpful, lenient_votes, strict_votes

_UNICODE_SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
_ASCII_SPACE = " \t\n\r\x0b\x0c"
_PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def lenient(s):
    if s is None:
        return 0
    t = s.strip(_UNICODE_SPACE)
    if _PLAIN.match(t):
        v = float(t)
        if math.isinf(v):
            return None
        v = int(v)
        return v if -(2**63) <= v < 2**63 else None
    if re.match(r"^[+-]?(inf|infinity)$", t, re.IGNORECASE):
        return None
    return 0


def strict(s):
    if s is None:
        return None
    t = s.strip(_ASCII_SPACE)
    if re.match(r"^[+-]?[0-9]+$", t):
        v = int(t)
        return v if -(2**31) <= v < 2**31 else None
    return None


_PIECES = st.sampled_from(
    ["0", "1", "3", "7", "9", "12", "4294967295", "99999999999999999999", ".", "e", "E", "+", "-",
     " ", "\t", "\n", " ", "　", "inf", "INF", "Infinity", "nan", "x", "_", ",", "٣", "d", "e400"]
)
_VOTES = st.lists(st.one_of(st.none(), st.lists(_PIECES, max_size=5).map("".join)), min_size=50, max_size=120)


@settings(max_examples=6, deadline=None)
@given(_VOTES)
def test_vote_parsing_matches_rules(spark, votes):
    df = spark.createDataFrame([(v,) for v in votes], "v string")
    got = [(r.l, r.s) for r in df.select(lenient_votes("v").alias("l"), strict_votes("v").alias("s")).collect()]
    assert got == [(lenient(v), strict(v)) for v in votes]


def clean(s):
    s = "" if s is None else s
    return s.strip(_UNICODE_SPACE).replace("\t", " ").replace("\n", " ").replace("\r", "")


_FIELD_PIECES = st.sampled_from(["a", "Ж", "™", " ", "\t", "\n", "\r", "\r\n", " ", "\x1c", "　", " ", "x y", '"'])
_FIELDS = st.lists(st.one_of(st.none(), st.lists(_FIELD_PIECES, max_size=6).map("".join)), min_size=50, max_size=120)


@settings(max_examples=6, deadline=None)
@given(_FIELDS)
def test_cleaning_matches_rules(spark, fields):
    from quarry.functions.reviews import clean_field

    df = spark.createDataFrame([(v,) for v in fields], "v string")
    got = [r.c for r in df.select(clean_field("v").alias("c")).collect()]
    assert got == [clean(v) for v in fields]


def test_large_votes_keep_every_digit(spark):
    cases = {
        "9007199254740993": 9007199254740993, "9223372036854775807": 9223372036854775807, "9223372036854775808": None,
        "-0.5": 0, ".9": 0, "+7.99": 7, "9007199254740993.7": 9007199254740993, "1e1": 10, "9.3e18": None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", lenient_votes("t").alias("v"), finite_votes_helpful("t").alias("h"))
    got = {r.t: (r.v, r.h) for r in rows.collect()}
    assert {t: v for t, (v, _) in got.items()} == cases
    assert got["9.3e18"][1] and got["9223372036854775808"][1] and not got["-0.5"][1]
