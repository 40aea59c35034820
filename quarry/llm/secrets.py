"""Secret scans over a trigram inverted index.

Each rule's regular expression yields a Boolean trigram query. The index holds, for every block of
documents, a posting list of ids for each trigram that the queries use. Intersecting and joining
the lists leaves the documents that a rule can match at all; only those are scanned with its
pattern. A rule without mandatory trigrams, such as a run of hexadecimal digits, scans every text.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.spans import listing, spans
from quarry.llm.trigrams import Query, trigram_query

#: Documents in a block of the index, about.
BLOCK = 4096


class Rule(NamedTuple):
    """Matches of ``pattern`` count if ``group`` (0: the whole match) has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: What every scan reports.
BASE = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}+", 0, 24),
]
#: Formats of well-known services, reported beside the base kinds.
MORE = [
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}+"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}+"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}+"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"),
]


def _matches(postings: dict[str, str], query: Query) -> Column:
    """Ids that satisfy a query, from the posting lists of a block."""
    every = lambda grams: reduce(F.array_intersect, [F.col(postings[g]) for g in sorted(grams)])
    return reduce(F.array_intersect, [reduce(F.array_union, map(every, clause)) for clause in query])


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id`` and ``kinds``: the rules with mandatory trigrams that may match a text of that id."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({g for q in queries.values() for clause in q for grams in clause for g in grams})
    postings = {g: f"p{k}" for k, g in enumerate(trigrams)}
    blocks = 1 + docs.count() // BLOCK
    # trigrams are ASCII, and only ASCII texts have a fast way to lower case
    low = F.lower(F.regexp_replace("text", r"[^\x00-\x7F]+", "?"))
    # a one-element array holds the text in lower case while it is searched for every trigram
    held = F.transform(F.array(low), lambda t: F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.contains(t, g)))[0]
    held = docs.select("doc_id", held.alias("held")).where(F.size("held") > 0)
    index = held.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")).agg(*[F.collect_set(F.when(F.array_contains("held", g), F.col("doc_id"))).alias(name) for g, name in postings.items()])
    found = index.select(F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), _matches(postings, q).alias("ids")) for k, q in queries.items()])).alias("r"))
    return found.select("r.kind", F.explode("r.ids").alias("doc_id")).groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def find_secrets(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Spans of secrets in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The result has one row per row
    of ``docs``: ``doc_id`` and ``found``, an array of ``(kind, start, stop)`` in code points, stop
    exclusive. Matches of a kind are the leftmost ones and do not overlap; those that are too short
    are dropped afterwards. Null and empty texts have none. Rows with a null ``doc_id`` are scanned
    with every rule. An empty table gives an empty result.
    """
    rules = rules or BASE + MORE
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kinds = candidates(texts, rules).withColumnRenamed("doc_id", "id")
    joined = texts.join(kinds.hint("shuffle_hash"), F.col("doc_id") == F.col("id"), "left")

    def of(rule: Rule) -> Column:
        value = lambda s: s["found"] if not rule.group else F.regexp_extract(s["found"], rule.pattern, rule.group)
        kept = F.filter(spans(F.col("text"), rule.pattern), lambda s: F.length(value(s)) >= rule.least)
        kept = F.transform(kept, lambda s: F.struct(F.lit(rule.kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
        if not trigram_query(rule.pattern):
            return kept
        return F.when(F.col("doc_id").isNull() | F.array_contains("kinds", rule.kind), kept).otherwise(F.array().cast("array<struct<kind:string,start:int,stop:int>>"))

    return joined.select("doc_id", F.concat(*map(of, rules)).alias("found"))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts and digests of the secrets in every text.

    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (digest of the listed
    spans of these kinds) and ``spans`` (the list of all spans), one row per row of ``docs``.
    """
    base = [r.kind for r in BASE]
    of = lambda *names: F.filter("found", lambda s: s["kind"].isin(*names))
    return find_secrets(docs).select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(listing(of(*base), base, False).cast("binary"), 256).alias("base_sha256"),
        listing(F.col("found"), [r.kind for r in BASE + MORE], False).alias("spans"),
    )
