"""Personal data in texts: fixed formats, and identifiers that share their contexts.

Mail and network addresses, card and phone numbers have formats of their own. They are the seeds of
a bootstrap over the whole corpus: the two words before a known entity form a lexical pattern, a
pattern is trusted as far as what follows it is known, and what follows trusted patterns becomes
known in turn. After a few rounds over this graph of patterns and instances, the patterns of high
confidence mark identifiers that no format describes. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.spans import between, held, listing, pieces, running, spans
from quarry.llm.tables import saved

KINDS = ["email", "ip", "card", "phone"]
#: Kind of the identifiers that only their context gives away.
CONTEXT = "context"
#: Rounds of scoring; distinct known instances a pattern needs; confidence from which it is used.
ROUNDS, SUPPORT, CONFIDENCE = 3, 5, 0.8

_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"
#: Tokens that may be identifiers: with a mail sign or a digit.
_TOKEN = r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S++"
_SPANS = "array<struct<kind:string,start:int,stop:int,found:string>>"
_MENTIONS = "array<struct<kind:string,start:int,stop:int,value:string,pattern:string>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _formats(text: Column) -> Column:
    """Spans of all kinds with a format of their own; matches that fail a check are dropped."""
    octets = lambda s: F.regexp_like(s, F.lit(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
    card = lambda s: F.length(_digits(s)).between(16, 19) & F.call_function("luhn_check", _digits(s))
    phone = lambda s: F.length(_digits(s)).between(8, 15)
    rules = [("email", _EMAIL, "@", None), ("ip", _IP, ".", octets), ("card", _CARD, "", card), ("phone", _PHONE, "+", phone)]
    parts = []
    for kind, pattern, sign, check in rules:
        found = spans(text, pattern)
        if check:
            found = F.filter(found, lambda s: check(s["found"]))
        found = F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["found"].alias("found")))
        parts.append(F.when(F.contains(text, F.lit(sign)), found).otherwise(F.array().cast(_SPANS)))
    return F.concat(*parts)


def _tokens(text: Column) -> Column:
    """Spans of tokens that could be identifiers, without punctuation around them."""
    ends = r"[\p{Punct}&&[^+@]]*$"
    tidy = F.transform(spans(text, _TOKEN), lambda s: F.struct(F.lit(CONTEXT).alias("kind"), s["start"].alias("start"), (s["start"] + F.length(F.regexp_replace(s["found"], ends, ""))).alias("stop"), F.regexp_replace(s["found"], ends, "").alias("found")))
    return F.filter(tidy, lambda s: (F.length(_digits(s["found"])) >= 5) | F.contains(s["found"], F.lit("@")))


def _before(cut: Column, start: Column) -> Column:
    """The two words before a place of a text in pieces, in lower case; null if there are not two within 80 characters."""
    left = between(cut, F.greatest(start - 80, F.lit(0)), start)
    words = F.regexp_extract(left, r"(?:^|\s)(\S{1,30}\s+\S{1,30})\s+\S{0,2}$", 1)
    return F.when(words != "", F.lower(F.regexp_replace(words, r"\s+", " ")))


def _without_overlaps(found: Column) -> Column:
    """Spans by start, without tokens that overlap a span with a format of its own."""
    by_start = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"), s["found"].alias("found"))))

    def clear(all_: Column) -> Column:
        known = lambda value: F.transform(all_, lambda s: F.when(s["kind"] != CONTEXT, value(s)).otherwise(0))
        reached = running(known(lambda s: s["stop"]), lambda a, b: F.greatest(a, b))
        # starts count from 1 here, and 0 says that no such span follows
        follows = F.reverse(running(F.reverse(known(lambda s: s["start"] + 1)), lambda a, b: F.when(b > 0, b).otherwise(a)))
        beside = held(F.struct(reached.alias("reached"), follows.alias("follows")), lambda near: F.filter(all_, lambda s, i: (s["kind"] != CONTEXT) | ((near["reached"][i] <= s["start"]) & ((near["follows"][i] == 0) | (near["follows"][i] > s["stop"])))))
        return beside

    return held(by_start, clear)


def trusted_patterns(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Score the graph of patterns and instances; return the patterns to rely on.

    ``mentions`` has ``pattern``, ``value`` and ``seed`` (whether the value has a known format). A
    pattern's confidence is the summed belief in its distinct values over their number plus one; an
    instance is believed as far as one of its patterns is right. Returns ``pattern``, ``confidence``.
    """
    graph = saved(mentions.where("pattern is not null").groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pattern-graph")
    belief = graph.withColumn("belief", F.col("seed").cast("double"))
    for turn in range(rounds):
        patterns = belief.groupBy("pattern").agg((F.sum("belief") / (F.count("*") + 1)).alias("confidence"), F.sum("belief").alias("support")).where(F.col("support") >= SUPPORT)
        if turn == rounds - 1:
            return patterns.where(F.col("confidence") >= CONFIDENCE).select("pattern", "confidence")
        values = graph.where("not seed").join(patterns, "pattern").groupBy("value").agg((1 - F.exp(F.sum(F.log(1 - F.least("confidence", F.lit(0.999)))))).alias("learned"))
        belief = graph.join(values, "value", "left").select("pattern", "value", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("learned", F.lit(0.0))).alias("belief"))
    raise ValueError("at least one round is needed")


def _marked(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_found`` of ``(kind, start, stop)``; texts are read from a saved table."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokens = F.when(F.regexp_like(text, F.lit("[0-9@]")), _tokens(text)).otherwise(F.array().cast(_SPANS))
    with_context = lambda cut: lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), F.lower(s["found"]).alias("value"), _before(cut, s["start"]).alias("pattern"))
    located = held(F.concat(_formats(text), tokens), lambda all_: F.when(F.size(all_) > 0, held(pieces(text), lambda cut: F.transform(_without_overlaps(all_), with_context(cut)))).otherwise(F.array().cast(_MENTIONS)))
    found = saved(docs.withColumns({"_row": F.monotonically_increasing_id(), "_spans": located}), "personal-data")
    mentions = found.select("_row", F.explode("_spans").alias("s")).select("_row", "s.*")
    patterns = trusted_patterns(mentions.select("pattern", "value", (F.col("kind") != CONTEXT).alias("seed")))
    new = mentions.where(F.col("kind") == CONTEXT).join(patterns, "pattern").groupBy("_row").agg(F.collect_list(F.struct("kind", "start", "stop")).alias("_new"))
    place = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"))
    known = F.transform(F.filter("_spans", lambda s: s["kind"] != CONTEXT), place)
    # only texts with tokens that a context might give away have to meet the patterns' finds
    open_ = F.exists("_spans", lambda s: (s["kind"] == CONTEXT) & s["pattern"].isNotNull())
    none = F.array().cast("array<struct<kind:string,start:int,stop:int>>")
    settled = found.where(~open_).withColumn("_found", known)
    joined = found.where(open_).join(new, "_row", "left").withColumn("_found", F.concat(known, F.coalesce("_new", none)))
    return settled.select(*docs.columns, "_found").union(joined.select(*docs.columns, "_found"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The result has one row per row
    of ``docs``: ``doc_id`` and ``found``, an array of ``(kind, start, stop)`` in code points, stop
    exclusive. Matches of a format are the leftmost ones and do not overlap; those that fail its
    check are dropped. Identifiers found by context have kind ``context`` and never overlap others.
    Null and empty texts have none; an empty table gives an empty result.
    """
    found = _marked(docs.select(F.col("doc_id").cast("long"), "text"))
    return found.select("doc_id", F.col("_found").alias("found"))


def redacted(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with every span of personal data replaced by its kind in brackets.

    A column ``n_chars`` is brought up to date; all others are unchanged. Null texts stay null.
    Overlapping spans are replaced as one, named after the first.
    """

    def clean_text(ordered: Column) -> Column:
        reached = running(F.transform(ordered, lambda s: s["stop"]), lambda a, b: F.greatest(a, b))
        both = F.struct(pieces(F.col("text")).alias("cut"), F.concat(F.array(F.lit(0)), reached).alias("reached"))

        def parts(own: Column) -> Column:
            def part(s: Column, i: Column) -> Column:
                mark = F.when(s["start"] >= own["reached"][i], F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
                return F.concat(between(own["cut"], own["reached"][i], s["start"]), mark)

            last = between(own["cut"], F.element_at(own["reached"], -1), F.length("text"))
            return F.concat(F.array_join(F.transform(ordered, part), ""), last)

        return held(both, parts)

    ordered = F.array_sort(F.transform("_found", lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    clean = _marked(docs).withColumn("text", F.when(F.size("_found") > 0, held(ordered, clean_text)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Counts and digests of the personal data in every text.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` (digest of the
    listed spans of these kinds), ``spans`` (the list of all spans) and ``n_spans``, one row per row of ``docs``.
    """
    of = lambda *names: F.filter("found", lambda s: s["kind"].isin(*names))
    return find_personal_data(docs).select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listing(of(*KINDS), KINDS, True).cast("binary"), 256).alias("base_sha256"),
        listing(F.col("found"), [*KINDS, CONTEXT], True).alias("spans"), F.size("found").cast("long").alias("n_spans"),
    )
