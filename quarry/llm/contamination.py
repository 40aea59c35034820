"""Benchmark items in a corpus, also with other numbers, names and units.

Texts are brought to templates: numbers, capitalised words and units of measure become typed
placeholders. Benchmark items and documents are cut into windows at every word, and an equality join
finds those in common; a shorter item is one window. Each hit is then laid over the item: enough of
its plain words must agree there, or a long run of words, or enough words in runs at places near each
other, as in a copy with words put in. Every value of a placeholder must have been replaced by one and
the same value throughout.
Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a window, and plain words that a benchmark window needs to tell a text apart.
WINDOW, PLAIN = 6, 3
#: Benchmark windows that are sent to every task at once (about 32 bytes each); more take more passes.
PART = 1_000_000
#: Share of an item's plain words that must agree, and their least number.
SHARE, LEAST = 0.5, 8
#: Words in a run, and plain words in several runs together, that are enough for an item of any length.
RUN, MANY = 13, 30

_SPACE = r"[\x20\x09-\x0D]+"
_NAME, _NUMBER, _UNIT = "Name", "0", "Unit"
_UNITS = "mm|cm|m|km|g|kg|mg|ml|l|s|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|foot|inch(?:es)?|pounds?|lbs?|dollars?|euros?|cents?|percent|%|usd|eur"


def template(text: Column) -> Column:
    """A text with a typed placeholder for each number, name and unit; words keep their places."""
    named = F.regexp_replace(text, r"(?<!\S)\p{Lu}\S*+", _NAME)
    numbered = F.regexp_replace(named, r"(?<!\S)(?=[^\s0-9]*+[0-9])\S++", _NUMBER)
    measured = F.regexp_replace(numbered, rf"(?<!\S)0(\s++)(?:{_UNITS})(?=[.,;:?!]*+(?:\s|$))", f"{_NUMBER}$1{_UNIT}")
    return F.when(F.regexp_like(text, F.lit("[0-9]")), measured).otherwise(named)


def _words(text: Column) -> Column:
    return F.split(text, _SPACE, -1)


def _is_plain(word: Column) -> Column:
    return ~word.isin(_NAME, _NUMBER, _UNIT, "")


def _cut(words: Column, size: int | Column) -> Column:
    """Array of ``(at, key)`` for the windows of ``size`` words that start at every word."""
    last = F.greatest(F.size(words) - size, F.lit(0))
    each = F.transform(F.sequence(F.lit(0), last), lambda k: F.struct(k.alias("at"), F.xxhash64(F.slice(words, k + 1, size)).alias("key")))
    return F.when(F.size(words) >= size, each).otherwise(F.array().cast("array<struct<at:int,key:bigint>>"))


def _windows(text: Column, kinds: list[tuple[bool, int]]) -> Column:
    """The windows of a text, for every kind: whether its words are taken as written, and how many."""
    # one-element arrays hold the words while all windows are cut from them
    cut = lambda words, size: F.transform(F.array(words), lambda held: _cut(held, size))[0]
    return F.concat(*[cut(_words(text if written else template(text)), size) for written, size in kinds])


def _benchmark_windows(items: DataFrame) -> DataFrame:
    """Windows that tell an item apart; an item without any gives its first words as written."""
    sized = items.select("item_id", _words(F.col("item")).alias("own"), _words(template(F.col("item"))).alias("words")).withColumn("size", F.least(F.size("words"), F.lit(WINDOW)))
    plain = lambda w: F.size(F.filter(F.slice("words", w["at"] + 1, F.col("size")), _is_plain))
    telling = sized.withColumn("telling", F.filter(_cut(F.col("words"), F.col("size")), lambda w: plain(w) >= PLAIN))
    first = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(F.slice("own", F.lit(1), F.col("size"))).alias("key")))
    written = F.size("telling") == 0
    chosen = telling.select("item_id", F.size("words").alias("n"), "size", written.alias("written"), F.explode(F.when(written, first).otherwise(F.col("telling"))).alias("w"))
    return chosen.select("item_id", "n", "size", "written", F.col("w.at").alias("item_at"), F.col("w.key").alias("key"))


def _in_runs(marks: Column, agreeing: str) -> Column:
    """Array with ``R`` for each mark in a run of at least WINDOW agreeing ones."""
    places = "|".join(f"(?<=[{agreeing}]{{{k}}})[{agreeing}](?=[{agreeing}]{{{WINDOW - 1 - k}}})" for k in range(WINDOW))
    return F.split(F.regexp_replace(marks, places, "R"), "")


def _slots(words: Column) -> Column:
    """Distinct values of placeholders, each with the value found in its place."""
    bare = lambda word: F.regexp_replace(word, r"^\p{Punct}+|\p{Punct}+$", "")
    return F.array_distinct(F.transform(F.filter(words, lambda w: ~_is_plain(w["wanted"])), lambda w: F.struct(bare(w["own"]).alias("own"), bare(w["found"]).alias("found"))))


def _one_to_one(slots: str) -> Column:
    return (F.size(F.array_distinct(F.col(f"{slots}.own"))) == F.size(slots)) & (F.size(F.array_distinct(F.col(f"{slots}.found"))) == F.size(slots))


def _renamed(slots: Column) -> Column:
    return F.size(F.filter(slots, lambda s: s["own"] != s["found"]))


def _overlaid(hits: DataFrame, items: DataFrame) -> DataFrame:
    """Compare every hit word by word with its item, and add up the parts that lie near each other."""
    pairs = hits.join(items.select("item_id", _words(F.col("item")).alias("own"), _words(template(F.col("item"))).alias("own_template")), "item_id")
    pairs = pairs.withColumn("found_template", _words(template(F.array_join("found", " ")))).withColumn("n", F.size("own")).withColumn("plain", F.size(F.filter("own_template", _is_plain)))
    pairs = pairs.withColumn("own", F.slice("own", F.col("skipped") + 1, F.size("found"))).withColumn("wanted", F.slice("own_template", F.col("skipped") + 1, F.size("found")))
    # p: plain word in common, v: the same value, r: another value of the same type
    mark = lambda w: F.when((w["own"] == w["found"]) | (w["wanted"] == w["found_template"]), F.when(_is_plain(w["wanted"]), "p").when(w["own"] == w["found"], "v").otherwise("r")).otherwise("-")
    pairs = pairs.withColumn("marks", F.array_join(F.transform(F.arrays_zip("own", "wanted", "found", "found_template"), mark), ""))
    places = F.sequence(F.col("skipped"), F.col("skipped") + F.size("found") - 1).alias("at")
    pairs = pairs.withColumn("words", F.arrays_zip(places, "own", "wanted", "found", F.split("marks", "").alias("mark"), _in_runs(F.col("marks"), "pvr").alias("run"), _in_runs(F.col("marks"), "pv").alias("copied")))
    pairs = pairs.withColumn("slots", _slots(F.filter("words", lambda w: w["mark"] != "-"))).withColumn("runs", F.filter("words", lambda w: w["run"] == "R")).withColumn("run_slots", _slots(F.col("runs")))

    agreed = F.length(F.regexp_replace("marks", "[^p]", ""))
    copied = (F.length("marks") == F.col("n")) & ~F.regexp_like("marks", F.lit("[-r]"))
    alike = (F.col("plain") >= PLAIN) & (agreed >= F.greatest(SHARE * F.col("plain"), F.least("plain", F.lit(LEAST)))) & _one_to_one("slots")
    steady = _one_to_one("run_slots")
    long = F.regexp_like("marks", F.lit(f"[pv]{{{RUN}}}")) | (steady & F.regexp_like("marks", F.lit(f"(?=[pvr]{{{RUN}}})(?:[vr]*+p){{{LEAST}}}")))
    part = F.when(steady, F.col("runs")).otherwise(F.filter("words", lambda w: w["copied"] == "R"))
    judged = pairs.select(
        "doc_id", "item_id", "word_at", "n", "plain", long.alias("long"), part.alias("part"),
        F.when(copied | alike, F.struct("word_at", agreed.alias("agreed"), _renamed(F.col("slots")).alias("renamed"))).alias("whole"),
    ).where("whole is not null or size(part) > 0")

    # every two places less than an item's length apart share a stretch
    stretch = F.floor(F.col("word_at") / F.col("n"))
    near = judged.withColumn("stretch", F.explode(F.array(stretch - 1, stretch))).groupBy("doc_id", "item_id", "stretch").agg(
        F.min("whole").alias("whole"), F.max("long").alias("long"), F.first("plain").alias("plain"),
        F.max(F.struct(F.size("part").alias("size"), (-F.col("word_at")).alias("before"))).alias("largest"), F.flatten(F.collect_list("part")).alias("parts"),
    )
    near = near.withColumn("agreed", F.size(F.array_distinct(F.transform(F.filter("parts", lambda w: w["mark"] == "p"), lambda w: w["at"]))))
    enough = F.col("long") | (F.col("agreed") >= F.greatest(F.least(SHARE * F.col("plain"), F.lit(MANY)), F.least("plain", F.lit(LEAST))))
    summed = F.when(enough, F.struct((-F.col("largest.before")).alias("word_at"), "agreed", _renamed(_slots(F.col("parts"))).alias("renamed")))
    return near.select("doc_id", "item_id", F.coalesce("whole", summed).alias("m")).where("m is not null")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns
    are ignored. The result has one row per document and item found in it: ``doc_id``, ``item_id``,
    ``word_at`` (the word where the item begins, from 0), ``agreed`` (plain words in common) and
    ``renamed`` (placeholder values that differ: 0 for a verbatim copy). An item found at several
    places is reported at the first; one found in parts, where its largest part puts its beginning.

    Whole texts are searched, for items of any length. An item with fewer than PLAIN plain words is
    found only as written, and then wherever it stands: leave out items such as a lone "yes" if they
    should not count. Null and empty texts hold nothing; empty tables give an empty result. Rows that
    repeat an id count as one document or item.
    """
    text = F.btrim(F.col("text").cast("string"), F.lit(" \t\n\x0b\f\r"))
    items = benchmark.select("item_id", text.alias("item")).where("item <> ''").dropDuplicates(["item_id"])
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    windows = _benchmark_windows(items)
    counts = windows.groupBy("written", "size").count().collect()  # two rows for each size up to WINDOW at most
    parts = 1 + sum(r["count"] for r in counts) // PART
    kinds = sorted((r["written"], r["size"]) for r in counts) or [(False, WINDOW)]
    cut = texts.select("doc_id", "text", F.explode(_windows(F.col("text"), kinds)).alias("w"))
    hits = None
    for part in range(parts):
        own = windows.where(F.pmod(F.hash("key"), F.lit(parts)) == part).drop("size", "written")  # PART rows, about
        found = cut.join(F.broadcast(own), F.col("w.key") == F.col("key"))
        start = F.col("w.at") - F.col("item_at")
        # only hits keep text, and of it only the words that the item would cover
        region = F.slice(_words(F.col("text")), F.greatest(start, F.lit(0)) + 1, F.col("n") + F.least(start, F.lit(0)))
        found = found.select("doc_id", "item_id", start.alias("word_at"), F.greatest(-start, F.lit(0)).alias("skipped"), region.alias("found"))
        hits = found if hits is None else hits.union(found)
    verified = _overlaid(hits.dropDuplicates(["doc_id", "item_id", "word_at"]), items)
    return verified.groupBy("doc_id", "item_id").agg(F.min("m").alias("m")).select("doc_id", "item_id", "m.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that hold no benchmark item.

    Rows with a null ``doc_id`` cannot be named and stay.
    """
    found = contaminated(docs, benchmark).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found.hint("shuffle_hash"), F.col("doc_id") == F.col("_found"), "left_anti")
