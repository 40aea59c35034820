"""Near copies: groups against a brute-force join, leak search, and filters that keep all columns."""

import random
import re

import pyarrow as pa

from quarry.llm.contamination import contaminated, without_benchmark
from quarry.llm.ngram_join import near_duplicates, one_of_each
from quarry.llm.spots import signatures, similar_pages


def _sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(rows, sets_of=_sets):
    sets = [sets_of(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(x for x in (least.get(find(i)), doc) if x is not None)
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))


def _texts():
    draw = random.Random(5)
    base = [" ".join(draw.choice("abcdefghij") * 3 + str(draw.randrange(99)) for _ in range(n)) for n in (60, 80, 5, 200)]
    rows = [t for t in base for _ in range(3)]
    for text in base:
        for edits in (1, 1, 2, 3, 4):  # around the threshold
            words = text.split()
            for _ in range(edits):
                words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
            rows.append(" ".join(words))
    rows += [None, "", " \t\n", "one", "ONE", "one two", "é 😀 x y z w", "word " * 30_000]
    return [(500 - i, t) for i, t in enumerate(rows)]


def test_groups_equal_brute_force(spark):
    rows = _texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int").repartition(3)
    assert sorted(map(tuple, near_duplicates(docs).collect())) == _groups(rows)


def test_similar_pages_equal_brute_force(spark):
    draw = random.Random(6)
    rows = []
    for size in (40, 90, 200, 200):
        text = [w for _ in range(size) for w in ("the", f"{draw.choice('abcdefgh')}x{draw.randrange(99)}", f"y{draw.randrange(99)}")]
        rows += [" ".join(text), " ".join(text), " ".join(text[: len(text) // 2])]
        for edits in (1, 3, 5, 8, 12, 20, 30):  # around the threshold
            words = list(text)
            for _ in range(edits):
                words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
            rows.append(" ".join(words))
    rows = [(500 - i, t) for i, t in enumerate([*rows, None, "", "no anchor", "No anchor"])]
    expected = _groups(rows, lambda text: set(next(signatures(pa.array([text], pa.string()))).tolist()))
    assert 8 < len({group for _, _, group in expected}) < len(rows) - 8
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, similar_pages(docs).collect())) == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    assert similar_pages(docs).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = _texts()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in [*rows, rows[0], (None, "no id")]], "doc_id long, text string, n string")
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({g for _, _, g in _groups(rows)})
    assert kept.where("doc_id is null").count() == 1


ITEMS = [
    (1, "Tom has 12 apples and gives 5 apples to Mary so how many apples does Tom have left after that today"),
    (2, "a train runs 60 km in 2 hours and then rests for 15 minutes before it goes on to the next town"),
]


def test_benchmark_items_are_found_with_other_values(spark):
    copy = "some words before " + ITEMS[1][1] + " and some after"
    other = "First, Ann has 7 apples and gives 3 apples to Bob so how many apples does Ann have left after that today"
    mixed = other.replace("does Ann", "does Zoe")  # one name for two people: another question
    docs = spark.createDataFrame([(1, copy), (2, other), (3, mixed), (4, None), (5, ""), (6, "gives 3 apples to everyone who came"), (None, copy)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*ITEMS, ITEMS[0], (None, "x"), (3, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.renamed > 0) for r in contaminated(docs, benchmark).collect()}
    assert found == {(1, 2, False), (2, 1, True), (None, 2, False)}
    assert sorted(r.doc_id or 0 for r in without_benchmark(docs, benchmark).collect()) == [0, 3, 4, 5, 6]


def _made_up_words(start, n):
    return " ".join(f"{'abcdefghij'[k // 10 % 10]}{'klmnopqrst'[k % 10]}{'uvwxyz'[k // 100]}" for k in range(start, start + n))


def test_parts_of_benchmark_items_are_found(spark):
    long, short = _made_up_words(0, 300), _made_up_words(300, 30).split()
    passage = " ".join(long.split()[120:220])
    broken = " ".join([*short[:10], "put", *short[10:20], "in", *short[20:]])
    third = " ".join(["other words stand here", *short[:10], "and here"])
    changed = " ".join("other" if k % 10 == 9 else w for k, w in enumerate(passage.split()))
    docs = spark.createDataFrame([(1, f"before it {passage} after it"), (2, f"so {broken} it ends"), (3, third), (4, changed)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, long), (2, " ".join(short))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.word_at, r.agreed, r.renamed) for r in contaminated(docs, benchmark).collect()}
    assert found == {(1, 1): (2 - 120, 100, 0), (2, 2): (1, 30, 0), (4, 1): (-120, 90, 0)}


def test_short_benchmark_items_are_found_at_every_word(spark):
    items = [(1, "which of these rivers is longest"), (2, "how many apples are left"), (3, "Who wrote Hamlet?"), (4, " why so\n"), (5, "name the three parts of an atom now please")]
    docs = spark.createDataFrame([(10 * i + shift, " ".join(["so"] * shift + [text.strip(), "end"])) for i, text in items for shift in range(6)] + [(99, "Who wrote Faust?")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.word_at) for r in contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(10 * i + shift, i, shift) for i, _ in items for shift in range(6)}
