"""Classifiers by accuracy on held-out texts; the language model against a plain restatement."""

import collections
import math
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa

from quarry.llm import language_model, toxicity
from quarry.llm.quality import good_documents, quality_scores
from quarry.llm.toxicity import toxicity_scores

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu") for b in ("ra", "se", "ti", "vo", "zu", "da")]


def _labelled(spark, column, mark):
    """Random words, and among them ``mark(words)`` for every other text."""
    draw = random.Random(2)
    rows = []
    for i in range(400):
        words = [draw.choice(WORDS) for _ in range(draw.randrange(20, 90))]
        rows.append((i, " ".join(mark(draw, words) if i % 2 else words), i % 2))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (901, "", "x"), (None, "ka ra", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5, None), (None, 1)], f"doc_id long, {column} int")
    return docs, labels, {i: y for i, _, y in rows}


def _accuracy(scores, truth):
    held = [r for r in scores.collect() if r.held_out and r.doc_id in truth]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in held)
    return sum(r.predicted == truth[r.doc_id] for r in held) / len(held)


def test_quality(spark):
    docs, labels, truth = _labelled(spark, "quality", lambda draw, words: [w + "," if draw.random() < 0.3 else w for w in words])
    assert _accuracy(quality_scores(docs, labels, threshold=0.5), truth) > 0.95
    assert good_documents(docs, labels).columns == docs.columns
    assert quality_scores(docs, labels.limit(0)).select("score").distinct().count() == 1


def test_toxicity(spark):
    docs, labels, truth = _labelled(spark, "toxic", lambda draw, words: [*words[:9], "Grobnik!", *words[9:]])  # a made-up insult
    assert _accuracy(toxicity_scores(docs, labels), truth) > 0.95


def test_toxicity_training_memory():
    draw = np.random.default_rng(4)
    texts = pa.array([" ".join(f"{n:x}" for n in draw.integers(1 << 32, size=400)) for _ in range(1000)])  # made-up words
    labels = np.tile([0.0, 1.0], 500)
    shared = pa.array([f"{text} {'good' if label else 'bad'}" for text, label in zip(texts.to_pylist(), labels)])
    tracemalloc.start()
    toxicity.train(shared, labels, rounds=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * shared.nbytes  # vectors of all words at once would take over 60 times the texts



def test_network_gradients():
    draw = np.random.default_rng(0)
    model = toxicity.train(pa.array(["a b c", "d e f"] * 30), np.tile([0.0, 1.0], 30), rounds=1)
    weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    inputs = np.vstack([draw.normal(size=(5, toxicity.WORD + toxicity.GRAM)), np.zeros((1, toxicity.WORD + toxicity.GRAM))])
    windows = draw.integers(0, 6, (3, 4))
    margins, kept = toxicity._forward(weights, inputs, windows)
    grads, _ = toxicity._backward(weights, inputs, windows, kept, np.ones(3))
    for name in ("out", "attend", "hidden+", "input-", "bias+"):
        place = tuple(0 for _ in weights[name].shape)
        moved = {**weights, name: weights[name].copy()}
        moved[name][place] += 1e-3
        slope = (toxicity._forward(moved, inputs, windows)[0].sum() - margins.sum()) / 1e-3
        assert abs(slope - grads[name][place]) < 1e-2 * max(1, abs(slope)), name


def test_language_model(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choice(WORDS[: 5 + i % 20]) for _ in range(i % 40))) for i in range(120)] + [(500, None), (501, "never seen before")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in language_model.held_out_scores(docs).collect()}
    texts = {i: [*(t or "").split(), "</s>"] for i, t in rows}
    train = [t for i, t in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2]
    seen = collections.Counter(w for t in train for w in t)
    pairs = collections.Counter(p for t in train for p in zip(["</s>", *t], t))
    follows, kinds = collections.Counter(b for _, b in pairs), collections.defaultdict(lambda: [0, 0, 0])
    for (a, _), n in pairs.items():
        kinds[a][min(n, 3) - 1] += 1
    d2, d1 = (language_model._discounts([sum(n == k for n in c.values()) for k in (1, 2, 3, 4)]) for c in (pairs, follows))
    left = lambda n, d: n - d[min(n, 3) - 1] if n else 0
    spread = sum(d1[min(n, 3) - 1] for n in follows.values()) / len(pairs)
    single = lambda w: left(follows[w], d1) / len(pairs) + spread / (len(seen) + 1)
    chance = lambda u, w: left(pairs[u, w], d2) / seen[u] + sum(x * y for x, y in zip(d2, kinds[u])) / seen[u] * single(w) if seen[u] else single(w)
    assert abs(sum(chance(WORDS[0], w) for w in [*seen, "unknown"]) - 1) < 1e-9
    for i, t in texts.items():
        assert got[i].n_tokens == len(t) and got[i].n_known == sum(seen[w] > 0 for w in t) and got[i].train_tokens == sum(seen.values())
        assert abs(got[i].base_score - sum(math.log10((seen[w] + 1) / (sum(seen.values()) + len(seen) + 1)) for w in t)) < 1e-6
        assert abs(got[i].score - sum(math.log10(chance(u, w)) for u, w in zip(["</s>", *t], t))) < 1e-6


def test_language_model_of_higher_order(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choice(WORDS[: 3 + i % 9]) for _ in range(i % 30))) for i in range(150)] + [(500, None), (501, f"never {WORDS[0]} {WORDS[1]} seen {WORDS[0]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    texts = {i: [*(t or "").split(), "</s>"] for i, t in rows}
    train = [t for i, t in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2]
    for order in (3, 4):
        got = {r.doc_id: r.score for r in language_model.held_out_scores(docs, order=order).collect()}
        grams = lambda t: zip(*[["</s>"] * (order - 1 - k) + t[: len(t) - (order - 1 - k)] if order - 1 - k < len(t) else (["</s>"] * (order - 1 - k) + t)[: len(t)] for k in range(order)])
        counts = {order: collections.Counter(g for t in train for g in grams(t))}
        for size in range(order - 1, 0, -1):
            counts[size] = collections.Counter(g[1:] for g in counts[size + 1])
        discounts = {size: language_model._discounts([sum(n == k for n in c.values()) for k in (1, 2, 3, 4)]) for size, c in counts.items()}
        after = collections.defaultdict(list)
        for c in counts.values():
            for g, n in c.items():
                after[g[:-1], len(g)].append(n)

        def chance(gram):
            if not gram:
                return 1 / (len({w for t in train for w in t}) + 1)
            size, seen = len(gram), after.get((gram[:-1], len(gram)))
            if not seen:
                return chance(gram[1:])
            taken = lambda n: discounts[size][min(n, 3) - 1] if n else 0
            n = counts[size][gram]
            return (n - taken(n) + sum(map(taken, seen)) * chance(gram[1:])) / sum(seen)

        for i, t in texts.items():
            assert abs(got[i] - sum(math.log10(chance(g)) for g in grams(t))) < 1e-6


def test_language_model_files(spark, tmp_path, monkeypatch):
    draw = random.Random(6)
    docs = spark.createDataFrame([(i, " ".join(f"w{draw.randrange(3000)}" for _ in range(500))) for i in range(200)], "doc_id long, text string")
    shape = language_model.fit(docs, str(tmp_path), order=3)
    assert sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file()) < 20 * shape.total  # nearly all triples are distinct
    scores = lambda shape: {r.doc_id: r.score for r in language_model.perplexity_scores(docs, shape).collect()}
    whole = scores(shape)
    monkeypatch.setattr(language_model, "PART_TOKENS", 10_000)
    cut = language_model.fit(docs, str(tmp_path), order=3)
    assert cut.bits > shape.bits == 0
    assert all(abs(whole[i] - x) < 1e-6 for i, x in scores(cut).items())
