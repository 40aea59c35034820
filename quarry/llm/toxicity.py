"""Toxicity classifier: a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of words. Each word enters the network as a learned vector
of the word itself, if the training texts hold it often enough, beside the mean of the vectors of
its byte 3-grams. Attention pools the states of both directions into one margin per window, and
the highest window decides, so one insult in a very long text is enough. Only labels of whole
texts are known: training starts from the windows with the most telling words and later picks the
highest-scoring ones itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.labelled import fit_scale, held_out, sigmoid, training_texts
from quarry.llm.words import Words, mix, separators, words
from quarry.session import ship_package

#: Words in a window, and from one window to the next.
WINDOW, STRIDE = 16, 8
#: Sizes of a direction's state, of a word's vector and of a 3-gram's vector; columns for 3-grams.
STATE, WORD, GRAM, GRAMS = 8, 8, 8, 1 << 13
#: Windows in a training step.
BATCH = 256
#: Labelled rows to learn from, at most.
SAMPLE = 6000


class Model(NamedTuple):
    known: np.ndarray  # sorted hashes of the words that have a vector
    weights: dict[str, np.ndarray]
    slope: float
    shift: float


def _distinct(batch: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, index of every word in them, 3-gram columns, first 3-gram) of a slice's words."""
    hashes, first, index = np.unique(batch.hash, return_index=True, return_inverse=True)
    start = batch.start[first]
    data = np.r_[batch.data, np.zeros(3, np.uint8)]
    ends = np.flatnonzero(separators(data))
    length = np.minimum(ends[np.searchsorted(ends, start)], np.r_[batch.start[1:], len(batch.data)][first]) - start
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    offset = np.r_[0, np.cumsum(length)]
    place = np.repeat(start - offset[:-1], length) + np.arange(offset[-1])
    last = np.repeat(start + length, length)
    grams = data[place] | np.where(place + 1 < last, data[place + 1], 0) << np.uint64(8) | np.where(place + 2 < last, data[place + 2], 0) << np.uint64(16)
    return hashes, index, (mix(grams) % np.uint64(GRAMS)).astype(np.int32), offset


def _windows(index: np.ndarray, bounds: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray]:
    """(windows, text of each): all overlapping windows, the last padded with ``blank``."""
    sizes = np.diff(bounds)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    step = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = (bounds[text] + step * STRIDE)[:, None] + np.arange(WINDOW)
    inside = place < bounds[text + 1][:, None]
    return np.where(inside, index[np.minimum(place, len(index) - 1)] if len(index) else 0, blank), text


def _inputs(weights: dict[str, np.ndarray], rank: np.ndarray, grams: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Input vectors of distinct words, and a last row of zeros for padding."""
    inputs = np.zeros((len(rank) + 1, WORD + GRAM), np.float32)
    if len(rank):
        inputs[:-1, :WORD] = weights["word"][rank]
        inputs[:-1, WORD:] = np.add.reduceat(weights["gram"][grams], offset[:-1]) / np.diff(offset)[:, None]
    return inputs


def _run(weights: dict[str, np.ndarray], side: str, gates: np.ndarray, order: range) -> tuple[np.ndarray, list]:
    """States of one direction, and what its backward pass needs. gates: window x step x 3 STATE."""
    state = np.zeros((len(gates), STATE), np.float32)
    states, kept, hidden = np.empty((gates.shape[1], len(gates), STATE), np.float32), [], weights["hidden" + side]
    for t in order:
        inner = state @ hidden
        both = sigmoid(gates[:, t, : 2 * STATE] + inner[:, : 2 * STATE])
        keep, reset = both[:, :STATE], both[:, STATE:]
        new = np.tanh(gates[:, t, 2 * STATE :] + reset * inner[:, 2 * STATE :])
        kept.append((t, state, keep, reset, new, inner[:, 2 * STATE :]))
        state = new + keep * (state - new)
        states[t] = state
    return states, kept


def _forward(weights: dict[str, np.ndarray], inputs: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Margins of the windows, and what the backward pass needs."""
    steps = windows.shape[1]
    sides = []
    for side, order in (("+", range(steps)), ("-", range(steps - 1, -1, -1))):
        gates = (inputs @ weights["input" + side] + weights["bias" + side])[windows]
        sides.append(_run(weights, side, gates, order))
    states = np.concatenate([sides[0][0], sides[1][0]], axis=2)
    focus = states @ weights["attend"]
    focus = np.where(windows.T == len(inputs) - 1, np.float32(-30), focus)
    focus = np.exp(focus - focus.max(axis=0))
    focus /= focus.sum(axis=0)
    pooled = np.einsum("tw,tws->ws", focus, states)
    return pooled @ weights["out"] + weights["out_bias"], (sides, states, focus, pooled)


def _backward(weights: dict[str, np.ndarray], inputs: np.ndarray, windows: np.ndarray, kept: tuple, error: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the weights, and of every window's input vectors."""
    sides, states, focus, pooled = kept
    grads = {"out": pooled.T @ error, "out_bias": error.sum(keepdims=True)}
    to_pooled = error[:, None] * weights["out"]
    pull = np.einsum("ws,tws->tw", to_pooled, states)
    to_focus = focus * (pull - (focus * pull).sum(axis=0))
    grads["attend"] = np.einsum("tw,tws->s", to_focus, states)
    to_states = focus[:, :, None] * to_pooled + to_focus[:, :, None] * weights["attend"]
    to_inputs = np.zeros((*windows.shape, inputs.shape[1]), np.float32)
    for k, side in enumerate("+-"):
        hidden = weights["hidden" + side]
        carried, to_hidden = np.zeros((len(windows), STATE), np.float32), np.zeros_like(hidden)
        to_gates = np.empty((*windows.shape, 3 * STATE), np.float32)
        for t, before, keep, reset, new, inner in reversed(sides[k][1]):
            at = carried + to_states[t][:, k * STATE : (k + 1) * STATE]
            to_new = at * (1 - keep) * (1 - new * new)
            to_keep = at * (before - new) * keep * (1 - keep)
            to_reset = to_new * inner * reset * (1 - reset)
            to_inner = np.hstack([to_keep, to_reset, to_new * reset])
            to_gates[:, t] = np.hstack([to_keep, to_reset, to_new])
            to_hidden += before.T @ to_inner
            carried = at * keep + to_inner @ hidden.T
        flat = to_gates.reshape(-1, 3 * STATE)
        grads |= {"hidden" + side: to_hidden, "bias" + side: flat.sum(axis=0), "input" + side: inputs[windows.reshape(-1)].T @ flat}
        to_inputs += (flat @ weights["input" + side].T).reshape(to_inputs.shape)
    return grads, to_inputs


def _margins(weights: dict[str, np.ndarray], inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
    parts = [_forward(weights, inputs, windows[i : i + 4096])[0] for i in range(0, len(windows), 4096)]
    return np.concatenate(parts) if parts else np.zeros(0, np.float32)


def _highest(margins: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Per text, its highest window; -1 for a text without words."""
    order = np.lexsort((margins, text))
    best = np.full(n, -1)
    best[text[order]] = order
    return best


def train(texts: pa.Array, labels: np.ndarray, rounds: int = 8, seed: int = 3) -> Model:
    """Fit the network to labelled texts by gradient steps on their most telling windows.

    Input vectors exist only for a step's words or for those of one slice of the texts, never for all.
    """
    draw = np.random.default_rng(seed)
    init = lambda *shape: (draw.normal(size=shape) * 0.3).astype(np.float32)
    parts, found, owners, seen, size = [], [], [], [], 0
    for batch in words(texts, plain=True):
        hashes, index, grams, offset = _distinct(batch)
        word, text = np.divmod(np.unique(index * batch.texts + batch.text), batch.texts)  # once for every text
        seen.append((np.bincount(word, labels[text + batch.first], len(hashes)), np.bincount(word, minlength=len(hashes))))
        rows, text = _windows(index + size, batch.bounds, -1)
        size += len(hashes)
        parts.append((hashes, grams, np.diff(offset)))
        found.append(rows.astype(np.int32))
        owners.append((text + batch.first).astype(np.int32))
    joined = lambda arrays, kind: np.concatenate([np.zeros(0, kind), *arrays])
    hashes = joined([p[0] for p in parts], np.uint64)
    known, index = np.unique(hashes, return_inverse=True)
    toxic = np.bincount(index, joined([t for t, _ in seen], float), len(known))
    total = np.bincount(index, joined([n for _, n in seen], int), len(known))
    share = min(0.99, max(0.01, labels.mean())) if len(labels) else 0.5
    chance = (toxic + 10 * share) / (total + 10)  # of a toxic text, given the word
    telling = np.log(chance / (1 - chance)) - np.log(share / (1 - share))
    known, telling = known[total >= 5], telling[total >= 5]
    weights = {"word": init(len(known) + 1, WORD), "gram": init(GRAMS, GRAM), "attend": init(2 * STATE), "out": init(2 * STATE), "out_bias": np.zeros(1, np.float32)}
    for side in "+-":
        weights |= {"input" + side: init(WORD + GRAM, 3 * STATE), "hidden" + side: init(STATE, 3 * STATE), "bias" + side: np.zeros(3 * STATE, np.float32)}
    weights["word"][:-1, 0] = telling  # a first guess that holds for words of held-out texts too
    weights["word"][-1] = 0
    if labels.min(initial=1) == labels.max(initial=0) or not len(known):
        weights["out"][:] = 0
        return Model(known, weights, 1.0, 4.0 if len(labels) and labels.min() else -4.0)

    # the distinct words of all slices, so that windows are rows of word numbers (-1: padding)
    base = np.cumsum([0] + [len(p[0]) for p in parts])
    rank = _ranks(known, hashes)
    grams = np.concatenate([p[1] for p in parts])
    offset = np.r_[0, np.cumsum(np.concatenate([p[2] for p in parts]))]
    owner, windows = np.concatenate(owners), np.concatenate(found)
    edges = np.cumsum([0] + [len(rows) for rows in found])
    clue = np.r_[np.r_[telling, 0][rank], -9]
    del parts, found, owners, seen, hashes, index

    def margins_by_slice() -> np.ndarray:
        out = []
        for lo, hi, start, end in zip(base[:-1], base[1:], edges[:-1], edges[1:]):
            inputs = _inputs(weights, rank[lo:hi], grams[offset[lo] : offset[hi]], offset[lo : hi + 1] - offset[lo])
            own = windows[start:end]
            out.append(_margins(weights, inputs, np.where(own < 0, hi - lo, own - lo)))
        return np.concatenate(out)

    clues = np.concatenate([clue[windows[start:end]].max(axis=1) for start, end in zip(edges[:-1], edges[1:])])
    best = _highest(clues, owner, len(labels))
    fitted = np.flatnonzero((np.arange(len(labels)) % 5 > 0) & (best >= 0))
    moments = {k: np.zeros_like(v) for k, v in weights.items()}
    for turn in range(rounds):
        if turn >= rounds // 3 and turn % 4 == 0:
            best = _highest(margins_by_slice(), owner, len(labels))
        clean = fitted[labels[fitted] == 0]
        starts = np.searchsorted(owner, clean)
        other = starts + (draw.random(len(clean)) * (np.searchsorted(owner, clean + 1) - starts)).astype(int)
        chosen = draw.permutation(np.r_[best[fitted], other])
        for lo in range(0, len(chosen), BATCH):
            own = windows[chosen[lo : lo + BATCH]]
            own = np.where(own < 0, base[-1], own)
            truth = labels[owner[chosen[lo : lo + BATCH]]]
            used, local = np.unique(np.r_[own.reshape(-1), base[-1]], return_inverse=True)
            local = local[:-1].reshape(own.shape)
            used = used[:-1]
            sizes = offset[used + 1] - offset[used]
            edge = np.r_[0, np.cumsum(sizes)]
            own_grams = grams[np.repeat(offset[used] - edge[:-1], sizes) + np.arange(edge[-1])]
            inputs = _inputs(weights, rank[used], own_grams, edge)
            margins, kept = _forward(weights, inputs, local)
            error = ((sigmoid(margins) - truth) * np.where(truth > 0, 3.0, 1.0) / len(truth)).astype(np.float32)
            grads, to_inputs = _backward(weights, inputs, local, kept, error)
            to_words = np.zeros_like(inputs)
            np.add.at(to_words, local.reshape(-1), to_inputs.reshape(-1, inputs.shape[1]))
            to_words = to_words[:-1]
            grads["word"], grads["gram"] = np.zeros_like(weights["word"]), np.zeros_like(weights["gram"])
            np.add.at(grads["word"], rank[used], to_words[:, :WORD])
            np.add.at(grads["gram"], own_grams, np.repeat(to_words[:, WORD:] / sizes[:, None], sizes, axis=0))
            grads["word"][-1] = 0
            for name, grad in grads.items():  # steps shrink with the gradients a weight has seen
                moments[name] += grad * grad
                step = 0.01 if name in ("word", "gram") else 0.1
                weights[name] -= (step * grad / (np.sqrt(moments[name]) + 1e-3)).astype(np.float32)
    margins = margins_by_slice()
    best = _highest(margins, owner, len(labels))
    rest = np.flatnonzero((np.arange(len(labels)) % 5 == 0) & (best >= 0))
    return Model(known, weights, *fit_scale(margins[best[rest]].astype(float), labels[rest], balanced=False))


def _ranks(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Row of every word's vector; the last row is that of unknown words."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, len(known)) if len(known) else np.zeros(len(hashes), int)


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """Score (0 to 1) of every text; a text without words has a margin of zero windows: lowest."""
    scores = np.full(len(texts), sigmoid(np.float64(min(model.shift, 0.0) - 4.0)))
    for batch in words(texts, plain=True):
        hashes, index, grams, offset = _distinct(batch)
        windows, text = _windows(index, batch.bounds, len(hashes))
        if len(text):
            inputs = _inputs(model.weights, _ranks(model.known, hashes), grams, offset)
            margins = _margins(model.weights, inputs, windows)
            starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
            highest = np.maximum.reduceat(margins, starts).astype(np.float64)
            scores[batch.first + text[starts]] = sigmoid(model.slope * highest + model.shift)
    return scores


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, limit: int = SAMPLE) -> DataFrame:
    """Score every document by the toxicity that ``labels.toxic`` (0 or 1) marks.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic``; other columns
    are ignored. At most ``limit`` labelled texts outside the held-out fifth of the ids are learned
    from, and only the text is scored. The result has one row per row of ``docs``: ``doc_id``,
    ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    All overlapping windows of a text are scored, whatever its length. Null and empty texts get a
    fixed low score, repeated rows equal scores. Without labels of both classes all texts with
    words get one same score. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    sample = training_texts(docs, labels, "toxic", limit).toArrow().sort_by([("label", "ascending"), ("text", "ascending")])
    sample = sample.take(pa.array(np.random.default_rng(1).permutation(len(sample))))
    model = train(sample["text"].combine_chunks(), sample["label"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(model, batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(scores, pa.float64()), pa.array((scores >= threshold).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    texts = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("text").cast("string"))
    return texts.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")
