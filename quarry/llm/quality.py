"""Text quality classifier: a linear support vector machine on naive Bayes features.

Every text becomes the set of its word 1- and 2-grams and its byte 3-grams, hashed into a fixed
number of columns; runs of one repeated word have columns of their own, whatever the word. A column's indicator is scaled by the log ratio of its share in the two
classes, and dual coordinate descent fits a linear model with hinge loss to the scaled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.labelled import fit_scale, held_out, sigmoid, training_texts
from quarry.llm.words import chain, mix, slices, string_buffers, words
from quarry.session import ship_package

#: Columns of each of the three kinds of n-grams.
WIDTH = 1 << 16
#: Lengths of runs of one repeated word that have a column.
RUNS = (3, 5, 9)
COLUMNS = 3 * WIDTH + len(RUNS)
#: Labelled rows to learn from, at most.
SAMPLE = 6000


class Model(NamedTuple):
    weights: np.ndarray  # of the indicators, class ratios included
    bias: float
    slope: float
    shift: float


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the distinct columns of its n-grams; none for an empty or null text."""
    offsets, data = string_buffers(texts)
    if not len(texts):
        return
    seen = np.zeros(COLUMNS, bool)
    mask = np.uint64(WIDTH - 1)
    for batch, (i, j) in zip(words(texts), slices(offsets)):
        lo = int(offsets[i])
        part = data[lo : int(offsets[j])].astype(np.uint64)
        triples = (mix((part[:-2] << np.uint64(16)) | (part[1:-1] << np.uint64(8)) | part[2:]) & mask).astype(np.int32) + 2 * WIDTH
        single = (batch.hash & mask).astype(np.int32)
        double = (chain(batch.hash, 2) & mask).astype(np.int32) + WIDTH
        repeats = np.cumsum(np.r_[0, (batch.hash[1:] == batch.hash[:-1]) & (batch.text[1:] == batch.text[:-1])])
        runs = [set(batch.text[np.flatnonzero(repeats[n - 1 :] - repeats[: len(repeats) - n + 1] == n - 1)].tolist()) for n in RUNS]
        for k in range(j - i):
            for column, texts_with in enumerate(runs, 3 * WIDTH):
                seen[column] = k in texts_with
            a, b = batch.bounds[k], batch.bounds[k + 1]
            seen[single[a:b]] = True
            seen[double[a : max(a, b - 1)]] = True
            seen[triples[int(offsets[i + k]) - lo : max(int(offsets[i + k]), int(offsets[i + k + 1]) - 2) - lo]] = True
            found = np.flatnonzero(seen)
            seen[found] = False
            yield found


def _norm(n: int) -> float:
    return 1.0 / np.sqrt(max(n, 1))


def train(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 30, seed: int = 7) -> Model:
    """Fit the model to indicator rows; every fifth row only sets the scale of the scores."""
    if len(set(labels.tolist())) < 2:  # nothing to tell apart: the same score for every text
        return Model(np.zeros(COLUMNS), 0.0, 0.0, 4.0 if len(labels) and labels[0] else -4.0 if len(labels) else 0.0)
    fitted = [i for i in range(len(rows)) if i % 5 or len(rows) < 50]
    counts = np.ones((2, COLUMNS))
    for i in fitted:
        counts[int(labels[i]), rows[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias = np.zeros(COLUMNS), 0.0
    dual = np.zeros(len(rows))
    values = {i: ratio[rows[i]] * _norm(len(rows[i])) for i in fitted}
    square = {i: float(values[i] @ values[i]) + 1.0 for i in fitted}
    order = np.array(fitted)
    draw = np.random.default_rng(seed)
    for _ in range(rounds):
        moved = 0.0
        for i in draw.permutation(order):
            sign = 2 * labels[i] - 1
            slack = sign * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slack / square[i], 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * sign
                weights[rows[i]] += step * values[i]
                bias += step
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-3:
            break
    weights *= ratio
    rest = [i for i in range(len(rows)) if i % 5 == 0]
    margins = np.array([weights[rows[i]].sum() * _norm(len(rows[i])) + bias for i in rest])
    return Model(weights, bias, *fit_scale(margins, labels[rest]))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = SAMPLE) -> Model:
    """Learn from at most ``limit`` labelled documents; their indicators are made on executors."""
    ship_package(docs.sparkSession)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.astype(np.int32).tobytes() for x in indicators(batch["text"])]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch["label"]], ["row", "label"])

    found = training_texts(docs, labels, label, limit).mapInArrow(featurise, "row binary, label double").toArrow().sort_by([("label", "ascending"), ("row", "ascending")])
    order = np.random.default_rng(1).permutation(len(found))
    rows = [np.frombuffer(found["row"][int(i)].as_py(), np.int32) for i in order]
    return train(rows, found["label"].to_numpy()[order])


def _score(model: Model):
    """A column function that scores texts."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = [model.weights[x].sum() * _norm(len(x)) + model.bias for x in indicators(texts)]
        return pa.array(sigmoid(model.slope * np.array(margins, float) + model.shift), pa.float64())

    return lambda text: score(F.col(text).cast("string"))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, limit: int = SAMPLE) -> DataFrame:
    """Score every document by the quality that ``labels.quality`` (0 or 1) marks.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality``; other
    columns are ignored. Only labels outside the held-out fifth of the ids are learned from, and
    only the text is scored. The result has one row per row of ``docs``: ``doc_id``, ``held_out``,
    ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored, whatever their length; a null text counts as empty and gets the score
    of a text without n-grams. Repeated rows get equal scores. Without labels of both classes all
    texts get one same score. An empty table gives an empty result.
    """
    score = _score(fit(docs, labels, "quality", limit))
    scored = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, limit: int = SAMPLE) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose quality score reaches ``threshold``."""
    return docs.where(_score(fit(docs, labels, "quality", limit))("text") >= threshold)
