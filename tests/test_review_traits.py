"""Words and traits that set reviews apart, against plain Python and NumPy."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from quarry.operators.keywords import distinctive_words
from quarry.operators.regression import SingularSystemError, fit_within_groups
from quarry.plans import reviews
from tests.helpers import table_dir


def test_distinctive_words(spark):
    # Made-up reviews: every game says "good"; b and c tie; one game has no words.
    texts = [("1", "good c B b c"), ("1", "GOOD a"), ("2", "good a"), ("3", "good, a a!"), ("4", None)]
    got = [tuple(r) for r in distinctive_words(spark.createDataFrame(texts, "game string, text string"), "game", 2).collect()]
    assert sorted(got) == [
        ("1", 1, "b", 2, 1, pytest.approx(2 * math.log(4))),
        ("1", 2, "c", 2, 1, pytest.approx(2 * math.log(4))),
        ("2", 1, "a", 1, 3, pytest.approx(math.log(4 / 3))),
        ("2", 2, "good", 1, 3, pytest.approx(math.log(4 / 3))),
        ("3", 1, "a", 2, 3, pytest.approx(2 * math.log(4 / 3))),
        ("3", 2, "good", 1, 3, pytest.approx(math.log(4 / 3))),
    ]


def test_game_keywords_equal_plain_counts(spark, sf_small):
    frame = pd.read_parquet(os.path.join(sf_small, "game_reviews.parquet"), columns=["row_idx", "app_id", "review_id", "review"])
    frame = frame.dropna(subset=["app_id", "review_id"]).sort_values("row_idx")
    last = {}
    for row in frame.itertuples():
        key = (row.app_id.strip(), row.review_id.strip())
        if all(key):
            last[key] = row.review or ""
    words = defaultdict(Counter)
    for (game, _), text in last.items():
        words[game].update(re.findall("[а-яa-z0-9]+", text.lower()))
    used = Counter(w for counts in words.values() for w in counts)
    want = set()
    for game, counts in words.items():
        scores = [(-float(f"{tf * math.log(len(words) / used[w]):.8e}"), w) for w, tf in counts.items() if used[w] < len(words)]
        want |= {(game, n, w, counts[w], used[w]) for n, (_, w) in enumerate(sorted(scores)[:10], 1)}
    assert {tuple(r)[:5] for r in reviews.game_keywords(spark, sf_small).collect()} == want


def test_fit_within_groups_equals_least_squares_with_dummies(spark):
    rng = np.random.default_rng(11)
    group = np.array([0] * 30 + [1] * 8 + [2] * 5 + [3])
    x = rng.normal(size=(44, 2)) * [1.0, 1e4] + group[:, None] * 1e3
    y = x @ [2.0, -1e-4] + 50 * group + rng.normal(size=44)
    rows = spark.createDataFrame([(int(g), *map(float, v), float(t)) for g, v, t in zip(group, x, y)], "g int, a double, b double, y double")
    full = np.column_stack([x, np.eye(4)[group]])
    weights, rest = np.linalg.lstsq(full / [1, 1e4, 1, 1, 1, 1], y, rcond=None)[:2]
    errors = np.sqrt(rest[0] / (44 - 4 - 2) * np.diag(np.linalg.inv(full.T @ full)))
    got = {r.trait: (r.weight, r.standard_error) for r in fit_within_groups(rows, "g", ["a", "b"], "y").collect()}
    assert got == {
        "a": (pytest.approx(weights[0]), pytest.approx(errors[0], rel=1e-4)),
        "b": (pytest.approx(weights[1] / 1e4), pytest.approx(errors[1], rel=1e-4)),
    }
    for unfit in (rows.where("g = 3"), rows.limit(0), rows.withColumn("b", rows.a * 3 + rows.g)):
        with pytest.raises(SingularSystemError):
            fit_within_groups(unfit, "g", ["a", "b"], "y")
    exact = fit_within_groups(rows.where("g = 2").limit(3), "g", ["a", "b"], "y").collect()
    assert [r.standard_error for r in exact] == [None, None]


def test_votes_regression_uses_the_first_copy_of_valid_rows(spark):
    # Made-up reviews: votes are exactly what the traits explain, but for rows that must not count.
    rng = np.random.default_rng(2)
    n = 60
    frame = pd.DataFrame(rng.integers(0, 2, (n, 4)).astype(bool), columns=["recommended", "purchased", "received_for_free", "written_during_early_access"])
    frame["row_idx"] = np.arange(n)
    frame["app_id"] = [str(i % 3) for i in range(n)]
    frame["review_id"] = [f"r{i}" for i in range(n)]
    frame["author_playtime_at_review"] = rng.integers(0, 500, n)
    frame["author_num_reviews"] = rng.integers(0, 50, n)
    frame["review"] = ["é" * int(c) for c in rng.integers(0, 90, n)]
    # ln(1 + votes) is ln 2 more for recommended reviews, and differs between games.
    frame["votes_helpful"] = [str(2 ** (int(r) + 1 + i % 3) - 1) for i, r in enumerate(frame["recommended"])]
    copies = frame.head(9).assign(row_idx=lambda f: f["row_idx"] + n, votes_helpful="900")
    odd = frame.tail(3).assign(row_idx=lambda f: f["row_idx"] + 2 * n, review_id=["x", "y", "z"], app_id=["0", " ", "1"], votes_helpful=["-4", "9", "8"])
    odd["review"] = ["a", "b", None]
    got = reviews.helpful_votes_regression(spark, table_dir(game_reviews=pd.concat([frame, copies, odd]))).collect()
    weights = {r.trait: r.weight for r in got}
    assert weights.pop("recommended") == pytest.approx(math.log(2))
    assert len(weights) == 6 and all(abs(w) < 1e-9 for w in weights.values())
