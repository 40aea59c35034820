"""Documents linked from the same pages, against a count of all pairs."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from quarry.operators.related import related_documents


def _all_pairs(edges, k):
    targets = {}
    for src, dst in edges:
        targets.setdefault(src, set()).add(dst)
    common = Counter(pair for found in targets.values() for pair in permutations(found, 2))
    best = {}
    for (a, b), n in common.items():
        best.setdefault(a, []).append((-n, b))
    return {(a, rank, b, -n) for a, found in best.items() for rank, (n, b) in enumerate(sorted(found)[:k], 1)}


def test_worked_example(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (1, 3), (4, 2), (4, 3), (4, 5), (6, 6)], "src long, dst long")
    got = {tuple(r) for r in related_documents(edges).collect() if r.doc_id == 2}
    assert got == {(2, 1, 3, 2), (2, 2, 5, 1)}
    assert related_documents(edges.limit(0)).count() == 0


@pytest.mark.parametrize("broad", [0, 4, 1000])
def test_equals_all_pairs(spark, broad):
    # Made-up links: two pages link nearly everywhere, the others to a few popular documents.
    rng = np.random.default_rng(7)
    edges = [(s, int(d)) for s in range(30) for d in 40 * rng.random(rng.integers(1, 8)) ** 2]
    edges += [(100, d) for d in range(40)] + [(101, d) for d in range(0, 60, 2)] + [(3, 3)]
    got = [tuple(r) for r in related_documents(spark.createDataFrame(edges, "src long, dst long"), 3, broad).collect()]
    assert len(got) == len(set(got)) and set(got) == _all_pairs(edges, 3)
