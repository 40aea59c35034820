"""Document fingerprints from spot signatures.

Common words mark the natural-language parts of a page. A spot signature starts at such an anchor
and chains the next content words (all words but the common ones) after it, so navigation, licence
lines and lists leave few traces. The set of a text's signatures is its fingerprint; fingerprints
are compared by Jaccard similarity, which cannot exceed the ratio of the set sizes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.ngram_join import similar_sets
from quarry.llm.words import chain, mix, words
from quarry.session import ship_package

#: Words that start a signature: common ones of English, German, French and Spanish.
ANCHORS = (
    "the of a to is was and in der die das ist und von ein zu le la les est et de des un el los las que y en por"
).split()
#: Content words chained after an anchor.
CHAIN = 3


def signatures(texts: pa.Array, anchors: list[str] = ANCHORS, links: int = CHAIN) -> Iterator[np.ndarray]:
    """Per text, its sorted distinct signatures as 32-bit values.

    An anchor near the end of a text chains the content words that are left. A text without
    anchors, but with words, has its whole word sequence as its only signature; a text without
    words has none.
    """
    common = np.sort(np.concatenate([w.hash for w in words(pa.array(anchors), plain=True)]))
    for batch in words(texts, plain=True):
        at = np.minimum(np.searchsorted(common, batch.hash), len(common) - 1)
        anchor = common[at] == batch.hash
        content = batch.hash[~anchor]
        # content words before every word; a text's chains end with its own content words
        rank = np.cumsum(~anchor) - ~anchor
        last = np.r_[rank, len(content)][batch.bounds[1:]]
        spots = np.flatnonzero(anchor)
        total = mix(batch.hash[spots])
        for step in range(links):
            place = rank[spots] + step
            inside = place < last[batch.text[spots]]
            total = np.where(inside, mix(total * np.uint64(31) + np.r_[content, np.uint64(0)][np.minimum(place, len(content))]), total)
        bounds = np.searchsorted(spots, batch.bounds)
        for k in range(batch.texts):
            own = total[bounds[k] : bounds[k + 1]]
            lo, hi = batch.bounds[k], batch.bounds[k + 1]
            if not len(own) and hi > lo:
                own = chain(batch.hash[lo:hi], int(hi - lo))
            yield np.unique((own >> np.uint64(32)).astype(np.uint32))


def likeness(a: np.ndarray, b: np.ndarray, floor: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 if their sizes rule out ``floor``. Empty sets are equal."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < floor * large or not small:
        return 0.0
    both = np.sort(np.concatenate([a, b]))
    common = int((both[1:] == both[:-1]).sum())
    return common / (small + large - common)


def _read(text: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text or ""), np.uint32)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text``: its sorted signatures in base 64; null counts as empty."""
    ship_package(df.sparkSession)

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([base64.b64encode(s.tobytes()).decode() for s in signatures(texts)], pa.string())

    return df.withColumn(name, fingerprint(F.col(text).cast("string")))


def fingerprint_likeness(df: DataFrame, a: str, b: str, floor: float = 0.0) -> Column:
    """Likeness (0 to 1) of two fingerprint columns; pairs below ``floor`` by their sizes give 0 unread.

    The length of a fingerprint tells its set size, so such pairs never reach the comparison. A null
    fingerprint counts as empty.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([likeness(_read(x), _read(y), floor) for x, y in zip(left.to_pylist(), right.to_pylist())], pa.float64())

    return compare(F.col(a), F.col(b))


def similar_pages(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose signature sets are similar.

    Returns ``doc_id``, ``n_shingles`` (signatures) and ``component_id``, with the same treatment of
    nulls, repeats and ties as the n-gram join, whose blocks are cut by set length, so that sets of
    too different lengths never meet.
    """
    return similar_sets(docs, lambda texts: (s.astype(np.uint64) for s in signatures(texts)), percent)
