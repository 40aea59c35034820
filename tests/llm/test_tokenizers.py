"""Token counts and alignments against the public tokenizer libraries and a plain restatement."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import alignment, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

#: Made up to hit the rules of cutting and merging: endings, white space, rare letters, special tokens.
FRAGMENTS = ["'s", "'re", "'r", "'ve", "'v", "'ll", "'l", "'", "  ", " ", "\n", "\t", "a", "word", "don't", " 12", "³", "!", "...", "--------", "é", "привет", "中文", "😀", " ", "　", "<|endoftext|>", "<|endof", "\r\n", "\x00", "aaaa", "=====", "՘", "▁", "<s>", "<0x41>"]


def _texts(n, seed):
    draw = random.Random(seed)
    mixed = ["".join(draw.choices(FRAGMENTS, k=draw.randrange(12))) for _ in range(n)]
    letters = ["".join(draw.choices("etaoinshrdlu THE", k=draw.randrange(60))) for _ in range(n)]
    return [None, "", *mixed, *letters]


def _docs(spark, texts):
    """Texts with their places as ids, a repeated row, a row without id, and a column that is not used."""
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    return spark.createDataFrame([(k, text, 7) for k, text in rows], "doc_id long, text string, n_tokens int"), rows


def test_counts_equal_the_library(spark):
    docs, rows = _docs(spark, [*_texts(1500, 1), "made-up words " * 60_000, "x" * 30_000, " " * 5000])
    library = Tokenizer.from_file(BYTES)
    want = []
    for doc, text in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want.append((doc, len((text or "").encode()), n, n > 512))
    got = [tuple(r) for r in token_counts.token_counts(docs).collect()]
    assert collections.Counter(got) == collections.Counter(want)
    assert token_counts.token_counts(docs.limit(0)).count() == 0


def test_long_texts_are_cut_where_pieces_begin(monkeypatch):
    texts = _texts(300, 2)
    whole = token_counts.counter(BYTES).count(texts)
    monkeypatch.setattr(token_counts, "BLOCK", 7)
    monkeypatch.setattr(token_counts, "KEPT_STATES", 100)
    assert np.array_equal(token_counts.counter(BYTES).count(texts), whole)


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.Counter(os.path.join(FOLDER, "word_bpe_49k.json"))


def _laid_out(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends[:-1]], ends))


def _restated(texts):
    """Alignment rows by comparing every token with every token."""
    a_side, b_side = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_side.encode_special_tokens = True
    known = alignment.read_byte_vocabulary(BYTES).ids
    a_bytes = {k: token for token, k in known.items()}
    found, documents = [], collections.Counter()
    for text in texts:
        a, b = a_side.encode(" " + text, add_special_tokens=False).ids if text else [], b_side.encode(text or "")
        pieces = [bytes([int(p[3:5], 16)]) if b_side.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b, map(b_side.id_to_piece, b))]
        if not text or b"".join(pieces) != (" " + text).encode():
            found.append(None)
            continue
        left, right = _laid_out([a_bytes[k] for k in a]), _laid_out(pieces)
        links = [(i, j) for i, (s, e) in zip(a, left) for j, (t, f) in zip(b, right) if s < f and t < e]
        common = sorted({e for _, e in left} & {e for _, e in right})
        groups = [[",".join(str(k) for k, (_, e) in zip(ids, spans) if low < e <= high) for ids, spans in ((a, left), (b, right))] for low, high in zip([0, *common], common)]
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest()))
        documents.update(set(links))
    highest = collections.Counter()
    for (i, _), n in documents.items():
        highest[i] = max(highest[i], n)
    return [(*r[:3], len(r[3]), sum(documents[x] == highest[x[0]] for x in r[3]), sum(documents[x] for x in r[3]), r[4]) if r else (0, 0, 0, 0, 0, 0, "") for r in found]


@pytest.mark.parametrize("block, broadcast", [(300_000, 2_000_000), (9, 0)])
def test_alignments_equal_a_restatement(spark, monkeypatch, block, broadcast):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    docs, rows = _docs(spark, _texts(250, 3))
    parts = []
    with monkeypatch.context() as m:  # workers read their own module, so parts are compared here
        m.setattr(alignment, "BLOCK", block)
        for owners, texts in alignment._blocks([text for _, text in rows]):
            parts += zip(owners, texts)
    joined = collections.defaultdict(str)
    for owner, text in parts:
        joined[owner] += text
    assert [joined[k] for k in range(len(rows))] == [" " + text if text else "" for _, text in rows]
    want = [(doc, *row) for (doc, _), row in zip(rows, _restated([text for _, text in rows]))]
    assert collections.Counter(tuple(r) for r in alignment.aligned_tokens(docs).collect()) == collections.Counter(want)
    assert alignment.aligned_tokens(docs.limit(0)).count() == 0


def test_long_texts_are_aligned_in_parts(monkeypatch):
    tools = alignment._tools((BYTES, PIECES))
    text = " ".join(t for t in _texts(200, 4) if t and "▁" not in t and "\x00" not in t)
    monkeypatch.setattr(alignment, "BLOCK", 50)

    def row(parts):
        document = alignment._Document()
        for own in parts:
            both = alignment.Alignment([own], tools)
            document.add(both.exact[0], both.sizes()[0], both.groups()[0], both.pairs()[0])
        return [x.tolist() if isinstance(x, np.ndarray) else x for x in document.row()]

    parts = [part for _, own in alignment._blocks([text]) for part in own]
    assert len(parts) > 20 and row(parts) == row([" " + text])
