"""Encoding against a public tokenizer library, fingerprints, and chat formatting by round trips."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import tiktoken

from quarry.llm import bpe, chat, spots

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_encoding_equals_tiktoken_and_decodes(spark):
    draw = random.Random(1)
    texts = ["a" * 3000, " " * 2000 + "x", "\n\n \t x", "İſ K  x", "!!!" * 300, "<|endoftext|>", "don't 'S 123456789", "", None, "é漢😀 " * 50]
    texts += ["".join(draw.choice("abcdethiouns ") for _ in range(draw.randrange(1, 900))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = bpe.encode(docs, VOCABULARY)
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={v: k for k, v in bpe.encoder(VOCABULARY).tokens.items()}, special_tokens={})
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: known.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.text).decode() for r in bpe.decode(encoded, VOCABULARY).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_encoder_remembers_a_bounded_number_of_pieces(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 1000)
    monkeypatch.setattr(bpe, "SLICE_BYTES", 4000)
    texts = [f"common words and {k}" for k in range(100_000, 105_000)] + [None, ""]
    own, ids, held = bpe.Encoder.from_file(VOCABULARY), [], []
    for part in bpe._sliced([pa.record_batch({"text": pa.array(texts, pa.string())}), pa.record_batch({"text": pa.array([], pa.string())})]):
        ids += bpe._encoded(own, part["text"])
        held.append(len(own.known))
        assert " words" in own.known
    assert max(held) < 1500
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={v: k for k, v in own.tokens.items()}, special_tokens={})
    assert ids == [" ".join(map(str, known.encode_ordinary(text or ""))) for text in texts]


def test_fingerprints():
    text = "The cat sat of mats and a dog was in towns far away to see the sea"
    same, cased, edited, none, plain = spots.signatures(pa.array([text, text.upper(), text.replace("far", "near"), None, "zig zag"]))
    assert np.array_equal(same, cased) and len(none) == 0 and len(plain) == 1
    assert 0.3 < spots.likeness(same, edited) < 1 and spots.likeness(same, plain) == 0 and spots.likeness(none, none) == 1


def test_chat_spans_with_a_template_that_is_only_called(spark):
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", f"made-up turn {k} <|end|> \\") for k in range(40)] + [(2, 0, None, None), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = chat.format_turns(turns).orderBy("conv_id", "position").collect()
    whole = "".join(r.formatted for r in found if r.conv_id == 1)
    for r in (r for r in found if r.conv_id == 1):
        assert chat.unescape(whole[r.text_start : r.text_end]) == r.text and r.learn == (r.role == "assistant") and not r.rewrites_history
    assert chat.read_back(whole) == [(role, text) for conv, _, role, text in rows if conv == 1]
    assert chat.marked_turns([{"role": r, "text": t} for c, _, r, t in rows if c == 1]) == whole


def test_templates_that_rewrite_history_are_reported(spark):
    turns = spark.createDataFrame([(1, k, "user", f"t{k}") for k in range(3)], "conv_id long, turn int, role string, text string")
    counted = lambda messages: f"{len(messages)}:" + "|".join(m["text"] for m in messages)
    for alone in (False, True):  # successive outputs are compared also where turns are said to be independent
        assert [r.rewrites_history for r in chat.format_turns(turns, counted, turns_alone=alone).orderBy("position").collect()] == [False, True, True]


def test_templates_get_the_whole_conversation(spark):
    rows = [(1, k, "system" if k == 0 else "user" if k % 2 else "assistant", f"made-up turn {k}") for k in range(41)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")

    def numbered(messages):
        assert messages[0]["role"] == "system"
        return "".join(f"[{k} {m['role']} of {messages[0]['role']}] {m['text']}\n" for k, m in enumerate(messages))

    found = chat.format_turns(turns, numbered).orderBy("position").collect()
    whole = "".join(r.formatted for r in found)
    assert whole == "".join(f"[{k} {role} of system] {text}\n" for _, k, role, text in rows)
    assert all(whole[r.text_start : r.text_end] == r.text for r in found[1:]) and not any(r.rewrites_history for r in found)


def test_conversation_digests_equal_a_restatement(spark):
    """Made-up turns with control strings, nulls, repeated rows and an empty table."""
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    draw = random.Random(3)
    words = ["<|turn|>", "<|end|>", "\\", "<\\|", "é", "😀", "a b", "\n", ""]
    rows = [(c, k, draw.choice(["user", "assistant", "system"]), "".join(draw.choices(words, k=5))) for c in range(20) for k in range(c)]
    rows += [(50, 0, "assistant", None), (51, 0, "user", "x"), (51, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    want = set()
    for conv in {r[0] for r in rows}:
        own = [(role, text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        want.add((conv, len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)), len(learned), sha(learned)))
    assert {tuple(r)[:5] for r in chat.conversation_digests(turns).collect()} == want
    assert chat.conversation_digests(turns.limit(0)).count() == 0
