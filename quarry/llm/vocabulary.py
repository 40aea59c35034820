"""Reading byte-level BPE vocabularies of the tokenizers library."""

from __future__ import annotations

import json
from dataclasses import dataclass


@dataclass
class ByteVocabulary:
    """Token ids by their bytes, merges from first to last, and the strings of special tokens."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    special: list[str]


def read_byte_vocabulary(path: str) -> ByteVocabulary:
    """The vocabulary of a JSON file; a ValueError if texts are not cut and merged in the plain byte-level way."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, cut, added = spec["model"], spec.get("pre_tokenizer") or {}, spec.get("added_tokens", [])
    options = [spec.get("normalizer"), *(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))]
    options += [token.get(k) for token in added for k in ("single_word", "lstrip", "rstrip", "normalized")]
    if model["type"] != "BPE" or cut.get("type") != "ByteLevel" or not cut.get("use_regex", True) or cut.get("add_prefix_space") or any(options):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    # bytes are written as printable characters: those that are one stand for themselves, the others follow from 256 on
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    code = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(shown)))}
    special = [token["content"] for token in added]
    ids = {bytes(map(code.__getitem__, text)): k for text, k in model["vocab"].items() if text not in special}
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
    return ByteVocabulary(ids, [(bytes(map(code.__getitem__, a)), bytes(map(code.__getitem__, b))) for a, b in pairs], special)
