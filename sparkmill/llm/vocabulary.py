"""Byte-pair vocabularies read from a ``tokenizers`` JSON file, in the form that the
encoders use: numbered symbols, and the rank and product of every mergeable pair."""

from __future__ import annotations

import json
from dataclasses import dataclass


def byte_characters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte: itself if
    it is visible in Latin-1, else the next free character from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    path: str
    inner: list[int]  #: the symbol of each byte
    final: list[int]  #: the symbol of each byte at a word's end
    pairs: dict[int, int]  #: left << 32 | right -> rank
    merged: list[int]  #: by rank, the symbol that the pair becomes
    spelled: list[bytes]  #: by symbol, the bytes it stands for
    special: dict[str, int]  #: strings that a text may hold as one symbol


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as f:
        whole = json.load(f)
    model, ids = whole["model"], whole["model"]["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    letters = byte_characters()
    byte_of = {c: b for b, c in enumerate(letters)}
    special = {t["content"]: t["id"] for t in whole["added_tokens"]}
    spelled = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, i in ids.items():
        if all(c in byte_of for c in token):
            spelled[i] = bytes(byte_of[c] for c in token)
    for token, i in special.items():
        spelled[i] = token.encode()
    pairs, merged = {}, []
    for rank, pair in enumerate(model["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        pairs[ids[left] << 32 | ids[right]] = rank
        merged.append(ids[left + right])
    return Vocabulary(path, [ids[c] for c in letters], [ids[c + suffix] for c in letters], pairs, merged, spelled,
                      special)
