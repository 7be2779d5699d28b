"""Byte-level BPE encoding and decoding of whole texts.

A pre-token's adjacent pairs are the leaves of a segment tree that holds their ranks. Its
root names the leftmost pair of lowest rank; merging it changes two pairs and removes one,
each a logarithmic update, until no pair can be merged.

Short pre-tokens, nearly all there are, share one array of trees and take each step
together; a long one is merged on its own.

Each distinct piece of text is encoded once per worker and remembered. Pieces are words
with the blank before them, and what remains of longer white space; a text in which they
would not stand for themselves (rare Unicode blanks, special strings) is one piece.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from sparkmill.llm.text import HashIndex, PieceMemo, add_columns, ragged, spans
from sparkmill.llm.vocabulary import Vocabulary, read_vocabulary

_PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: UTF-8 of the blanks beyond ASCII: U+0085, A0, 1680, 2000-200A, 2028, 2029, 202F, 205F, 3000.
_WIDE_BLANKS = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80")
#: The bytes with which a wide blank or a special string can begin.
_LEADS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3, ord("<")])
_NONE = 1 << 62
_SHORT = 32


def merge(symbols: list[int], pairs: dict[int, int], merged: list[int]) -> list[int]:
    """Merge the leftmost pair of lowest rank again and again until none is left."""
    n = len(symbols)
    if n < 2:
        return symbols
    symbols = list(symbols)
    size = 1 << (n - 2).bit_length()
    tree = [_NONE] * (2 * size)
    for i in range(n - 1):
        rank = pairs.get(symbols[i] << 32 | symbols[i + 1])
        if rank is not None:
            tree[size + i] = rank << 32 | i
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(leaf: int, key: int) -> None:
        node = size + leaf
        while tree[node] != key:
            tree[node] = key
            if node == 1:
                return
            other = tree[node ^ 1]
            node >>= 1
            if other < key:
                key = other

    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while tree[1] != _NONE:
        left = tree[1] & 0xFFFFFFFF
        symbols[left] = merged[tree[1] >> 32]
        gone = after[left]
        symbols[gone] = -1
        if gone < n - 1:
            update(gone, _NONE)
        right = after[left] = after[gone]
        if right < n:
            before[right] = left
            rank = pairs.get(symbols[left] << 32 | symbols[right])
            update(left, _NONE if rank is None else rank << 32 | left)
        else:
            update(left, _NONE)
        if left:
            previous = before[left]
            rank = pairs.get(symbols[previous] << 32 | symbols[left])
            update(previous, _NONE if rank is None else rank << 32 | previous)
    return [s for s in symbols if s >= 0]


class ShortMerger:
    """``merge`` for many pre-tokens of at most 32 bytes at once: column w of every array
    belongs to pre-token w, and row i of the tree to node i."""

    def __init__(self, vocabulary: Vocabulary):
        self.pairs = HashIndex(np.fromiter(vocabulary.pairs, np.uint64, len(vocabulary.pairs)))
        self.ranks = np.fromiter(vocabulary.pairs.values(), np.int64, len(vocabulary.pairs))
        self.merged = np.array(vocabulary.merged, np.int64)
        self.inner = np.array(vocabulary.inner, np.int64)

    def _keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, there: np.ndarray) -> np.ndarray:
        found = self.pairs.find((left << 32 | right).astype(np.uint64).ravel()).reshape(left.shape)
        return np.where(there & (found >= 0), self.ranks[found] << 8 | at, _NONE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left of every word, and which of the places hold one."""
        n, lengths = len(words), np.fromiter(map(len, words), np.int64, len(words))
        size = 1 << int(lengths.max() - 1).bit_length() if n else 1
        padded = np.frombuffer(b"".join(w.ljust(size, b"\0") for w in words), np.uint8).reshape(n, size)
        symbols = np.zeros((size + 1, n), np.int64)  # the last row stands for "none"
        symbols[:size] = self.inner[padded.T]
        places = np.arange(size)[:, None]
        held = np.concatenate([places < lengths, np.zeros((1, n), bool)])
        after = np.where(places + 1 < lengths, places + 1, size)
        before = np.concatenate([np.broadcast_to((places - 1) % (size + 1), (size, n)), np.full((1, n), size)])
        tree = np.full((2 * size, n), _NONE)
        tree[size:] = self._keys(symbols[:-1], symbols[1:], places, after < size)
        for level in range(size.bit_length() - 2, -1, -1):
            below = tree[2 << level:4 << level]
            tree[1 << level:2 << level] = np.minimum(below[::2], below[1::2])
        word = np.arange(n)
        while len(word := word[tree[1, word] != _NONE]):
            root = tree[1, word]
            left = root & 0xFF
            gone, previous = after[left, word], before[left, word]
            right = after[gone, word]
            symbols[left, word] = self.merged[root >> 8]
            held[gone, word] = False
            after[left, word] = right
            before[right, word] = left
            joined = symbols[left, word]
            tree[size + gone, word] = _NONE
            tree[size + left, word] = self._keys(joined, symbols[right, word], left, right < size)
            first = previous == size
            previous = np.where(first, left, previous)
            key = self._keys(symbols[previous, word], joined, previous, ~first)
            tree[size + previous, word] = np.where(first, tree[size + left, word], key)
            nodes = [size + gone, size + left, size + previous]
            for _ in range(size.bit_length() - 1):
                nodes = [node >> 1 for node in nodes]
                for node in nodes:
                    tree[node, word] = np.minimum(tree[2 * node, word], tree[2 * node + 1, word])
        return symbols.T, held.T


class Encoder:
    """Encodes blocks of texts to symbol numbers, and decodes them."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        special = "|".join(map(re.escape, vocabulary.special)) or r"(?!)"
        self.special = re.compile(f"({special})")
        self.whole = re.compile(_WIDE_BLANKS.pattern + b"|" + special.encode())
        self.lengths = np.fromiter(map(len, vocabulary.spelled), np.int64, len(vocabulary.spelled))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(vocabulary.spelled), np.uint8)
        self.short = ShortMerger(vocabulary)
        self.memo = PieceMemo(self._encode_pieces)

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of symbols of every piece, and all symbols end to end."""
        v, words, owner, known = self.vocabulary, [], [], {}
        for i, piece in enumerate(pieces):
            text = piece.decode("utf-8", "replace")
            for k, part in enumerate(self.special.split(text) if "<" in text else [text]):
                found = [part] if k % 2 else _PRE_TOKENS.findall(part)
                if k % 2:
                    known[len(words)] = [v.special[part]]
                words += found
                owner += [i] * len(found)
        raw = [w.encode() for w in words]
        long = {i: merge([v.inner[b] for b in w], v.pairs, v.merged)
                for i, w in enumerate(raw) if len(w) > _SHORT and i not in known} | known
        symbols, held = self.short.merge([b"" if i in long else w for i, w in enumerate(raw)] if long else raw)
        counts = held.sum(1)
        values = symbols[held]
        if long:
            starts = np.cumsum(counts) - counts
            values = np.insert(values, np.repeat(starts[list(long)], [len(x) for x in long.values()]),
                               [s for x in long.values() for s in x])
            counts[list(long)] = [len(x) for x in long.values()]
        return np.bincount(owner, counts, len(pieces)).astype(np.int64), values

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all texts end to end, and the offsets that part them."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        words, ends, _ = spans(data, offsets)
        opening = offsets[np.searchsorted(offsets, words)] == words  # no blank stands before it
        cut = np.zeros(len(data) + 1, bool)
        cut[words - ~opening] = True
        cut[ends] = True
        raw = data.tobytes()
        places = [i for i in np.flatnonzero(_LEADS[data]).tolist() if self.whole.match(raw, i)]
        for text in set(np.searchsorted(offsets, places, "right").tolist()):
            cut[offsets[text - 1]:offsets[text]] = False
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        at = self.memo.look_up(data, cuts[:-1], cuts[1:])
        lengths = self.memo.lengths[at]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        return self.memo.values[ragged(self.memo.starts[at], lengths)], totals[np.searchsorted(cuts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The UTF-8 text of every run of symbols; broken characters become U+FFFD."""
        lengths = self.lengths[ids]
        raw = self.bytes[ragged(self.starts[ids], lengths)].tobytes()
        at = np.concatenate([[0], np.cumsum(lengths)])[offsets].tolist()
        return [raw[a:b].decode("utf-8", "replace").encode() for a, b in zip(at, at[1:])]


_ENCODERS: dict[str, Encoder] = {}


def _encoder(vocabulary: Vocabulary) -> Encoder:
    if vocabulary.path not in _ENCODERS:
        _ENCODERS[vocabulary.path] = Encoder(vocabulary)
    return _ENCODERS[vocabulary.path]


def _lists(ids: np.ndarray, parts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(parts, pa.int32()), pa.array(ids, pa.int32()))


def encode(docs: DataFrame, vocabulary_file: str, text: str = "text", cleared: bool = False) -> DataFrame:
    """Add ``ids``, the symbol numbers of every whole text, without begin or end symbols. A
    null or empty text has none; a column named ``ids`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        ids, parts = _encoder(shared.value).encode(data, offsets)
        return [_lists(ids, parts)]

    return add_columns(docs, "ids array<int>", run, text, cleared)


def with_round_trip(docs: DataFrame, vocabulary_file: str, text: str = "text", cleared: bool = False,
                    with_ids: bool = False) -> DataFrame:
    """Encode every whole text, decode the symbols again, and add ``n_tokens``,
    ``ids_sha256`` (of the numbers as little-endian 32-bit integers) and ``decoded_sha256``
    (of the decoded text in UTF-8). ``ids`` itself, see ``encode``, comes first if asked for.
    Null counts as empty; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        encoder = _encoder(shared.value)
        ids, parts = encoder.encode(data, offsets)
        raw, at = ids.astype("<u4").tobytes(), (4 * parts).tolist()
        made = [np.diff(parts), [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(at, at[1:])],
                [hashlib.sha256(t).hexdigest() for t in encoder.decode(ids, parts)]]
        return [_lists(ids, parts), *made] if with_ids else made

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return add_columns(docs, "ids array<int>, " * with_ids + fields, run, text, cleared)
