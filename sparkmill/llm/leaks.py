"""Finds benchmark items that texts repeat, word for word or with small edits.

Every item is compared with windows of its own length. A random walk over a window's words
(the CGK embedding) repeats each word or moves on, as a random bit for that word and step
says, which turns a few edits into a few differing places. A few places of each walk, drawn
at random, form a key; equal keys of a window and an item make a candidate. Many walks find
nearly every window within the allowed edits, and the exact edit distance decides.

Windows are embedded only where the text has enough of the word pairs that items of that
length hold. An edit breaks at most two of an item's pairs, so this passes over no window
that could match.

Items of fewer than five words are found where a text repeats them word for word. In scripts
that put no blanks between words, such as Chinese, Japanese and Thai, every character is a word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.text import LOWER, NOT_ALNUM, HashIndex, add_columns, mix, ragged, span_hashes, spans, text_blocks

EDITS = 0.2
WALKS = 24
PLACES = 2
ITEMS = 20_000
BLOCK_BYTES = 1 << 20  # leaks are few, so many texts share the fixed cost of each step
LEAK = "array<struct<item_id: long, edits: int, word: int>>"


#: Thai and Lao, Burmese, Khmer, kana, Chinese characters, half-width kana.
_UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF),
             (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x33FFF)]
#: The punctuation of these scripts.
_MARKS = [(0x3000, 0x3004), (0x3008, 0x3020), (0x3030, 0x3030), (0x30FB, 0x30FB), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20),
          (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)]


def _within(points: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    return np.any([(points >= low) & (points <= high) for low, high in ranges], 0)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``spans`` of letters and digits, with each character of an unspaced script on its own."""
    at = np.flatnonzero(data >= 0xE0)
    size = np.where(data[at] >= 0xF0, 4, 3)
    at, size = at[at + size <= len(data)], size[at + size <= len(data)]
    if not len(at):
        return spans(data, offsets, NOT_ALNUM)
    point = data[at].astype(np.int64) & np.where(size == 4, 7, 15)
    for place in (1, 2):
        point = point << 6 | data[at + place] & 63
    point = np.where(size == 4, point << 6 | data[at + size - 1] & 63, point)
    marks = _within(point, _MARKS)
    alone = _within(point, _UNSPACED) & ~marks
    if marks.any():
        data = data.copy()
        data[ragged(at[marks], size[marks])] = 0x20
    starts, ends, first = spans(data, offsets, NOT_ALNUM)
    if not alone.any():
        return starts, ends, first
    cuts = np.unique(np.concatenate([at[alone], at[alone] + size[alone]]))
    span = np.searchsorted(starts, cuts, "right") - 1
    cuts = cuts[(starts[span] < cuts) & (cuts < ends[span])]
    starts = np.sort(np.concatenate([starts, cuts]))
    return starts, np.sort(np.concatenate([ends, cuts])), np.searchsorted(starts, offsets)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = _words(data, offsets)
    return span_hashes(data, starts, ends, LOWER), first


def _pairs(terms: np.ndarray) -> np.ndarray:
    return mix(terms[:-1] + np.uint64(3) * terms[1:])


@lru_cache(maxsize=None)
def _walks(length: int, walks: int) -> tuple[np.ndarray, np.ndarray]:
    """For windows of ``length`` words: by step and walk, the odd factor that draws a word's
    random bit, and whether the step's word is part of the walk's key."""
    rng = np.random.default_rng(length)
    sampled = np.zeros((3 * length, walks), bool)
    for walk in range(walks):
        sampled[rng.choice(3 * length, PLACES, replace=False), walk] = True
    last = int(np.flatnonzero(sampled.any(1))[-1]) + 1
    return rng.integers(0, 1 << 31, (last, walks), np.uint32) * np.uint32(2) + np.uint32(1), sampled[:last]


def _keys(terms: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int, walks: int) -> np.ndarray:
    """The keys of the window of ``length`` words at each start, one by each random walk. Past
    ``stops``, the end of its text, a window holds zeros."""
    factors, sampled = _walks(length, walks)
    ends = np.minimum(starts + length, stops)[:, None].astype(np.int32)
    at = np.repeat(starts[:, None], walks, 1).astype(np.int32)
    keys = np.zeros(at.shape, np.uint64)
    padded = np.append(terms >> np.uint64(32), np.uint64(0)).astype(np.uint32)
    for factor, taken in zip(factors, sampled):
        word = padded[np.where(at < ends, at, -1)]
        if taken.any():
            keys[:, taken] = mix(keys[:, taken] + word[:, taken])
        at += (word * factor >> np.uint32(31)).view(np.int32)
    return keys


def edit_distances(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each pattern, the least number of words to change, add or drop to find it somewhere
    in its text."""
    width = texts.shape[1] + 1
    places = np.arange(width, dtype=np.int32)
    row = np.zeros((len(texts), width), np.int32)
    for i in range(patterns.shape[1]):
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (texts != patterns[:, i:i + 1]))
        row = np.minimum.accumulate(new - places, 1) + places
    return row.min(1)


@dataclass
class LeakFinder:
    """Searches blocks of texts for a bounded number of items."""

    ids: list
    terms: np.ndarray
    first: np.ndarray
    edits: float
    walks: int

    def __post_init__(self) -> None:
        self.sizes = np.diff(self.first)
        inside = np.ones(len(self.terms), bool)
        inside[self.first[1:] - 1] = False
        pairs, at = np.unique(_pairs(self.terms)[inside[:-1]], return_inverse=True)
        self.pairs, size_of = HashIndex(pairs), np.repeat(self.sizes, self.sizes - 1)
        single = np.flatnonzero(self.sizes == 1)
        self.single = single[np.argsort(self.terms[self.first[single]], kind="stable")]
        self.by_length = {}
        for length in np.unique(self.sizes[self.sizes > 1]).tolist():
            items, own = np.flatnonzero(self.sizes == length), np.zeros(len(pairs), bool)
            own[at[size_of == length]] = True
            keys = _keys(self.terms, self.first[items], self.first[items + 1], length, self.walks).T
            order = np.argsort(keys, 1)
            self.by_length[length] = (own, items[order], np.take_along_axis(keys, order, 1))

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text number, item number, edits and first word of each item that a text repeats."""
        terms, first = _terms(data, offsets)
        found = [np.zeros((4, 0), np.int64)]
        if len(self.single):
            words = self.terms[self.first[self.single]]
            low, high = (np.searchsorted(words, terms, side) for side in ("left", "right"))
            at = np.repeat(np.arange(len(terms)), high - low)
            text = np.searchsorted(first, at, "right") - 1
            found.append(np.stack([text, self.single[ragged(low, high - low)], np.zeros_like(at), at - first[text]]))
        if len(terms) > 1 and self.by_length:
            pair = self.pairs.find(_pairs(terms))
            hits = np.flatnonzero(pair >= 0)
            text = np.searchsorted(first, hits, "right") - 1
            inside = hits + 1 < first[text + 1]
            hits, text = hits[inside], text[inside]
            for length, (own, _, _) in self.by_length.items():
                held = own[pair[hits]]
                found.append(self._of_length(terms, first, hits[held], text[held], length))
        text, item, edits, word = np.concatenate(found, 1)
        order = np.lexsort((word, edits, item, text))
        text, item, edits, word = (x[order] for x in (text, item, edits, word))
        best = np.append(True, (np.diff(text) != 0) | (np.diff(item) != 0))[:len(text)]  # of a pair's places, the closest
        return text[best], item[best], edits[best], word[best]

    def _of_length(self, terms: np.ndarray, first: np.ndarray, hits: np.ndarray, text: np.ndarray, length: int
                   ) -> np.ndarray:
        allowed = int(self.edits * length)
        need, reach = max(1, length - 1 - 2 * allowed), length - 2
        if len(hits) < need:
            return np.zeros((4, 0), np.int64)
        ends, of = hits[need - 1:], text[:len(hits) - need + 1]
        begins = hits[:len(ends)]
        dense = (ends - begins <= reach) & (text[need - 1:] == of)
        begins, ends, of = begins[dense], ends[dense], of[dense]
        if not len(begins):
            return np.zeros((4, 0), np.int64)
        low = np.maximum(ends - reach, first[of])
        starts = np.unique(ragged(low, begins - low + 1))
        of = np.searchsorted(first, starts, "right") - 1
        _, items, keys = self.by_length[length]
        pairs = []
        for walk, key in enumerate(_keys(terms, starts, first[of + 1], length, self.walks).T):
            left, right = (np.searchsorted(keys[walk], key, side) for side in ("left", "right"))
            window = np.repeat(np.arange(len(starts)), right - left)
            pairs.append(window * len(self.sizes) + items[walk][ragged(left, right - left)])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.sizes))
        # neighbouring windows that met the same item are compared with it as one stretch
        # (the text's number is added, so that no stretch spans two texts)
        stretch = (starts[window] // (allowed + 1) + of[window]) * len(self.sizes) + item
        _, one = np.unique(stretch, return_index=True)
        window, item = window[one], item[one]
        kept = []
        for i in range(0, len(window), 4096):
            w, n = window[i:i + 4096], item[i:i + 4096]
            at = starts[w][:, None] + np.arange(-allowed, length + 2 * allowed)
            there = (at >= first[of[w]][:, None]) & (at < first[of[w] + 1][:, None])
            around = np.where(there, terms[np.clip(at, 0, len(terms) - 1)], np.uint64(0))
            edits = edit_distances(self.terms[self.first[n][:, None] + np.arange(length)], around)
            good = edits <= allowed
            kept.append(np.stack([of[w], n, edits, starts[w] - first[of[w]]])[:, good])
        return np.concatenate([np.zeros((4, 0), np.int64), *kept], 1)


def _finders(benchmark: DataFrame, item: str, text: str, edits: float, walks: int):
    """The benchmark in blocks of about ``ITEMS`` items."""
    rows = benchmark.select(F.col(item).cast("long").alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    blocks = -(-rows.count() // ITEMS)
    for block in range(blocks):
        table = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        ids, terms = [], []
        for batch in table.to_batches():
            for part, data, offsets in text_blocks(batch, "text"):
                hashes, first = _terms(data, offsets)
                for i, name in enumerate(part.column("id").to_pylist()):
                    if first[i + 1] > first[i]:
                        ids.append(name)
                        terms.append(hashes[first[i]:first[i + 1]])
        if ids:
            yield LeakFinder(ids, np.concatenate(terms), np.concatenate([[0], np.cumsum([len(t) for t in terms])]),
                             edits, walks)


def with_leaks(docs: DataFrame, benchmark: DataFrame, item: str = "item_id", item_text: str = "text",
               text: str = "text", edits: float = EDITS, walks: int = WALKS, cleared: bool = False) -> DataFrame:
    """Add ``leaks`` to every row: the benchmark items that its whole text repeats with at most
    ``edits`` of their words changed, added or dropped, how many those are, and the word at
    which the matching window begins. Case and punctuation don't count. An item without any
    word is not searched for; a null or empty text repeats none."""
    docs = docs.drop("leaks")
    columns = []
    for n, finder in enumerate(_finders(benchmark, item, item_text, edits, walks)):
        shared = docs.sparkSession.sparkContext.broadcast(finder)

        def run(data: np.ndarray, offsets: np.ndarray, shared=shared) -> list:
            of, item_, changed, word = shared.value.find(data, offsets)
            rows = pa.StructArray.from_arrays(
                [pa.array([shared.value.ids[i] for i in item_], pa.int64()), pa.array(changed, pa.int32()),
                 pa.array(word, pa.int32())], ["item_id", "edits", "word"])
            return [pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(offsets))), pa.int32()), rows)]

        columns.append(f"_leaks_{n}")
        docs = add_columns(docs, f"{columns[-1]} {LEAK}", run, text, block=BLOCK_BYTES)
    found = F.concat(*columns) if columns else F.array().cast(LEAK)
    return docs.withColumn("leaks", found).drop(*columns, *([text] if cleared else []))
