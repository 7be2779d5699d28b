"""Byte n-grams of whole texts: counting them over a corpus, and scoring texts with a
back-off model over them.

An n-gram of up to 7 bytes is a number whose lowest byte is the newest. Every text ends
with a zero byte, and zero bytes stand before its start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.text import HashIndex, text_blocks

_PENDING = 1 << 22
_TOGETHER = 1 << 20


def ended(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a zero byte after each."""
    moved = offsets + np.arange(len(offsets))
    out = np.zeros(len(data) + len(offsets) - 1, np.uint8)
    inside = np.ones(len(out), bool)
    inside[moved[1:] - 1] = False
    out[inside] = data
    return out, moved


def codes(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """For every byte the n-gram of ``length`` bytes that ends there."""
    out = data.astype(np.uint64)
    for back in range(1, length):
        out[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    for place in range(length - 1):  # what stands before a text's start is not its own
        at = offsets[:-1] + place
        at = at[at < offsets[1:]]
        out[at] &= np.uint64((1 << 8 * (place + 1)) - 1)
    return out


def _summed(codes_: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes_)
    first = np.flatnonzero(np.diff(codes_[order], prepend=codes_[order][0] + np.uint64(1)))
    return codes_[order][first], np.add.reduceat(counts[order], first)


def gram_counts(docs: DataFrame, length: int, prepare: Callable = ended, text: str = "text") -> DataFrame:
    """``code, n``: how often each n-gram of ``length`` bytes occurs in all texts. Each task
    adds up its own counts first. ``prepare`` makes the bytes to count from those of a
    block of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw: list[np.ndarray] = []
        parts: list[tuple[np.ndarray, np.ndarray]] = []

        def gather(last: bool) -> Iterator[pa.RecordBatch]:
            if raw:
                parts.append(np.unique(np.concatenate(raw), return_counts=True))
                raw.clear()
            if parts and (last or sum(len(c) for c, _ in parts) > _PENDING):
                all_codes, n = _summed(*(np.concatenate(x) for x in zip(*parts)))
                parts.clear()
                yield pa.RecordBatch.from_arrays([pa.array(all_codes.view(np.int64)), pa.array(n)], names=["code", "n"])

        for batch in batches:
            for _, data, offsets in text_blocks(batch, text):
                raw.append(codes(*prepare(data, offsets), length))
                if sum(map(len, raw)) > _PENDING:
                    yield from gather(False)
        yield from gather(True)

    return docs.select(text).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def columns(table: DataFrame) -> list[np.ndarray]:
    """The columns of a small table."""
    return [c.to_numpy() for c in table.toArrow().columns]


def whole_places(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of many rows at a time, cut only where the first column changes."""
    held: list[list[np.ndarray]] = []
    rows = 0
    for batch in batches:
        held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        rows += len(batch)
        if rows >= _TOGETHER and held[0][0][0] != held[-1][0][-1]:
            all_rows = [np.concatenate(c) for c in zip(*held)]
            cut = int(np.searchsorted(all_rows[0], all_rows[0][-1]))
            yield [c[:cut] for c in all_rows]
            held, rows = [[c[cut:] for c in all_rows]], rows - cut
    if rows:
        yield [np.concatenate(c) for c in zip(*held)]


def most_frequent(table: DataFrame, times: str, most: int) -> int:
    """The least count for which at most ``most`` rows of ``table`` have as many ``times``."""
    counts, rows = columns(table.groupBy(times).agg(F.count("*")))
    order = np.argsort(-counts)
    over = counts[order][np.cumsum(rows[order]) > most]
    return int(over[0]) + 1 if len(over) else 0


def missing(index: HashIndex, values: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the values that ``index`` doesn't hold: the text, the value, and how often it is there.
    ``of`` is the number of each value's text."""
    left = index.find(values) < 0
    values, of = values[left], of[left]
    order = np.lexsort((values, of))
    values, of = values[order], of[order]
    new = np.flatnonzero(np.append(True, (values[1:] != values[:-1]) | (of[1:] != of[:-1]))[:len(of)])
    return of[new], values[new], np.diff(new, append=len(of))


class BackoffModel:
    """Log probabilities (base 10) of n-grams, and for every context what it adds where an
    n-gram is missing and a shorter context has to do.

    ``grams[k]`` holds the codes of n-grams of k + 1 bytes and their log probabilities;
    ``contexts[k]`` the codes of contexts of k bytes, what each adds if the next shorter
    context knows the byte (``found``), and if it does not either (``missed``). A byte that
    no context knows has log probability ``unseen`` below the empty context.
    """

    def __init__(self, grams: list[tuple[np.ndarray, np.ndarray]],
                 contexts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], unseen: float):
        self.length, self.unseen = len(grams), unseen
        self.grams = [(HashIndex(c), np.append(p, 0.0)) for c, p in grams]
        # the added last entry is what an absent context adds: nothing
        self.contexts = [(HashIndex(c), np.append(f, 0.0), np.append(m, 0.0)) for c, f, m in contexts]

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The log probability of every byte of texts that end as ``ended`` leaves them."""
        return self.last_byte(codes(data, offsets, self.length))

    def last_byte(self, whole: np.ndarray) -> np.ndarray:
        """The log probability of the newest byte of each n-gram of full length, after the others."""
        index, logp = self.grams[-1]
        at = index.find(whole)
        out = logp[at]
        open_ = np.flatnonzero(at < 0)
        code = whole[open_]
        added = np.zeros(len(open_))
        found, missed = np.zeros(len(open_)), np.zeros(len(open_))
        for k in range(self.length - 1, -1, -1):
            index, on_found, on_missed = self.contexts[k]
            added += missed
            at = index.find(code >> np.uint64(8) & np.uint64((1 << 8 * k) - 1))
            found, missed = on_found[at], on_missed[at]
            if not k:
                out[open_] = added + found + self.unseen
                break
            index, logp = self.grams[k - 1]
            at = index.find(code & np.uint64((1 << 8 * k) - 1))
            known = at >= 0
            out[open_[known]] = (added + found + logp[at])[known]
            open_, code, added, missed = open_[~known], code[~known], added[~known], missed[~known]
        return out
