"""Shared helpers for operators that read whole texts: texts as byte arrays, words
as 64-bit hashes, a vectorised hash index, and columns computed per text.

Texts reach Python as Arrow batches. Operators work on blocks of half a megabyte of
concatenated UTF-8 bytes, so memory stays flat however many rows a batch has; only a
single text longer than a block makes a longer one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 19
SMALL_SIDE_ROWS = 4_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_PRIME = (1 << 31) - 1
#: Bases of the two polynomials that make up a hash, below the prime.
_ROOTS = (1_350_490_027, 689_621_133)
#: Longest text whose sums of byte times power stay below 2^64.
_EXACT_BYTES = 1 << 24
_MIX = np.uint64(0xD6E8FEB86659FD93)

#: True for the white-space bytes that separate words: blank and 0x09 to 0x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: True for every ASCII byte that is neither a letter nor a digit.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Each byte, with A-Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
SAME = np.arange(256, dtype=np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = h ^ (h >> np.uint64(32))
    h = h * _MIX
    h = h ^ (h >> np.uint64(32))
    h = h * _MIX
    return h ^ (h >> np.uint64(32))


def text_blocks(batch: pa.RecordBatch, column: str, most: int = BLOCK_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``most`` bytes of text. Yields each
    run, its texts' bytes end to end, and the offsets that part them. Null is empty."""
    texts = batch.column(column)
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield (batch.slice(first, last - first), raw[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that ``between`` does not mark, and for each
    text the number of the first run in it (one more entry than texts)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~between[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def _power_table(root: int, size: int) -> np.ndarray:
    """The powers 0, 1, ... of a root modulo the prime; each step doubles the table."""
    out, step = np.ones(1, np.uint64), root
    while len(out) < size:
        out = np.concatenate([out, out * np.uint64(step) % np.uint64(_PRIME)])
        step = step * step % _PRIME
    return out


class _Powers:
    """Powers of both roots and of their inverses, grown as longer blocks come."""

    tables: list[tuple[np.ndarray, np.ndarray]] = []

    @classmethod
    def upto(cls, n: int) -> list[tuple[np.ndarray, np.ndarray]]:
        if not cls.tables or len(cls.tables[0][0]) <= n:
            size = max(n, BLOCK_BYTES) + 1
            cls.tables = [(_power_table(r, size), _power_table(pow(r, -1, _PRIME), size)) for r in _ROOTS]
        return cls.tables


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = SAME) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, after ``fold`` maps every byte. Equal
    strings get equal hashes wherever they stand. Two polynomials modulo a prime keep
    long, regular strings apart, which a polynomial modulo 2^64 does not."""
    prime, out = np.uint64(_PRIME), np.zeros(len(starts), np.uint64)
    values = fold[data].astype(np.uint64) + np.uint64(1)
    sums = np.zeros(len(data) + 1, np.uint64)
    for up, down in _Powers.upto(len(data)):
        terms = values * up[:len(data)]
        if len(data) > _EXACT_BYTES:
            terms %= prime
        np.cumsum(terms, out=sums[1:])
        out = (out << np.uint64(32)) + (sums[ends] - sums[starts]) % prime * down[starts] % prime
    return mix(out)


def owners(first: np.ndarray) -> np.ndarray:
    """The text number of every span, from ``spans``' third result."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of the values of each text's spans; 0 for a text without any."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[first[1:]] - total[first[:-1]]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class HashIndex:
    """Finds many 64-bit keys at once. ``find`` gives the number each key got when it was
    added, counting from 0, or -1. Keys must be distinct, and added once."""

    def __init__(self, keys: np.ndarray | None = None):
        self.known = np.zeros(0, np.uint64) if keys is None else np.asarray(keys, np.uint64)
        self.used = len(self.known)
        self._build()

    def __len__(self) -> int:
        return self.used

    def add(self, keys: np.ndarray) -> None:
        if self.used + len(keys) > len(self.known):
            self.known = np.concatenate([self.known[:self.used], keys, np.zeros(self.used, np.uint64)])
        self.known[self.used:self.used + len(keys)] = keys
        self.used += len(keys)
        if 2 * self.used > len(self.at):
            self._build()
        else:
            self._place(np.arange(self.used - len(keys), self.used, dtype=np.int32))

    def _build(self) -> None:
        self.bits = max(4, (4 * self.used).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.at = np.full(1 << self.bits, -1, np.int32)
        self._place(np.arange(self.used, dtype=np.int32))

    def _place(self, todo: np.ndarray) -> None:
        slot = self._slot(self.known[todo])
        while len(todo):
            free = self.at[slot] < 0
            self.at[slot[free]] = todo[free]
            placed = self.at[slot] == todo
            self.keys[slot[placed]] = self.known[todo[placed]]
            todo, slot = todo[~placed], (slot[~placed] + 1) & (len(self.at) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _BASE) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        out = self.at[slot]
        open_ = np.flatnonzero((out >= 0) & (self.keys[slot] != keys))
        slot = slot[open_]
        while len(open_):
            slot = (slot + 1) & (len(self.at) - 1)
            at = self.at[slot]
            done = (at < 0) | (self.keys[slot] == keys[open_])
            out[open_[done]] = at[done]
            open_, slot = open_[~done], slot[~done]
        return out


class PieceMemo:
    """Remembers a list of numbers for every distinct piece of text, so that each piece is
    worked out once and repeated ones are looked up. Starts anew at ``most`` pieces."""

    def __init__(self, compute: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], most: int = 1_000_000):
        self.compute, self.most = compute, most
        self._clear()

    def _clear(self) -> None:
        self.index = HashIndex()
        self.starts, self.lengths, self.values = (np.zeros(0, np.int64) for _ in range(3))
        self.filled = 0

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of every piece; ``lengths`` and ``starts`` tell where its values are."""
        if len(self.index) > self.most:
            self._clear()
        hashes = span_hashes(data, starts, ends)
        at = self.index.find(hashes)
        new = np.flatnonzero(at < 0)
        if len(new):
            keys, first = np.unique(hashes[new], return_index=True)
            raw = data.tobytes()
            lengths, values = self.compute([raw[a:b] for a, b in zip(starts[new[first]], ends[new[first]])])
            held = len(self.index)
            self.index.add(keys)
            self.lengths = _put(self.lengths, held, lengths)
            self.starts = _put(self.starts, held, self.filled + np.cumsum(lengths) - lengths)
            self.values = _put(self.values, self.filled, values)
            self.filled += len(values)
            at[new] = self.index.find(hashes[new])
        return at


def _put(kept: np.ndarray, at: int, more: np.ndarray) -> np.ndarray:
    if at + len(more) > len(kept):
        kept = np.concatenate([kept[:at], np.zeros(at + 2 * len(more), kept.dtype)])
    kept[at:at + len(more)] = more
    return kept


def add_columns(df: DataFrame, fields: str, compute: Callable[..., list], text: str = "text",
                cleared: bool = False, block: int = BLOCK_BYTES) -> DataFrame:
    """``df`` with columns computed from whole texts. ``fields`` is their schema, such as
    ``"n_words long"``; ``compute(data, offsets)`` gets a block of texts and returns one
    array per field. A column of ``df`` with the same name is replaced. With ``cleared``
    the text itself is left out of the result."""
    new = StructType.fromDDL(fields)
    kept = df.drop(*[c for c in new.names if c.lower() != text.lower()])
    schema = StructType([f for f in kept.schema.fields if not (cleared and f.name == text)] + new.fields)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text, block):
                columns = [c for c, name in zip(rows.columns, rows.schema.names) if not (cleared and name == text)]
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(data, offsets)]
                yield pa.RecordBatch.from_arrays([*columns, *made], names=schema.names)

    return kept.mapInArrow(apply, schema)


def broadcast_if_small(df: DataFrame, most: int = SMALL_SIDE_ROWS) -> DataFrame:
    """Mark a narrow join side for broadcasting if a count shows at most ``most`` rows.
    A larger one is left to a shuffled join, which returns the same rows."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
