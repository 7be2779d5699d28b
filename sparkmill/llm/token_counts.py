"""Token counts of whole texts for a byte-pair vocabulary with word ends.

Texts are normalised and split as the vocabulary's own tokenizer does it: canonical
composition, lower case, then runs of letters, single digits, runs of other characters
and the English contractions. Pre-tokens are held as ragged arrays. In every round each
pre-token merges all places of its own lowest-ranked pair, all pre-tokens at once, until
none has a pair left to merge; the surviving symbols are its tokens.

Each distinct piece between blanks is counted once per worker and remembered.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame

from sparkmill.llm.text import HashIndex, PieceMemo, add_columns, spans, sums_by_text
from sparkmill.llm.vocabulary import Vocabulary, read_vocabulary

_PIECES = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_NO_PAIR = np.int64(1 << 40)


class TokenCounter:
    """Counts the tokens of pieces of text that hold no blanks."""

    def __init__(self, vocabulary: Vocabulary):
        self.inner, self.final = np.array(vocabulary.inner), np.array(vocabulary.final)
        self.pairs = HashIndex(np.fromiter(vocabulary.pairs, np.uint64, len(vocabulary.pairs)))
        self.ranks = np.fromiter(vocabulary.pairs.values(), np.int64, len(vocabulary.pairs))
        self.merged = np.array(vocabulary.merged)
        self.special = re.compile("|".join(map(re.escape, vocabulary.special)) or r"(?!)")

    def count(self, pieces: list[bytes]) -> np.ndarray:
        text = b"\n".join(pieces).decode("utf-8", "replace")
        counts = np.zeros(len(pieces), np.int64)
        if self.special.search(text):
            # special strings are taken out first; what stands around them is split on its own
            parts, owner = [], []
            for i, piece in enumerate(text.split("\n")):
                around = self.special.split(piece)
                counts[i] += len(around) - 1
                parts += around
                owner += [i] * len(around)
            text = "\n".join(parts)
        else:
            owner = range(len(pieces))
        # a capital sigma always becomes the inner small one, as character-wise lowering has it
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        found = np.array(_PIECES.findall(text), object)
        breaks = found == "\n"
        words = found[~breaks]
        if len(words):
            of = np.asarray(owner)[np.cumsum(breaks)[~breaks]]
            np.add.at(counts, of, self._survivors([w.encode() for w in words]))
        return counts

    def _survivors(self, words: list[bytes]) -> np.ndarray:
        """The number of symbols left of each word once nothing can be merged."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, owner = self.inner[data], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.final[data[ends]]
        counts = np.ones(len(words), np.int64)
        ranks = self._rank(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(first, append=len(owner))
            lowest = np.minimum.reduceat(ranks, first)
            over = lowest == _NO_PAIR
            counts[owner[first[over]]] = sizes[over]
            alive = np.repeat(~over, sizes)
            hit = (ranks == np.repeat(lowest, sizes)) & alive
            # of overlapping places (a a a) every second one merges, from the left
            at = np.flatnonzero(hit)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            alive[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, owner, ranks, changed = symbols[alive], owner[alive], ranks[alive], changed[alive]
            touched = np.flatnonzero(changed)
            touched = np.union1d(touched, touched[touched > 0] - 1)
            ranks[touched] = self._rank(symbols, owner, touched)
        return counts

    def _rank(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that begins at each of the places ``at``."""
        after = np.minimum(at + 1, len(symbols) - 1)
        found = self.pairs.find(symbols[at].astype(np.uint64) << np.uint64(32) | symbols[after].astype(np.uint64))
        return np.where((found >= 0) & (after > at) & (owner[after] == owner[at]), self.ranks[found], _NO_PAIR)


_MEMOS: dict[str, PieceMemo] = {}


def _memo(vocabulary: Vocabulary) -> PieceMemo:
    if vocabulary.path not in _MEMOS:
        counter = TokenCounter(vocabulary)
        _MEMOS[vocabulary.path] = PieceMemo(lambda pieces: (counter.count(pieces), np.zeros(0, np.int64)))
    return _MEMOS[vocabulary.path]


def with_token_counts(docs: DataFrame, vocabulary_file: str, limit: int = 2048, text: str = "text",
                      cleared: bool = False) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every
    row. A null or empty text has none; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        memo = _memo(shared.value)
        starts, ends, first = spans(data, offsets)
        pieces = memo.look_up(data, starts, ends)
        tokens = sums_by_text(memo.lengths[pieces], first)
        return [np.diff(offsets), tokens, tokens > limit]

    return add_columns(docs, "n_bytes long, n_tokens long, over_limit boolean", measure, text, cleared)
