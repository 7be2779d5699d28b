"""Scores texts for toxicity with a factorization machine over hashed terms.

Besides a weight for every term, the model learns a short vector for it; the product of two
terms' vectors scores their meeting in one text. So a pair can be toxic, such as an insult
and the mention of a group, where neither term alone is.

Terms are runs of letters and digits in lower case, counted once a text and hashed to 2^18
numbers. The model is fitted on at most ``SAMPLE`` labelled texts, chosen by a hash of their
key. It keeps every term in them that tells about the label, either by itself or among the
texts that hold another term, by tests whose thresholds grow with the number of terms or pairs
tried. Pairs are tried among the ``COMMON`` terms that most texts of the sample hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.text import LOWER, NOT_ALNUM, add_columns, broadcast_if_small, owners, span_hashes, spans, text_blocks

BITS = 18
SAMPLE = 20_000
COMMON = 2048
BATCH = 2048  # texts in one training step
FACTORS = 8


@dataclass
class ToxicityModel:
    place: np.ndarray  #: by hashed term, its place in the arrays below, or -1
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of each text to be toxic; that of a text without known terms is
        the share of toxic texts among such."""
        text, term = _terms(data, offsets, self.place)
        return _probability(self.bias, self.weights, self.factors, text, term, len(offsets) - 1)


def _terms(data: np.ndarray, offsets: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct terms that have a place: text numbers and places, in order."""
    starts, ends, first = spans(data, offsets, NOT_ALNUM)
    at = place[span_hashes(data, starts, ends, LOWER) >> np.uint64(64 - BITS)]
    known = at >= 0
    pairs = np.unique(owners(first)[known] << BITS | at[known])
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def _margins(bias: float, weights: np.ndarray, factors: np.ndarray, text: np.ndarray, term: np.ndarray, n: int
             ) -> tuple[np.ndarray, np.ndarray]:
    """The log odds of ``n`` texts, and the sum of each text's factor vectors."""
    total = np.stack([np.bincount(text, f[term], n) for f in factors.T], 1)
    own = np.bincount(text, weights[term] - 0.5 * (factors[term] ** 2).sum(1), n)
    return bias + own + 0.5 * (total ** 2).sum(1), total


def _probability(bias, weights, factors, text, term, n) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_margins(bias, weights, factors, text, term, n)[0], -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
        sample: int = SAMPLE, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Fit the model to the texts that ``labels`` marks 0 or 1. Other labels are left out;
    of several for one key the highest counts. Without any, every text scores below 0.5."""
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key)
              .agg(F.max(label).cast("int").alias("_label")).orderBy(F.xxhash64(key), key).limit(sample))
    everything = np.arange(1 << BITS)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text):
                of, term = _terms(data, offsets, everything)
                parts = np.searchsorted(of, np.arange(len(offsets)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("_label"), pa.ListArray.from_arrays(pa.array(parts, pa.int32()), pa.array(term, pa.int32()))],
                    names=["label", "terms"])

    rows = (docs.select(key, text).join(broadcast_if_small(chosen, sample), key).select("_label", text)
            .mapInArrow(terms, "label int, terms array<int>").toArrow())
    toxic = rows["label"].to_numpy().astype(np.float64)
    lists = rows["terms"].combine_chunks() if len(rows) else pa.array([], pa.list_(pa.int32()))
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    term = lists.flatten().to_numpy()
    of = np.repeat(np.arange(len(toxic)), np.diff(lists.offsets.to_numpy()))
    return _train(toxic, of, term, steps, rate, decay)


def _telling_pairs(toxic: np.ndarray, of: np.ndarray, term: np.ndarray, seen: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Terms of pairs in which one, that isn't ``alone`` in telling the label, tells it among
    the texts that hold the other (likelihood-ratio test, which rare pairs don't inflate)."""
    common = np.argsort(-seen, kind="stable")[:COMMON]
    common = common[seen[common] > 1]
    size = len(common)
    place = np.full(len(seen), -1, np.int32)
    place[common] = np.arange(size)
    both, bad = np.zeros((size, size), np.float32), np.zeros((size, size), np.float32)
    for begin in range(0, len(toxic), 2048):  # texts that hold both terms, and toxic ones among them
        part = slice(*np.searchsorted(of, [begin, begin + 2048]))
        column, row = place[term[part]], of[part] - begin
        held = np.zeros((min(2048, len(toxic) - begin), size), np.float32)
        held[row[column >= 0], column[column >= 0]] = 1
        both += held.T @ held
        marked = held[toxic[begin:begin + 2048] == 1]
        bad += marked.T @ marked
    xlogx = lambda x: x * np.log(np.maximum(x, 1))
    limit, found = 2 * np.log(max(2, size * size)), np.zeros(size, bool)
    for begin in range(0, size, 256):
        rows = np.arange(begin, min(begin + 256, size))
        n, t = both[rows].astype(np.float64), bad[rows].astype(np.float64)
        all_n, all_t = both[rows, rows].astype(np.float64)[:, None], bad[rows, rows].astype(np.float64)[:, None]
        ratio = 2 * (xlogx(t) + xlogx(n - t) + xlogx(all_t - t) + xlogx(all_n - n - all_t + t) + xlogx(all_n)
                     - xlogx(n) - xlogx(all_n - n) - xlogx(all_t) - xlogx(all_n - all_t))
        tells = (ratio > limit) & ~alone[common]
        found[rows] |= tells.any(1)
        found |= tells.any(0)
    return common[found]


def _train(toxic: np.ndarray, of: np.ndarray, term: np.ndarray, steps: int, rate: float, decay: float
           ) -> ToxicityModel:
    n, positive = len(toxic), toxic.sum()
    place = np.full(1 << BITS, -1, np.int32)
    if not 0 < positive < n:
        return ToxicityModel(place, 3.0 if n and positive == n else -3.0, np.zeros(1), np.zeros((1, FACTORS)))
    seen = np.bincount(term, minlength=1 << BITS).astype(np.float64)
    both = np.bincount(term, toxic[of], 1 << BITS)
    spread = seen * (n - seen) * positive * (n - positive)
    tells = np.divide(n * (both * n - seen * positive) ** 2, spread, out=np.zeros_like(seen), where=spread > 0)
    alone = tells > 2 * np.log(max(2, np.count_nonzero(seen)))
    best = np.union1d(np.flatnonzero(alone), _telling_pairs(toxic, of, term, seen, alone))
    place[best] = np.arange(len(best))
    held = place[term] >= 0
    of, term = of[held], place[term[held]]
    rng = np.random.default_rng(7)
    bias, weights, factors = np.zeros(1), np.zeros(len(best) + 1), rng.normal(0, 0.05, (len(best) + 1, FACTORS))
    bias[0] = np.log(positive / (n - positive))
    values = [bias, weights, factors]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    parts = -(-n // BATCH)
    chosen = [of % parts == part for part in range(parts)]
    batches = [(toxic[part::parts], of[held] // parts, term[held]) for part, held in enumerate(chosen)]
    for step in range(1, steps + 1):  # Adam over batches of the chosen texts, with shrinking steps
        toxic, of, term = batches[step % parts]
        n, pace = len(toxic), rate * (1 - step / (steps + 1))
        margin, total = _margins(bias[0], weights, factors, of, term, n)
        wrong = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) / n
        w = np.bincount(term, wrong[of], len(weights))
        f = np.stack([np.bincount(term, wrong[of] * total[of, k], len(weights)) for k in range(FACTORS)], 1)
        slopes = [np.array([wrong.sum()]), w + decay * weights, f - w[:, None] * factors + decay * factors]
        for v, m, s, g in zip(values, means, squares, slopes):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(place, float(bias[0]), weights, factors)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", cleared: bool = False) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every whole text. Null is
    an empty text; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        score = shared.value.score(data, offsets)
        return [score, (score >= 0.5).astype(np.int32)]

    return add_columns(docs, "score double, predicted int", run, text, cleared)
