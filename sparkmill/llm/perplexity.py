"""Rejects low-quality texts by their perplexity under a model of trusted texts.

The model is an interpolated n-gram model over bytes with modified Kneser-Ney smoothing:
shorter contexts count in how many different places a byte follows, and each count is
discounted by one of three amounts, estimated from how many n-grams occur once to four
times.

No n-gram is left out, however rare. What a byte adds to a perplexity depends on its n-gram of
full length alone, so each distinct one in the texts to judge is worked out once. For that the
n-grams are dealt out by the two bytes before the newest: all longer contexts that one of them
needs are then in one place, at most 2^24 n-grams for five bytes. The counts of one and two
bytes, at most 2^16, are sent to every task. Texts look up the most frequent n-grams, at most
``NODES``, in a broadcast table and all others by a shuffled join.

A text is rejected if its perplexity exceeds a quantile of that of trusted texts in its language.
One trusted text in a hundred lies above it. With one in a thousand the limit is set by a few odd
texts, and many poor ones pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.grams import (BackoffModel, codes, columns, ended, gram_counts, missing, most_frequent,
                                 whole_places)
from sparkmill.llm.text import HashIndex, add_columns, broadcast_if_small, owners, sums_by_text, text_blocks
from sparkmill.workspace import cut_lineage

LENGTH = 5
QUANTILE = 0.99
NODES = 1 << 21
_SHORT = 2


def _mask(length: int) -> int:
    return (1 << 8 * length) - 1


def _discounts(n1: int | None, n2: int | None, n3: int | None, n4: int | None) -> np.ndarray:
    """What to take off counts of one, two, and three or more, at places 1 to 3. The arguments
    tell how many n-grams occur once to four times."""
    if not (n1 and n2 and n3 and n4):
        return np.array([0.0, 0.5, 0.75, 0.9])  # too few n-grams to estimate from
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *[min(max(d, 0.1), i - 0.1) for i, d in
                            ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]])


def _by_length(code: np.ndarray, n: np.ndarray, longest: int, shortest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The given n-grams, and in how many contexts each shorter one is found; shortest first."""
    levels = [(code, n)]
    for k in range(longest - 1, shortest - 1, -1):
        levels.insert(0, np.unique(levels[0][0] & np.uint64(_mask(k)), return_counts=True))
    return levels


def _smoothed(levels: list[tuple[np.ndarray, np.ndarray]], discounts: list[np.ndarray]) -> BackoffModel:
    """Probabilities of the n-grams of each length, from 1, mixed with those of the next shorter."""
    grams, contexts, below = [], [], None
    for k, ((code, n), discount) in enumerate(zip(levels, discounts)):
        off = discount[np.minimum(n, 3)]
        context, of = np.unique(code >> np.uint64(8), return_inverse=True)
        total = np.bincount(of, n, len(context))
        rest = np.bincount(of, off, len(context)) / total
        shorter = 1 / 256 if below is None else below[1][below[0].find(code & np.uint64(_mask(k)))]
        p = (n - off) / total[of] + rest[of] * shorter
        grams.append((code, np.log10(p)))
        contexts.append((context, np.log10(rest), np.log10(rest)))
        below = HashIndex(code), p
    return BackoffModel(grams, contexts, float(np.log10(1 / 256)))


def train(docs: DataFrame, text: str = "text", length: int = LENGTH) -> BackoffModel:
    """A model of the whole texts of ``docs``, held in memory. Without any, every byte is equally
    likely. ``with_verdict`` needs no such model and takes trusted texts of any size."""
    code, n = columns(gram_counts(docs, length, text=text))
    levels = _by_length(code.view(np.uint64), n, length, 1)
    return _smoothed(levels, [_discounts(*[int((n == i).sum()) for i in (1, 2, 3, 4)]) for _, n in levels])


def gram_scores(docs: DataFrame, train_on: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``code, times, logp``: every n-gram of ``length`` bytes in ``docs``, how often it occurs
    there, and the log10 probability of its newest byte by the texts of ``train_on``."""
    levels = [cut_lineage(gram_counts(train_on, length, text=text))]
    for k in range(length - 1, 0, -1):  # in how many contexts each shorter n-gram is found
        shorter = F.col("code").bitwiseAND(F.lit(_mask(k))).alias("code")
        levels.insert(0, cut_lineage(levels[0].groupBy(shorter).agg(F.count("*").alias("n"))))
    discounts = [_discounts(*level.agg(*[F.sum((F.col("n") == i).cast("long")) for i in (1, 2, 3, 4)]).first()) for level in levels]
    short = min(_SHORT, length - 1)
    common = [(code.view(np.uint64), n) for code, n in map(columns, levels[:short])]
    shared = docs.sparkSession.sparkContext.broadcast((common, discounts))

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, code, n, asked in whole_places(batches):
            code, (common, discounts) = code.view(np.uint64), shared.value
            model = _smoothed(common + _by_length(code[~asked], n[~asked], length, short + 1), discounts)
            yield pa.RecordBatch.from_arrays([pa.array(code[asked].view(np.int64)), pa.array(n[asked]),
                                              pa.array(model.last_byte(code[asked]))], names=["code", "times", "logp"])

    place = F.shiftright("code", 8).bitwiseAND(F.lit(_mask(short))).alias("place")
    rows = (levels[-1].select(place, "code", "n", F.lit(False).alias("asked"))
            .union(gram_counts(docs, length, text=text).select(place, "code", "n", F.lit(True))))
    return (rows.repartition("place").sortWithinPartitions("place")
            .mapInArrow(work_out, "code long, times long, logp double"))


@dataclass
class GramTable:
    """Log probabilities of n-grams of ``length`` bytes: the ``frequent`` ones in every task, and a
    table of the ``rare`` ones if there are any."""

    length: int
    frequent: Broadcast
    rare: DataFrame | None


def gram_table(docs: DataFrame, train_on: DataFrame, text: str = "text", length: int = LENGTH, nodes: int = NODES) -> GramTable:
    """All that is needed to score the texts of ``docs`` by those of ``train_on``."""
    grams = cut_lineage(gram_scores(docs, train_on, text, length))
    least = most_frequent(grams, "times", nodes)
    code, logp = columns(grams.where(F.col("times") >= least).select("code", "logp"))
    frequent = docs.sparkSession.sparkContext.broadcast((HashIndex(code.view(np.uint64)), np.append(logp, 0.0)))
    return GramTable(length, frequent, grams.where(F.col("times") < least).select("code", "logp") if least else None)


def _rare_parts(docs: DataFrame, table: GramTable, text: str) -> DataFrame:
    """``_same, _rest``: what rare n-grams add to the log probability of each text, by its checksum.
    Every text also gives a row without an n-gram, which tells how many copies were added up."""
    frequent, length = table.frequent, table.length

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text):
                stream, parts = ended(data, offsets)
                of, code, n = missing(frequent.value[0], codes(stream, parts, length), owners(parts))
                every = np.arange(len(rows))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("_same").take(pa.array(np.append(of, every))),
                     pa.array(np.append(code.view(np.int64), np.full(len(every), -1))),
                     pa.array(np.append(n, np.ones(len(every), np.int64)))], names=["_same", "code", "n"])

    copies = F.sum((F.col("code") == -1).cast("long"))
    found = docs.select("_same", text).mapInArrow(rare, "_same string, code long, n long").join(table.rare, "code", "left")
    parts = found.groupBy("_same").agg((F.sum(F.col("n") * F.coalesce("logp", F.lit(0.0))) / copies).alias("_rest"))
    return broadcast_if_small(cut_lineage(parts), 1_000_000)  # else the texts have to be shuffled


def with_perplexity(docs: DataFrame, table: GramTable, text: str = "text", cleared: bool = False) -> DataFrame:
    """Add each whole text's ``perplexity`` per byte. A null or empty text is a lone end. ``docs``
    must be among the texts that ``table`` was made for."""
    frequent, length = table.frequent, table.length

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        index, logp = frequent.value
        stream, parts = ended(data, offsets)
        return [sums_by_text(logp[index.find(codes(stream, parts, length))], parts), np.diff(parts)]

    own = docs if table.rare is None else docs.withColumn("_same", F.md5(F.coalesce(text, F.lit(""))))
    scored, total = add_columns(own, "perplexity double, _bytes long", measure, text, cleared), F.col("perplexity")
    if table.rare is not None:
        scored, total = scored.join(_rare_parts(own, table, text), "_same"), total + F.col("_rest")
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -total / F.col("_bytes"))).drop("_same", "_rest", "_bytes")


def with_verdict(docs: DataFrame, trusted_ids: DataFrame, key: str = "doc_id", lang: str = "lang", text: str = "text",
                 quantile: float = QUANTILE, cleared: bool = False, length: int = LENGTH, nodes: int = NODES) -> DataFrame:
    """Learn from the texts whose ``key`` is in ``trusted_ids`` and add ``perplexity``,
    ``max_perplexity`` (the ``quantile`` of trusted texts in the row's language, or of all
    trusted texts if it has none) and ``kept`` to every row. Columns of these names are
    replaced. Without trusted texts nothing can be judged, and every row is kept."""
    ids = broadcast_if_small(trusted_ids.select(F.col(key)).where(F.col(key).isNotNull()).distinct())
    trusted = docs.select(key, lang, text).join(ids, key, "left_semi")
    table = gram_table(docs, trusted, text, length, nodes)
    seen = cut_lineage(with_perplexity(trusted.select(lang, text), table, text, cleared=True))
    at = F.percentile_approx("perplexity", quantile, 10_000)
    overall = seen.agg(at).first()[0]
    limits = broadcast_if_small(seen.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("_lang"))
                                .agg(at.alias("_limit")))
    judged = with_perplexity(docs.drop("max_perplexity", "kept"), table, text, cleared)
    limit = F.coalesce("_limit", F.lit(overall), F.lit(float("inf")))
    return (judged.join(limits, judged[lang] == limits["_lang"], "left").withColumn("max_perplexity", limit)
            .withColumn("kept", F.col("perplexity") <= F.col("max_perplexity")).drop("_lang", "_limit"))
