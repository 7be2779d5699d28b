"""Scores texts by prediction by partial matching over bytes.

A trie of byte contexts is counted on training texts. A byte is predicted from its longest
known context; where it never followed that context, an escape leads to the next shorter
one, in which the bytes that the longer one knows are left out, as they would have been
predicted there. The escape takes as much weight as the context has different successors.

No n-gram is left out, however rare. What a byte adds to a score depends on its n-gram of full
length alone, so each distinct one in the texts to score is worked out once. For that the
n-grams are dealt out by the three bytes before the newest: all longer contexts that one of
them needs are then in one place, at most 2^24 n-grams for six bytes. The counts of up to three
bytes, at most 2^24 as well, are sent to every task.

A base score from word frequencies stands beside it. For both scores the most frequent n-grams
and words, at most ``NODES`` of each, are looked up in a broadcast table, all others by a
shuffled join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.grams import (BackoffModel, codes, columns, ended, gram_counts, missing, most_frequent,
                                 whole_places)
from sparkmill.llm.text import (LOWER, SPACE, HashIndex, add_columns, owners, span_hashes, spans, sums_by_text,
                                text_blocks)
from sparkmill.workspace import cut_lineage

NODES = 1 << 21
CONTEXT = 5
_SHORT = 3
_PLAIN = np.where(SPACE, 0x20, LOWER).astype(np.uint8)


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words in lower case with one blank between, and an end."""
    starts, _, first = spans(data, offsets)
    keep = ~SPACE[data]
    follows = np.ones(len(starts), bool)
    follows[first[:-1][first[:-1] < first[1:]]] = False
    keep[starts[follows] - 1] = True
    return ended(_PLAIN[data[keep]], np.concatenate([[0], np.cumsum(keep)])[offsets])


def train(docs: DataFrame, text: str = "text", context: int = CONTEXT) -> BackoffModel:
    """The model of all contexts of up to ``context`` bytes, held in memory. ``score`` needs no
    such model and takes training texts of any size."""
    code, n = columns(gram_counts(docs, context + 1, plain, text))
    return _with_escapes(_levels(code.view(np.uint64), n, 1, context + 1))


def _levels(code: np.ndarray, n: np.ndarray, shortest: int, longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of each length that the given ones end with, and how often they occur."""
    levels = []
    for k in range(longest, shortest - 1, -1):
        code, of = np.unique(code & np.uint64((1 << 8 * k) - 1), return_inverse=True)
        n = np.bincount(of, n, len(code))
        levels.append((code, n))
    return levels[::-1]


def _with_escapes(levels: list[tuple[np.ndarray, np.ndarray]]) -> BackoffModel:
    """Escape weights and symbol exclusion, worked out for every context of the trie."""
    grams, contexts, above = [], [], None
    for k, (code, n) in enumerate(levels):  # n-grams of k + 1 bytes: a context of k and its next byte
        context, of = np.unique(code >> np.uint64(8), return_inverse=True)
        kinds, times = np.bincount(of, minlength=len(context)), np.bincount(of, n, len(context))
        weight = times + kinds
        escape = np.log10(kinds / weight)
        grams.append((code, np.log10(n / weight[of])))
        if above is None:
            contexts.append((context, escape, escape))
        else:
            # the next shorter context without the bytes that this one knows
            parent = above["contexts"].find(context & np.uint64((1 << 8 * (k - 1)) - 1))
            same = above["n"][above["grams"].find(code & np.uint64((1 << 8 * k) - 1))]
            others = above["kinds"][parent] - kinds
            left = above["times"][parent] - np.bincount(of, same, len(context)) + others
            with np.errstate(divide="ignore", invalid="ignore"):
                found = np.where(left > 0, escape + np.log10(above["weight"][parent] / left), 0.0)
                missed = escape + np.where(others > 0, np.log10(others / left), 0.0) - above["escape"][parent]
            contexts.append((context, found, missed))
        above = {"contexts": HashIndex(context), "grams": HashIndex(code), "n": n, "times": times, "kinds": kinds,
                 "weight": weight, "escape": escape}
    return BackoffModel(grams, contexts, -float(np.log10(max(1, 256 - len(levels[0][0])))))


def gram_scores(docs: DataFrame, train_on: DataFrame, text: str = "text", context: int = CONTEXT) -> DataFrame:
    """``code, times, logp``: every n-gram of ``context`` + 1 bytes in ``docs``, how often it
    occurs there, and the log10 probability of its newest byte by the texts of ``train_on``."""
    length = context + 1
    short = min(_SHORT, length)
    known = cut_lineage(gram_counts(train_on, length, plain, text))
    code, n = columns(known.groupBy(F.col("code").bitwiseAND(F.lit((1 << 8 * short) - 1)).alias("code"))
                       .agg(F.sum("n").alias("n")))
    shared = docs.sparkSession.sparkContext.broadcast(_levels(code.view(np.uint64), n, 1, short))

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, code, n, asked in whole_places(batches):
            code = code.view(np.uint64)
            longer = _levels(code[~asked], n[~asked], short + 1, length)
            wanted = code[asked]
            yield pa.RecordBatch.from_arrays(
                [pa.array(wanted.view(np.int64)), pa.array(n[asked]),
                 pa.array(_with_escapes(shared.value + longer).last_byte(wanted))], names=["code", "times", "logp"])

    place = F.shiftright("code", 8).bitwiseAND(F.lit((1 << 8 * _SHORT) - 1)).alias("place")
    rows = (known.select(place, "code", "n", F.lit(False).alias("asked"))
            .union(gram_counts(docs, length, plain, text).select(place, "code", "n", F.lit(True))))
    return (rows.repartition("place").sortWithinPartitions("place")
            .mapInArrow(work_out, "code long, times long, logp double"))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: how often each word occurs, as a 64-bit hash of its lower-case form."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [span_hashes(d, *spans(d, o)[:2], LOWER) for _, d, o in text_blocks(batch, text)]
            words, n = np.unique(np.concatenate(hashes or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, train_on: DataFrame, key: str = "doc_id", text: str = "text", context: int = CONTEXT,
          nodes: int = NODES) -> DataFrame:
    """Learn from the texts of ``train_on`` and score those of ``docs``: one row per ``key``.
    Rows that share a key are scored together.

    Returns ``key``; ``n_tokens`` (words and one end); ``n_known``, those seen in training;
    ``train_tokens``; ``base_score``, the log10 probability of the text by smoothed token
    frequencies; and ``score``, its log10 probability by the byte model. An empty or null
    text is a lone end.
    """
    spark = docs.sparkSession
    grams = cut_lineage(gram_scores(docs, train_on, text, context))
    least = most_frequent(grams, "times", nodes)
    code, logp = columns(grams.where(F.col("times") >= least).select("code", "logp"))
    model = spark.sparkContext.broadcast((HashIndex(code.view(np.uint64)), np.append(logp, 0.0)))
    counts = cut_lineage(word_counts(train_on, text))
    ends = train_on.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = words + ends, distinct + (ends > 0)
    below = float(np.log10(total + 0.1 * (kinds + 1)))
    hot = counts.where(F.col("n") * nodes >= words).toPandas()
    frequent = spark.sparkContext.broadcast((HashIndex(hot["word"].to_numpy(np.int64).view(np.uint64)),
                                             np.append(np.log10(hot["n"].to_numpy(np.float64) + 0.1), 0.0)))
    end = float(np.log10(ends + 0.1))

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        starts, ends_, first = spans(data, offsets)
        index, logs = frequent.value
        at = index.find(span_hashes(data, starts, ends_, LOWER))
        n = np.diff(first) + 1
        stream, parts = plain(data, offsets)
        known, logp = model.value
        return [n, sums_by_text((at >= 0).astype(np.int64), first) + (ends > 0),
                sums_by_text(logs[at], first) + end - n * below,
                sums_by_text(logp[known.find(codes(stream, parts, context + 1))], parts)]

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text):
                starts, ends_, first = spans(data, offsets)
                yield _left_over(rows.column(key), False, frequent.value[0],
                                 span_hashes(data, starts, ends_, LOWER), owners(first))
                if least:  # else every n-gram is in the broadcast table
                    stream, parts = plain(data, offsets)
                    yield _left_over(rows.column(key), True, model.value[0], codes(stream, parts, context + 1),
                                     owners(parts))

    scored = add_columns(docs.select(key, text), "n_tokens long, n_known long, base_score double, score double",
                         measure, text, cleared=True)
    scored = scored.groupBy(key).agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
    seen = (counts.where(F.col("n") * nodes < words)
            .select(F.lit(False).alias("gram"), F.col("word").alias("code"), F.log10(F.col("n") + 0.1).alias("logp"))
            .union(grams.where(F.col("times") < least).select(F.lit(True), "code", "logp")))
    here = F.col("n") * F.coalesce("logp", F.lit(-1.0))  # an unknown word counts as a tenth
    tail = (docs.select(key, text).mapInArrow(rare, "key long, gram boolean, code long, n long")
            .join(seen, ["gram", "code"], "left").groupBy("key")
            .agg(F.sum(F.when(~F.col("gram") & F.col("logp").isNotNull(), F.col("n")).otherwise(0)).alias("known"),
                 F.sum(F.when(~F.col("gram"), here).otherwise(0.0)).alias("more"),
                 F.sum(F.when(F.col("gram"), here).otherwise(0.0)).alias("rest")))
    return (scored.join(tail, scored[key].eqNullSafe(tail["key"]), "left")
            .select(key, "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
                    (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score")))


def _left_over(keys: pa.Array, gram: bool, index: HashIndex, values: np.ndarray, of: np.ndarray) -> pa.RecordBatch:
    """How often each text holds each value that ``index`` doesn't."""
    of, values, n = missing(index, values, of)
    return pa.RecordBatch.from_arrays([keys.take(pa.array(of)), pa.array(np.full(len(of), gram)), pa.array(values.view(np.int64)),
                                       pa.array(n)], names=["key", "gram", "code", "n"])
