"""Quality rules for texts, and verdicts on the hosts they come from.

A text fails if it has fewer than 50 words, or if more than half of them stand in three-word
sequences that the text repeats. Hosts are also held to account for texts with more than one
symbol to ten words, or with over three tenths of their lines repeated; such a text does not
fail by that alone. The failures of each host give its failure rate, shrunk
towards that of all hosts by a beta prior fitted to how the rates vary between hosts: a host
with few texts is judged by the others' rate, one with many by its own. All texts of a host
whose shrunk rate is over the limit are rejected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.text import SPACE, HashIndex, add_columns, mix, owners, span_hashes, spans, sums_by_text
from sparkmill.workspace import cut_lineage

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_OPENS = np.arange(256) & 0xC0 != 0x80  # the first byte of a character in UTF-8
_NOT_LINE = np.arange(256) == ord("\n")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    if not len(keys):
        return np.zeros(0, bool)
    ordered = np.sort(keys)
    return HashIndex(np.unique(ordered[1:][ordered[1:] == ordered[:-1]])).find(keys) >= 0


def text_measures(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The words, characters in words, symbols, repeated lines, repeated words and lines of texts."""
    starts, ends, first = spans(data, offsets)
    solid = ~SPACE[data]
    count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
    words, of = np.diff(first), owners(first)
    own = mix(np.arange(1, len(offsets) + 1, dtype=np.uint64))  # sets each text's keys apart

    again = np.zeros(len(starts) + 2, bool)
    if len(starts) > 2:
        h = span_hashes(data, starts, ends)
        whole = of[2:] == of[:-2]
        keys = mix(h[:-2] + np.uint64(3) * mix(h[1:-1] + np.uint64(5) * h[2:])) ^ own[of[:-2]]
        at = np.flatnonzero(whole)[_repeated(keys[whole])]
        for place in range(3):
            again[at + place] = True

    line, end, first_line = spans(data, offsets, _NOT_LINE)
    inked = np.concatenate([[0], np.cumsum(solid)])
    full = inked[end] > inked[line]
    line_of = owners(first_line)[full]
    _, new = np.unique(span_hashes(data, line[full], end[full]) ^ own[line_of], return_index=True)
    lines = np.bincount(line_of, minlength=len(words))
    return [words, count(solid & _OPENS[data]), count(_SYMBOLS[data]),
            lines - np.bincount(line_of[new], minlength=len(words)),
            sums_by_text(again[:len(starts)].astype(np.int64), first), lines]


def with_measures(docs: DataFrame, text: str = "text", cleared: bool = False) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``n_lines`` and ``base_failed`` to every row. A null or empty text has no words and fails."""
    measured = add_columns(docs.drop("base_failed"), "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                           "n_repeat_words long, n_lines long", text_measures, text, cleared)
    return measured.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))


def host_rates(docs: DataFrame, host: str, failed: str = "base_failed") -> DataFrame:
    """``host, texts, failures, rate``: every host's shrunk failure rate. The prior's mean and
    strength come from the moments of the hosts' own rates."""
    hosts = cut_lineage(docs.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
                        .agg(F.count("*").alias("texts"), F.sum(F.col(failed).cast("long")).alias("failures")))
    n, texts, failures = hosts.agg(F.count("*"), F.sum("texts"), F.sum("failures")).first()
    mean = (failures or 0) / (texts or 1)
    rate = F.col("failures") / F.col("texts")
    spread, chance = hosts.agg(F.avg((rate - mean) ** 2), F.avg(mean * (1 - mean) / F.col("texts"))).first()
    between = max((spread or 0) - (chance or 0), 1e-6)  # what chance alone doesn't explain
    strength = max(mean * (1 - mean) / between - 1, 1.0)
    return hosts.withColumn("rate", (F.col("failures") + mean * strength) / (F.col("texts") + strength))


def with_verdicts(measured: DataFrame, host: str, limit: float = 0.5) -> DataFrame:
    """Add ``host_rate`` and ``kept`` to rows from ``with_measures``. A row without a host is
    judged by its own text alone."""
    failed = F.expr("base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * n_lines")
    rates = host_rates(measured.select(host, failed.alias("_failed")), host, "_failed").select("host", F.col("rate").alias("host_rate"))
    rows = measured.drop("host_rate", "kept")
    return (rows.join(rates, rows[host] == rates["host"], "left").drop(rates["host"])
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= limit)))
