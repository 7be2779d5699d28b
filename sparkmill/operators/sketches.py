"""Mergeable heavy-hitter summaries (Misra-Gries) for bounded-memory frequency counts.

Each task streams its Arrow batches through a summary of at most ``m``
counters: after every batch the counts are merged and, if more than ``m``
keys remain, the (m+1)-th largest count is subtracted from all and the
non-positive ones dropped. Summaries of different tasks merge the same way
(Agarwal et al., "Mergeable summaries", 2012), so every reported count
undercounts its key by at most N / (m + 1), where N is the number of items,
and any key more frequent than that is present.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reduce(counts: pd.Series, m: int) -> pd.Series:
    if len(counts) <= m:
        return counts
    cut = counts.nlargest(m + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def misra_gries(df: DataFrame, key: str, m: int = 10000) -> DataFrame:
    """Approximate counts ``(key, count)`` of the values of ``key``, at most ``m`` per task."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[key].value_counts()
            summary = _reduce(summary.add(counts, fill_value=0).astype("int64"), m)
        yield pd.DataFrame({key: summary.index.astype(object), "count": summary.values.astype("int64")})

    key_type = df.schema[key].dataType.simpleString()
    partial = df.select(key).where(F.col(key).isNotNull()).mapInPandas(summarise, f"{key} {key_type}, count long")
    merged = partial.groupBy(key).agg(F.sum("count").alias("count"))
    return merged


def top_k_heavy(df: DataFrame, key: str, k: int, m: int = 10000) -> DataFrame:
    """The ``k`` keys with the largest merged summary counts, ranked 1..k (ties by key).

    Only the top ``k`` rows of the merged summaries are ranked, via a
    distributed top-k (``orderBy().limit()``), so no task sees the whole summary.
    """
    from pyspark.sql import Window

    merged = misra_gries(df, key, m)
    top = merged.orderBy(F.col("count").desc(), F.col(key)).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, F.col("count").alias("approx"))
