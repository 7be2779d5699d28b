"""Sums of numpy arrays over all rows of a table, for learners that need a few numbers a pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MERGES = 16


def total(table: DataFrame, compute: Callable[[np.ndarray], np.ndarray], length: int) -> np.ndarray:
    """The sum of ``compute(rows)`` over all batches of rows. ``table`` has numeric columns only, and
    ``compute`` gets them as the columns of a matrix and returns ``length`` numbers. Tasks add up
    their own rows and are then added up in ``_MERGES`` groups, so few arrays reach the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(length)
        for batch in batches:
            if len(batch):
                out += compute(np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns]))
        yield pa.RecordBatch.from_arrays([pa.array([out.tolist()], pa.list_(pa.float64()))], names=["sums"])

    def merge(parts: pa.Table) -> pa.Table:
        sums = parts.column("sums").combine_chunks().flatten().to_numpy().reshape(-1, length).sum(0)
        return pa.table({"sums": pa.array([sums.tolist()], pa.list_(pa.float64()))})

    parts = table.mapInArrow(add, "sums array<double>").groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGES)).alias("part"))
    return sum((np.array(r["sums"]) for r in parts.applyInArrow(merge, "sums array<double>").collect()), np.zeros(length))
