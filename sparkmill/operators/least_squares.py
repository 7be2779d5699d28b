"""Penalised least squares on many features, for any number of penalties from one pass.

All that such fits need is how the columns vary together: their number of rows, means and
products of deviations. These merge exactly, so every task sums up its own rows, and errors on
other rows follow from the sums of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MERGES = 16


@dataclass
class Moments:
    """Rows, means of the columns, and sums of products of their deviations from the means."""

    rows: int
    means: np.ndarray
    products: np.ndarray

    def merged(self, other: Moments) -> Moments:
        rows = self.rows + other.rows
        apart = other.means - self.means
        shared = np.outer(apart, apart) * (self.rows * other.rows / max(rows, 1))
        return Moments(rows, self.means + apart * (other.rows / max(rows, 1)), self.products + other.products + shared)

    @classmethod
    def of(cls, values: np.ndarray) -> Moments:
        means = values.mean(axis=0)
        return cls(len(values), means, (values - means).T @ (values - means))


def moments(table: DataFrame, values: str = "values", side: str = "side") -> dict[str, Moments]:
    """The moments of an array column for every value of ``side``, of which there are few. Rows
    with a null in the array don't count."""
    names = ["side", "rows", "means", "products"]

    def table_of(found: dict[str, Moments]) -> pa.RecordBatch:
        flat = lambda get: pa.array([get(m).ravel().tolist() for m in found.values()], pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([m.rows for m in found.values()], pa.int64()),
                                           flat(lambda m: m.means), flat(lambda m: m.products)], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Moments] = {}
        for batch in batches:
            matrix = batch.column("values").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) if len(batch) else np.zeros((0, 0))
            sides = np.array(batch.column("side").to_pylist(), object)
            for name in dict.fromkeys(sides):
                more = Moments.of(matrix[sides == name])
                found[name] = found[name].merged(more) if name in found else more
        yield table_of(found)

    def merge(parts: pa.Table) -> pa.Table:
        found: dict[str, Moments] = {}
        for name, more in _read(parts.to_pylist()):
            found[name] = found[name].merged(more) if name in found else more
        return pa.Table.from_batches([table_of(found)])

    schema = "side string, rows long, means array<double>, products array<double>"
    whole = table.select(F.col(side).cast("string").alias("side"), F.col(values).cast("array<double>").alias("values")) \
                 .where(F.col("side").isNotNull() & F.forall("values", lambda x: x.isNotNull()))
    parts = whole.mapInArrow(count, schema).groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGES)).alias("part")).applyInArrow(merge, schema)
    out: dict[str, Moments] = {}
    for name, more in _read(r.asDict() for r in parts.collect()):  # one matrix for each side and merge
        out[name] = out[name].merged(more) if name in out else more
    return out


def _read(rows) -> Iterator[tuple[str, Moments]]:
    for r in rows:
        width = len(r["means"])
        yield r["side"], Moments(r["rows"], np.array(r["means"]), np.array(r["products"]).reshape(width, width))


def penalised_fit(seen: Moments, penalty: float = 0.0) -> tuple[float, np.ndarray]:
    """Intercept and coefficients of the last column on all others.

    They minimise the mean squared error + penalty / s * sum of (coefficient * d)^2, where s and
    d are the population standard deviations of the last column and of the feature. Features
    that don't vary get 0. Of equally good solutions the one of least length is taken.
    """
    varying = np.sqrt(np.diag(seen.products) / seen.rows)
    # rounding leaves a little of a column that doesn't vary
    varying[varying <= 1e-12 * np.abs(seen.means)] = 0
    out, label = np.zeros(len(varying) - 1), varying[-1]
    used = np.flatnonzero(varying[:-1])
    if label and len(used):
        d = varying[used]
        shared = seen.products[np.ix_(used, used)] / seen.rows / np.outer(d, d)
        with_label = seen.products[used, -1] / seen.rows / d
        out[used] = np.linalg.lstsq(shared + penalty / label * np.eye(len(used)), with_label, rcond=1e-12)[0] / d
    return float(seen.means[-1] - out @ seen.means[:-1]), out


def root_mean_squared_error(seen: Moments, intercept: float, coefficients: np.ndarray) -> float:
    """The error of a fit on the rows that ``seen`` sums up."""
    weights = np.append(-coefficients, 1.0)
    bias = weights @ seen.means - intercept
    return float(np.sqrt(max(weights @ seen.products @ weights / seen.rows, 0.0) + bias ** 2))
