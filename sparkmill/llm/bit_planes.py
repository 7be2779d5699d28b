"""Whole-number vectors as bit planes.

Components are scaled and rounded down to whole numbers. Plane j of a vector holds bit j of
every component, eight components to a byte; the last plane counts negatively, as in two's
complement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType


class Shape(NamedTuple):
    """How many planes vectors have, and how many bytes each plane."""

    planes: int
    bytes: int


def is_whole(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(finite, F.lit(False))


def pack(values: np.ndarray, shape: Shape) -> np.ndarray:
    """The planes (rows x planes x bytes) of whole numbers (rows x components)."""
    out = np.zeros((len(values), *shape), np.uint8)
    for plane in range(shape.planes):
        bits = np.packbits((values >> plane & 1).astype(np.uint8), axis=1, bitorder="little")
        out[:, plane, :bits.shape[1]] = bits
    return out


def unpack(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that ``pack`` was given, with zeros up to full bytes."""
    count = planes.shape[1]
    out = np.zeros((len(planes), 8 * planes.shape[2]), np.int64)
    for plane in range(count):
        bits = np.unpackbits(planes[:, plane], axis=1, bitorder="little").astype(np.int64)
        out += bits * weight(plane, count)
    return out


def weight(plane: int, count: int) -> int:
    """What a set bit of a plane counts."""
    return -(1 << plane) if plane == count - 1 else 1 << plane


def planes_of(column: pa.Array, shape: Shape) -> np.ndarray:
    """The planes that a binary column holds."""
    raw = b"".join(column.to_pylist())
    return np.frombuffer(raw, np.uint8).reshape(len(column), *shape)


def with_planes(rows: DataFrame, vector: str, scale: int) -> tuple[DataFrame, Shape]:
    """``rows`` with ``planes`` (binary) in place of ``vector``, whose rows must pass
    ``is_whole``. Shorter vectors are filled up with zeros. Fails if products of two vectors
    might not fit in 64 bits."""
    x = F.col(vector)
    most, least, length = rows.agg(F.max(F.array_max(x)), F.min(F.array_min(x)), F.max(F.size(x))).first()
    ends = [math.floor(scale * float(end or 0)) for end in (most, least)]
    shape = Shape(1 + max((end if end >= 0 else ~end).bit_length() for end in ends), -(-(length or 1) // 8))
    if 2 * shape.planes + (8 * shape.bytes).bit_length() > 62:
        raise ValueError(f"components of {vector!r} are too large for exact 64-bit products")
    kept = [f for f in rows.schema.fields if f.name != vector]
    schema = StructType([*kept, StructField("planes", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(vector)
            lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            values = np.zeros((len(lengths), 8 * shape.bytes), np.int64)
            inside = np.arange(8 * shape.bytes) < lengths[:, None]
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            values[inside] = np.floor(scale * flat).astype(np.int64)
            packed = pack(values, shape).reshape(len(values), -1)
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([p.tobytes() for p in packed], pa.binary())], names=schema.names)

    return rows.mapInArrow(run, schema), shape
