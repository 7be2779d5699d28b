"""Conversions between ML vectors and arrays, and slot access."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def convert_vectors(df: DataFrame, col: str, to: str) -> DataFrame:
    """Convert column ``col`` to ``'array'`` (array<double>) or ``'vector'`` (dense ML vector).

    Dense and sparse vectors both convert; any other column type raises.
    """
    kind = df.schema[col].dataType
    if to == "array":
        if isinstance(kind, VectorUDT):
            return df.withColumn(col, vector_to_array(F.col(col)))
        if isinstance(kind, T.ArrayType):
            return df.withColumn(col, F.col(col).cast("array<double>"))
    elif to == "vector":
        if isinstance(kind, VectorUDT):
            return df
        if isinstance(kind, T.ArrayType):
            return df.withColumn(col, array_to_vector(F.col(col).cast("array<double>")))
    raise TypeError(f"cannot convert {col} of type {kind.simpleString()} to {to}")


def slot(col: str, index: int) -> F.Column:
    """Slot ``index`` of a vector or array column, as a double."""
    return vector_to_array(F.col(col))[index]
