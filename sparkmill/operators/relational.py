"""Small relational helpers: projections, SQL over named tables and ordered previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def project(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Model columns followed by the original columns to carry along (no duplicates)."""
    seen = []
    for c in list(cols) + list(keep):
        if c not in seen:
            seen.append(c)
    return df.select(*seen)


def sql_query(spark: SparkSession, text: str) -> DataFrame:
    """Run SQL over the session's named tables (see ``sources.files.register_table``)."""
    return spark.sql(text)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a distributed top-n, not a full sort)."""
    if order_by:
        return df.orderBy(*[F.col(c) for c in order_by]).limit(n)
    return df.limit(n)
