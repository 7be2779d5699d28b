"""Column expressions shared by the jobs. All are built-in Spark SQL functions,
so they stay inside whole-stage code generation and run on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters and digits; everything else separates words.
_NOT_WORD = r"[^\p{L}\p{N}]+"
_MICROS_PER_DAY = 86_400_000_000


def clean_category(col: Column | str) -> Column:
    """Trim blanks and lower-case a category; '?' and the empty string become null."""
    c = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when((c == F.lit("?")) | (c == F.lit("")), F.lit(None).cast("string")).otherwise(c)


def clean_income(col: Column | str) -> Column:
    """Trim, drop one trailing '.', upper-case; anything but '<=50K' or '>50K' becomes null."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    c = F.upper(F.regexp_replace(c, r"\.\z", ""))
    return F.when(c.isin("<=50K", ">50K"), c)


def md5_bucket(seed: int | str, *cols: Column | str, buckets: int = 10000) -> Column:
    """Repeatable bucket of a key: the first 8 hex digits of MD5 of
    ``'<seed>:<col1>:<col2>...'`` read as an unsigned integer, modulo ``buckets``.

    It depends on nothing but the key, so the split is the same under any
    partitioning, row order or cluster size.
    """
    parts = [F.lit(str(seed))] + [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    text = F.concat_ws(":", *parts)
    hex8 = F.substring(F.md5(text), 1, 8)
    return (F.conv(hex8, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def words(col: Column | str) -> Column:
    """Lower-cased words of a text: maximal runs of Unicode letters and digits.

    Null text gives null; text without words gives an empty array.
    """
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    return F.array_remove(F.split(c, _NOT_WORD), "")


def space_tokens(col: Column | str) -> Column:
    """Split at every single space (U+0020) and nothing else; keeps empty tokens."""
    return F.split(F.col(col) if isinstance(col, str) else col, " ", -1)


def utc_day(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def vector_item(col: Column | str, index: int) -> Column:
    """Slot ``index`` of an ML vector column, as a double."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col) if isinstance(col, str) else col).getItem(index)
