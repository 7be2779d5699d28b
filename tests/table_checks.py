"""DuckDB views of the test tables, and comparison of Spark results with SQL over them."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["census", "metro_prices", "skill_lines", "movies", "movie_ratings", "posts", "opinion_lexicon",
          "measurements"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str, digits: int = 6):
    """The Spark result and the DuckDB statement hold the same rows (any order), with
    the same column names; doubles are compared after rounding."""
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == cols, (df.columns, cols)
    got, want = rows_of_spark(df, digits), rows_of_duck(con, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    mismatch = [(a, b) for a, b in zip(got, want) if a != b]
    assert not mismatch, mismatch[:5]
