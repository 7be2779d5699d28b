"""Sources, sinks and small relational helpers: exact round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from sparkmill.functions.vectors import convert_vectors
from sparkmill.operators import metrics
from sparkmill.operators.relational import preview, project, sql_query
from sparkmill.sources.files import export_table, materialize, read_csv, read_text, register_table


def test_export_and_read_back(spark):
    folder = tempfile.mkdtemp(prefix="sparkmill-export-")
    df = spark.createDataFrame(
        [(1, Vectors.dense([1.0, 2.0]), "a"), (2, Vectors.sparse(2, [1], [3.0]), None)], ["id", "v", "s"])
    path = export_table(df, os.path.join(folder, "p"), "parquet")
    back = spark.read.parquet(path).orderBy("id").collect()
    assert [r["v"] for r in back] == [[1.0, 2.0], [0.0, 3.0]]
    csv_path = export_table(df.select("id", "s"), os.path.join(folder, "c"), "csv")
    again = read_csv(spark, csv_path).orderBy("id").collect()
    assert [(r["id"], r["s"]) for r in again] == [(1, "a"), (2, None)]
    with pytest.raises(Exception):
        export_table(df, path, "parquet")


def test_text_lines_and_views(spark):
    folder = tempfile.mkdtemp(prefix="sparkmill-text-")
    path = os.path.join(folder, "lines.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("html css\n\nC++  日本語\n")
    lines = read_text(spark, path)
    assert [r["value"] for r in lines.collect()] == ["html css", "", "C++  日本語"]
    register_table(lines, "made_up_lines")
    assert sql_query(spark, "SELECT count(*) AS n FROM made_up_lines").first()["n"] == 3
    cached = materialize(lines)
    assert cached.is_cached
    cached.unpersist()


def test_project_preview_and_vectors(spark):
    df = spark.createDataFrame([(3, 1.0, "x"), (1, 2.0, "y"), (2, 3.0, "z")], "id int, a double, s string")
    assert project(df, ["a", "id"], keep=["id", "s"]).columns == ["a", "id", "s"]
    assert [r["id"] for r in preview(df, 2, ["id"]).collect()] == [1, 2]
    arr = df.select(F.array("a", "a").alias("v"))
    vec = convert_vectors(arr, "v", "vector")
    assert convert_vectors(vec, "v", "array").first()["v"] == [1.0, 1.0]
    with pytest.raises(TypeError):
        convert_vectors(df, "s", "vector")


def test_wssse_of_five_points(spark):
    pts = [(44.0, 0.0, 0.0), (47.0, 0.0, 1.0), (27.0, 1.0, 0.0), (29.0, 1.0, 1.0), (30.0, 0.0, 0.0)]
    df = spark.createDataFrame([([*p],) for p in pts], "features array<double>")
    centres = [[45.5, 0.0, 0.5], [86 / 3, 2 / 3, 1 / 3]]
    assert metrics.wssse(df, centres) == pytest.approx(11.0)
