"""Nearest neighbours against brute force, on made-up points."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sparkmill.operators import knn

SCHEMA = "id long, x double, y double, label string"


def _points(n, seed):
    """A dense cluster, a wide one, a point shared by a third of the rows, and far outliers."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        kind = i % 6
        if kind < 2:
            x, y = 5.0, 5.0
        elif kind < 4:
            x, y = rnd.gauss(0, 0.01), rnd.gauss(0, 0.01)
        else:
            x, y = rnd.uniform(-50, 50), rnd.uniform(-50, 50)
        rows.append((i, x, y, rnd.choice("ab")))
    return rows + [(n, 1e7, -1e7, "a"), (n + 1, -3e6, 0.0, "b")]


def _nearest(train, q, k):
    return [i for _, i in sorted(((q[1] - x) * (q[1] - x) + (q[2] - y) * (q[2] - y), i)
                                 for i, x, y, _ in train if x is not None)[:k]]


def test_equals_brute_force_for_clusters_ties_and_outliers(spark):
    train = _points(600, 1) + [(9000, None, 1.0, "a")]
    asked = _points(60, 2) + [(5000, 1e9, 1e9, "a"), (5001, 40.0, -1e8, "a")]
    out = knn.knn_classify(spark.createDataFrame(train, SCHEMA), spark.createDataFrame(asked, SCHEMA),
                           "id", "label", ["x", "y"], k=5)
    got = {r["id"]: r["neighbour_ids"] for r in out.collect()}
    assert got == {q[0]: _nearest(train, q, 5) for q in asked}


def test_missing_features_and_empty_training_give_no_neighbours(spark):
    asked = spark.createDataFrame([(1, None, 0.0, "a"), (2, 0.0, 0.0, "a")], SCHEMA)
    train = spark.createDataFrame([(7, 1.0, 1.0, "b")], SCHEMA)
    got = {r["id"]: (r["prediction"], r["neighbour_ids"]) for r in
           knn.knn_classify(train, asked, "id", "label", ["x", "y"]).collect()}
    assert got == {1: (None, []), 2: ("b", [7])}
    empty = knn.knn_classify(train.limit(0), asked, "id", "label", ["x", "y"]).collect()
    assert [(r["prediction"], r["neighbour_ids"]) for r in empty] == [(None, []), (None, [])]


def test_candidates_stay_flat_as_the_training_rows_grow(spark):
    queries = spark.createDataFrame([([i * 0.5, (i * 37 % 200) * 0.5],) for i in range(200)], "q array<double>")
    pairs = []
    for n in (3_000, 30_000):
        train = spark.range(n).select("id", (F.rand(1) * 100).alias("x"), (F.rand(2) * 100).alias("y"), F.lit("a").alias("label"))
        leaves, levels = knn.fit_grid(knn.train_points(train, "id", "label", ["x", "y"], 5), 2)
        limits = queries.withColumn("limit", F.lit(3e4 / n))
        pairs.append([knn.candidates(leaves, levels, queries, 2, wanted=5).count(),
                      knn.candidates(leaves, levels, limits, 2).count()])
    assert all(large < 2 * small for small, large in zip(*pairs))
