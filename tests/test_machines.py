"""The kernel machine and the perceptron on data made up for these tests, and large lexicons."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmill.operators import perceptron
from sparkmill.operators.kernel import fit_kernel_machine
from sparkmill.operators.sentiment import score_texts
from sparkmill.plans import measurements


def test_kernel_machine_reaches_the_lowest_loss(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-6, 7, (400, 2)).astype(float)
    y = np.where((x ** 2).sum(1) + rng.normal(0, 4, 400) < 20, 1.0, 0.0)
    table = spark.createDataFrame([(*a, b) for a, b in zip(x.tolist(), y.tolist())], "a double, b double, y double").repartition(5)
    model = fit_kernel_machine(table, "y", ["a", "b"], gamma=0.1, landmarks=200)
    # all points are landmarks here, so this is the kernel machine itself: solve its dual slowly
    sign = 2 * y - 1
    inner = np.exp(-0.1 * ((x[:, None] - x[None]) ** 2).sum(2)) * np.outer(sign, sign)
    duals = np.zeros(400)
    for _ in range(400):  # pairs of rows, as the bias asks the signed duals to sum to zero
        slope = sign * (1 - inner @ duals)
        up, down = ((sign > 0) & (duals < 1)) | ((sign < 0) & (duals > 0)), ((sign > 0) & (duals > 0)) | ((sign < 0) & (duals < 1))
        i, j = np.where(up, slope, -np.inf).argmax(), np.where(down, slope, np.inf).argmin()
        if slope[i] - slope[j] < 1e-3:
            break
        bend = inner[i, i] + inner[j, j] - 2 * sign[i] * sign[j] * inner[i, j]
        room = min(1 - duals[i] if sign[i] > 0 else duals[i], duals[j] if sign[j] > 0 else 1 - duals[j])
        move = min((slope[i] - slope[j]) / max(bend, 1e-9), room)
        duals[i] += sign[i] * move
        duals[j] -= sign[j] * move
    lowest = duals.sum() - duals @ inner @ duals / 2
    short = 1 - sign * (model.mapped(x) @ model.weights + model.bias)
    assert (model.weights ** 2).sum() / 2 + np.maximum(short, 0).sum() == pytest.approx(lowest, rel=0.02)
    scores = table.select("a", "b", model.score().alias("s")).collect()
    assert [r["s"] for r in scores] == pytest.approx((model.mapped(np.array([(r["a"], r["b"]) for r in scores])) @ model.weights + model.bias).tolist())


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_separable_rows_are_learnt_without_error(spark, shards):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 3)) * [1, 100, 0.01] + [5, 0, 0]
    side = (x - [5, 0, 0]) / [1, 100, 0.01] @ [1, -2, 0.5]
    rows = [(*a, float(s > 0)) for a, s in zip(x.tolist(), side) if abs(s) > 0.2]
    table = spark.createDataFrame(rows, "a double, b double, c double, y double").repartition(shards)
    weights, bias = perceptron.fit_mixed_perceptron(table, "y", ["a", "b", "c"], passes=60)
    wrong = table.where((perceptron.margin(weights, bias, ["a", "b", "c"]) > 0) != (F.col("y") == 1.0))
    assert wrong.count() == 0


def test_kernel_machine_is_as_good_as_the_perceptron(spark, sf001):
    rows = measurements.measurement_rows(spark, sf001).persist()
    right = lambda scored: scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0]
    assert right(measurements.kernel_svm_scores(rows)) >= right(measurements.perceptron_scores(rows)) - 0.02


def test_a_large_lexicon_costs_no_planning(spark):
    word = F.concat(F.lit("w"), F.col("id"))
    lexicon = spark.range(50_000).select(word.alias("word"), F.lit(1).alias("sense"), F.lit(0.5).alias("polarity"), F.lit(0.4).alias("subjectivity"),
                                         F.lit(None).cast("double").alias("intensity"))
    start = time.monotonic()
    scored = score_texts(spark.createDataFrame([("W7 and w49999", ), ("none",), (None,)], "text string"), lexicon).collect()
    assert time.monotonic() - start < 30
    assert sorted((r["matches"], r["polarity"]) for r in scored if r["text"]) == [(0, 0.0), (2, 0.5)]
