"""Small hand-checkable cases for the building blocks."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from sparkmill.functions.columns import space_tokens
from sparkmill.operators import metrics
from sparkmill.operators.features import category_dictionary, fit_indexer
from sparkmill.operators.linear import fit_lines


def test_codes_fall_with_frequency_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    codes = {r["value"]: r["code"] for r in category_dictionary(df, ["v"]).collect()}
    assert codes == {"c": 0, "a": 1, "b": 2}
    assert fit_indexer(df, ["v"]).labelsArray[0] == ["c", "a", "b"]


def test_space_tokens_keep_empty_tokens(spark):
    df = spark.createDataFrame([("a  b ",), ("",)], "value string")
    got = [r[0] for r in df.select(space_tokens("value")).collect()]
    assert got == [["a", "", "b", ""], [""]]


def test_lines_with_and_without_penalty(spark):
    df = spark.createDataFrame([(1, 3.0), (1, 3.0), (3, 7.0), (3, 7.0)], "x int, y double")
    rows = {r["reg_param"]: r for r in fit_lines(df, "x", "y", [0.0, 2.0]).collect()}
    assert rows[0.0]["slope"] == pytest.approx(2) and rows[0.0]["intercept"] == pytest.approx(1)
    assert rows[0.0]["rmse"] == pytest.approx(0, abs=1e-12)
    assert rows[2.0]["slope"] == pytest.approx(1) and rows[2.0]["intercept"] == pytest.approx(3)
    assert rows[2.0]["rmse"] == pytest.approx(1)


def test_constant_x_gives_null_slope(spark):
    df = spark.createDataFrame([(5, 1.0), (5, 3.0)], "x int, y double")
    r = fit_lines(df, "x", "y", [0.0]).first()
    assert r["slope"] is None and r["rmse"] is None and r["intercept"] == pytest.approx(2.0)


def test_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([(0.1, 0.0), (0.4, 0.0), (0.4, 1.0), (0.8, 1.0)], "s double, label double")
    assert metrics.binary_auc(df, "s") == pytest.approx(0.875)
    assert metrics.binary_auc(df.where("label = 1"), "s") is None


FIVE = [(44.0, 0.0, 0.0), (47.0, 0.0, 1.0), (27.0, 1.0, 0.0), (29.0, 1.0, 1.0), (30.0, 0.0, 0.0)]


def _points(spark):
    df = spark.createDataFrame([(i,) + p for i, p in enumerate(FIVE)], "record_id long, a double, b double, c double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)


def test_five_point_centres(spark):
    from sparkmill.plans.census_models import fit_bisecting, fit_kmeans

    centres = sorted(tuple(round(x, 2) for x in c) for c in fit_bisecting(_points(spark)).clusterCenters())
    assert centres == [(28.67, 0.67, 0.33), (45.5, 0.0, 0.5)]
    model = fit_kmeans(_points(spark))
    assert model.summary.trainingCost == pytest.approx(11.0)


def test_multinomial_naive_bayes_closed_form(spark):
    from pyspark.ml.classification import NaiveBayes
    import math

    df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(spark.createDataFrame(
        [(0.0, 2.0, 0.0), (0.0, 1.0, 1.0), (1.0, 0.0, 3.0)], "label double, a double, b double"))
    m = NaiveBayes(smoothing=1.0).fit(df)
    assert [math.exp(v) for v in m.pi.toArray()] == pytest.approx([0.6, 0.4])
    theta = [[math.exp(v) for v in row] for row in m.theta.toArray()]
    assert theta[0] == pytest.approx([2 / 3, 1 / 3]) and theta[1] == pytest.approx([0.2, 0.8])


def test_grouped_lines_same_with_and_without_broadcast(spark):
    # made-up points: group 0 holds a third of the rows, group 9 a single row
    import random

    rnd = random.Random(3)
    rows = [(0, float(i), 2.0 * i + rnd.random()) for i in range(300)]
    rows += [(g, float(i), -1.0 * i + g + rnd.random()) for g in range(1, 9) for i in range(75)]
    rows += [(9, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "g int, x double, y double")

    def table(limit):
        out = fit_lines(df, "x", "y", [0.0, 1.0], group_cols=["g"], max_broadcast_lines=limit).collect()
        return {(r["g"], r["reg_param"]): (r["rows"], r["intercept"], r["slope"], r["rmse"]) for r in out}

    broadcast, shuffled = table(10 ** 6), table(0)
    assert broadcast.keys() == shuffled.keys() and len(broadcast) == 20
    for key, a in broadcast.items():
        b = shuffled[key]
        assert a[0] == b[0]
        for u, v in zip(a[1:], b[1:]):
            assert (u is None and v is None) or u == pytest.approx(v, rel=1e-12, abs=1e-12)
    assert broadcast[(9, 0.0)][2] is None and broadcast[(9, 0.0)][3] is None
