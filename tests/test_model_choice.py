"""Many-feature least squares, grouped AUC and cross-validation against plain versions. All rows
but those of the census and price tables are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmill.operators import features
from sparkmill.operators.features import fold_dictionaries
from sparkmill.operators.least_squares import moments, penalised_fit, root_mean_squared_error
from sparkmill.operators.metrics import auc_by_group
from sparkmill.plans import census_models, prices


def direct_fit(x: np.ndarray, y: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """The same minimum from the rows themselves, with a row for every penalised coefficient."""
    d, s, n = x.std(0), y.std(), len(y)
    rows = np.vstack([x - x.mean(0), np.sqrt(n * penalty / s) * np.diag(d)])
    coefficients = np.linalg.lstsq(rows, np.concatenate([y - y.mean(), np.zeros(x.shape[1])]), rcond=None)[0]
    return y.mean() - coefficients @ x.mean(0), coefficients


def test_fits_equal_direct_least_squares(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 10)) * 10.0 ** np.arange(10) + 10.0 ** np.arange(10, 0, -1)
    y = x @ (rng.normal(size=10) / 10.0 ** np.arange(10)) + rng.normal(size=900)
    rows = [(np.append(a, b).tolist(), "train" if i < 600 else "test") for i, (a, b) in enumerate(zip(x, y))]
    table = spark.createDataFrame([*rows, ([None] * 11, "train"), (None, "train")], "values array<double>, side string").repartition(7)
    sides = moments(table)
    assert sides["train"].rows == 600
    for penalty in (0.0, 1.0, 10.0, 100.0, 1000.0):
        want, got = direct_fit(x[:600], y[:600], penalty), penalised_fit(sides["train"], penalty)
        assert got[1] == pytest.approx(want[1], rel=1e-6) and got[0] == pytest.approx(want[0], rel=1e-5, abs=1e-4)
        error = np.sqrt(np.mean((want[0] + x[600:] @ want[1] - y[600:]) ** 2))
        assert root_mean_squared_error(sides["test"], *got) == pytest.approx(error, rel=1e-5)
    assert moments(table.limit(0)) == {}


def test_columns_that_do_not_vary_get_zero(spark):
    rows = [([float(i), 7.3, float(i % 3), 2.0 * i + 1], "a") for i in range(30)]
    intercept, found = penalised_fit(moments(spark.createDataFrame(rows, "values array<double>, side string"))["a"])
    assert found == pytest.approx([2, 0, 0], abs=1e-9) and intercept == pytest.approx(1)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_price_factors(spark, data_root, which):
    folder = f"{data_root}/{which}"
    got = prices.price_factor_regression(spark, folder).collect()
    clean = prices.keyed_split(prices.price_rows(spark, folder), "region_id").toPandas()
    train, test = (clean[clean["split"] == side] for side in ("train", "test"))
    count = train["state_code"].value_counts()
    left_out = max(code for code, n in count.items() if n == count.min())
    terms = ["popest2014", "size_rank", *[f"state={s}" for s in sorted(set(count.index) - {left_out})]]
    matrix = lambda t: np.column_stack([(t["state_code"] == c[6:]) if "=" in c else t[c] for c in terms]).astype(float)
    errors = []
    for penalty in (0.0, 1.0, 10.0, 100.0, 1000.0):
        rows = {r["term"]: r for r in got if r["reg_param"] == penalty}
        assert list(rows) == ["intercept", *terms]
        intercept, found = direct_fit(matrix(train), train["median2015"].to_numpy(), penalty)
        for side, name in ((train, "train_rmse"), (test, "test_rmse")):
            want = np.sqrt(np.mean((intercept + matrix(side) @ found - side["median2015"]) ** 2))
            assert rows["intercept"][name] == pytest.approx(want, rel=1e-6)
        errors.append(rows["intercept"]["train_rmse"])
        if penalty:
            assert [rows[t]["coefficient"] for t in terms] == pytest.approx(found.tolist(), rel=1e-5, abs=1e-9)
    assert errors == sorted(errors)


def test_areas_of_many_groups_equal_all_pairs(spark):
    rng = random.Random(8)
    rows = [(g, rng.choice([rng.random(), round(rng.random(), 1)]), float(rng.random() < 0.4)) for g in "abc" for _ in range(400)]
    rows += [("one class", 0.5, 1.0), ("a", None, 1.0), ("a", 0.3, None)]
    got = {r["g"]: r["auc"] for r in auc_by_group(spark.createDataFrame(rows, "g string, score double, label double"), "g").collect()}
    assert got.pop("one class") is None and set(got) == set("abc")
    for g, auc in got.items():
        high, low = ([s for h, s, y in rows if h == g and y == label and s is not None] for label in (1.0, 0.0))
        assert auc == pytest.approx(np.mean([(a > b) + 0.5 * (a == b) for a in high for b in low]))


def test_dictionaries_of_folds_leave_out_the_fold(spark):
    rows = [(0, "x"), (0, "x"), (0, "only here"), (1, "y"), (1, "x"), (2, "y"), (2, None)]
    got = fold_dictionaries(spark.createDataFrame(rows, "fold int, c string"), ["c"], "fold", 3)
    assert got == [{"c": ["y", "x"]}, {"c": ["x", "only here", "y"]}, {"c": ["x", "only here", "y"]}]


def test_tree_depth_is_chosen_on_training_rows(spark, sf001):
    table = census_models.census_tree_cross_validation(spark, sf001, depths=(1, 3, 5)).collect()
    assert [r["folds"] for r in table] == [5, 5, 5] and sum(r["is_best"] for r in table) == 1
    order = sorted(table, key=lambda r: (-r["mean_auc"], r["max_depth"]))
    assert [r["rank"] for r in order] == [1, 2, 3] and all(0.5 < r["mean_auc"] <= 1 for r in table)
    # the first fold by hand, its preparation fitted anew
    train = census_models.model_rows(spark, sf001).where("split = 'train'").withColumn("fold", F.col("bucket") % 5)
    found = []
    for fold in range(5):
        others = train.where(F.col("fold") != fold)
        prep = census_models.fit_set_a(others)
        model = census_models.DecisionTreeClassifier(maxDepth=3, seed=census_models.MODEL_SEED).fit(prep.transform(others))
        scored = model.transform(prep.transform(train.where(F.col("fold") == fold)))
        found.append(census_models.metrics.binary_auc(scored.select("label", census_models._class1().alias("p")), "p"))
    assert {r["max_depth"]: r["mean_auc"] for r in table}[3] == pytest.approx(np.mean(found), abs=0.005)


def test_a_large_training_table_is_kept_in_more_parts(spark, monkeypatch):
    train = spark.range(3000).select(F.col("id").alias("record_id"), (F.col("id") % 70).cast("double").alias("age")).coalesce(1)
    prep = features.fit_preparation(train, numeric=["age"])
    monkeypatch.setattr(features, "PART_ROWS", 100)
    parts = census_models._vectors(prep, train).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 3000 and max(r["count"] for r in parts) < 200


def test_parts_are_small_for_a_million_rows(spark):
    train = spark.range(1_000_000).withColumnRenamed("id", "record_id").coalesce(1)
    parts = features.even_parts(train, "record_id").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 1_000_000 and max(r["count"] for r in parts) < 350_000


def test_points_of_a_large_table_are_clustered_in_more_parts(spark, sf001, monkeypatch):
    monkeypatch.setattr(features, "PART_ROWS", 200)
    parts = census_models.kmeans_points(spark, sf001).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) > 8 and max(r["count"] for r in parts) < 400
