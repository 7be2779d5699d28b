"""Laws that the census models must satisfy on held-out rows of the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sparkmill.operators import metrics
from sparkmill.plans import census, census_models as cm


def _check_binary(out, min_acc_slack=0.01):
    rows = out.collect()
    assert rows
    for r in rows:
        assert 0.0 <= r["probability"] <= 1.0
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)
    acc = sum(r["prediction"] == r["label"] for r in rows) / len(rows)
    pos = sum(r["label"] for r in rows) / len(rows)
    assert acc >= max(pos, 1 - pos) - min_acc_slack
    return acc


def test_logistic_laws_and_coefficients(spark, sf001):
    run = cm.fit_logistic(spark, sf001)
    out = cm.logistic_output(run)
    _check_binary(out)
    assert metrics.binary_auc(out, "probability") > 0.5
    coefs = cm.census_logistic_coefficients(spark, sf001).collect()
    w = {r["position"]: r["weight"] for r in coefs}
    assert len({r["feature"] for r in coefs}) == len(coefs)
    feats = {r["record_id"]: r["features"] for r in census.census_feature_vectors(spark, sf001)
             .where("split = 'test'").collect()}
    for r in out.limit(200).collect():
        x = feats[r["record_id"]]
        z = sum(w[i] * v for i, v in enumerate(x)) + w[-1]
        assert abs(1 / (1 + math.exp(-z)) - r["probability"]) < 1e-9


def test_softmax_probabilities(spark, sf001):
    rows = cm.census_income_softmax(spark, sf001).collect()
    for r in rows:
        p = r["probabilities"]
        assert len(p) == 2 and abs(sum(p) - 1) < 1e-9
        assert r["prediction"] == float(p.index(max(p)))


def test_tree_has_few_leaves(spark, sf001):
    out = cm.census_income_tree(spark, sf001)
    _check_binary(out)
    assert out.select("probability").distinct().count() <= 8


def test_boosted_error_bound(spark, sf001):
    out = cm.census_income_boosted(spark, sf001)
    acc = _check_binary(out)
    rows = out.collect()
    minority = min(sum(r["label"] for r in rows), sum(1 - r["label"] for r in rows)) / len(rows)
    assert 1 - acc <= minority + 0.01


def test_naive_bayes_probability_matches_prediction(spark, sf001):
    _check_binary(cm.census_income_naive_bayes(spark, sf001), min_acc_slack=0.2)
    params = cm.census_naive_bayes_params(spark, sf001).collect()
    for c in (0.0, 1.0):
        assert abs(sum(math.exp(r["log_theta"]) for r in params if r["class"] == c) - 1) < 1e-9


def test_svm_margin_is_affine(spark, sf001):
    out = cm.census_income_svm(spark, sf001)
    clean = census.clean_rows(spark, sf001).select("record_id", "age", "sex")
    per_group = out.join(clean, "record_id").groupBy("age", "sex").agg(
        (F.max("margin") - F.min("margin")).alias("spread"))
    assert per_group.agg(F.max("spread")).first()[0] < 1e-9
    for r in out.collect():
        assert r["prediction"] == (1.0 if r["margin"] > 0 else 0.0)


def test_regressors(spark, sf001):
    tree = cm.fit_rate_tree(spark, sf001)
    out = cm.regression_output(tree)
    assert out.select("prediction").distinct().count() <= 32
    rep = cm.regression_report(tree, out)
    assert rep["rmse"] <= rep["rmse_of_training_mean"] + 0.01
    forest = cm.census_rate_forest(spark, sf001)
    assert forest.select("prediction").distinct().count() <= 16
    assert forest.agg(F.min("prediction"), F.max("prediction")).first()[0] >= 0
    imp = cm.census_forest_importances(spark, sf001).collect()
    total = sum(r["importance"] for r in imp)
    assert abs(total - 1) < 1e-9 or total == 0


def test_tree_summary_shapes(spark, sf001):
    rows = cm.census_tree_summary(spark, sf001).collect()
    per = {}
    for r in rows:
        per.setdefault(r["model"], []).append(r)
        assert r["num_nodes"] % 2 == 1 and r["num_nodes"] <= 2 ** (r["depth"] + 1) - 1
    assert {k: len(v) for k, v in per.items()} == {
        "census_income_tree": 1, "census_rate_tree": 1, "census_income_boosted": 10,
        "census_rate_boosted": 10, "census_rate_forest": 2}
    assert all(r["depth"] <= 3 for r in per["census_income_tree"])


def test_kmeans_laws(spark, sf001):
    out = cm.census_kmeans(spark, sf001)
    centers = cm.census_kmeans_centers(spark, sf001).collect()
    assert len(centers) == 2 and all(c["size"] > 0 for c in centers)
    pts = cm.kmeans_points(spark, sf001)
    from pyspark.ml.functions import vector_to_array
    joined = out.join(pts, "record_id").select("cluster", "sq_distance", vector_to_array("features").alias("x"))
    means = {r["cluster"]: r["m"] for r in joined.groupBy("cluster").agg(
        F.array(*[F.avg(F.col("x")[i]) for i in range(9)]).alias("m")).collect()}
    for c in centers:
        for a, b in zip(c["center"], means[c["cluster"]]):
            assert abs(a - b) <= 1e-4 * max(1.0, abs(b))
    cost = out.agg(F.sum("sq_distance")).first()[0]
    elbow = {r["k"]: r for r in cm.census_kmeans_elbow(spark, sf001).collect()}
    assert abs(elbow[2]["cost"] - cost) <= 1e-6 * cost
    assert sorted(elbow) == list(range(2, 9))


def test_bisecting_two_clusters(spark, sf001):
    out = cm.census_bisecting_kmeans(spark, sf001)
    assert sorted(r[0] for r in out.select("cluster").distinct().collect()) == [0, 1]


def test_comparison_ranks(spark, sf001):
    rows = cm.census_classifier_comparison(spark, sf001).collect()
    assert len(rows) == 6 and sum(r["is_best"] for r in rows) == 1
    assert len({r["test_rows"] for r in rows}) == 1
    assert all(0 <= r["accuracy"] <= 1 for r in rows)


def test_rows_without_a_sex_or_of_an_unseen_income_are_scored(spark, odd):
    clean = census.clean_rows(spark, odd)
    split = census.split_rows(clean).where("split = 'test'")
    changed = [r[0] for r in split.orderBy("record_id").select("record_id").limit(3).collect()]
    is_changed = F.col("record_id").isin(changed)
    clean = clean.withColumn("sex", F.when(~is_changed, F.col("sex"))) \
                 .withColumn("income", F.when(is_changed, ">1M").otherwise(F.col("income"))).persist()
    tests = split.count()
    svm = cm.svm_output(cm.fit_svm(spark, odd, train_share=0.7, clean=clean, score_all=True))
    assert svm.where(F.col("prediction").isNotNull()).count() == tests
    softmax = cm.softmax_output(cm.fit_softmax(spark, odd, clean=clean))
    rows = {r["record_id"]: r for r in softmax.collect()}
    assert len(rows) == tests and all(len(r["probabilities"]) == 2 for r in rows.values())
    assert {rows[i]["label"] for i in changed} == {2.0}
    clean.unpersist()
