"""Measurement classifiers: accuracy floors, the tree's optimality and kNN agreement."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkmill.plans import measurements as m


def _acc(df):
    return df.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def _majority(df):
    rows = df.groupBy("label").count().collect()
    return max(r["count"] for r in rows) / sum(r["count"] for r in rows)


def test_tree_reaches_best_attainable_accuracy(spark, sf001):
    clean = m.measurement_rows(spark, sf001)
    groups = clean.groupBy(*m.FEATURES, "label").count().groupBy(*m.FEATURES).agg(F.max("count").alias("best"))
    best = groups.agg(F.sum("best")).first()[0] / clean.count()
    tree = m.measurements_tree(spark, sf001)
    assert abs(_acc(tree) - best) < 1e-12


def test_the_tree_itself_answers(spark, sf001):
    clean = m.measurement_rows(spark, sf001)
    model = m.fit_tree(clean)
    assert model.stages[-1].depth > 3
    scored = m.classify_with_tree(model, m.point_labels(clean).limit(0), clean)  # without any point's own label
    assert _acc(scored) > _majority(clean) + 0.05
    assert _acc(scored.where("pure")) == 1.0 and scored.where("pure").count() > 0


def test_saved_tree_classifies_unseen_rows(spark, sf001):
    _, test = m.split_measurements(m.measurement_rows(spark, sf001))
    out = m.measurements_tree_new_rows(spark, sf001)
    assert out.count() == test.count() and not out.where("prediction IS NULL").count()
    if test.count() >= 1000:
        assert _acc(out) >= _majority(test)


def test_linear_models_beat_majority(spark, sf001):
    clean = m.measurement_rows(spark, sf001)
    base = _majority(clean)
    perc = m.measurements_perceptron(spark, sf001)
    assert _acc(perc) >= base - 0.02
    svm = m.measurements_kernel_svm(spark, sf001)
    assert _acc(svm) >= max(base, _acc(perc) - 0.02)
    logit = m.measurements_logistic(spark, sf001)
    assert _acc(logit) >= base
    for r in logit.collect():
        assert 0 <= r["probability"] <= 1
        assert r["prediction"] == ("male" if r["probability"] > 0.5 else "female")


def test_kernel_svm_learns_xor(spark):
    # made-up XOR clouds for the test: no linear rule separates them
    rows = []
    i = 0
    for cx, cy, lab in [(0, 0, "female"), (10, 10, "female"), (0, 10, "male"), (10, 0, "male")]:
        for dx in range(-2, 3):
            for dy in range(-2, 3):
                rows.append((i, cx + dx, cy + dy, 5, lab))
                i += 1
    df = spark.createDataFrame(rows, "sample_id long, height_cm int, weight_kg int, shoe_size int, label string")
    assert _acc(m.kernel_svm_scores(df)) >= 0.95


def test_knn_approx_agrees(spark, sf001):
    exact = m.measurements_knn(spark, sf001).select("sample_id", F.col("prediction").alias("e"), "label")
    approx = m.measurements_knn_approx(spark, sf001).select("sample_id", F.col("prediction").alias("a"))
    j = exact.join(approx, "sample_id")
    assert j.count() == exact.count()
    assert j.agg(F.avg((F.col("e") == F.col("a")).cast("double"))).first()[0] >= 0.98


def test_knn_with_fewer_rows_than_k(spark):
    from sparkmill.operators.knn import knn_classify

    # made-up rows: three training points, one query
    train = spark.createDataFrame([(1, 1.0, 0.0, 0.0, "a"), (2, 5.0, 0.0, 0.0, "b"), (3, 6.0, 0.0, 0.0, "b")],
                                  "sample_id long, x double, y double, z double, label string")
    query = spark.createDataFrame([(9, 0.0, 0.0, 0.0, "a")], "sample_id long, x double, y double, z double, label string")
    r = knn_classify(train, query, "sample_id", "label", ["x", "y", "z"], k=5).first()
    assert r["neighbour_ids"] == [1, 2, 3] and r["prediction"] == "b"


def test_comparison_names_one_best(spark, sf001):
    rows = m.measurements_classifier_comparison(spark, sf001).collect()
    assert len(rows) == 6 and sum(r["is_best"] for r in rows) == 1
    tree = [r for r in rows if r["model"] == "tree"][0]
    assert all(r["accuracy"] <= tree["accuracy"] + 1e-12 for r in rows)
