"""Census income models: fit on the training side of the keyed split, score the
test side, report metrics and expose the fitted models as small tables.

Each ``fit_*`` function returns a :class:`ModelRun` holding the fitted
preparation, the model and the scored test rows (plain scalar columns), so
that the query functions, the comparison and the inspection tables all share
one definition of every model.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, NaiveBayes)
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmill.operators import metrics
from sparkmill.operators.clusters import clustering_costs, fit_centers, weighted_sample
from sparkmill.operators.features import Preparation, even_parts, fit_preparation, fold_dictionaries
from sparkmill.plans.census import (VECTOR_CODED, VECTOR_SLOTS, clean_census, clean_table, coded_vector_rows,
                                    fit_set_a, model_rows)
from sparkmill.plans.learners import fit_model, with_prediction
from sparkmill.sources.files import export_table, read_csv, read_input
from sparkmill.sources.tables import CENSUS_SCHEMA
from sparkmill.workspace import run_dir, write_report

MODEL_SEED = 1


@dataclass
class ModelRun:
    """A fitted census model and its scored test rows."""

    name: str
    preparation: Preparation
    model: object
    test: DataFrame
    train: DataFrame
    extra: dict = field(default_factory=dict)

    def scored(self) -> DataFrame:
        return self.model.transform(self.preparation.transform(self.test))


def _train_test(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def _vectors(prep: Preparation, train: DataFrame) -> DataFrame:
    """Prepared training rows, in parts that fit a task's memory."""
    return prep.transform(even_parts(train, "record_id"))


def _class1(col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col)).getItem(1)


def _binary_output(scored: DataFrame, prob: F.Column) -> DataFrame:
    return scored.select("record_id", "label",
                         F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"),
                         prob.alias("probability"))


# ---------------------------------------------------------------- learners

def fit_logistic(spark: SparkSession, data_dir: str, seed: int = 100, clean: DataFrame | None = None) -> ModelRun:
    """Two-class logistic regression on set A, 10 iterations, no penalty."""
    from sparkmill.plans.census import split_rows

    rows = split_rows(clean if clean is not None else clean_table(spark, data_dir), seed=seed)
    train, test = _train_test(rows)
    prep = fit_set_a(train)
    lr = LogisticRegression(maxIter=10, regParam=0.0, family="binomial")
    model = lr.fit(_vectors(prep, train))
    return ModelRun("census_income_logistic", prep, model, test, train)


def logistic_output(run: ModelRun) -> DataFrame:
    return _binary_output(run.scored(), _class1())


def fit_softmax(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> ModelRun:
    """Multinomial logistic regression on set A; classes coded by training frequency."""
    from pyspark.ml.feature import StringIndexer

    rows = model_rows(spark, data_dir, clean=clean)
    train, test = _train_test(rows)
    # Only incomes seen in training are classes.
    classes = StringIndexer(inputCol="income", outputCol="class_code", handleInvalid="error",
                            stringOrderType="frequencyDesc").fit(train)
    prep = fit_set_a(train)
    prep = Preparation(PipelineModel(stages=[classes] + list(prep.model.stages)), prep.slot_names,
                       {**prep.labels, "income": list(classes.labels)})
    lr = LogisticRegression(maxIter=10, family="multinomial", labelCol="class_code")
    model = lr.fit(_vectors(prep, train))
    classes.setHandleInvalid("keep")  # a test row of another class gets the next code
    return ModelRun("census_income_softmax", prep, model, test, train, {"classes": list(classes.labels)})


def softmax_output(run: ModelRun) -> DataFrame:
    probs = vector_to_array(F.col("probability"))
    best = F.array_max(probs)
    # lowest code among those holding the largest probability
    pred = F.array_position(probs, best) - 1
    return run.scored().select("record_id", F.col("class_code").alias("label"),
                               pred.cast("double").alias("prediction"), probs.alias("probabilities"))


def fit_tree(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> ModelRun:
    """Gini decision tree of depth at most 3 on set A."""
    rows = model_rows(spark, data_dir, clean=clean)
    train, test = _train_test(rows)
    prep = fit_set_a(train)
    model = DecisionTreeClassifier(maxDepth=3, impurity="gini", seed=MODEL_SEED).fit(_vectors(prep, train))
    return ModelRun("census_income_tree", prep, model, test, train)


def fit_set_b(train: DataFrame) -> Preparation:
    """Set B: one-hot workclass and occupation, age, hours; slots with <= 4 values categorical."""
    return fit_preparation(train, one_hot=["workclass", "occupation"], numeric=["age", "hours_per_week"],
                           max_categories=4)


def fit_boosted(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> ModelRun:
    """Ten boosted trees with logistic loss, depth 5, step 0.1, on set B."""
    rows = model_rows(spark, data_dir, clean=clean)
    train, test = _train_test(rows)
    prep = fit_set_b(train)
    model = GBTClassifier(maxIter=10, maxDepth=5, stepSize=0.1, lossType="logistic",
                          seed=MODEL_SEED).fit(_vectors(prep, train))
    return ModelRun("census_income_boosted", prep, model, test, train)


def fit_naive_bayes(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> ModelRun:
    """Multinomial naive Bayes with smoothing 1 on set A."""
    rows = model_rows(spark, data_dir, clean=clean)
    train, test = _train_test(rows)
    prep = fit_set_a(train)
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(_vectors(prep, train))
    return ModelRun("census_income_naive_bayes", prep, model, test, train)


def naive_bayes_output(run: ModelRun) -> DataFrame:
    raw = vector_to_array(F.col("rawPrediction"))
    s0, s1 = raw.getItem(0), raw.getItem(1)
    pred = F.when(s1 > s0, 1.0).otherwise(0.0)
    # exp(s1) / (exp(s0) + exp(s1)), written so that it never overflows
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(s0 - s1))
    return run.scored().select("record_id", "label", pred.alias("prediction"), prob.alias("probability"))


def fit_set_d(train: DataFrame) -> Preparation:
    """Set D: age and the sex code (0 for the more frequent training value)."""
    return fit_preparation(train, coded=["sex"], numeric=["age"], order=["age", "sex"])


def fit_svm(spark: SparkSession, data_dir: str, train_share: float = 0.8, clean: DataFrame | None = None,
            score_all: bool = False) -> ModelRun:
    """Linear SVM (hinge loss, L2 0.04, 5 iterations) on set D; responses with a sex only.
    With ``score_all`` test responses without one are scored too, as a value of its own."""
    train, test = _train_test(model_rows(spark, data_dir, train_share=train_share, clean=clean))
    has_sex = F.col("sex").isNotNull()
    train, test = train.where(has_sex), test if score_all else test.where(has_sex)
    prep = fit_set_d(train)
    model = LinearSVC(maxIter=5, regParam=0.04).fit(_vectors(prep, train))
    return ModelRun("census_income_svm", prep, model, test, train)


def svm_output(run: ModelRun) -> DataFrame:
    margin = vector_to_array(F.col("rawPrediction")).getItem(1)
    return run.scored().select("record_id", "label", margin.alias("margin"),
                               F.when(margin > 0, 1.0).otherwise(0.0).alias("prediction"))


def fit_set_c(train: DataFrame) -> Preparation:
    """Set C: the eight census attributes, codes counted on training rows, then a
    vector indexer marking slots with at most 4 distinct values as categorical."""
    numeric = [c for c in VECTOR_SLOTS if c not in VECTOR_CODED]
    return fit_preparation(train, coded=VECTOR_CODED, numeric=numeric, order=VECTOR_SLOTS, max_categories=4)


def fit_rate_tree(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> ModelRun:
    """Variance-reducing regression tree of depth at most 5 on set C."""
    rows = model_rows(spark, data_dir, clean=clean)
    train, test = _train_test(rows)
    prep = fit_set_c(train)
    model = DecisionTreeRegressor(maxDepth=5, seed=MODEL_SEED).fit(_vectors(prep, train))
    return ModelRun("census_rate_tree", prep, model, test, train)


def fit_rate_boosted(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> ModelRun:
    """Ten boosted regression trees with squared loss on set B."""
    rows = model_rows(spark, data_dir, clean=clean)
    train, test = _train_test(rows)
    prep = fit_set_b(train)
    model = GBTRegressor(maxIter=10, maxDepth=5, stepSize=0.1, lossType="squared",
                         seed=MODEL_SEED).fit(_vectors(prep, train))
    return ModelRun("census_rate_boosted", prep, model, test, train)


def fit_rate_forest(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> ModelRun:
    """Two-tree random forest regressor of depth 2, seed 42, on set D."""
    rows = model_rows(spark, data_dir, require=("sex",), clean=clean)
    train, test = _train_test(rows)
    prep = fit_set_d(train)
    model = RandomForestRegressor(numTrees=2, maxDepth=2, seed=42).fit(_vectors(prep, train))
    return ModelRun("census_rate_forest", prep, model, test, train)


def regression_output(run: ModelRun) -> DataFrame:
    return run.scored().select("record_id", "label", F.col("prediction").cast("double"))


# ------------------------------------------------------------ query tables

def census_income_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored test rows of the income model, produced by the training job (which also
    saves the preparation and model and reports test AUC and accuracy)."""
    from sparkmill.sources.tables import table_path

    out_dir = run_dir(spark, "census_income_logistic")
    train_income_model(spark, table_path(data_dir, "census"), out_dir)
    return spark.read.parquet(os.path.join(out_dir, "scored_test"))


def census_income_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities per test row; the model is saved with its class dictionary."""
    run = fit_softmax(spark, data_dir)
    out = softmax_output(run)
    folder = run_dir(spark, "census_income_softmax")
    run.preparation.save(os.path.join(folder, "preparation_with_classes"))
    run.model.save(os.path.join(folder, "model"))
    write_report(spark, "census_income_softmax", {"classes": run.extra["classes"],
                                                  "accuracy": metrics.accuracy(out)},
                 os.path.join(folder, "report"))
    return out


def census_income_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fit_tree(spark, data_dir)
    out = _binary_output(run.scored(), _class1())
    write_report(spark, "census_income_tree", {"auc": metrics.binary_auc(out, "probability"),
                                               "depth": run.model.depth, "num_nodes": run.model.numNodes})
    return out


def census_income_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fit_boosted(spark, data_dir)
    out = _binary_output(run.scored(), _class1())
    write_report(spark, "census_income_boosted", {"test_error": metrics.test_error(out)})
    return out


def census_income_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    out = naive_bayes_output(fit_naive_bayes(spark, data_dir))
    write_report(spark, "census_income_naive_bayes", {"accuracy": metrics.accuracy(out)})
    return out


def census_income_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fit_svm(spark, data_dir)
    out = svm_output(run)
    write_report(spark, "census_income_svm", {
        "accuracy": metrics.accuracy(out),
        "weights": dict(zip(run.preparation.slot_names, run.model.coefficients.toArray().tolist())),
        "intercept": run.model.intercept})
    return out


def census_rate_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fit_rate_tree(spark, data_dir)
    out = regression_output(run)
    write_report(spark, "census_rate_tree", {**regression_report(run, out), "depth": run.model.depth,
                                             "num_nodes": run.model.numNodes})
    return out


def census_rate_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fit_rate_boosted(spark, data_dir)
    out = regression_output(run)
    write_report(spark, "census_rate_boosted", {**regression_report(run, out),
                                                "trees": [list(r[2:]) for r in tree_rows(run)]})
    return out


def census_rate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fit_rate_forest(spark, data_dir)
    out = regression_output(run)
    write_report(spark, "census_rate_forest", {"importances": dict(zip(
        run.preparation.slot_names, run.model.featureImportances.toArray().tolist()))})
    return out


# --------------------------------------------------------------- reports

def classification_report(run: ModelRun, out: DataFrame, score: str = "probability") -> dict:
    """Test accuracy, error and AUC of a scored two-class output."""
    out = out.persist()
    try:
        acc = metrics.accuracy(out)
        return {"model": run.name, "test_rows": out.count(), "accuracy": acc,
                "test_error": None if acc is None else 1 - acc,
                "auc": metrics.binary_auc(out, score),
                "majority_share": metrics.majority_share(out)}
    finally:
        out.unpersist()


def regression_report(run: ModelRun, out: DataFrame) -> dict:
    train_mean = run.train.agg(F.avg("label")).first()[0]
    base = out.withColumn("prediction", F.lit(train_mean))
    return {"model": run.name, "rmse": metrics.rmse(out), "rmse_of_training_mean": metrics.rmse(base)}


def tree_rows(run: ModelRun) -> list[tuple]:
    """(model, tree_index, depth, num_nodes, weight) for a tree or an ensemble."""
    model = run.model
    if hasattr(model, "trees"):
        weights = list(model.treeWeights)
        return [(run.name, i, t.depth, t.numNodes, float(w)) for i, (t, w) in enumerate(zip(model.trees, weights))]
    return [(run.name, 0, model.depth, model.numNodes, 1.0)]


def census_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, size and weight of every tree in the census tree models."""
    clean = clean_table(spark, data_dir).persist()
    runs = [fit_tree(spark, data_dir, clean=clean), fit_rate_tree(spark, data_dir, clean=clean),
            fit_boosted(spark, data_dir, clean=clean), fit_rate_boosted(spark, data_dir, clean=clean),
            fit_rate_forest(spark, data_dir, clean=clean)]
    rows = [r for run in runs for r in tree_rows(run)]
    clean.unpersist()
    return spark.createDataFrame(rows, "model string, tree_index int, depth int, num_nodes int, weight double")


def census_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fit_rate_forest(spark, data_dir)
    imp = run.model.featureImportances.toArray().tolist()
    rows = [(name, float(v)) for name, v in zip(run.preparation.slot_names, imp)]
    return spark.createDataFrame(rows, "feature string, importance double")


def census_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fit_logistic(spark, data_dir)
    weights = run.model.coefficients.toArray().tolist()
    rows = [(i, name, float(w)) for i, (name, w) in enumerate(zip(run.preparation.slot_names, weights))]
    rows.append((-1, "(intercept)", float(run.model.intercept)))
    return spark.createDataFrame(rows, "position int, feature string, weight double")


def census_naive_bayes_params(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fit_naive_bayes(spark, data_dir)
    pi = run.model.pi.toArray().tolist()
    theta = run.model.theta.toArray().tolist()
    rows = [(float(c), name, float(pi[c]), float(theta[c][j]))
            for c in range(len(pi)) for j, name in enumerate(run.preparation.slot_names)]
    return spark.createDataFrame(rows, "class double, feature string, log_prior double, log_theta double")


def census_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six income classifiers on the same 70/30 split, ranked by test accuracy.

    The clean rows are computed once and cached for the six fits.
    """
    clean = clean_table(spark, data_dir).persist()
    runs = [
        (fit_logistic(spark, data_dir, clean=clean), logistic_output, "probability"),
        (fit_softmax(spark, data_dir, clean=clean), None, "probability"),
        (fit_tree(spark, data_dir, clean=clean), lambda r: _binary_output(r.scored(), _class1()), "probability"),
        (fit_boosted(spark, data_dir, clean=clean), lambda r: _binary_output(r.scored(), _class1()), "probability"),
        (fit_naive_bayes(spark, data_dir, clean=clean), naive_bayes_output, "probability"),
        (fit_svm(spark, data_dir, train_share=0.7, clean=clean, score_all=True), svm_output, "margin"),
    ]
    rows = []
    for run, output, score in runs:
        if output is None:
            # Softmax: score high income by its class probability, label by the class text.
            classes = run.extra["classes"]
            hi = classes.index(">50K") if ">50K" in classes else None
            probs = vector_to_array(F.col("probability"))
            pred_code = F.array_position(probs, F.array_max(probs)) - 1
            pred_text = F.element_at(F.array(*[F.lit(c) for c in classes]), (pred_code + 1).cast("int"))
            out = run.scored().select(
                "record_id", "label",
                F.when(pred_text == ">50K", 1.0).otherwise(0.0).alias("prediction"),
                (probs.getItem(hi) if hi is not None else F.lit(0.0)).alias("probability"))
        else:
            out = output(run)
        report = classification_report(run, out, score)
        rows.append((run.name, int(report["test_rows"]), report["accuracy"], report["auc"]))
    clean.unpersist()
    rows.sort(key=lambda r: (-(r[2] if r[2] is not None else -1.0), r[0]))
    table = [(name, n, acc, auc, i + 1, i == 0) for i, (name, n, acc, auc) in enumerate(rows)]
    return spark.createDataFrame(
        table, "model string, test_rows bigint, accuracy double, auc double, rank int, is_best boolean")


def income_from_csv(spark: SparkSession, train_path: str, score_path: str, out_dir: str, label: str = "income",
                    categories: tuple[str, ...] = ("workclass", "sex", "education", "occupation"),
                    numbers: tuple[str, ...] = ("age", "fnlwgt", "education_num", "hours_per_week"), max_depth: int = 3) -> DataFrame:
    """Job: clean the responses in one CSV file, fit and save a tree, and score another file with it.

    ``record_id, label, prediction, probability`` of every valid response of the second file, as
    written to ``out_dir/scores`` in CSV. The accuracy is reported.
    """
    clean = lambda path: clean_census(read_csv(spark, path, CENSUS_SCHEMA))
    fit_model(clean(train_path), "tree", label, list(categories), list(numbers), maxDepth=max_depth).save(os.path.join(out_dir, "model"))
    scored = with_prediction(clean(score_path), PipelineModel.load(os.path.join(out_dir, "model")), "probability")
    path = export_table(scored.select("record_id", F.col(label).alias("label"), F.col("predicted").alias("prediction"), "probability"),
                        os.path.join(out_dir, "scores"), "csv")
    written = read_csv(spark, path, StructType.fromDDL("record_id long, label string, prediction string, probability double"))
    write_report(spark, "income_from_csv", {"accuracy": metrics.accuracy(written)}, os.path.join(out_dir, "report"))
    return written


def census_tree_cross_validation(spark: SparkSession, data_dir: str, depths: tuple[int, ...] = (1, 2, 3, 5, 8, 10), folds: int = 5
                                 ) -> DataFrame:
    """Mean AUC of the income tree at several depth limits, by cross-validation on training rows.

    The best depth is fitted again to all training rows; that model is saved and its AUC on the
    test side reported. A fold without both classes isn't judged.
    """
    rows = model_rows(spark, data_dir).select("split", (F.col("bucket") % folds).alias("fold"), "label", "workclass", "age",
                                              "hours_per_week").persist()  # cleaned once for all fits
    train, test = _train_test(rows)
    seen = {(r["fold"], r["label"]): r["count"] for r in train.groupBy("fold", "label").count().collect()}
    tree = lambda depth: DecisionTreeClassifier(maxDepth=depth, impurity="gini", seed=MODEL_SEED)
    judged: list[DataFrame] = []
    for fold, categories in enumerate(fold_dictionaries(train, ["workclass"], "fold", folds)):
        own, others = train.where(F.col("fold") == fold), train.where(F.col("fold") != fold)
        if not all(any(n for (f, y), n in seen.items() if f != fold and y == label) for label in (0.0, 1.0)):
            judged += [own.select(F.lit(str(d)).alias("depth"), F.lit(fold).alias("fold"), "label", F.lit(0.0).alias("score")) for d in depths]
            continue  # a tree of one class scores all rows alike
        prep = fit_preparation(others, one_hot=["workclass"], numeric=["age", "hours_per_week"], dictionary={**categories})
        vectors = prep.transform(others).select("label", "features").persist()
        for depth in depths:
            scored = tree(depth).fit(vectors).transform(prep.transform(own))
            judged.append(scored.select(F.lit(str(depth)).alias("depth"), F.lit(fold).alias("fold"), "label", _class1().alias("score")))
        vectors.unpersist()
    found = metrics.auc_by_group(reduce(DataFrame.unionByName, judged).withColumn("run", F.concat_ws(" ", "depth", "fold")), "run").collect()
    aucs = {depth: [r["auc"] for r in found if r["run"].split()[0] == str(depth) and r["auc"] is not None] for depth in depths}
    means = {depth: sum(a) / len(a) if a else None for depth, a in aucs.items()}
    order = sorted(depths, key=lambda d: (means[d] is None, -(means[d] or 0.0), d))
    if all(any(n for (_, y), n in seen.items() if y == label) for label in (0.0, 1.0)):
        prep = fit_set_a(train)
        best = PipelineModel([*prep.model.stages, tree(order[0]).fit(prep.transform(train))])
        path = os.path.join(run_dir(spark, "census_tree_cross_validation"), "model")
        best.save(path)
        out = PipelineModel.load(path).transform(test).select("label", _class1().alias("score"))
        write_report(spark, "census_tree_cross_validation", {"max_depth": order[0], "test_auc": metrics.binary_auc(out, "score")})
    rows.unpersist()
    table = [(d, len(aucs[d]), means[d], order.index(d) + 1, d == order[0]) for d in depths]
    return spark.createDataFrame(table, "max_depth int, folds int, mean_auc double, rank int, is_best boolean")


def census_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Reliability of the high-income probability of four income classifiers on the
    same split: per probability decile, predicted mean against observed rate.

    A well calibrated model has ``observed_rate`` close to ``mean_probability``
    in every bin; ``calibration_error`` summarises the gaps per model.
    """
    clean = clean_table(spark, data_dir).persist()
    outputs = [
        logistic_output(fit_logistic(spark, data_dir, clean=clean)),
        _binary_output(fit_tree(spark, data_dir, clean=clean).scored(), _class1()),
        _binary_output(fit_boosted(spark, data_dir, clean=clean).scored(), _class1()),
        naive_bayes_output(fit_naive_bayes(spark, data_dir, clean=clean)),
    ]
    names = ["census_income_logistic", "census_income_tree", "census_income_boosted", "census_income_naive_bayes"]
    tables = [metrics.reliability(out, bins=bins).withColumn("model", F.lit(name))
              for name, out in zip(names, outputs)]
    table = tables[0]
    for t in tables[1:]:
        table = table.unionByName(t)
    # the four small tables are computed here, before the shared cache is released
    path = os.path.join(run_dir(spark, "census_calibration"), "reliability")
    table.select("model", "bin", "p_low", "p_high", "rows", "mean_probability", "observed_rate", "gap",
                 "calibration_error").write.parquet(path)
    clean.unpersist()
    return spark.read.parquet(path)


def census_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the income logistic model when responses with a
    high-income probability above t are called high income, for t = 0.1 .. 0.9 on
    the held-out side: the table for choosing an operating point."""
    from sparkmill.sources.tables import table_path

    out_dir = run_dir(spark, "census_threshold_sweep")
    train_income_model(spark, table_path(data_dir, "census"), out_dir)
    scored = spark.read.parquet(os.path.join(out_dir, "scored_test"))
    return metrics.threshold_table(scored, [round(0.1 * n, 1) for n in range(1, 10)])


# ------------------------------------------------------------ clustering

def kmeans_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set E: the eight census attributes (codes over all rows) and the label, unscaled."""
    df = even_parts(coded_vector_rows(clean_table(spark, data_dir)), "record_id")
    cols = [F.col(c + "_code") if c in VECTOR_CODED else F.col(c).cast("double") for c in VECTOR_SLOTS]
    assembler = VectorAssembler(inputCols=[f"x{i}" for i in range(9)], outputCol="features")
    points = df.select("record_id", *[c.alias(f"x{i}") for i, c in enumerate(cols)],
                       F.col("label").alias("x8"))
    return assembler.transform(points).select("record_id", "features")


def fit_kmeans(points: DataFrame, k: int = 2, seed: int = 1):
    """Lloyd iterations run to a fixed point (tol 0), so every centre is the mean of its rows."""
    return KMeans(k=k, seed=seed, maxIter=300, tol=0.0).fit(points)


def _assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Nearest centre (ties to the lower cluster) and squared distance, by array arithmetic."""
    x = vector_to_array(F.col("features"))
    dists = F.array(*[metrics.squared_distance(x, F.array(*[F.lit(float(v)) for v in c])) for c in centers])
    best = F.array_min(dists)
    return points.select("record_id", (F.array_position(dists, best) - 1).cast("int").alias("cluster"),
                         best.alias("sq_distance"), x.alias("point"))


def census_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    points = kmeans_points(spark, data_dir)
    model = fit_kmeans(points)
    centers = [c.tolist() for c in model.clusterCenters()]
    out = _assign(points, centers).select("record_id", "cluster", "sq_distance")
    write_report(spark, "census_kmeans", {"cost": out.agg(F.sum("sq_distance")).first()[0], "centers": centers})
    return out


def census_kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    points = kmeans_points(spark, data_dir)
    model = fit_kmeans(points)
    centers = [c.tolist() for c in model.clusterCenters()]
    sizes = _assign(points, centers).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    table = spark.createDataFrame([(i, c) for i, c in enumerate(centers)], "cluster int, center array<double>")
    return table.join(sizes, "cluster", "left").select(
        "cluster", "center", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))


def census_kmeans_elbow(spark: SparkSession, data_dir: str, ks: range = range(2, 9)) -> DataFrame:
    """Cost and smallest cluster of k-means for each k, both over all points.

    Two clusters are those of ``census_kmeans``; larger numbers are fitted to one weighted
    sample of the points, so that the table isn't read again for each of their iterations.
    """
    points = kmeans_points(spark, data_dir).persist()
    try:
        full = {k: [c.tolist() for c in fit_kmeans(points, k=k).clusterCenters()] for k in ks if k == 2}
        rest = fit_centers(weighted_sample(points, "record_id"), [k for k in ks if k != 2])
        costs = clustering_costs(points, full | rest)
    finally:
        points.unpersist()
    return spark.createDataFrame([(k, *costs[k]) for k in ks], "k int, cost double, smallest_cluster bigint")


def bisecting_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set G: age, sex code (falling frequency over all rows) and label; rows with a sex."""
    from sparkmill.operators.features import fit_indexer

    df = clean_table(spark, data_dir).where(F.col("sex").isNotNull())
    coded = fit_indexer(df, ["sex"]).transform(df)
    assembler = VectorAssembler(inputCols=["age_d", "sex_code", "label"], outputCol="features")
    return assembler.transform(coded.withColumn("age_d", F.col("age").cast("double"))).select("record_id", "features")


def fit_bisecting(points: DataFrame, k: int = 2, seed: int = 1):
    return BisectingKMeans(k=k, minDivisibleClusterSize=1.0, seed=seed, maxIter=100).fit(points)


def census_bisecting_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    points = bisecting_points(spark, data_dir)
    model = fit_bisecting(points)
    centers = [c.tolist() for c in model.clusterCenters()]
    write_report(spark, "census_bisecting_kmeans", {"k": model.summary.k, "centers": centers})
    return _assign(points, centers).select("record_id", "cluster")


# ------------------------------------------------------- saved-model jobs

def train_income_model(spark: SparkSession, source: str, out_dir: str, seed: int = 100) -> dict:
    """Job: fit the census income logistic model from the raw census table at ``source``.

    Writes ``preparation/`` and ``model/`` (Spark ML models), ``scored_test/``
    (Parquet) and ``report.json`` (test AUC and accuracy) under ``out_dir``.
    """
    from sparkmill.plans.census import clean_census, split_rows
    from sparkmill.sources.tables import CENSUS_SCHEMA

    raw = read_input(spark, source, CENSUS_SCHEMA)
    # the cleaned, de-duplicated rows feed the dictionary fits, the model fit and the
    # scoring; they are computed once and kept (memory, then disk) for the job
    rows = split_rows(clean_census(raw), seed=seed).persist()
    train, test = _train_test(rows)
    prep = fit_set_a(train)
    model = LogisticRegression(maxIter=10, regParam=0.0, family="binomial").fit(_vectors(prep, train))
    run = ModelRun("census_income_logistic", prep, model, test, train)
    prep.save(os.path.join(out_dir, "preparation"))
    model.save(os.path.join(out_dir, "model"))
    scored_path = os.path.join(out_dir, "scored_test")
    logistic_output(run).write.mode("errorifexists").parquet(scored_path)
    rows.unpersist()
    # metrics read the written scores instead of scoring a second time
    report = classification_report(run, spark.read.parquet(scored_path))
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1) \
        .write.mode("errorifexists").text(os.path.join(out_dir, "report"))
    return report


def load_income_model(model_dir: str):
    from pyspark.ml.classification import LogisticRegressionModel

    return (PipelineModel.load(os.path.join(model_dir, "preparation")),
            LogisticRegressionModel.load(os.path.join(model_dir, "model")))


def score_with_saved_model(clean: DataFrame, model_dir: str) -> DataFrame:
    """Score clean census rows with a saved income model; scalar outputs only."""
    prep, model = load_income_model(model_dir)
    scored = model.transform(prep.transform(clean))
    prob = _class1()
    return scored.select("record_id", "source_file", F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"),
                         prob.alias("probability"))


def batch_score(spark: SparkSession, clean: DataFrame, model_dir: str, out_path: str) -> str:
    """Job: score every clean row and write Parquet partitioned by source_file."""
    score_with_saved_model(clean, model_dir).write.mode("errorifexists").partitionBy("source_file").parquet(out_path)
    return out_path


def census_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean response scored by the saved income model, written and read back."""
    from sparkmill.plans.census import clean_census
    from sparkmill.sources.tables import read_census, table_path

    work = run_dir(spark, "census_batch_scoring")
    train_income_model(spark, table_path(data_dir, "census"), os.path.join(work, "income_model"))
    clean = clean_census(read_census(spark, data_dir), keep=("source_file",))
    path = batch_score(spark, clean, os.path.join(work, "income_model"), os.path.join(work, "scores"))
    return spark.read.parquet(path).select("record_id", "source_file", "prediction", "probability")


