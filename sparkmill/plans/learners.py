"""Classifiers and regressors for any table: name the columns, fit, save, score new rows."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       NaiveBayes, RandomForestClassifier)
from pyspark.ml.feature import Imputer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.operators import metrics
from sparkmill.operators.features import fit_preparation, keyed_split
from sparkmill.workspace import write_report

CLASSIFIERS = {"logistic": LogisticRegression, "tree": DecisionTreeClassifier, "forest": RandomForestClassifier,
               "boosted": GBTClassifier, "naive-bayes": NaiveBayes, "svm": LinearSVC}
REGRESSORS = {"linear": LinearRegression, "tree-regressor": DecisionTreeRegressor,
              "forest-regressor": RandomForestRegressor, "boosted-regressor": GBTRegressor}


def fit_model(train: DataFrame, kind: str, label: str, categories: list[str], numbers: list[str],
              **settings) -> PipelineModel:
    """Fit a learner of ``kind`` on one-hot ``categories`` and ``numbers``.

    Rows without a label are left out. Missing numbers count as the median; missing or unseen
    categories as none. The model adds ``predicted``: the label's text for classifiers, a
    number for regressors. ``settings`` go to the Spark learner, such as ``maxDepth=3``.
    """
    if kind not in CLASSIFIERS | REGRESSORS:
        raise ValueError(f"unknown kind {kind!r}; choose from {sorted(CLASSIFIERS | REGRESSORS)}")
    train = train.where(F.col(label).isNotNull()).persist()
    try:
        stages, filled = [], [f"_filled_{c}" for c in numbers]
        if numbers:
            stages.append(Imputer(strategy="median", inputCols=numbers, outputCols=filled).fit(train))
        rows = PipelineModel(stages).transform(train)
        preparation = fit_preparation(rows, one_hot=categories, numeric=filled, output="_features")
        stages.append(preparation.model)
        rows = preparation.transform(rows)
        columns = {"featuresCol": "_features", "labelCol": "_label", "predictionCol": "_prediction"}
        if kind in REGRESSORS:
            rows = rows.withColumn("_label", F.col(label).cast("double"))
            columns["predictionCol"] = "predicted"
            return PipelineModel(stages + [REGRESSORS[kind](**columns, **settings).fit(rows)])
        classes = StringIndexer(inputCol="_text", outputCol="_label").fit(rows.withColumn("_text", F.col(label).cast("string")))
        rows = classes.transform(rows.withColumn("_text", F.col(label).cast("string")))
        if hasattr(CLASSIFIERS[kind], "probabilityCol"):
            columns["probabilityCol"] = "_probability"
        model = CLASSIFIERS[kind](**columns, **settings).fit(rows)
        return PipelineModel(stages + [model, IndexToString(inputCol="_prediction", outputCol="predicted",
                                                            labels=list(classes.labels))])
    finally:
        train.unpersist()


def with_prediction(table: DataFrame, model: PipelineModel, probability: str | None = None) -> DataFrame:
    """The columns of ``table`` and ``predicted``; with ``probability`` also a column of that name for
    the predicted class's probability, which classifiers other than ``svm`` have."""
    scored = model.transform(table)
    more = [F.array_max(vector_to_array("_probability")).alias(probability)] if probability else []
    return scored.select(*[F.col(f"`{c}`") for c in table.columns], "predicted", *more)


def train_model(table: DataFrame, out_dir: str, kind: str, label: str, key: str, categories: list[str],
                numbers: list[str], train_share: float = 0.7, **settings) -> dict:
    """Job: fit on the training side of a split by ``key``, save the model to ``out_dir/model``, and
    report the accuracy (classifiers) or root mean squared error (regressors) on the other side."""
    split = keyed_split(table, key, train_share=train_share)
    train, test = (split.where(F.col("split") == side).select(*table.columns) for side in ("train", "test"))
    model = fit_model(train, kind, label, categories, numbers, **settings)
    model.save(os.path.join(out_dir, "model"))
    scored = with_prediction(test.where(F.col(label).isNotNull()), model)
    if kind in REGRESSORS:
        report = {"rmse": metrics.rmse(scored.select(F.col(label).cast("double").alias("label"),
                                                     F.col("predicted").alias("prediction")))}
    else:
        report = {"accuracy": scored.agg(F.avg((F.col(label).cast("string") == F.col("predicted")).cast("double"))).first()[0]}
    write_report(table.sparkSession, kind, report, os.path.join(out_dir, "report"))
    return report


def score_table(table: DataFrame, model_dir: str) -> DataFrame:
    """``table`` with the predictions of the model that ``train_model`` saved in ``model_dir``."""
    return with_prediction(table, PipelineModel.load(os.path.join(model_dir, "model")))
