"""Body measurements: validation, class summaries and six classifiers of sex from
height, weight and shoe size, compared by accuracy on the rows they were fitted on."""

from __future__ import annotations

import math
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.functions.columns import md5_bucket
from sparkmill.operators import bayes, kernel, knn, perceptron
from sparkmill.sources.tables import read_measurements
from sparkmill.workspace import cut_lineage, run_dir, shared_dir, write_report

FEATURES = ["height_cm", "weight_kg", "shoe_size"]
POSITIVE = "male"
NEGATIVE = "female"


def _label() -> F.Column:
    return F.lower(F.trim(F.col("label")))


def clean_measurements(raw: DataFrame) -> DataFrame:
    """One row per sample_id with all three measurements and a label of 'female' or 'male'."""
    ok = raw.where(F.col("height_cm").isNotNull() & F.col("weight_kg").isNotNull()
                   & F.col("shoe_size").isNotNull() & _label().isin(NEGATIVE, POSITIVE))
    return ok.select("sample_id", *FEATURES, _label().alias("label")).dropDuplicates(["sample_id"])


def quarantined_measurements(raw: DataFrame) -> DataFrame:
    reason = (F.when(F.col("height_cm").isNull() | F.col("weight_kg").isNull() | F.col("shoe_size").isNull(),
                     "measurement missing")
              .when(~_label().isin(NEGATIVE, POSITIVE) | F.col("label").isNull(), "unknown label"))
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull()).dropDuplicates(["sample_id"])


def measurement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_measurements(read_measurements(spark, data_dir))


def measurements_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid rows; the others are written beside them with the reason."""
    quarantined_measurements(read_measurements(spark, data_dir)).write.parquet(
        os.path.join(run_dir(spark, "measurements_clean"), "quarantine"))
    return measurement_rows(spark, data_dir)


def measurements_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = measurement_rows(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in FEATURES])
    return (df.select("label", F.inline(pairs)).groupBy("label", "feature")
              .agg(F.count(F.lit(1)).alias("rows"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev")))


# ------------------------------------------------------------- classifiers

def _binary(df: DataFrame) -> DataFrame:
    return df.withColumn("y", F.when(F.col("label") == POSITIVE, 1.0).otherwise(0.0))


def _as_label(positive: F.Column) -> F.Column:
    return F.when(positive, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE))


def _vectors(df: DataFrame) -> DataFrame:
    cast = df.select("*", *[F.col(f).cast("double").alias(f"_{f}") for f in FEATURES])
    return VectorAssembler(inputCols=[f"_{f}" for f in FEATURES], outputCol="features").transform(cast)


def gaussian_nb_scores(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fitted Gaussian naive Bayes table and the rows scored with it."""
    params = bayes.fit_gaussian_nb(df, "label", FEATURES)
    return params, bayes.predict_gaussian_nb(df, params, "label", FEATURES)


def measurements_gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted parameters; every row's prediction is written as a side output."""
    params, scored = gaussian_nb_scores(measurement_rows(spark, data_dir))
    scored.select("sample_id", "label", "prediction").write.parquet(
        os.path.join(run_dir(spark, "measurements_gaussian_nb"), "predictions"))
    return params


def logistic_scores(df: DataFrame) -> DataFrame:
    """L2 logistic regression with penalty C = 1 on unscaled features.

    The objective 0.5 |w|^2 + C * sum(log-loss) equals n*C times Spark's
    mean log-loss + (regParam / 2) |w|^2 with regParam = 1 / (C n).
    """
    data = _vectors(_binary(df))
    n = data.count()
    model = LogisticRegression(labelCol="y", regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                               standardization=False, maxIter=200, tol=1e-9).fit(data)
    prob = vector_to_array(F.col("probability")).getItem(1)
    return model.transform(data).select("sample_id", "label", prob.alias("probability"),
                                        _as_label(prob > 0.5).alias("prediction"))


def measurements_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistic_scores(measurement_rows(spark, data_dir))


def fit_tree(df: DataFrame) -> PipelineModel:
    """Gini tree over the three measurements, with every distinct value of every feature a
    split candidate, grown until its leaves are pure or no split gains, to Spark's limit of
    30 levels. The saved model scores any rows that have the measurements."""
    distinct = df.agg(*[F.countDistinct(f).alias(f) for f in FEATURES]).first()
    bins = max(32, max(int(distinct[f]) for f in FEATURES) + 1)
    # a depth-30 tree: cache each row's node id (checkpointed to the shared folder)
    # instead of walking every row down the tree again at each level
    shared_dir(df.sparkSession)
    tree = DecisionTreeClassifier(labelCol="y", maxDepth=30, maxBins=bins, minInstancesPerNode=1, minInfoGain=0.0,
                                  impurity="gini", seed=1, cacheNodeIds=True, checkpointInterval=10)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), tree]).fit(_binary(df))


def point_labels(df: DataFrame) -> DataFrame:
    """The label that most rows with the same three measurements carry (ties to the smaller
    label): how a leaf that Spark's tree left mixed ends when it is split to the last."""
    counts = df.groupBy(*FEATURES, "label").agg(F.count(F.lit(1)).alias("n"))
    best = F.min_by("label", F.struct(-F.col("n"), F.col("label")))
    return counts.groupBy(*FEATURES).agg(best.alias("point_label"))


def classify_with_tree(model: PipelineModel, points: DataFrame, df: DataFrame) -> DataFrame:
    """Classify rows by their leaf. Only rows in a mixed leaf take the label of their own
    point, where training rows had one."""
    share = vector_to_array("probability")
    scored = model.transform(df).select("sample_id", "label", *FEATURES, (F.array_max(share) == 1.0).alias("pure"),
                                        _as_label(F.col("prediction") == 1.0).alias("leaf"))
    chosen = F.when(F.col("pure"), F.col("leaf")).otherwise(F.coalesce("point_label", "leaf"))
    return scored.join(points, FEATURES, "left").select("sample_id", "label", chosen.alias("prediction"), "pure")


def tree_scores(df: DataFrame) -> DataFrame:
    """The tree fitted to all rows, scored on them."""
    return classify_with_tree(fit_tree(df), point_labels(df), df).drop("pure")


def measurements_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_scores(measurement_rows(spark, data_dir))


def measurements_tree_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the tree on the training rows, save it with their point labels, and classify the
    test rows with what was saved. The test accuracy is reported."""
    train, test = split_measurements(measurement_rows(spark, data_dir))
    folder = run_dir(spark, "measurements_tree")
    fit_tree(train).save(os.path.join(folder, "model"))
    point_labels(train).write.parquet(os.path.join(folder, "points"))
    model, points = PipelineModel.load(os.path.join(folder, "model")), spark.read.parquet(os.path.join(folder, "points"))
    out = classify_with_tree(model, points, test).drop("pure")
    accuracy = out.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    write_report(spark, "measurements_tree", {"test_accuracy": accuracy}, os.path.join(folder, "report"))
    return out


def perceptron_scores(df: DataFrame, passes: int = 10) -> DataFrame:
    data = _binary(df)
    w, b = perceptron.fit_mixed_perceptron(data, "y", FEATURES, passes=passes)
    margin = perceptron.margin(w, b, FEATURES)
    return data.select("sample_id", "label", margin.alias("margin"), _as_label(margin > 0).alias("prediction"))


def measurements_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    return perceptron_scores(measurement_rows(spark, data_dir))


def kernel_svm_scores(df: DataFrame, c: float = 1.0) -> DataFrame:
    """RBF-kernel SVM with penalty ``c``; gamma = 1 / (3 * variance of all feature values pooled),
    the usual default."""
    data = _binary(df)
    pooled = data.select(F.explode(F.array(*[F.col(f).cast("double") for f in FEATURES])).alias("v")) \
        .agg(F.var_pop("v").alias("v")).first()["v"]
    gamma = 1.0 / (len(FEATURES) * pooled) if pooled else 1.0
    score = kernel.fit_kernel_machine(data, "y", FEATURES, gamma, c).score()
    return data.select("sample_id", "label", score.alias("score")).withColumn("prediction", _as_label(F.col("score") > 0))


def measurements_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    return kernel_svm_scores(measurement_rows(spark, data_dir))


def split_measurements(df: DataFrame, seed: int = 100) -> tuple[DataFrame, DataFrame]:
    b = md5_bucket(seed, "sample_id")
    return df.where(b < 7000), df.where(b >= 7000)


def measurements_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority vote of the five nearest training rows, found exactly."""
    train, test = split_measurements(measurement_rows(spark, data_dir))
    out = knn.knn_classify(train, test, "sample_id", "label", FEATURES, k=5)
    return out.select("sample_id", "label", "prediction", "neighbour_ids")


def measurements_knn_approx(spark: SparkSession, data_dir: str, checked: int = 500) -> DataFrame:
    """Five neighbours from the nearest grid cells, which always hold enough candidates.
    The agreement with exact search is measured on
    ``checked`` test rows, chosen by a hash, and reported."""
    train, test = split_measurements(measurement_rows(spark, data_dir))
    out = knn.knn_classify(train, test, "sample_id", "label", FEATURES, k=5, approximate=True)
    out = cut_lineage(out.select("sample_id", "label", "prediction"))
    some = test.orderBy(F.xxhash64("sample_id"), "sample_id").limit(checked)
    exact = knn.knn_classify(train, some, "sample_id", "label", FEATURES, k=5).select("sample_id", F.col("prediction").alias("e"))
    agreement = exact.join(out, "sample_id").agg(F.avg((F.col("e") == F.col("prediction")).cast("double"))).first()[0]
    write_report(spark, "measurements_knn_approx", {"agreement": agreement, "rows": checked})
    return out


def knn_scores(df: DataFrame) -> DataFrame:
    out = knn.knn_classify(df, df, "sample_id", "label", FEATURES, k=5)
    return out.select("sample_id", "label", "prediction")


def measurements_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six classifiers fitted on all clean rows, ranked by accuracy on those rows."""
    df = measurement_rows(spark, data_dir).persist()
    cached = []
    try:
        _, nb = gaussian_nb_scores(df)
        scored = {
            "tree": tree_scores(df),
            "kernel_svm": kernel_svm_scores(df),
            "perceptron": perceptron_scores(df),
            "knn": knn_scores(df),
            "logistic": logistic_scores(df),
            "gaussian_nb": nb,
        }
        accs = []
        predictions = None
        for name, out in scored.items():
            out = out.select("sample_id", "label", "prediction").persist()
            cached.append(out)
            acc = out.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
            accs.append((name, acc if acc is not None else math.nan))
            tagged = out.withColumn("model", F.lit(name))
            predictions = tagged if predictions is None else predictions.unionByName(tagged)
        predictions.write.parquet(os.path.join(run_dir(spark, "measurements_classifier_comparison"), "predictions"))
    finally:
        for out in cached:
            out.unpersist()
        df.unpersist()
    accs.sort(key=lambda r: (-r[1], r[0]))
    rows = [(name, acc, i + 1, i == 0) for i, (name, acc) in enumerate(accs)]
    return spark.createDataFrame(rows, "model string, accuracy double, rank int, is_best boolean")


# ------------------------------------------------------------------------
# DuckDB statements that recompute the measurement tables from the raw table.

CLEAN_MEASUREMENTS_SQL = """
SELECT DISTINCT sample_id, height_cm, weight_kg, shoe_size, lower(trim(label)) AS label
FROM measurements
WHERE height_cm IS NOT NULL AND weight_kg IS NOT NULL AND shoe_size IS NOT NULL
  AND lower(trim(label)) IN ('female', 'male')
"""

_LONG_MEASUREMENTS = f"""
WITH clean AS ({CLEAN_MEASUREMENTS_SQL}),
long AS (SELECT label, 'height_cm' AS feature, height_cm::DOUBLE AS x FROM clean
         UNION ALL SELECT label, 'weight_kg', weight_kg::DOUBLE FROM clean
         UNION ALL SELECT label, 'shoe_size', shoe_size::DOUBLE FROM clean)
"""

CLASS_SUMMARY_SQL = f"""
{_LONG_MEASUREMENTS}
SELECT label, feature, count(*)::BIGINT AS rows, avg(x)::DOUBLE AS mean, stddev_samp(x)::DOUBLE AS stddev
FROM long GROUP BY label, feature
"""

GAUSSIAN_NB_SQL = f"""
{_LONG_MEASUREMENTS},
vmax AS (SELECT max(v) AS v FROM (SELECT var_pop(x) AS v FROM long GROUP BY feature)),
n AS (SELECT count(*) AS n FROM clean)
SELECT label, feature, (count(*) / (SELECT n FROM n))::DOUBLE AS prior, avg(x)::DOUBLE AS mean,
       (var_pop(x) + 1e-9 * (SELECT v FROM vmax))::DOUBLE AS variance
FROM long GROUP BY label, feature
"""

KNN_EXACT_SQL = f"""
WITH clean AS ({CLEAN_MEASUREMENTS_SQL}),
b AS (SELECT *, CAST('0x' || substr(md5('100:' || CAST(sample_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 AS bucket
      FROM clean),
train AS (SELECT * FROM b WHERE bucket < 7000),
test AS (SELECT * FROM b WHERE bucket >= 7000),
pairs AS (
  SELECT q.sample_id, q.label, t.sample_id AS n_id, t.label AS n_label,
         row_number() OVER (PARTITION BY q.sample_id ORDER BY
           (q.height_cm - t.height_cm)::DOUBLE ^ 2 + (q.weight_kg - t.weight_kg)::DOUBLE ^ 2
           + (q.shoe_size - t.shoe_size)::DOUBLE ^ 2, t.sample_id) AS r
  FROM test q CROSS JOIN train t),
top AS (SELECT * FROM pairs WHERE r <= 5),
votes AS (SELECT sample_id, n_label, count(*) AS c, min(r) AS first_r FROM top GROUP BY sample_id, n_label),
best AS (SELECT sample_id, n_label AS prediction,
                row_number() OVER (PARTITION BY sample_id ORDER BY c DESC, first_r) AS pick FROM votes)
SELECT t.sample_id, t.label, b.prediction, list(t.n_id ORDER BY t.r) AS neighbour_ids
FROM top t JOIN best b ON b.sample_id = t.sample_id AND b.pick = 1
GROUP BY t.sample_id, t.label, b.prediction
"""
