"""Evaluation metrics computed as one distributed aggregation (or one sort for AUC)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """Share of rows whose prediction equals the label (None for no rows)."""
    row = scored.agg(F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("a")).first()
    return row["a"]


def test_error(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    acc = accuracy(scored, label, prediction)
    return None if acc is None else 1.0 - acc


def rmse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """Root mean squared error of ``prediction`` against ``label``."""
    row = scored.agg(F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2))).alias("r")).first()
    return row["r"]


def majority_share(scored: DataFrame, label: str = "label") -> float | None:
    """Share of the most frequent label value: the accuracy of always guessing it."""
    row = (scored.groupBy(label).count()
           .agg(F.max("count").alias("m"), F.sum("count").alias("n")).first())
    return None if not row["n"] else row["m"] / row["n"]


def binary_auc(scored: DataFrame, score: str, label: str = "label") -> float | None:
    """Exact area under the ROC curve of ``score`` for label 1 over label 0.

    Equal scores count one half (the Mann-Whitney statistic). The evaluator
    runs with ``numBins=0``, so it sorts the scores across the cluster
    instead of down-sampling them; None when either class is empty.
    """
    counts = scored.agg(
        F.sum((F.col(label) == 1.0).cast("long")).alias("pos"),
        F.sum((F.col(label) == 0.0).cast("long")).alias("neg"),
    ).first()
    if not counts["pos"] or not counts["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                              metricName="areaUnderROC", numBins=0)
    data = scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))
    return evaluator.evaluate(data)


def auc_by_group(scored: DataFrame, group: str, score: str = "score", label: str = "label") -> DataFrame:
    """``group, auc`` for every value of a text column ``group``; null where a class is missing.

    Equal scores count one half. All groups are sorted together in one range-partitioned pass
    over the distinct scores. Each task counts within its range, and adds what lies before it
    afterwards, so a group may be spread over any number of tasks. Rows without a score or a
    label don't count.
    """
    name, value = F.col(group).alias("name"), F.col(score).cast("double").alias("value")
    counts = (scored.select(name, value, F.col(label).cast("double").alias("label")).dropna().groupBy("name", "value")
              .agg(F.count_if(F.col("label") == 1).alias("high"), F.count_if(F.col("label") == 0).alias("low")))

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        place = 0
        for batch in batches:
            names, high, low = (batch.column(c) for c in ("name", "high", "low"))
            runs = np.array(names.to_pylist(), object)
            high, low = high.to_numpy().astype(np.float64), low.to_numpy().astype(np.float64)
            place = batch.column("place")[0].as_py() if len(batch) else place
            for run in dict.fromkeys(runs):
                mine = found.setdefault(run, [0.0, 0.0, 0.0])
                h, n = high[runs == run], low[runs == run]
                mine[2] += float((h * (mine[1] + np.cumsum(n) - n / 2)).sum())
                mine[0] += float(h.sum())
                mine[1] += float(n.sum())
        columns = list(zip(*found.values())) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([place] * len(found), pa.int32()),
                                          *[pa.array(c, pa.float64()) for c in columns]], names=["name", "place", "high", "low", "above"])

    ordered = counts.repartitionByRange("name", "value").sortWithinPartitions("name", "value")
    parts = ordered.withColumn("place", F.spark_partition_id()).mapInArrow(within, "name string, place int, high double, low double, above double")
    before = Window.partitionBy("name").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    pairs = F.sum("high") * F.sum("low")
    return (parts.withColumn("before", F.coalesce(F.sum("low").over(before), F.lit(0.0))).groupBy("name")
            .agg(F.when(pairs > 0, F.sum(F.col("above") + F.col("high") * F.col("before")) / F.nullif(pairs, F.lit(0.0))).alias("auc"))
            .withColumnRenamed("name", group))


def squared_distance(point, center) -> "F.Column":
    """Squared Euclidean distance between two equal-length array columns."""
    diffs = F.zip_with(point, center, lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def wssse(df: DataFrame, centers: list[list[float]], features: str = "features") -> float:
    """Sum over rows of the squared distance to the nearest of ``centers``.

    ``features`` may be an ML vector or an array column; the centres are a
    handful of numbers applied as literals.
    """
    from pyspark.ml.linalg import VectorUDT
    from pyspark.ml.functions import vector_to_array

    col = F.col(features)
    if isinstance(df.schema[features].dataType, VectorUDT):
        col = vector_to_array(col)
    dists = [squared_distance(col, F.array(*[F.lit(float(v)) for v in c])) for c in centers]
    nearest = F.least(*dists) if len(dists) > 1 else dists[0]
    return df.agg(F.sum(nearest)).first()[0] or 0.0


def reliability(scored: DataFrame, probability: str = "probability", label: str = "label",
                bins: int = 10) -> DataFrame:
    """Reliability table of a two-class probability: one row per equal-width bin.

    ``bin`` (0-based), ``p_low``, ``p_high``, ``rows``, ``mean_probability``,
    ``observed_rate`` (share of label 1) and ``gap`` (observed minus
    predicted); ``calibration_error`` repeats on every row the row-weighted
    mean of ``|gap|`` over the bins (the expected calibration error).
    Probability 1 falls in the top bin; rows with a null probability or label
    are left out. One partial aggregation, so only ``bins`` rows are shuffled
    per task.
    """
    p = F.col(probability).cast("double")
    b = F.least(F.floor(p * F.lit(bins)), F.lit(bins - 1)).cast("int")
    per_bin = (scored.where(p.isNotNull() & F.col(label).isNotNull())
                     .groupBy(b.alias("bin"))
                     .agg(F.count(F.lit(1)).alias("rows"), F.avg(p).alias("mean_probability"),
                          F.avg((F.col(label) == 1.0).cast("double")).alias("observed_rate")))
    everything = Window.partitionBy()
    gap = F.col("observed_rate") - F.col("mean_probability")
    return per_bin.select(
        "bin", (F.col("bin") / F.lit(float(bins))).alias("p_low"), ((F.col("bin") + 1) / F.lit(float(bins))).alias("p_high"),
        "rows", "mean_probability", "observed_rate", gap.alias("gap"),
        (F.sum(F.abs(gap) * F.col("rows")).over(everything) / F.sum("rows").over(everything))
        .alias("calibration_error"))


def threshold_table(scored: DataFrame, thresholds: list[float], probability: str = "probability",
                    label: str = "label") -> DataFrame:
    """Precision, recall and F1 of ``probability > t`` as the positive call, per threshold.

    ``threshold, predicted_positive, true_positive, actual_positive, precision,
    recall, f1``. Every threshold's counts are sums in one partial aggregation
    (no row is repeated per threshold); the few result rows are then unpacked.
    Precision is null when nothing is called positive, recall when no label is
    1, F1 when either is null or both are 0. Rows with a null probability or
    label are left out.
    """
    p = F.col(probability).cast("double")
    pos = F.col(label) == 1.0
    data = scored.where(p.isNotNull() & F.col(label).isNotNull())
    sums = [F.sum(pos.cast("long")).alias("actual")]
    for n, t in enumerate(thresholds):
        called = p > F.lit(float(t))
        sums += [F.sum(called.cast("long")).alias(f"c{n}"), F.sum((called & pos).cast("long")).alias(f"t{n}")]
    per = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.coalesce(F.col(f"c{n}"), F.lit(0)).alias("pp"),
                             F.coalesce(F.col(f"t{n}"), F.lit(0)).alias("tp"))
                    for n, t in enumerate(thresholds)])
    table = data.agg(*sums).select(F.coalesce("actual", F.lit(0)).alias("ap"), F.inline(per))
    precision = F.when(F.col("pp") > 0, F.col("tp") / F.col("pp"))
    recall = F.when(F.col("ap") > 0, F.col("tp") / F.col("ap"))
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall))
    return table.select("threshold", F.col("pp").alias("predicted_positive"), F.col("tp").alias("true_positive"),
                        F.col("ap").alias("actual_positive"), precision.alias("precision"), recall.alias("recall"),
                        f1.alias("f1"))
