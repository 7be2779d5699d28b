"""Gaussian naive Bayes fitted with one aggregation and applied with column arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VAR_SMOOTHING = 1e-9


def fit_gaussian_nb(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """One row per (label, feature): prior, mean and smoothed variance.

    variance = class population variance + 1e-9 * the largest population
    variance of any feature over all rows, which keeps every variance positive.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])
    long = df.select(F.col(label).alias("label"), F.inline(pairs))
    per = long.groupBy("label", "feature").agg(F.count(F.lit(1)).alias("rows"), F.avg("x").alias("mean"),
                                               F.var_pop("x").alias("var"), F.sum("x").alias("sx"),
                                               F.sum(F.col("x") * F.col("x")).alias("sxx")).persist()
    # Whole-table figures come from the per-class rows: total rows, and each
    # feature's overall population variance from pooled sums and class variances.
    totals = per.groupBy("feature").agg(
        F.sum("rows").alias("n"),
        F.sum(F.col("rows") * (F.col("var") + F.col("mean") * F.col("mean"))).alias("m2"),
        F.sum(F.col("rows") * F.col("mean")).alias("m1")).collect()
    n = totals[0]["n"] if totals else 0
    vmax = max((t["m2"] / t["n"] - (t["m1"] / t["n"]) ** 2 for t in totals), default=0.0)
    return per.select("label", "feature", (F.col("rows") / F.lit(float(n))).alias("prior"), "mean",
                      (F.col("var") + F.lit(VAR_SMOOTHING * vmax)).alias("variance"))


def predict_gaussian_nb(df: DataFrame, params: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Score rows with fitted parameters: the class maximising ln prior + sum of
    Gaussian log-densities (ties to the smaller label text). Parameters are one row
    per class and feature, so they are read to the driver and applied as literals."""
    table = params.collect()
    classes = sorted({r["label"] for r in table})
    by = {(r["label"], r["feature"]): r for r in table}
    scores = []
    for c in classes:
        s = F.lit(math.log(by[(c, features[0])]["prior"]))
        for f in features:
            p = by[(c, f)]
            var = p["variance"]
            s = s + F.lit(-0.5 * math.log(2 * math.pi * var)) \
                - (F.col(f).cast("double") - F.lit(p["mean"])) ** 2 / F.lit(2 * var)
        scores.append(F.struct(s.alias("s"), F.lit(c).alias("c")))
    best = F.struct(F.lit(None).cast("double").alias("s"), F.lit(None).cast("string").alias("c"))
    for sc in scores:
        best = F.when(best.getField("s").isNull() | (sc.getField("s") > best.getField("s")), sc).otherwise(best)
    return df.select("*", best.getField("c").alias("prediction"))
