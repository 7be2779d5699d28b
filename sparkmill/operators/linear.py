"""Least-squares lines with an optional L2 penalty, per group, in two passes.

For one feature ``x`` and label ``y`` the penalised least-squares slope with
standardised features and label (the form Spark's ``LinearRegression`` uses
for ``regParam``) has the closed form

    slope = covar_pop(x, y) / var_pop(x) / (1 + reg / stddev_pop(y))
    intercept = mean(y) - slope * mean(x)

so a whole family of fits is one aggregation (Spark's numerically stable
moment aggregates), and training RMSE is a second pass over residuals. Both
passes are group-by aggregations with partial aggregation on the map side,
so a state or group holding a third of the rows costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# most fitted lines (groups x penalties) broadcast to the residual pass
MAX_BROADCAST_LINES = 1_000_000


def line_coefficients(df: DataFrame, x: str, y: str, regs: Sequence[float] = (0.0,),
                      group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per group and penalty: ``reg_param, rows, intercept, slope``.

    When ``var_pop(x)`` is 0 the slope is null and the intercept is ``mean(y)``.
    """
    group_cols = list(group_cols)
    stats = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col(x).cast("double")).alias("mx"),
        F.avg(F.col(y).cast("double")).alias("my"),
        F.covar_pop(F.col(x).cast("double"), F.col(y).cast("double")).alias("cxy"),
        F.var_pop(F.col(x).cast("double")).alias("vx"),
        F.stddev_pop(F.col(y).cast("double")).alias("sy"),
    )
    regs_col = F.explode(F.array(*[F.lit(float(r)) for r in regs])).alias("reg_param")
    shrink = F.when(F.col("sy") > 0, F.lit(1.0) + F.col("reg_param") / F.col("sy")).otherwise(F.lit(1.0))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx") / shrink)
    return (stats.select(*group_cols, regs_col, "rows", "mx", "my", slope.alias("slope"))
                 .select(*group_cols, "reg_param", F.col("rows").cast("bigint").alias("rows"),
                         (F.col("my") - F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("mx")).alias("intercept"),
                         "slope"))


def fit_lines(df: DataFrame, x: str, y: str, regs: Sequence[float] = (0.0,),
              group_cols: Sequence[str] = (), max_broadcast_lines: int = MAX_BROADCAST_LINES) -> DataFrame:
    """Coefficients plus training RMSE (null when the slope is null) per group and penalty.

    With groups, the residual pass attaches each row's line by a join. Up to
    ``max_broadcast_lines`` lines are broadcast, so the rows are not shuffled
    for it and a group holding a third of them cannot skew a task; beyond
    that the join shuffles, where AQE can split a skewed group's partition.
    """
    group_cols = list(group_cols)
    coefs = line_coefficients(df, x, y, regs, group_cols)
    data = df.select(*group_cols, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    if not group_cols:
        # One line per penalty: the coefficients are a handful of numbers, so the
        # residual pass uses them as literals and scores every penalty at once.
        fitted = coefs.collect()
        errs = [F.sqrt(F.avg(F.pow(F.lit(r["intercept"]) + F.lit(r["slope"] or 0.0) * F.col("_x") - F.col("_y"), 2)))
                .alias(f"e{i}") for i, r in enumerate(fitted)]
        err_row = data.agg(*errs).first() if fitted else None
        rows = [(r["reg_param"], r["rows"], r["intercept"], r["slope"],
                 err_row[f"e{i}"] if r["slope"] is not None else None) for i, r in enumerate(fitted)]
        return df.sparkSession.createDataFrame(
            rows, "reg_param double, rows bigint, intercept double, slope double, rmse double")
    coefs = coefs.persist()
    lines = coefs.count()
    joined = data.join(F.broadcast(coefs) if lines <= max_broadcast_lines else coefs, group_cols, "inner")
    sq = F.pow(F.col("intercept") + F.col("slope") * F.col("_x") - F.col("_y"), 2)
    errors = joined.groupBy(*group_cols, "reg_param").agg(F.sqrt(F.avg(sq)).alias("rmse"))
    return coefs.join(errors, group_cols + ["reg_param"], "left") \
        .select(*group_cols, "reg_param", "rows", "intercept", "slope",
                F.when(F.col("slope").isNotNull(), F.col("rmse")).alias("rmse"))


def predict_line(df: DataFrame, x: str, intercept: float, slope: float | None) -> F.Column:
    """``intercept + slope * x`` as a column (just the intercept when the slope is null)."""
    s = 0.0 if slope is None else float(slope)
    return F.lit(float(intercept)) + F.lit(s) * F.col(x).cast("double")
