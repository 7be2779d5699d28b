"""Regional population and median price: ingestion and price-on-population lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators.features import keyed_split
from sparkmill.operators.least_squares import moments, penalised_fit, root_mean_squared_error
from sparkmill.operators.linear import fit_lines
from sparkmill.sources.files import register_table
from sparkmill.sources.files import read_input
from sparkmill.sources.tables import METRO_PRICES_SCHEMA, read_metro_prices, table_path
from sparkmill.workspace import run_dir

PENALTIES = {"A": 0.0, "B": 100.0}
SWEEP = (0.0, 1.0, 10.0, 100.0, 1000.0)


def clean_prices(raw: DataFrame) -> DataFrame:
    """One row per region_id with both population and price; names trimmed."""
    ok = raw.where(F.col("popest2014").isNotNull() & F.col("median2015").isNotNull())
    return (ok.select("region_id", F.trim("region_name").alias("region_name"), "state_code", "size_rank",
                      "popest2014", "median2015")
              .dropDuplicates(["region_id"]))


def quarantined_prices(raw: DataFrame) -> DataFrame:
    reason = (F.when(F.col("popest2014").isNull() & F.col("median2015").isNull(), "population and price missing")
              .when(F.col("popest2014").isNull(), "population missing")
              .when(F.col("median2015").isNull(), "price missing"))
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull()).dropDuplicates(["region_id"])


def ingest_prices(spark: SparkSession, source: str, out_dir: str) -> dict[str, str]:
    """Job: read the export with its declared schema; write clean rows and the quarantine."""
    raw = read_input(spark, source, METRO_PRICES_SCHEMA)
    paths = {"clean": os.path.join(out_dir, "clean"), "quarantine": os.path.join(out_dir, "quarantine")}
    clean_prices(raw).write.mode("errorifexists").parquet(paths["clean"])
    quarantined_prices(raw).write.mode("errorifexists").parquet(paths["quarantine"])
    return paths


def price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = ingest_prices(spark, table_path(data_dir, "metro_prices"), run_dir(spark, "price_ingest"))
    return spark.read.parquet(paths["clean"])


def price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_prices(read_metro_prices(spark, data_dir))


def price_sql_view(spark: SparkSession, data_dir: str, view: str = "metro_prices_export") -> DataFrame:
    """The raw export named as a view and queried with SQL under the regression's names."""
    register_table(read_metro_prices(spark, data_dir), view)
    return spark.sql(f"SELECT popest2014, median2015 AS label FROM `{view}`")


def _lines(clean: DataFrame, regs) -> DataFrame:
    return fit_lines(clean, "popest2014", "median2015", regs)


def two_models(clean: DataFrame) -> dict[str, dict]:
    """Models A (no penalty) and B (L2 100) as plain numbers."""
    fitted = {r["reg_param"]: r.asDict() for r in _lines(clean, list(PENALTIES.values())).collect()}
    return {name: fitted[reg] for name, reg in PENALTIES.items()}


def price_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models A and B over the cached clean rows; the fitted series is written for plotting."""
    clean = price_rows(spark, data_dir).persist()
    try:
        models = two_models(clean)
        series = fitted_series(clean, models)
        series.write.mode("errorifexists").parquet(os.path.join(run_dir(spark, "price_linear_regression"), "series"))
    finally:
        clean.unpersist()
    rows = [(name, m["reg_param"], m["rows"], m["intercept"], m["slope"], m["rmse"]) for name, m in models.items()]
    return spark.createDataFrame(
        rows, "model string, reg_param double, rows bigint, intercept double, slope double, rmse double")


def price_ridge_sweep(spark: SparkSession, data_dir: str, strengths=SWEEP) -> DataFrame:
    return _lines(price_rows(spark, data_dir), list(strengths))


def _pred(m: dict) -> F.Column:
    return F.lit(m["intercept"]) + F.lit(m["slope"] if m["slope"] is not None else 0.0) * F.col("popest2014")


def fitted_series(clean: DataFrame, models: dict[str, dict]) -> DataFrame:
    return clean.select("region_id", "popest2014", "median2015",
                        _pred(models["A"]).alias("pred_a"), _pred(models["B"]).alias("pred_b"))


def price_fitted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = price_rows(spark, data_dir)
    return fitted_series(clean, two_models(clean))


def price_state_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = fit_lines(price_rows(spark, data_dir), "popest2014", "median2015", [0.0], group_cols=["state_code"])
    return lines.select("state_code", "rows", "intercept", "slope", "rmse")


def price_outlier_regions(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    clean = price_rows(spark, data_dir)
    a = two_models(clean)["A"]
    rmse = a["rmse"]
    residual = F.col("median2015") - _pred(a)
    out = clean.select("region_id", "region_name", "popest2014", "median2015", residual.alias("residual"))
    if not rmse:
        return out.where(F.lit(False)).withColumn("z", F.lit(None).cast("double"))
    return out.where(F.abs("residual") > F.lit(threshold * rmse)).withColumn("z", F.col("residual") / F.lit(rmse))


def price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price that line A gives each region with a population but no price in the export.
    Without a single region that has both, the estimate is null."""
    raw = read_metro_prices(spark, data_dir)
    fitted = _lines(clean_prices(raw), [PENALTIES["A"]]).first()
    line = _pred(fitted.asDict()) if fitted and fitted["intercept"] is not None else F.lit(None)
    return (raw.where("popest2014 IS NOT NULL AND median2015 IS NULL").dropDuplicates(["region_id"])
            .select("region_id", F.trim("region_name").alias("region_name"), "state_code", "popest2014",
                    line.cast("double").alias("estimated_price")))


# DuckDB statements that recompute the tables above from the raw export.
def factor_coefficients(clean: DataFrame, penalties: tuple[float, ...] = SWEEP) -> DataFrame:
    """``reg_param, term, coefficient, train_rmse, test_rmse``: price explained by population, size
    rank and state, with errors on regions held out by their id.

    The state with the fewest training regions is the one that others are compared with.
    """
    rows = keyed_split(clean, "region_id").select("region_id", "state_code", "popest2014", "size_rank", "median2015", "split")
    counts = dict(rows.where("split = 'train'").groupBy("state_code").count().collect())  # a row for each state
    states = sorted(sorted(counts, reverse=True), key=counts.get)
    others = sorted(states[1:])
    terms = ["popest2014", "size_rank", *[f"state={s}" for s in others]]
    values = F.array(*[F.col(c).cast("double") for c in ("popest2014", "size_rank")],
                     *[(F.col("state_code") == s).cast("double") for s in others], F.col("median2015"))
    sides = moments(rows.select(values.alias("values"), F.col("split").alias("side")))
    found = []
    for penalty in penalties if "train" in sides else ():
        fit = penalised_fit(sides["train"], penalty)
        errors = [root_mean_squared_error(sides[side], *fit) if side in sides else None for side in ("train", "test")]
        found += [(float(penalty), term, float(c), *errors) for term, c in zip(["intercept", *terms], [fit[0], *fit[1]])]
    return clean.sparkSession.createDataFrame(
        found, "reg_param double, term string, coefficient double, train_rmse double, test_rmse double")


def price_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """What population, size rank and state say about the price, at five penalties."""
    return factor_coefficients(price_rows(spark, data_dir))


CLEAN_PRICES_SQL = """
SELECT DISTINCT region_id, trim(region_name) AS region_name, state_code, size_rank, popest2014, median2015
FROM metro_prices WHERE popest2014 IS NOT NULL AND median2015 IS NOT NULL
"""

PRICE_VIEW_SQL = "SELECT popest2014, median2015 AS label FROM metro_prices"

_MOMENTS = f"""
clean AS ({CLEAN_PRICES_SQL}),
s AS (SELECT count(*) AS n, avg(popest2014) AS mx, avg(median2015) AS my,
             covar_pop(popest2014, median2015) AS cxy, var_pop(popest2014) AS vx,
             stddev_pop(median2015) AS sy FROM clean)
"""

_LINE = """
SELECT reg_param, n AS rows,
       CASE WHEN vx > 0 THEN cxy / vx / (CASE WHEN sy > 0 THEN 1 + reg_param / sy ELSE 1 END) END AS slope,
       mx, my
FROM s, regs
"""

PRICE_LINES_SQL = f"""
WITH {_MOMENTS},
regs AS (SELECT 'A' AS model, 0.0::DOUBLE AS reg_param UNION ALL SELECT 'B', 100.0::DOUBLE),
f AS (SELECT model, reg_param, n AS rows,
             CASE WHEN vx > 0 THEN cxy / vx / (CASE WHEN sy > 0 THEN 1 + reg_param / sy ELSE 1 END) END AS slope,
             mx, my FROM s, regs)
SELECT model, reg_param, rows, my - coalesce(slope, 0) * mx AS intercept, slope,
       CASE WHEN slope IS NOT NULL THEN
         (SELECT sqrt(avg(power(f.my - f.slope * f.mx + f.slope * c.popest2014 - c.median2015, 2))) FROM clean c)
       END AS rmse
FROM f
"""

PRICE_SWEEP_SQL = f"""
WITH {_MOMENTS},
regs AS (SELECT unnest([0.0, 1.0, 10.0, 100.0, 1000.0])::DOUBLE AS reg_param),
f AS ({_LINE})
SELECT reg_param, rows, my - coalesce(slope, 0) * mx AS intercept, slope,
       CASE WHEN slope IS NOT NULL THEN
         (SELECT sqrt(avg(power(f.my - f.slope * f.mx + f.slope * c.popest2014 - c.median2015, 2))) FROM clean c)
       END AS rmse
FROM f
"""

PRICE_SERIES_SQL = f"""
WITH {_MOMENTS},
f AS (SELECT CASE WHEN vx > 0 THEN cxy / vx END AS sa,
             CASE WHEN vx > 0 THEN cxy / vx / (CASE WHEN sy > 0 THEN 1 + 100.0 / sy ELSE 1 END) END AS sb,
             mx, my FROM s)
SELECT region_id, popest2014, median2015,
       my - coalesce(sa, 0) * mx + coalesce(sa, 0) * popest2014 AS pred_a,
       my - coalesce(sb, 0) * mx + coalesce(sb, 0) * popest2014 AS pred_b
FROM clean, f
"""

PRICE_STATE_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL}),
s AS (SELECT state_code, count(*) AS rows, avg(popest2014) AS mx, avg(median2015) AS my,
             CASE WHEN var_pop(popest2014) > 0 THEN covar_pop(popest2014, median2015) / var_pop(popest2014) END AS slope
      FROM clean GROUP BY state_code)
SELECT s.state_code, s.rows, s.my - coalesce(s.slope, 0) * s.mx AS intercept, s.slope,
       CASE WHEN s.slope IS NOT NULL THEN sqrt(avg(power(s.my - s.slope * s.mx + s.slope * c.popest2014 - c.median2015, 2))) END AS rmse
FROM s JOIN clean c ON c.state_code = s.state_code
GROUP BY s.state_code, s.rows, s.mx, s.my, s.slope
"""

PRICE_OUTLIERS_SQL = f"""
WITH {_MOMENTS},
f AS (SELECT CASE WHEN vx > 0 THEN cxy / vx END AS sa, mx, my FROM s),
r AS (SELECT c.region_id, c.region_name, c.popest2014, c.median2015,
             c.median2015 - (f.my - f.sa * f.mx + f.sa * c.popest2014) AS residual
      FROM clean c, f WHERE f.sa IS NOT NULL),
e AS (SELECT sqrt(avg(residual * residual)) AS rmse FROM r)
SELECT region_id, region_name, popest2014, median2015, residual, residual / rmse AS z
FROM r, e WHERE rmse > 0 AND abs(residual) > 3 * rmse
"""

PRICE_ESTIMATES_SQL = f"""
WITH {_MOMENTS}
SELECT DISTINCT region_id, trim(region_name) AS region_name, state_code, popest2014,
       CASE WHEN vx > 0 THEN my + cxy / vx * (popest2014 - mx) ELSE my END AS estimated_price
FROM metro_prices, s WHERE popest2014 IS NOT NULL AND median2015 IS NULL
"""
