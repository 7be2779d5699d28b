"""Census income data: ingestion, profiling, dictionaries, splits and feature tables.

Every function named like a table (``census_ingest``, ``census_keyed_split`` ...)
takes ``(spark, data_dir)`` and returns a DataFrame; the building blocks
under them take and return DataFrames so that a caller can feed any source.
"""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmill.functions.columns import clean_category, clean_income
from sparkmill.operators import metrics
from sparkmill.operators.features import (categorical_slots, category_dictionary, fit_indexer,
                                          fit_preparation, keyed_split, long_categories,
                                          one_hot_array)
from sparkmill.sources.files import read_input
from sparkmill.sources.tables import read_census
from sparkmill.workspace import run_dir

CATEGORY_COLUMNS = ["workclass", "education", "marital_status", "occupation", "sex", "native_region"]
NUMERIC_COLUMNS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CLEAN_COLUMNS = ["record_id", "age", "workclass", "fnlwgt", "education", "education_num",
                 "marital_status", "occupation", "sex", "capital_gain", "capital_loss",
                 "hours_per_week", "native_region", "income", "label"]
# The eight attributes of the census vector, in slot order.
VECTOR_SLOTS = ["age", "workclass", "fnlwgt", "education_num", "hours_per_week", "sex", "education", "occupation"]
VECTOR_CODED = ["workclass", "sex", "education", "occupation"]
SPLIT_SEED = 100


# ---------------------------------------------------------------- ingestion

def normalise_census(raw: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in raw.columns if c not in CATEGORY_COLUMNS + ["income"]]
    cols += [clean_category(c).alias(c) for c in CATEGORY_COLUMNS]
    cols += [clean_income("income").alias("income"), F.col("income").alias("raw_income")]
    return raw.select(*cols)


def census_problem(df: DataFrame) -> F.Column:
    return (F.when(F.col("income").isNull(), F.lit("income is not <=50K or >50K"))
            .when(F.col("age").isNull(), F.lit("age is missing"))
            .when(F.col("fnlwgt").isNull(), F.lit("fnlwgt is missing"))
            .when(F.col("hours_per_week").isNull(), F.lit("hours_per_week is missing")))


def clean_census(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One normalised row per valid record_id.

    Categories are trimmed and lower-cased ('?' and '' become null); income is
    trimmed, loses one trailing '.', is upper-cased and must be '<=50K' or
    '>50K'; label is 1.0 for '>50K'. Rows with a bad income or a missing age,
    fnlwgt or hours_per_week are left out (see ``quarantined_census``). Copies
    of a record_id are identical, so any one is kept; the de-duplication
    aggregates partially before its shuffle, so a much-repeated id stays cheap.
    ``keep`` names raw columns (such as source_file) to carry along.
    """
    df = normalise_census(raw)
    valid = df.where(census_problem(df).isNull())
    out = valid.withColumn("label", F.when(F.col("income") == ">50K", 1.0).otherwise(0.0))
    return out.select(*CLEAN_COLUMNS, *keep).dropDuplicates(["record_id"])


def quarantined_census(raw: DataFrame) -> DataFrame:
    """The invalid responses, one per record_id, with the reason they were refused."""
    df = normalise_census(raw)
    bad = df.withColumn("reason", census_problem(df)).where(F.col("reason").isNotNull())
    return (bad.select("record_id", "age", "fnlwgt", "hours_per_week", "raw_income", "source_file", "reason")
               .dropDuplicates(["record_id"]))


def ingest_census(spark: SparkSession, source: str, out_dir: str) -> dict[str, str]:
    """Job: read the raw responses (declared schema), write the clean table and the
    quarantine to ``out_dir/clean`` and ``out_dir/quarantine`` (new folders)."""
    from sparkmill.sources.tables import CENSUS_SCHEMA

    raw = read_input(spark, source, CENSUS_SCHEMA)
    clean_path = os.path.join(out_dir, "clean")
    quarantine_path = os.path.join(out_dir, "quarantine")
    clean_census(raw).write.mode("errorifexists").parquet(clean_path)
    quarantined_census(raw).write.mode("errorifexists").parquet(quarantine_path)
    return {"clean": clean_path, "quarantine": quarantine_path}


def census_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean census responses, written with their quarantine and read back."""
    from sparkmill.sources.tables import table_path

    paths = ingest_census(spark, table_path(data_dir, "census"), run_dir(spark, "census_ingest"))
    return spark.read.parquet(paths["clean"])


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean census rows computed in the plan (no intermediate write)."""
    return clean_census(read_census(spark, data_dir))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean census rows, written to the shared folder once and read back: fitting, reports and
    output then read only the columns they need and repeat no de-duplication."""
    path = os.path.join(run_dir(spark, "census_clean"), "rows")
    clean_rows(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- profiling

def quality_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, nulls, '?' markers, padded text and distinct values.

    The table is unpivoted to (column, value) pairs and counted per distinct
    value first, so every later figure is computed over distinct values only.
    """
    string_cols = {f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)}
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(c in string_cols).alias("is_text"),
                 F.col(c).cast("string").alias("raw"))
        for c in raw.columns
    ])
    per_value = (raw.select(F.inline(pairs))
                 .groupBy("column_name", "is_text", "raw").agg(F.count(F.lit(1)).alias("n")))
    trimmed = F.trim(F.col("raw"))
    summary = per_value.groupBy("column_name").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(F.col("raw").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.col("is_text") & (trimmed == "?"), F.col("n")).otherwise(0)).alias("unknown_count"),
        F.sum(F.when(F.col("is_text") & (F.col("raw") != trimmed), F.col("n")).otherwise(0)).alias("padded_count"),
        F.count("raw").alias("distinct_count"),
    )
    clean = F.when(F.col("is_text"), F.lower(trimmed)).otherwise(F.col("raw"))
    distinct_clean = (per_value.where(F.col("raw").isNotNull())
                      .select("column_name", "is_text", clean.alias("v"))
                      .where(~(F.col("is_text") & (F.col("v") == "?")))
                      .groupBy("column_name").agg(F.countDistinct("v").alias("distinct_clean")))
    out = summary.join(distinct_clean, "column_name", "left")
    return out.select("column_name",
                      *[F.col(c).cast("bigint").alias(c) for c in
                        ["total_rows", "null_count", "unknown_count", "padded_count", "distinct_count"]],
                      F.coalesce(F.col("distinct_clean"), F.lit(0)).cast("bigint").alias("distinct_clean"))


def census_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_profile(read_census(spark, data_dir))


# ------------------------------------------------------ dictionaries, codes

def census_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every category value by falling frequency, per column."""
    return category_dictionary(clean_rows(spark, data_dir), CATEGORY_COLUMNS + ["income"]) \
        .select("column_name", "value", "row_count", "code")


def census_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workclass of every response as a one-hot array that drops the last code."""
    df = clean_table(spark, data_dir)
    indexer = fit_indexer(df, ["workclass"])
    n = len(indexer.labelsArray[0])
    return indexer.transform(df).select("record_id", one_hot_array(F.col("workclass_code"), n).alias("workclass_vec"))


def census_income_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-income rate for every value (null included) of every category column."""
    df = clean_rows(spark, data_dir)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.col("label").alias("label"))
        for c in CATEGORY_COLUMNS
    ])
    return (df.select(F.inline(pairs))
              .groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("row_count"), F.avg("label").alias("high_rate")))


def coded_vector_rows(df: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Add ``<c>_code`` columns for the coded census attributes (null or unseen coded n)."""
    indexer = fit_indexer(fit_on if fit_on is not None else df, VECTOR_CODED)
    return indexer.transform(df)


def census_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical slots of the eight-attribute census vector and their recoding."""
    df = coded_vector_rows(clean_table(spark, data_dir))
    slots = [(name, F.col(name + "_code") if name in VECTOR_CODED else F.col(name)) for name in VECTOR_SLOTS]
    return categorical_slots(df, slots, max_categories=4)


# ------------------------------------------------------------------ splits

def split_rows(df: DataFrame, train_share: float = 0.7, seed: int = SPLIT_SEED) -> DataFrame:
    return keyed_split(df, "record_id", seed=seed, train_share=train_share)


def census_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(clean_rows(spark, data_dir)).select("record_id", "bucket", "split")


def split_counts(split: DataFrame) -> DataFrame:
    """Rows and high-income rows per side and overall, in one aggregation.

    A side without rows still gets a row with zero counts.
    """
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    high = F.col("label") == 1.0
    agg = split.agg(
        F.sum(is_train.cast("long")).alias("train_rows"),
        F.sum((is_train & high).cast("long")).alias("train_high"),
        F.sum(is_test.cast("long")).alias("test_rows"),
        F.sum((is_test & high).cast("long")).alias("test_high"),
    )
    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    rows = F.array(
        F.struct(F.lit("train").alias("split"), z("train_rows").alias("row_count"), z("train_high").alias("high_count")),
        F.struct(F.lit("test").alias("split"), z("test_rows").alias("row_count"), z("test_high").alias("high_count")),
        F.struct(F.lit("all").alias("split"), (z("train_rows") + z("test_rows")).alias("row_count"),
                 (z("train_high") + z("test_high")).alias("high_count")),
    )
    return agg.select(F.inline(rows))


def census_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_counts(split_rows(clean_rows(spark, data_dir)))


def census_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` clean responses with the smallest record_id (a top-k, not a sort)."""
    df = clean_rows(spark, data_dir)
    return (df.orderBy("record_id").limit(n)
              .select("record_id", "age", "workclass", "hours_per_week", "income", "label"))


# -------------------------------------------------------- numeric screening

def census_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of each numeric attribute alone, for high over low income."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("score")) for c in NUMERIC_COLUMNS])
    found = metrics.auc_by_group(clean_rows(spark, data_dir).select(F.inline(pairs), "label"), "feature")
    return spark.createDataFrame([(c,) for c in NUMERIC_COLUMNS], "feature string").join(found, "feature", "left")


def census_numeric_quantiles(spark: SparkSession, data_dir: str,
                             probabilities: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the numeric attributes from one pass of mergeable sketches.

    With ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    cols = ["age", "fnlwgt", "capital_gain", "capital_loss", "hours_per_week"]
    df = clean_rows(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols])
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    q = (df.select(F.inline(pairs)).where(F.col("x").isNotNull())
         .groupBy("feature").agg(F.percentile_approx("x", ps, accuracy).alias("q")))
    return q.select("feature", F.posexplode("q").alias("i", "value")) \
        .select("feature", F.element_at(ps, F.col("i") + 1).alias("p"), F.col("value").cast("double").alias("value"))


# --------------------------------------------------------- feature vectors

def fit_set_a(train: DataFrame):
    """Set A: one-hot workclass (training codes, last dropped), age, hours_per_week."""
    return fit_preparation(train, one_hot=["workclass"], numeric=["age", "hours_per_week"])


def model_rows(spark: SparkSession, data_dir: str, train_share: float = 0.7,
               require: tuple[str, ...] = (), clean: DataFrame | None = None) -> DataFrame:
    """Clean rows (written once, or the given ``clean`` table) tagged with their side of the keyed split."""
    df = clean if clean is not None else clean_table(spark, data_dir)
    for c in require:
        df = df.where(F.col(c).isNotNull())
    return split_rows(df, train_share=train_share)


def census_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready features of every response, fitted on training rows and saved."""
    rows = model_rows(spark, data_dir)
    prep = fit_set_a(rows.where(F.col("split") == "train"))
    prep.save(os.path.join(run_dir(spark, "census_feature_vectors"), "preparation"))
    out = prep.transform(rows)
    return out.select("record_id", "split", "label", vector_to_array("features").alias("features"))


# ------------------------------------------------------------------------
# DuckDB statements that recompute the census tables above from the raw
# ``census`` table; tests compare the Spark results with them.

CLEAN_CENSUS_SQL = r"""
WITH n AS (
  SELECT record_id, age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week,
         nullif(nullif(lower(trim(workclass)), '?'), '') AS workclass,
         nullif(nullif(lower(trim(education)), '?'), '') AS education,
         nullif(nullif(lower(trim(marital_status)), '?'), '') AS marital_status,
         nullif(nullif(lower(trim(occupation)), '?'), '') AS occupation,
         nullif(nullif(lower(trim(sex)), '?'), '') AS sex,
         nullif(nullif(lower(trim(native_region)), '?'), '') AS native_region,
         upper(regexp_replace(trim(income), '\.$', '')) AS income
  FROM census)
SELECT DISTINCT record_id, age, workclass, fnlwgt, education, education_num, marital_status, occupation, sex,
       capital_gain, capital_loss, hours_per_week, native_region, income,
       CASE WHEN income = '>50K' THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM n
WHERE income IN ('<=50K', '>50K') AND age IS NOT NULL AND fnlwgt IS NOT NULL AND hours_per_week IS NOT NULL
"""

_LONG_CATEGORIES = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, label FROM clean" for c in CATEGORY_COLUMNS)

CATEGORY_INDEX_SQL = f"""
WITH clean AS ({CLEAN_CENSUS_SQL}),
long AS ({_LONG_CATEGORIES} UNION ALL SELECT 'income', income, label FROM clean)
SELECT column_name, value, count(*)::BIGINT AS row_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::INTEGER AS code
FROM long WHERE value IS NOT NULL GROUP BY column_name, value
"""

INCOME_RATES_SQL = f"""
WITH clean AS ({CLEAN_CENSUS_SQL}), long AS ({_LONG_CATEGORIES})
SELECT column_name, value, count(*)::BIGINT AS row_count, avg(label)::DOUBLE AS high_rate
FROM long GROUP BY column_name, value
"""

_BUCKET = "(CAST('0x' || substr(md5('100:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000)"

KEYED_SPLIT_SQL = f"""
WITH clean AS ({CLEAN_CENSUS_SQL})
SELECT record_id, {_BUCKET}::INTEGER AS bucket,
       CASE WHEN {_BUCKET} < 7000 THEN 'train' ELSE 'test' END AS split
FROM clean
"""

SPLIT_COUNTS_SQL = f"""
WITH s AS (SELECT c.label, k.split FROM ({CLEAN_CENSUS_SQL}) c JOIN ({KEYED_SPLIT_SQL}) k USING (record_id)),
sides AS (SELECT 'train' AS split UNION ALL SELECT 'test')
SELECT sides.split, count(s.split)::BIGINT AS row_count, coalesce(sum(s.label), 0)::BIGINT AS high_count
FROM sides LEFT JOIN s ON s.split = sides.split GROUP BY sides.split
UNION ALL
SELECT 'all', count(*)::BIGINT, coalesce(sum(label), 0)::BIGINT FROM s
"""

PREVIEW_SQL = f"""
SELECT record_id, age, workclass, hours_per_week, income, label
FROM ({CLEAN_CENSUS_SQL}) ORDER BY record_id LIMIT 20
"""

_RAW_COLUMNS = [("record_id", False), ("age", False), ("workclass", True), ("fnlwgt", False), ("education", True),
                ("education_num", False), ("marital_status", True), ("occupation", True), ("sex", True),
                ("capital_gain", False), ("capital_loss", False), ("hours_per_week", False),
                ("native_region", True), ("income", True), ("source_file", True), ("loaded_at", False)]


def _profile_row(c: str, text: bool) -> str:
    unknown = f"count(*) FILTER (WHERE trim({c}) = '?')" if text else "0"
    padded = f"count(*) FILTER (WHERE {c} <> trim({c}))" if text else "0"
    clean = (f"count(DISTINCT CASE WHEN lower(trim({c})) <> '?' THEN lower(trim({c})) END)" if text
             else f"count(DISTINCT {c})")
    return (f"SELECT '{c}' AS column_name, count(*)::BIGINT AS total_rows, "
            f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, ({unknown})::BIGINT AS unknown_count, "
            f"({padded})::BIGINT AS padded_count, count(DISTINCT {c})::BIGINT AS distinct_count, "
            f"({clean})::BIGINT AS distinct_clean FROM census")


QUALITY_PROFILE_SQL = " UNION ALL ".join(_profile_row(c, t) for c, t in _RAW_COLUMNS)

_AUC_FEATURES = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c}::DOUBLE AS x, label FROM clean WHERE {c} IS NOT NULL" for c in NUMERIC_COLUMNS)

FEATURE_AUC_SQL = f"""
WITH clean AS ({CLEAN_CENSUS_SQL}),
long AS ({_AUC_FEATURES}),
v AS (SELECT feature, x, sum(label) AS pos, sum(1 - label) AS neg FROM long GROUP BY feature, x),
c AS (SELECT feature, x, pos, neg,
             coalesce(sum(neg) OVER (PARTITION BY feature ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS neg_below FROM v)
SELECT feature,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN (sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)))::DOUBLE END AS auc
FROM c GROUP BY feature
"""

VECTOR_INDEX_SQL = f"""
WITH clean AS ({CLEAN_CENSUS_SQL}),
idx AS ({CATEGORY_INDEX_SQL}),
n AS (SELECT column_name, count(*) AS n FROM idx GROUP BY column_name),
coded AS (
  SELECT c.age, c.fnlwgt, c.education_num, c.hours_per_week,
         coalesce(w.code, (SELECT n FROM n WHERE column_name = 'workclass')) AS wc,
         coalesce(s.code, (SELECT n FROM n WHERE column_name = 'sex')) AS sx,
         coalesce(e.code, (SELECT n FROM n WHERE column_name = 'education')) AS ed,
         coalesce(o.code, (SELECT n FROM n WHERE column_name = 'occupation')) AS oc
  FROM clean c
  LEFT JOIN idx w ON w.column_name = 'workclass' AND w.value = c.workclass
  LEFT JOIN idx s ON s.column_name = 'sex' AND s.value = c.sex
  LEFT JOIN idx e ON e.column_name = 'education' AND e.value = c.education
  LEFT JOIN idx o ON o.column_name = 'occupation' AND o.value = c.occupation),
slots AS (
  SELECT DISTINCT 0 AS slot, 'age' AS feature, age::DOUBLE AS value FROM coded UNION
  SELECT DISTINCT 1, 'workclass', wc::DOUBLE FROM coded UNION
  SELECT DISTINCT 2, 'fnlwgt', fnlwgt::DOUBLE FROM coded UNION
  SELECT DISTINCT 3, 'education_num', education_num::DOUBLE FROM coded UNION
  SELECT DISTINCT 4, 'hours_per_week', hours_per_week::DOUBLE FROM coded UNION
  SELECT DISTINCT 5, 'sex', sx::DOUBLE FROM coded UNION
  SELECT DISTINCT 6, 'education', ed::DOUBLE FROM coded UNION
  SELECT DISTINCT 7, 'occupation', oc::DOUBLE FROM coded),
small AS (SELECT slot FROM slots GROUP BY slot HAVING count(*) <= 4)
SELECT slot::INTEGER AS slot, feature, value,
       (row_number() OVER (PARTITION BY slot ORDER BY CASE WHEN value = 0 THEN 0 ELSE 1 END, value) - 1)::INTEGER AS code
FROM slots WHERE slot IN (SELECT slot FROM small)
"""

NAIVE_BAYES_PARAMS_SQL = f"""
WITH clean AS ({CLEAN_CENSUS_SQL}),
train AS (SELECT * FROM clean WHERE {_BUCKET} < 7000),
wc AS (SELECT workclass AS value, (row_number() OVER (ORDER BY count(*) DESC, workclass) - 1) AS code
       FROM train WHERE workclass IS NOT NULL GROUP BY workclass),
nwc AS (SELECT count(*) AS n FROM wc),
slots AS (SELECT code AS pos, 'workclass=' || value AS feature FROM wc WHERE code < (SELECT n FROM nwc) - 1
          UNION ALL SELECT (SELECT n FROM nwc) - 1, 'age'
          UNION ALL SELECT (SELECT n FROM nwc), 'hours_per_week'),
cls AS (SELECT label AS class, count(*) AS nc FROM train GROUP BY label),
k AS (SELECT count(*) AS k, sum(nc) AS n FROM cls),
sums AS (
  SELECT t.label AS class, s.feature,
         sum(CASE WHEN s.feature = 'age' THEN t.age WHEN s.feature = 'hours_per_week' THEN t.hours_per_week
                  WHEN s.feature = 'workclass=' || t.workclass THEN 1 ELSE 0 END)::DOUBLE AS s
  FROM train t CROSS JOIN slots s GROUP BY t.label, s.feature),
tot AS (SELECT class, sum(s) AS total FROM sums GROUP BY class),
d AS (SELECT count(*) AS d FROM slots)
SELECT sums.class::DOUBLE AS class, sums.feature,
       ln((cls.nc + 1.0) / ((SELECT n FROM k) + (SELECT k FROM k)))::DOUBLE AS log_prior,
       ln((sums.s + 1.0) / (tot.total + (SELECT d FROM d)))::DOUBLE AS log_theta
FROM sums JOIN cls USING (class) JOIN tot USING (class)
"""

ONE_HOT_SQL = f"""
WITH clean AS ({CLEAN_CENSUS_SQL}),
idx AS (SELECT value, code FROM ({CATEGORY_INDEX_SQL}) WHERE column_name = 'workclass'),
n AS (SELECT count(*) AS n FROM idx)
SELECT c.record_id,
       CASE WHEN (SELECT n FROM n) <= 1 THEN []::DOUBLE[]
            ELSE list_transform(range((SELECT n FROM n) - 1),
                                lambda i: CASE WHEN i = idx.code THEN 1.0 ELSE 0.0 END)::DOUBLE[] END AS workclass_vec
FROM clean c LEFT JOIN idx ON idx.value = c.workclass
"""

FEATURE_VECTORS_SQL = f"""
WITH clean AS ({CLEAN_CENSUS_SQL}),
s AS (SELECT *, CASE WHEN {_BUCKET} < 7000 THEN 'train' ELSE 'test' END AS split FROM clean),
wc AS (SELECT workclass AS value, (row_number() OVER (ORDER BY count(*) DESC, workclass) - 1) AS code
       FROM s WHERE split = 'train' AND workclass IS NOT NULL GROUP BY workclass),
n AS (SELECT count(*) AS n FROM wc)
SELECT s.record_id, s.split, s.label,
       list_concat(
         CASE WHEN (SELECT n FROM n) <= 1 THEN []::DOUBLE[]
              ELSE list_transform(range((SELECT n FROM n) - 1),
                                  lambda i: CASE WHEN i = wc.code THEN 1.0 ELSE 0.0 END)::DOUBLE[] END,
         [s.age::DOUBLE, s.hours_per_week::DOUBLE]) AS features
FROM s LEFT JOIN wc ON wc.value = s.workclass
"""

NAIVE_BAYES_SCORES_SQL = f"""
WITH params AS ({NAIVE_BAYES_PARAMS_SQL}),
clean AS ({CLEAN_CENSUS_SQL}),
test AS (SELECT * FROM clean WHERE {_BUCKET} >= 7000),
cls AS (SELECT class, any_value(log_prior) AS prior,
               max(log_theta) FILTER (WHERE feature = 'age') AS t_age,
               max(log_theta) FILTER (WHERE feature = 'hours_per_week') AS t_hours
        FROM params GROUP BY class),
scores AS (
  SELECT t.record_id, t.label, c.class,
         c.prior + coalesce(p.log_theta, 0) + c.t_age * t.age + c.t_hours * t.hours_per_week AS score
  FROM test t CROSS JOIN cls c
  LEFT JOIN params p ON p.class = c.class AND p.feature = 'workclass=' || t.workclass),
w AS (SELECT record_id, label,
             max(score) FILTER (WHERE class = 0.0) AS s0, max(score) FILTER (WHERE class = 1.0) AS s1
      FROM scores GROUP BY record_id, label)
SELECT record_id, label, CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction,
       (1.0 / (1.0 + exp(s0 - s1)))::DOUBLE AS probability
FROM w
"""
