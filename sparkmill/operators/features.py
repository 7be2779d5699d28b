"""Feature preparation: category dictionaries, one-hot encoding, vector assembly,
categorical-slot detection and repeatable splits.

The fitted preparation is a plain Spark ML ``PipelineModel`` (string indexer,
one-hot encoder, slicer, assembler, optional vector indexer), so it is saved,
loaded and applied like any other Spark model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (OneHotEncoder, StringIndexer, StringIndexerModel,
                                VectorAssembler, VectorIndexer, VectorSlicer)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.functions.columns import md5_bucket

PART_ROWS = 100_000


def long_categories(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value)`` rows, one per input row and column."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])
    return df.select(F.inline(pairs))


def category_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Code every distinct non-null value of each column by falling row count.

    Codes run 0..n-1 per column; equal counts are ordered by value (binary,
    that is code-point, order). One aggregation reads all columns in a single
    scan, and partial aggregation collapses hot values before the shuffle.
    The ranking window only sees the distinct values.
    """
    counts = (long_categories(df, columns)
              .where(F.col("value").isNotNull())
              .groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("row_count")))
    w = Window.partitionBy("column_name").orderBy(F.col("row_count").desc(), F.col("value"))
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def fit_indexer(train: DataFrame, columns: list[str], suffix: str = "_code") -> StringIndexerModel:
    """Fit one multi-column string indexer (one scan for all columns).

    Values are coded by falling training frequency, ties alphabetically; null
    and values unseen in training get code n.
    """
    return StringIndexer(inputCols=columns, outputCols=[c + suffix for c in columns],
                         handleInvalid="keep", stringOrderType="frequencyDesc").fit(train)


def fold_dictionaries(rows: DataFrame, columns: list[str], fold: str, folds: int) -> list[dict[str, list[str]]]:
    """For every fold the categories of all other folds, most frequent first, ties alphabetically.

    Categories are counted once, by fold; what the others hold is the total less the fold's own.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = rows.select(fold, F.inline(pairs)).where("value IS NOT NULL").groupBy(fold, "name", "value").count().collect()
    total: dict[tuple[str, str], int] = {}
    own: dict[tuple[int, str, str], int] = {}
    for at, name, value, n in counts:  # as many rows as the dictionaries of all folds have entries
        total[name, value] = total.get((name, value), 0) + n
        own[at, name, value] = n
    out = []
    for at in range(folds):
        rest = {key: n - own.get((at, *key), 0) for key, n in total.items()}
        order = sorted((key for key, n in rest.items() if n), key=lambda key: (-rest[key], key[1]))
        out.append({c: [value for name, value in order if name == c] for c in columns})
    return out


def one_hot_array(code: Column, n_codes: int) -> Column:
    """One-hot array of ``n_codes - 1`` doubles that drops the last code.

    Slot i is 1.0 when ``code == i``; the last code, null and codes beyond
    the dictionary give all zeros.
    """
    width = max(n_codes - 1, 0)
    return F.array(*[F.when(code == F.lit(float(i)), F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(width)]) \
        if width else F.array().cast("array<double>")


@dataclass
class Preparation:
    """A fitted feature preparation and the names of its vector slots."""

    model: PipelineModel
    slot_names: list[str]
    labels: dict[str, list[str]]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)

    def save(self, path: str) -> None:
        self.model.save(path)


def fit_preparation(train: DataFrame, one_hot: list[str] = (), coded: list[str] = (),
                    numeric: list[str] = (), output: str = "features",
                    max_categories: int | None = None, order: list[str] | None = None,
                    dictionary: dict[str, list[str]] | None = None) -> Preparation:
    """Fit the feature preparation on training rows only.

    ``one_hot`` columns become one-hot slots that drop the last training code
    (null or unseen values give all zeros); ``coded`` columns become their
    frequency code (null or unseen gives n); ``numeric`` columns pass as
    doubles. ``order`` lists the input columns in slot order (default: one-hot,
    then coded, then numeric). With ``max_categories`` a vector indexer marks
    slots with at most that many distinct training values as categorical.
    ``dictionary`` gives the categories of every coded column if they are known already.
    """
    one_hot, coded, numeric = list(one_hot), list(coded), list(numeric)
    stages = []
    labels: dict[str, list[str]] = {}
    to_index = one_hot + [c for c in coded if c not in one_hot]
    if to_index:
        indexer = fit_indexer(train, to_index) if dictionary is None else StringIndexerModel.from_arrays_of_labels(
            [dictionary[c] for c in to_index], to_index, [f"{c}_code" for c in to_index], handleInvalid="keep")
        stages.append(indexer)
        labels = dict(zip(to_index, [list(x) for x in indexer.labelsArray]))
        indexed = indexer.transform(train)
    else:
        indexed = train
    parts: dict[str, tuple[str, list[str]]] = {}
    if one_hot:
        encoder = OneHotEncoder(inputCols=[c + "_code" for c in one_hot],
                                outputCols=[c + "_onehot" for c in one_hot],
                                dropLast=True, handleInvalid="error").fit(indexed)
        stages.append(encoder)
        for c in one_hot:
            n = len(labels[c])
            if n >= 2:
                stages.append(VectorSlicer(inputCol=c + "_onehot", outputCol=c + "_vec",
                                           indices=list(range(n - 1))))
                parts[c] = (c + "_vec", [f"{c}={v}" for v in labels[c][:-1]])
            else:
                parts[c] = ("", [])
    for c in coded:
        parts.setdefault(c, (c + "_code", [c]))
    for c in numeric:
        parts[c] = (c, [c])
    order = order or (one_hot + [c for c in coded if c not in one_hot] + numeric)
    inputs, names = [], []
    for c in order:
        col, slot_names = parts[c]
        if col:
            inputs.append(col)
            names.extend(slot_names)
    assembled = output if max_categories is None else output + "_raw"
    stages.append(VectorAssembler(inputCols=inputs, outputCol=assembled, handleInvalid="error"))
    model = PipelineModel(stages=stages)
    if max_categories is not None:
        vi = VectorIndexer(inputCol=assembled, outputCol=output, maxCategories=max_categories,
                           handleInvalid="keep").fit(model.transform(train))
        model = PipelineModel(stages=stages + [vi])
    return Preparation(model=model, slot_names=names, labels=labels)


def features_as_array(df: DataFrame, col: str = "features") -> Column:
    return vector_to_array(df[col]).alias(col)


def keyed_split(df: DataFrame, *key: str, seed: int = 100, train_share: float = 0.7,
                buckets: int = 10000) -> DataFrame:
    """Tag each row with ``bucket`` and ``split`` ('train'/'test') from a hash of its key.

    Unlike ``randomSplit`` the side of a row depends on its key alone, never
    on partitioning, row order or the other rows.
    """
    bucket = md5_bucket(seed, *key, buckets=buckets)
    cut = int(round(train_share * buckets))
    return (df.withColumn("bucket", bucket)
              .withColumn("split", F.when(F.col("bucket") < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))))


def even_parts(df: DataFrame, key: str) -> DataFrame:
    """``df`` for learners that keep its rows in memory: a table of over ``PART_ROWS`` rows a core is
    dealt out by ``key`` to as many parts as keep each at about that size, so a task never has to
    hold more when the table grows."""
    parts = -(-df.count() // PART_ROWS)
    return df.repartition(parts, key) if parts > df.sparkSession.sparkContext.defaultParallelism else df


def categorical_slots(df: DataFrame, slots: list[tuple[str, Column]], max_categories: int = 4) -> DataFrame:
    """Which vector slots are categorical, and how their values are recoded.

    A slot with at most ``max_categories`` distinct values is categorical;
    its values get dense codes with 0.0 first (when present) and the rest in
    ascending order, as the vector indexer assigns them. One aggregation
    finds the distinct values of all slots; only those of categorical slots
    are ranked.
    """
    pairs = F.array(*[
        F.struct(F.lit(i).alias("slot"), F.lit(name).alias("feature"), expr.cast("double").alias("value"))
        for i, (name, expr) in enumerate(slots)
    ])
    distinct = df.select(F.inline(pairs)).groupBy("slot", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    per_slot = distinct.groupBy("slot").agg(F.count(F.lit(1)).alias("n_values"))
    small = per_slot.where(F.col("n_values") <= max_categories).select("slot")
    kept = distinct.join(small, "slot", "left_semi")
    w = Window.partitionBy("slot").orderBy(F.when(F.col("value") == 0.0, 0).otherwise(1), F.col("value"))
    return kept.select("slot", "feature", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))
