"""Exact and approximate k-nearest-neighbour classification without an all-pairs join.

Training rows are first reduced to distinct feature points, each keeping only
its ``k`` smallest ids (a row beyond them can never be among the ``k``
nearest), so a point shared by a third of the rows costs no more than any
other. The points are put into nested grids, every level with a quarter of the
cell side of the one above, until no cell holds more than ``LEAF_POINTS``
points. Only occupied cells are stored, with their row count and bounding box.

Queries descend the levels together. On a first way down each keeps the nearest
cells that hold enough rows; the ``k``-th best distance among their rows bounds
the answer. The exact mode goes down once more and keeps every cell within that
distance. The cells a query keeps depend on ``k`` and the number of features,
not on the number of training rows, and an isolated query looks at no empty
cells. The approximate mode goes down once, keeping more cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.workspace import cut_lineage

LEAF_POINTS = 16
# 4 ** 25 cells along each feature: about the precision of a double
MAX_LEVELS = 25
# rows among which the approximate mode looks, as a multiple of k
APPROXIMATE_WIDTH = 8


def train_points(train: DataFrame, id_col: str, label_col: str, features: list[str], k: int) -> DataFrame:
    """Rows (id, label, x = feature array) with at most ``k`` per distinct point, smallest ids
    first. Rows with a missing feature are no one's neighbour."""
    x = F.array(*[F.col(f).cast("double") for f in features])
    rows = train.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), x.alias("x")) \
        .where(~F.exists("x", lambda v: v.isNull() | F.isnan(v)))
    w = Window.partitionBy("x").orderBy("id")
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def _cell(low: list[float], side: float, level: int) -> Column:
    """The grid cell of point ``x`` at ``level``; level 0 is one cell around all points."""
    return F.array(*[F.floor((F.col("x")[i] - F.lit(v)) / F.lit(side / 4.0 ** level)).cast("long")
                     for i, v in enumerate(low)])


def fit_grid(rows: DataFrame, dims: int) -> tuple[DataFrame, list[DataFrame]]:
    """The ``rows`` (of ``train_points``) with their smallest ``cell``, and the occupied cells of
    every level with row count, bounding box and the cell around them. No levels without rows."""
    rows = rows.persist()
    points = rows.select("x").distinct().persist()
    try:
        ranges = points.agg(*[f(F.col("x")[i]) for f in (F.min, F.max) for i in range(dims)]).first()
        if ranges[0] is None:
            return rows.withColumn("cell", F.array().cast("array<bigint>")), []
        low = list(ranges[:dims])
        span = max(high - lo for lo, high in zip(low, ranges[dims:]))
        # a power of two keeps the cells of all levels exactly nested
        side = 2.0 ** (math.frexp(span)[1] + 1) if span else 1.0
        depth = 1
        while depth < MAX_LEVELS and points.groupBy(_cell(low, side, depth)).count() \
                .agg(F.max("count")).first()[0] > LEAF_POINTS:
            depth += 1
        leaves = cut_lineage(rows.withColumn("cell", _cell(low, side, depth)))
    finally:
        points.unpersist()
        rows.unpersist()
    boxes = cut_lineage(leaves.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.min(F.col("x")[i]) for i in range(dims)]).alias("lo"),
        F.array(*[F.max(F.col("x")[i]) for i in range(dims)]).alias("hi")))
    levels = []
    for level in range(1, depth + 1):
        cell = F.array(*[F.shiftright(F.col("cell")[i], 2 * (depth - level)) for i in range(dims)])
        nodes = boxes.groupBy(cell.alias("cell")).agg(
            F.sum("n").alias("n"),
            F.array(*[F.min(F.col("lo")[i]) for i in range(dims)]).alias("lo"),
            F.array(*[F.max(F.col("hi")[i]) for i in range(dims)]).alias("hi"))
        levels.append(nodes.withColumn("parent", F.array(*[F.shiftright(F.col("cell")[i], 2) for i in range(dims)])))
    levels[0] = F.broadcast(levels[0])  # at most 4 ** dims cells
    return leaves, levels


def candidates(leaves: DataFrame, levels: list[DataFrame], queries: DataFrame, dims: int,
               wanted: int | None = None) -> DataFrame:
    """Each of the distinct ``queries`` (array ``q``) with training rows near it: those of the nearest
    cells that hold ``wanted`` rows, or else of all cells within the squared distance ``limit``."""
    gaps = [F.greatest(F.col("lo")[i] - F.col("q")[i], F.col("q")[i] - F.col("hi")[i], F.lit(0.0)) for i in range(dims)]
    near = sum((g * g for g in gaps), F.lit(0.0))
    kept = queries.withColumn("parent", F.array_repeat(F.lit(0).cast("long"), dims))
    for level, nodes in enumerate(levels, 1):
        seen = kept.join(nodes, "parent")
        if wanted is None:
            # the margin covers rounding in the distances
            kept = seen.where(near <= F.col("limit") * (1 + 1e-9)).select("q", "limit", F.col("cell").alias("parent"))
        else:
            closer = Window.partitionBy("q").orderBy("near", "cell").rowsBetween(Window.unboundedPreceding, -1)
            kept = seen.select("q", "cell", "n", near.alias("near")) \
                .withColumn("before", F.coalesce(F.sum("n").over(closer), F.lit(0))) \
                .where(F.col("before") < wanted).select("q", F.col("cell").alias("parent"))
        if level % 4 == 0:
            kept = cut_lineage(kept)
    return kept.join(leaves.withColumnRenamed("cell", "parent"), "parent").select("q", "id", "label", "x")


def _nearest(found: DataFrame, dims: int, k: int) -> DataFrame:
    """The ``k`` nearest candidates of every query as an array ``nbrs`` of (d2, id, label)."""
    d2 = sum(((F.col("q")[i] - F.col("x")[i]) * (F.col("q")[i] - F.col("x")[i]) for i in range(dims)), F.lit(0.0))
    rank = F.row_number().over(Window.partitionBy("q").orderBy("d2", "id"))
    return found.select("q", d2.alias("d2"), "id", "label").withColumn("_rn", rank).where(F.col("_rn") <= k) \
        .groupBy("q").agg(F.sort_array(F.collect_list(F.struct("d2", "id", "label"))).alias("nbrs"))


def _vote(nbrs: Column) -> Column:
    """Label held by most neighbours; ties go to the label of the nearest among the tied."""
    labels = F.transform(nbrs, lambda s: s.getField("label"))
    counts = F.transform(labels, lambda lab: F.size(F.filter(labels, lambda x: x == lab)))
    # first neighbour (nearest) whose label reaches the top count
    return F.element_at(labels, F.array_position(counts, F.array_max(counts)).cast("int"))


def knn_classify(train: DataFrame, queries: DataFrame, id_col: str, label_col: str, features: list[str],
                 k: int = 5, approximate: bool = False) -> DataFrame:
    """Classify ``queries`` by the ``k`` nearest training rows (squared Euclidean distance,
    ties by smaller id). Returns the query columns plus ``prediction`` and ``neighbour_ids``
    (nearest first). Without training rows, or for a query with a missing feature, the
    prediction is null and there are no neighbours.
    """
    asked = queries.withColumn("_q", F.array(*[F.col(f).cast("double") for f in features]))
    distinct = asked.select(F.col("_q").alias("q")).where(~F.exists("q", lambda v: v.isNull() | F.isnan(v))).distinct()
    dims = len(features)
    leaves, levels = fit_grid(train_points(train, id_col, label_col, features, k), dims)
    found = _nearest(candidates(leaves, levels, distinct, dims, APPROXIMATE_WIDTH * k if approximate else k), dims, k)
    if not approximate:
        kth = F.when(F.size("nbrs") == k, F.element_at("nbrs", -1)["d2"]).otherwise(F.lit(math.inf))
        found = _nearest(candidates(leaves, levels, cut_lineage(found.select("q", kth.alias("limit"))), dims), dims, k)
    ids = F.transform("nbrs", lambda s: s.getField("id"))
    return asked.join(found, F.col("_q") == F.col("q"), "left").select(
        *[asked[c] for c in queries.columns], _vote(F.col("nbrs")).alias("prediction"),
        F.coalesce(ids, F.array()).alias("neighbour_ids"))
