"""k-means for many numbers of clusters from one weighted sample of the points.

A point's chance to be drawn grows with its squared distance from the mean, so far and rare
points aren't missed, and its weight is one over that chance, so sums over the sample estimate
sums over all points (a lightweight coreset: Bachem, Lucic and Krause, 2018). Each task draws
from its own rows: nothing is shuffled, and samples of several tables can be put together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.operators.metrics import squared_distance


def weighted_sample(points: DataFrame, key: str, size: int = 20_000, seed: int = 1) -> DataFrame:
    """``features, weight`` of about ``size`` points at most; of up to half as many, all with weight 1.

    The draw depends on ``key`` and ``seed`` alone, so a task that runs again draws the same points.
    """
    found = points.select(Summarizer.metrics("count", "mean", "variance").summary(F.col("features")).alias("s")).first()["s"]
    n = found["count"]
    if not n:
        return points.select("features", F.lit(1.0).alias("weight"))
    spread = float(found["variance"].toArray().sum()) * (n - 1)
    mean = F.array(*[F.lit(float(v)) for v in found["mean"].toArray()])
    far = squared_distance(vector_to_array("features"), mean) / spread if spread > 0 else F.lit(1 / n)
    chance = F.least(F.lit(1.0), size * (0.5 / n + 0.5 * far))
    drawn = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52) < F.col("chance")
    return points.withColumn("chance", chance).where(drawn).select("features", (1 / F.col("chance")).alias("weight"))


def _lloyd(x: np.ndarray, weight: np.ndarray, k: int, seed: int, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Cost and centres of weighted k-means from starts drawn far apart; fewer than ``k``
    centres if there are fewer different points."""
    rng = np.random.default_rng(seed)
    centers, chance = x[:0], weight
    while len(centers) < k and chance.sum() > 0:
        centers = np.vstack([centers, x[rng.choice(len(x), p=chance / chance.sum())]])
        chance = weight * ((x[:, None] - centers) ** 2).sum(2).min(1)
    for _ in range(rounds):
        at = ((x[:, None] - centers) ** 2).sum(2).argmin(1)
        held = np.bincount(at, weight, len(centers))
        sums = np.stack([np.bincount(at, weight * column, len(centers)) for column in x.T], 1)
        moved = np.where(held[:, None] > 0, sums / np.maximum(held, 1e-300)[:, None], centers)
        if np.array_equal(moved, centers):
            break
        centers = moved
    return float((weight * ((x[:, None] - centers) ** 2).sum(2).min(1)).sum()), centers


def fit_centers(sample: DataFrame, ks: list[int], tries: int = 8, seed: int = 1) -> dict[int, list[list[float]]]:
    """Centres for each k: the cheapest of ``tries`` starts, each of which is a task of its own.

    ``sample`` is sent to every task, so it must be of a bounded size, as ``weighted_sample`` gives.
    """
    spark = sample.sparkSession
    rows = sample.select(vector_to_array("features").alias("x"), "weight").toPandas().sort_values("weight", kind="stable")
    shared = spark.sparkContext.broadcast((np.stack(rows["x"].to_numpy()), rows["weight"].to_numpy()))

    def fit(batches):
        for batch in batches:
            found = [_lloyd(*shared.value, int(k), int(s)) for k, s in zip(batch["k"], batch["seed"])]
            yield pd.DataFrame({"k": batch["k"], "cost": [c for c, _ in found], "centers": [c.tolist() for _, c in found]})

    runs = spark.range(0, len(ks) * tries, 1, len(ks) * tries).select(
        F.element_at(F.lit(ks), (F.col("id") % len(ks) + 1).cast("int")).alias("k"), (F.col("id") + seed).alias("seed"))
    best = (runs.mapInPandas(fit, "k int, cost double, centers array<array<double>>")
            .groupBy("k").agg(F.min_by("centers", "cost").alias("centers")).collect())
    return {r["k"]: r["centers"] for r in best}


def clustering_costs(points: DataFrame, centers: dict[int, list[list[float]]]) -> dict[int, tuple[float, int]]:
    """For each k, the summed squared distance of all points to their nearest centre and the
    size of the smallest cluster, from one pass over the points for all k."""
    x = F.col("x")
    nearest = []
    for k, own in centers.items():
        distances = F.array(*[F.struct(squared_distance(x, F.array(*[F.lit(float(v)) for v in c])).alias("distance"),
                                       F.lit(n).alias("cluster")) for n, c in enumerate(own)])
        nearest.append(F.struct(F.lit(k).alias("k"), F.array_min(distances).alias("at")))
    rows = (points.select(vector_to_array("features").alias("x")).select(F.explode(F.array(*nearest)).alias("r"))
            .groupBy("r.k", "r.at.cluster").agg(F.sum("r.at.distance").alias("cost"), F.count(F.lit(1)).alias("size")).collect())
    sizes = {(r["k"], r["cluster"]): r["size"] for r in rows}
    return {k: (sum(r["cost"] for r in rows if r["k"] == k), min(sizes.get((k, n), 0) for n in range(len(own))))
            for k, own in centers.items()}
