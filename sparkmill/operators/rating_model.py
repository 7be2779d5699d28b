"""Predicted ratings: the mean, how a user and an item depart from it, and factors for what
remains.

Departures are shrunk towards zero by a number of assumed average ratings, so a user or an
item with few ratings stays near the mean. A user or an item that the model doesn't know
has neither, and a pair of two unknown ids gets the mean.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators.recommend import fit_factors
from sparkmill.workspace import cut_lineage


class RatingModel:
    """``users`` and ``items`` are ``id, departure, features``; predictions lie between the
    lowest and the highest rating of training."""

    def __init__(self, scale: DataFrame, users: DataFrame, items: DataFrame):
        self.scale, self.users, self.items = scale, users, items

    def save(self, folder: str) -> None:
        """Write the model into ``folder``, which must be new."""
        for name in ("scale", "users", "items"):
            getattr(self, name).write.parquet(f"{folder}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RatingModel:
        return cls(*(spark.read.parquet(f"{folder}/{name}") for name in ("scale", "users", "items")))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (with ``user_id, item_id``) and their ``prediction``; null if the model was
        fitted without ratings."""
        scale = self.scale.first()
        sides = [getattr(self, f"{side}s").select(F.col("id").alias(f"{side}_id"), F.col("departure").alias(f"_{side}"),
                                                  F.col("features").alias(f"_{side}_factors")) for side in ("user", "item")]
        product = F.aggregate(F.zip_with("_user_factors", "_item_factors", lambda a, b: a.cast("double") * b),
                              F.lit(0.0), lambda total, x: total + x)
        parts = [F.coalesce(x, F.lit(0.0)) for x in (F.col("_user"), F.col("_item"), product)]
        raw = F.lit(scale["mean"]) + parts[0] + parts[1] + parts[2]
        bounded = F.least(F.greatest(raw, F.lit(scale["least"])), F.lit(scale["most"]))
        return (pairs.join(sides[0], "user_id", "left").join(sides[1], "item_id", "left")
                .select(*[F.col(c) for c in pairs.columns], F.when(F.lit(scale["mean"]).isNotNull(), bounded).alias("prediction")))


def fit_ratings(ratings: DataFrame, rank: int = 16, max_iter: int = 10, reg: float = 0.3, shrink: float = 25.0, seed: int = 1
                ) -> RatingModel:
    """Fit ``user_id, item_id, rating``, which are read a few times and so are best a stored table.
    ``shrink`` is the number of average ratings that every user and item is assumed to have besides
    its own."""
    ratings = ratings.select("user_id", "item_id", F.col("rating").cast("double").alias("rating")).dropna()
    scale = cut_lineage(ratings.agg(F.avg("rating").alias("mean"), F.min("rating").alias("least"), F.max("rating").alias("most")))
    mean = scale.first()["mean"]
    shrunk = (F.sum("rest") / (F.count("*") + F.lit(shrink))).alias("departure")
    rest = ratings.withColumn("rest", F.col("rating") - F.lit(mean))
    items = rest.groupBy("item_id").agg(shrunk)
    rest = rest.join(items, "item_id").withColumn("rest", F.col("rest") - F.col("departure")).drop("departure")
    users = rest.groupBy("user_id").agg(shrunk)
    rest = cut_lineage(rest.join(users, "user_id").select("user_id", "item_id", (F.col("rest") - F.col("departure")).alias("value")))
    empty = ratings.sparkSession.createDataFrame([], "id long, features array<float>")
    factors = [empty, empty]
    if rest.take(1):
        model = fit_factors(rest, ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed))
        factors = [model.userFactors, model.itemFactors]
    sides = [side.withColumnRenamed(key, "id").join(found, "id", "left")
             for side, key, found in ((users, "user_id", factors[0]), (items, "item_id", factors[1]))]
    return RatingModel(scale, *(cut_lineage(side) for side in sides))
