"""Movie ratings: current ratings, implicit positives, a keyed split, an implicit
ALS recommender, its evaluation against popularity, and arrival profiling."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.functions.columns import md5_bucket, utc_day
from sparkmill.operators import overlap, recommend
from sparkmill.operators.rating_model import RatingModel, fit_ratings
from sparkmill.sources.files import read_newest
from sparkmill.sources.tables import read_movie_ratings, read_movies
from sparkmill.workspace import run_dir, write_report

SHOWCASE_USERS = (3, 25, 450)
THRESHOLD = 4.0
SPLIT_SEED = 100


# ---------------------------------------------------------- current ratings

def rating_versions(feed: DataFrame) -> DataFrame:
    """Distinct rating versions of each (user, item): one row per (rated_at, rating),
    with the latest ingested_at seen for it. Null ratings are ignored."""
    return (feed.where(F.col("rating").isNotNull())
                .groupBy("user_id", "item_id", "rated_at", "rating")
                .agg(F.max("ingested_at").alias("ingested_at")))


def latest_from_versions(versions: DataFrame) -> DataFrame:
    """Current rating per pair: latest rated_at, then latest ingested_at, then the higher rating."""
    best = F.max(F.struct("rated_at", "ingested_at", "rating")).alias("cur")
    return (versions.groupBy("user_id", "item_id")
                    .agg(best, F.count(F.lit(1)).alias("versions"))
                    .select("user_id", "item_id", F.col("cur.rating").alias("rating"),
                            F.col("cur.rated_at").alias("rated_at"), F.col("versions").cast("bigint")))


def latest_ratings(feed: DataFrame) -> DataFrame:
    """One current rating per (user, item); independent of arrival order and exact repeats.

    Equal to ``latest_from_versions(rating_versions(feed))``, but ratings are shuffled once instead
    of twice where the number of versions isn't asked for.
    """
    return (feed.where(F.col("rating").isNotNull()).groupBy("user_id", "item_id")
                .agg(F.max(F.struct("rated_at", "ingested_at", "rating")).alias("cur"),
                     F.count_distinct(F.struct("rated_at", "rating")).alias("versions"))
                .select("user_id", "item_id", "cur.rating", "cur.rated_at", "versions"))


def upsert_versions(current_versions: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of deliveries into a table of rating versions (the upsert).

    The versions table keeps one row per distinct (user, item, rated_at, rating)
    with its latest ingested_at, which is all the current rating and its version
    count depend on; merging is a union followed by the same aggregation, so it
    is idempotent and order-free.
    """
    fresh = rating_versions(batch)
    if current_versions is None:
        return fresh
    both = current_versions.select(*fresh.columns).unionByName(fresh)
    return both.groupBy("user_id", "item_id", "rated_at", "rating").agg(F.max("ingested_at").alias("ingested_at"))


def merge_ratings(spark: SparkSession, feed: DataFrame, table: str) -> DataFrame:
    """Job: upsert the deliveries in ``feed`` into the ratings table at ``table`` and return its
    current ratings.

    Each merge writes a new snapshot, so readers of the last one are not disturbed and a failed
    merge can be repeated. Older snapshots are for the owner of the table to delete.
    """
    versions, newest = read_newest(spark, table, "snapshot")
    upsert_versions(versions, feed).withColumn("snapshot", F.lit(newest + 1)) \
        .write.mode("append").partitionBy("snapshot").parquet(table)
    merged, _ = read_newest(spark, table, "snapshot")
    return latest_from_versions(rating_versions(feed.limit(0)) if merged is None else merged)


def rating_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings after merging the feed into a new ratings table."""
    return merge_ratings(spark, read_movie_ratings(spark, data_dir), os.path.join(run_dir(spark, "rating_latest"), "ratings"))


def positives_from(latest: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    return latest.where(F.col("rating") >= F.lit(threshold)).select("user_id", "item_id", "rating")


def positive_rows(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    return positives_from(latest_ratings(read_movie_ratings(spark, data_dir)), threshold)


def rating_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    return positive_rows(spark, data_dir)


def split_pairs(positives: DataFrame, seed: int = SPLIT_SEED, train_share: float = 0.8) -> DataFrame:
    bucket = md5_bucket(seed, "user_id", "item_id")
    return positives.withColumn("split", F.when(bucket < F.lit(int(train_share * 10000)), "train").otherwise("test"))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_pairs(positive_rows(spark, data_dir))


def rating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("user_id", "item_id", "split")


def interaction_stats(split: DataFrame) -> DataFrame:
    """Users, items, interactions and density per side and overall (one grouping-sets job)."""
    stats = split.rollup("split").agg(F.countDistinct("user_id").alias("users"),
                                      F.countDistinct("item_id").alias("items"),
                                      F.count(F.lit(1)).alias("interactions"))
    stats = stats.select(F.coalesce("split", F.lit("all")).alias("split"), "users", "items", "interactions")
    sides = split.sparkSession.createDataFrame([("train",), ("test",), ("all",)], "split string")
    out = sides.join(stats, "split", "left")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("users", "items", "interactions")]
    out = out.select("split", *z)
    dens = F.when((F.col("users") > 0) & (F.col("items") > 0),
                  F.col("interactions") / (F.col("users").cast("double") * F.col("items")))
    return out.withColumn("density", dens)


def rating_interaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return interaction_stats(split_rows(spark, data_dir))


# ---------------------------------------------------------------- profiling

def rating_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day: rows, rows over a day late, largest lag in seconds, null ratings."""
    feed = read_movie_ratings(spark, data_dir)
    lag = F.unix_micros("ingested_at") - F.unix_micros("rated_at")
    return (feed.select(utc_day("ingested_at").alias("arrival_day"), lag.alias("lag"), "rating")
                .groupBy("arrival_day")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.sum((F.col("lag") > F.lit(86_400_000_000)).cast("long")).alias("late_rows"),
                     F.floor(F.max("lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
                     F.sum(F.col("rating").isNull().cast("long")).alias("null_ratings")))


def item_distinct_raters_approx(spark: SparkSession, data_dir: str, exact_below: int = 100,
                                rsd: float = 0.01) -> DataFrame:
    """Distinct raters per item from a fixed-size HyperLogLog sketch per item.

    Items whose estimate is small enough that the sketch could be off for an
    item with at most ``exact_below`` raters are recounted exactly; only those
    items' (item, user) pairs are shuffled, and each holds few users.
    """
    rated = read_movie_ratings(spark, data_dir).where(F.col("rating").isNotNull()).select("item_id", "user_id")
    est = rated.groupBy("item_id").agg(F.approx_count_distinct("user_id", rsd).alias("approx")).persist()
    small = est.where(F.col("approx") <= F.lit(int(exact_below * 1.5) + 10)).select("item_id")
    exact = (rated.join(small, "item_id", "left_semi").groupBy("item_id")
                  .agg(F.countDistinct("user_id").alias("exact")))
    return (est.join(exact, "item_id", "left")
               .select("item_id", F.coalesce("exact", "approx").cast("bigint").alias("approx_raters")))


# ---------------------------------------------------------- recommendations

def train_positives(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train").select("user_id", "item_id")


def fitted_recommender(spark: SparkSession, data_dir: str):
    split = split_rows(spark, data_dir).persist()
    train = train_positives(split)
    return split, train, recommend.fit_als(train)


def known_positives(train: DataFrame, movies: DataFrame, users=SHOWCASE_USERS, k: int = 3) -> DataFrame:
    """The ``k`` liked items with the smallest item_id for each listed user, with titles."""
    mine = train.where(F.col("user_id").isin(list(users)))
    w = Window.partitionBy("user_id").orderBy("item_id")
    ranked = mine.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.join(movies.select("item_id", "title"), "item_id", "left") \
        .select("user_id", "rank", "item_id", "title")


def user_known_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    train = train_positives(split_rows(spark, data_dir))
    return known_positives(train, read_movies(spark, data_dir))


def user_item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, model = fitted_recommender(spark, data_dir)
    return recommend.factor_scores(model, list(SHOWCASE_USERS), read_movies(spark, data_dir))


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three known liked titles and the top three scored titles for the showcase users."""
    split, train, model = fitted_recommender(spark, data_dir)
    movies = read_movies(spark, data_dir)
    work = run_dir(spark, "movie_recommendations")
    model.save(os.path.join(work, "als_model"))
    interaction_stats(split).write.parquet(os.path.join(work, "interaction_stats"))
    known = known_positives(train, movies).select("user_id", F.lit("known").alias("kind"), "rank", "item_id", "title")
    scores = recommend.factor_scores(model, list(SHOWCASE_USERS), movies).where(F.col("score").isNotNull())
    scores = scores.join(train.select("user_id").distinct(), "user_id", "left_semi")
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id"))
    top = (scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= 3)
                 .join(movies.select("item_id", "title"), "item_id", "left")
                 .select("user_id", F.lit("recommended").alias("kind"), "rank", "item_id", "title"))
    return known.unionByName(top)


def similar_items(positives: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies whose likers overlap most with those of each liked movie, with titles."""
    titles = movies.select(F.col("item_id").alias("similar_id"), F.col("title").alias("similar_title"))
    found = overlap.top_overlaps(positives, k).withColumnRenamed("item", "item_id").withColumnRenamed("other", "similar_id")
    return found.join(titles, "similar_id", "left").select(
        "item_id", "rank", "similar_id", "similar_title", F.col("common").alias("common_likers"), "similarity")


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who liked this also liked: ten movies for every liked one."""
    return similar_items(positive_rows(spark, data_dir), read_movies(spark, data_dir))


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and true rating of every held-out pair. The model is saved, and its error is
    reported beside that of always predicting the mean."""
    split = split_pairs(latest_ratings(read_movie_ratings(spark, data_dir)).select("user_id", "item_id", "rating"))
    work = run_dir(spark, "rating_prediction")
    split.write.partitionBy("split").parquet(os.path.join(work, "ratings"))
    split = spark.read.schema("user_id long, item_id long, rating double, split string").parquet(os.path.join(work, "ratings"))
    fit_ratings(split.where("split = 'train'")).save(os.path.join(work, "model"))
    model = RatingModel.load(spark, os.path.join(work, "model"))
    path = os.path.join(work, "predictions")
    model.predict(split.where("split = 'test'").select("user_id", "item_id", "rating")).write.parquet(path)
    predicted = spark.read.parquet(path)
    error = lambda guess: F.sqrt(F.avg((F.col("rating") - guess) ** 2))
    found = predicted.agg(F.count("*").alias("pairs"), error(F.col("prediction")).alias("rmse"),
                          error(F.lit(model.scale.first()["mean"])).alias("rmse_of_mean")).first()
    write_report(spark, "rating_prediction", found.asDict())
    return predicted


def top_recommendations(spark: SparkSession, data_dir: str, k: int = 10):
    split, train, model = fitted_recommender(spark, data_dir)
    users = train.select("user_id").distinct()
    recs = recommend.top_unseen(model, train, users, k=k)
    return split, train, recs


def user_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten unseen movies for every user with training positives, written partitioned by rank."""
    _, _, recs = top_recommendations(spark, data_dir)
    movies = read_movies(spark, data_dir)
    out = recs.join(movies.select("item_id", "title"), "item_id", "left") \
        .select("user_id", "rank", "item_id", "title", "score")
    path = os.path.join(run_dir(spark, "user_top_recommendations"), "recommendations")
    out.write.partitionBy("rank").parquet(path)
    return spark.read.parquet(path).select("user_id", F.col("rank").cast("int"), "item_id", "title", "score")


def ranking_quality(recs: DataFrame, test: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Mean precision@k and recall@k over ``users``."""
    hits = recs.join(test, ["user_id", "item_id"], "inner").groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"))
    per_user = users.join(hits, "user_id", "left").select(
        "user_id", F.coalesce("hits", F.lit(0)).alias("hits"), "n_test")
    return per_user.agg(F.count(F.lit(1)).alias("users"),
                        F.avg(F.col("hits") / F.lit(float(k))).alias("precision_at_10"),
                        F.avg(F.col("hits") / F.col("n_test")).alias("recall_at_10"))


def _eval_users(split: DataFrame, train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Held-out positives, and the users that have both test and training positives."""
    test = split.where(F.col("split") == "test").select("user_id", "item_id")
    users = (test.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_test"))
                 .join(train.select("user_id").distinct(), "user_id", "left_semi")).persist()
    return test, users


def _eval_table(methods: dict[str, DataFrame], test: DataFrame, users: DataFrame, k: int) -> DataFrame:
    parts = [ranking_quality(recs.select("user_id", "item_id"), test, users, k).withColumn("method", F.lit(name))
             for name, recs in methods.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("method", F.col("users").cast("bigint"), "precision_at_10", "recall_at_10")


def recommendation_eval(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Precision and recall at 10 of the model and of a most-popular baseline."""
    split, train, recs = top_recommendations(spark, data_dir, k)
    test, users = _eval_users(split, train)
    pop = recommend.popular_unseen(train, users.select("user_id"), k=k)
    return _eval_table({"model": recs, "popularity": pop}, test, users, k)


def recommendation_grid(spark: SparkSession, data_dir: str, ranks: tuple[int, ...] = (5, 10, 20),
                        reg_params: tuple[float, ...] = (0.01, 0.1), k: int = 10) -> DataFrame:
    """Precision and recall at 10 of implicit ALS for every pair of factor rank and
    regularisation, on one keyed split and one set of evaluated users; the best
    pair by precision (then recall, then the smaller rank) is flagged."""
    split = split_rows(spark, data_dir).persist()
    train = train_positives(split).persist()
    test, users = _eval_users(split, train)
    parts = []
    for rank in ranks:
        for reg in reg_params:
            model = recommend.fit_als(train, rank=rank, reg=reg)
            recs = recommend.top_unseen(model, train, users.select("user_id"), k=k)
            parts.append(ranking_quality(recs.select("user_id", "item_id"), test, users, k)
                         .select(F.lit(rank).alias("factor_rank"), F.lit(float(reg)).alias("reg_param"), "*"))
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    best = Window.orderBy(F.col("precision_at_10").desc(), F.col("recall_at_10").desc(), "factor_rank", "reg_param")
    table = table.select("factor_rank", "reg_param", F.col("users").cast("bigint"), "precision_at_10",
                         "recall_at_10", (F.row_number().over(best) == 1).alias("is_best"))
    # the grid is written before the cached split is released
    path = os.path.join(run_dir(spark, "recommendation_grid"), "grid")
    table.write.parquet(path)
    for cached in (users, train, split):
        cached.unpersist()
    return spark.read.parquet(path)


def warp_top_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, wanted: DataFrame,
                    k: int = 10) -> DataFrame:
    """Top ``k`` unseen items of a WARP model: the item bias rides as one more factor slot."""
    user_factors = users.select("user_id", F.concat("factors", F.array(F.lit(1.0))).alias("features"))
    item_factors = items.select("item_id", F.concat("factors", F.array("bias")).alias("features"))
    return recommend.top_unseen_factors(user_factors, item_factors, seen, wanted, k)


def warp_eval(spark: SparkSession, data_dir: str, k: int = 10, epochs: int = 30) -> DataFrame:
    """Precision and recall at 10 of the ranking-loss (WARP) model, of ALS and of the
    popularity baseline, all on the same keyed split and the same evaluated users."""
    from sparkmill.operators.warp import fit_warp

    split, train, recs = top_recommendations(spark, data_dir, k)
    test, users = _eval_users(split, train)
    warp_users, warp_items = fit_warp(train, epochs=epochs)
    warp = warp_top_unseen(warp_users, warp_items, train, users.select("user_id"), k)
    pop = recommend.popular_unseen(train, users.select("user_id"), k=k)
    return _eval_table({"warp": warp, "als": recs, "popularity": pop}, test, users, k)


def item_popularity(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most-liked movies with titles, rater counts and average current rating."""
    latest = latest_ratings(read_movie_ratings(spark, data_dir))
    per_item = latest.groupBy("item_id").agg(
        F.sum((F.col("rating") >= F.lit(THRESHOLD)).cast("long")).alias("likes"),
        F.count(F.lit(1)).alias("raters"), F.avg("rating").alias("avg_rating"))
    best = per_item.where(F.col("likes") > 0).orderBy(F.col("likes").desc(), F.col("item_id")).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("likes").desc(), F.col("item_id"))))
    return ranked.join(read_movies(spark, data_dir).select("item_id", "title"), "item_id", "left") \
        .select(F.col("rank").cast("int"), "item_id", "title", "likes", "raters", "avg_rating")


# ------------------------------------------------------------------------
# DuckDB statements that recompute the rating tables from the raw feed.

LATEST_RATINGS_SQL = """
WITH v AS (SELECT user_id, item_id, rated_at, rating, max(ingested_at) AS ingested_at
           FROM movie_ratings WHERE rating IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, ingested_at DESC,
                                   rating DESC) AS k,
             count(*) OVER (PARTITION BY user_id, item_id) AS versions FROM v)
SELECT user_id, item_id, rating, rated_at, versions::BIGINT AS versions FROM r WHERE k = 1
"""

POSITIVES_SQL = f"SELECT user_id, item_id, rating FROM ({LATEST_RATINGS_SQL}) WHERE rating >= 4.0"

RATING_SPLIT_SQL = f"""
SELECT user_id, item_id,
       CASE WHEN CAST('0x' || substr(md5('100:' || CAST(user_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)),
                                     1, 8) AS BIGINT) % 10000 < 8000 THEN 'train' ELSE 'test' END AS split
FROM ({POSITIVES_SQL})
"""

INTERACTION_STATS_SQL = f"""
WITH s AS ({RATING_SPLIT_SQL}),
per AS (SELECT split, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items, count(*) AS interactions
        FROM s GROUP BY split
        UNION ALL SELECT 'all', count(DISTINCT user_id), count(DISTINCT item_id), count(*) FROM s),
sides AS (SELECT unnest(['train', 'test', 'all']) AS split)
SELECT sides.split, coalesce(users, 0)::BIGINT AS users, coalesce(items, 0)::BIGINT AS items,
       coalesce(interactions, 0)::BIGINT AS interactions,
       CASE WHEN users > 0 AND items > 0 THEN interactions / (users::DOUBLE * items) END AS density
FROM sides LEFT JOIN per USING (split)
"""

KNOWN_POSITIVES_SQL = f"""
WITH t AS (SELECT user_id, item_id FROM ({RATING_SPLIT_SQL}) WHERE split = 'train' AND user_id IN (3, 25, 450)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY item_id) AS rank FROM t)
SELECT r.user_id, r.rank::INTEGER AS rank, r.item_id, m.title FROM r LEFT JOIN movies m USING (item_id)
WHERE r.rank <= 3
"""

ARRIVAL_LAG_SQL = """
WITH l AS (SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day,
                  epoch_us(ingested_at) - epoch_us(rated_at) AS lag, rating FROM movie_ratings)
SELECT arrival_day, count(*)::BIGINT AS rows, count(*) FILTER (WHERE lag > 86400000000)::BIGINT AS late_rows,
       floor(max(lag) / 1000000)::BIGINT AS max_lag_seconds, count(*) FILTER (WHERE rating IS NULL)::BIGINT AS null_ratings
FROM l GROUP BY arrival_day
"""

ITEM_POPULARITY_SQL = f"""
WITH cur AS ({LATEST_RATINGS_SQL}),
per AS (SELECT item_id, count(*) FILTER (WHERE rating >= 4.0) AS likes, count(*) AS raters, avg(rating) AS avg_rating
        FROM cur GROUP BY item_id),
top AS (SELECT *, row_number() OVER (ORDER BY likes DESC, item_id) AS rank FROM per WHERE likes > 0)
SELECT top.rank::INTEGER AS rank, top.item_id, m.title, top.likes::BIGINT AS likes, top.raters::BIGINT AS raters,
       top.avg_rating::DOUBLE AS avg_rating
FROM top LEFT JOIN movies m USING (item_id) WHERE top.rank <= 20
"""


def warp_scores(users: DataFrame, items: DataFrame, user_ids: list[int]) -> DataFrame:
    """score = U_u . V_i + b_i for a short list of users over every item of the model."""
    fac = {r["user_id"]: r["factors"] for r in users.where(F.col("user_id").isin(list(user_ids))).collect()}
    if not fac:
        return items.sparkSession.createDataFrame([], "user_id bigint, item_id bigint, score double")
    per_user = F.array(*[
        F.struct(F.lit(u).cast("bigint").alias("user_id"),
                 (F.aggregate(F.zip_with("factors", F.array(*[F.lit(float(x)) for x in f]), lambda a, b: a * b),
                              F.lit(0.0), lambda acc, x: acc + x) + F.col("bias")).alias("score"))
        for u, f in fac.items()])
    return items.select("item_id", F.inline(per_user)).select("user_id", "item_id", "score")


def movie_recommendations_warp(spark: SparkSession, data_dir: str, epochs: int = 30) -> DataFrame:
    """Known liked titles and top three titles for the showcase users from a ranking-loss
    (WARP) factor model trained for 30 epochs on the training positives."""
    from sparkmill.operators.warp import fit_warp

    split = split_rows(spark, data_dir).persist()
    train = train_positives(split)
    movies = read_movies(spark, data_dir)
    users, items = fit_warp(train, epochs=epochs)
    known = known_positives(train, movies).select("user_id", F.lit("known").alias("kind"), "rank", "item_id", "title")
    scores = warp_scores(users, items, list(SHOWCASE_USERS))
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id"))
    top = (scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= 3)
                 .join(movies.select("item_id", "title"), "item_id", "left")
                 .select("user_id", F.lit("recommended").alias("kind"), "rank", "item_id", "title"))
    return known.unionByName(top)

SIMILAR_MOVIES_SQL = """
WITH latest AS (
  SELECT user_id, item_id, arg_max(rating, (rated_at, ingested_at, rating)) AS rating
  FROM movie_ratings WHERE rating IS NOT NULL GROUP BY ALL),
likes AS (SELECT user_id, item_id FROM latest WHERE rating >= 4),
sizes AS (SELECT item_id, count(*) AS n FROM likes GROUP BY ALL),
pairs AS (
  SELECT a.item_id, b.item_id AS similar_id, count(*) AS common_likers
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
scored AS (
  SELECT p.*, common_likers / (x.n + y.n - common_likers)::DOUBLE AS similarity
  FROM pairs p JOIN sizes x ON x.item_id = p.item_id JOIN sizes y ON y.item_id = p.similar_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_id)::INT AS rank FROM scored)
SELECT r.item_id, rank, similar_id, title AS similar_title, common_likers, similarity
FROM ranked r LEFT JOIN movies m ON m.item_id = r.similar_id WHERE rank <= 10
"""
