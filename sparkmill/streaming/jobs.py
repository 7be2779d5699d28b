"""Structured Streaming jobs: continuous census scoring, keyword sentiment
monitoring, a current-ratings upsert table and per-movie daily totals.

Every job reads a landing folder of Parquet deliveries, keeps its progress in
a checkpoint folder and writes to a sink folder, so stopping it and starting
it again with the same folders resumes where it stopped, without losing or
repeating rows. With ``available_now=True`` a run processes everything that
has arrived and then stops (for scheduled runs); otherwise the queries keep
running and their handles are returned.

Repeated responses and posts are dropped with streaming de-duplication, whose
state is keyed by the record key and spread over the shuffle partitions; no
watermark is set because a copy may arrive arbitrarily late. For very large key
spaces configure the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) before the first run. The
rating jobs keep no such state: they merge each batch into tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmill.functions.columns import utc_day
from sparkmill.sources.files import read_newest
from sparkmill.sources.tables import CENSUS_SCHEMA, MOVIE_RATINGS_SCHEMA, POSTS_SCHEMA

RATING_VERSIONS_SCHEMA = ("user_id bigint, item_id bigint, rated_at timestamp, rating double, ingested_at timestamp, "
                          "batch_id bigint")
RATED_DAYS_SCHEMA = ("item_id bigint, day date, user_id bigint, rated_at timestamp, rating double, batch_id bigint, "
                     "month int")
DAY_TOTALS_SCHEMA = "item_id bigint, day date, ratings bigint, raters bigint, rating_sum double, batch_id bigint"


def _source(spark: SparkSession, schema, landing: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _finish(queries: list[StreamingQuery], available_now: bool) -> list[StreamingQuery]:
    if available_now:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
    return queries


# ------------------------------------------------------------ census scoring

def score_census_stream(spark: SparkSession, landing: str, model_dir: str, sink: str, quarantine: str,
                        checkpoint: str, available_now: bool = True, files_per_batch: int = 1):
    """Clean, de-duplicate and score census deliveries with a saved income model.

    Two queries share the source: valid rows are scored and appended to
    ``sink``; invalid rows go with their reason to ``quarantine``. Both use
    Spark's file sink, whose commit log makes every batch land exactly once.
    """
    from sparkmill.plans.census import normalise_census, census_problem
    from sparkmill.plans.census_models import load_income_model

    prep, model = load_income_model(model_dir)
    raw = _source(spark, CENSUS_SCHEMA, landing, files_per_batch).dropDuplicates(["record_id"])
    df = normalise_census(raw)
    problem = census_problem(df)
    valid = df.where(problem.isNull()).withColumn("label", F.when(F.col("income") == ">50K", 1.0).otherwise(0.0))
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(prep.transform(valid))
    prob = vector_to_array(F.col("probability")).getItem(1)
    out = scored.select("record_id", "loaded_at", F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"),
                        prob.alias("probability"))
    bad = df.withColumn("reason", problem).where(F.col("reason").isNotNull()) \
        .select("record_id", "source_file", "loaded_at", "raw_income", "reason")
    q1 = _start(out.writeStream.format("parquet").option("path", sink)
                .option("checkpointLocation", os.path.join(checkpoint, "scored")).outputMode("append"), available_now)
    q2 = _start(bad.writeStream.format("parquet").option("path", quarantine)
                .option("checkpointLocation", os.path.join(checkpoint, "quarantine")).outputMode("append"),
                available_now)
    return _finish([q1, q2], available_now)


# ------------------------------------------------- keyword sentiment monitor

def keyword_sentiment_stream(spark: SparkSession, landing: str, lexicon: DataFrame, sink: str, checkpoint: str,
                             term: str = "deeplearning", available_now: bool = True, files_per_batch: int = 1):
    """Append every new post matching ``term``, scored, exactly once per post_id."""
    from sparkmill.plans.posts import keyword_matches
    from sparkmill.operators.sentiment import score_texts

    posts = _source(spark, POSTS_SCHEMA, landing, files_per_batch)
    found = keyword_matches(posts, term).dropDuplicates(["post_id"]).select("post_id", "posted_at", "text")
    scored = score_texts(found, lexicon)
    q = _start(scored.writeStream.format("parquet").option("path", sink)
               .option("checkpointLocation", checkpoint).outputMode("append"), available_now)
    return _finish([q], available_now)


# ------------------------------------------------------ current ratings table

def rating_upsert_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int = 1, merge_every: int = 20):
    """Keep the current-ratings table up to date from the rating feed.

    The table holds the distinct versions of every (user, item), from which
    ``current_ratings`` takes the latest (by rated_at, then ingested_at, then
    rating) and their number; late rows of any age update it correctly. Each
    batch adds its own versions under the batch id, so its work does not grow
    with the table and nothing is kept in memory between batches. Every
    ``merge_every`` batches the changes are merged into a new snapshot of the
    whole table, so ``current_ratings`` reads one snapshot and few changes
    however long the stream runs. A retried batch writes identical rows, so
    retries are harmless.
    """
    from sparkmill.plans.ratings import rating_versions

    feed = _source(spark, MOVIE_RATINGS_SCHEMA, landing, files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _append(rating_versions(batch), batch_id, os.path.join(table, "changes"))
        if (batch_id + 1) % merge_every == 0:
            _append(_merged_versions(batch.sparkSession, table), batch_id, os.path.join(table, "snapshots"))

    q = _start(feed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint), available_now)
    return _finish([q], available_now)


def _append(rows: DataFrame, batch_id: int, path: str, *parts: str) -> None:
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append") \
        .partitionBy("batch_id", *parts).parquet(path)


def _merged_versions(spark: SparkSession, table: str) -> DataFrame:
    """The versions in the last snapshot and in the changes since."""
    from sparkmill.plans.ratings import upsert_versions

    snapshot, merged = read_newest(spark, os.path.join(table, "snapshots"), "batch_id")
    changes = spark.read.schema(RATING_VERSIONS_SCHEMA).parquet(os.path.join(table, "changes"))
    return upsert_versions(snapshot, changes.where(F.col("batch_id") > merged))


def current_ratings(spark: SparkSession, table: str) -> DataFrame:
    """The current-ratings table: one row per pair with its latest rating and number of versions."""
    from sparkmill.plans.ratings import latest_from_versions

    return latest_from_versions(_merged_versions(spark, table))


# ---------------------------------------------------------- daily item totals

def item_daily_stream(spark: SparkSession, landing: str, totals: str, checkpoint: str,
                      available_now: bool = True, files_per_batch: int = 1):
    """Per movie and event day: distinct ratings, distinct raters, mean rating.

    Each batch adds its rows to a history parted by event month. The movies and
    days that it touched are then counted anew from the months it touched, so
    every count is exact however late a row comes, and nothing is kept in
    memory between batches. The changed totals are appended with the batch id;
    ``item_day_totals`` reads the newest of each. A retried batch adds rows
    that are there already, which changes no count.
    """
    feed = _source(spark, MOVIE_RATINGS_SCHEMA, landing, files_per_batch) \
        .where("item_id IS NOT NULL AND rated_at IS NOT NULL AND rating IS NOT NULL")
    history = os.path.join(totals, "history")

    def count(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", utc_day("rated_at")).select(
            "item_id", "day", "user_id", "rated_at", "rating", (12 * F.year("day") + F.month("day")).alias("month"))
        _append(rows, batch_id, history, "month")
        known = batch.sparkSession.read.schema(RATED_DAYS_SCHEMA).parquet(history)
        touched = [r["month"] for r in known.where(F.col("batch_id") == batch_id).select("month").distinct().collect()]
        _append(_day_totals(known.where(F.col("month").isin(touched))).where(F.col("changed") == batch_id).drop("changed"),
                batch_id, os.path.join(totals, "days"))

    q = _start(feed.writeStream.foreachBatch(count).option("checkpointLocation", os.path.join(checkpoint, "days")),
               available_now)
    return _finish([q], available_now)


def _day_totals(rows: DataFrame) -> DataFrame:
    """Totals of every movie and day in ``rows``, and the last batch that ``changed`` them. All
    rows of a user, movie and day are brought together once, which serves both counts."""
    key = ["item_id", "day", "user_id"]
    distinct = rows.repartition(*key).groupBy(*key, "rated_at", "rating").agg(F.max("batch_id").alias("changed"))
    by_user = distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"),
                                         F.max("changed").alias("changed"))
    return by_user.groupBy("item_id", "day").agg(F.sum("ratings").alias("ratings"), F.count(F.lit(1)).alias("raters"),
                                                 F.sum("rating_sum").alias("rating_sum"), F.max("changed").alias("changed"))


def item_day_totals(spark: SparkSession, totals: str) -> DataFrame:
    newest = spark.read.schema(DAY_TOTALS_SCHEMA).parquet(os.path.join(totals, "days")).groupBy("item_id", "day").agg(
        F.max_by(F.struct("ratings", "raters", "rating_sum"), "batch_id").alias("t"))
    return newest.select("item_id", "day", "t.ratings", "t.raters",
                         (F.col("t.rating_sum") / F.col("t.ratings")).alias("avg_rating"))
