"""The ratings table on disk: later deliveries and streamed batches give what one load gives."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkmill.functions.columns import utc_day
from sparkmill.plans import ratings
from sparkmill.sources.tables import read_movie_ratings
from sparkmill.streaming import jobs


def _rows(df):
    return sorted(map(tuple, df.select("user_id", "item_id", "rating", "rated_at", "versions").collect()))


def _halves(spark, odd):
    feed = read_movie_ratings(spark, odd)
    return feed, feed.where("user_id % 3 = 0 or item_id % 2 = 0"), feed.where("user_id % 2 = 0 or item_id % 2 = 1")


def test_second_delivery_is_merged_into_the_table(spark, odd, tmp_path):
    feed, first, second = _halves(spark, odd)
    whole = _rows(ratings.latest_ratings(first.unionByName(second)))
    table = str(tmp_path / "ratings")
    assert _rows(ratings.merge_ratings(spark, first, table)) == _rows(ratings.latest_ratings(first))
    assert _rows(ratings.merge_ratings(spark, second, table)) == whole
    assert _rows(ratings.merge_ratings(spark, first, table)) == whole
    assert _rows(ratings.merge_ratings(spark, feed.limit(0), str(tmp_path / "empty"))) == []


def test_current_ratings_are_found_with_one_shuffle(spark):
    feed = spark.createDataFrame([(1, 1, 3.0, 1, 5), (1, 1, 4.0, 2, 3), (1, 1, 4.0, 2, 4), (1, 2, None, 1, 1), (2, 1, 2.0, 1, 1), (2, 1, 5.0, 1, 1)],
                                 "user_id long, item_id long, rating double, rated_at long, ingested_at long")
    latest = ratings.latest_ratings(feed)
    assert _rows(latest) == _rows(ratings.latest_from_versions(ratings.rating_versions(feed))) == [(1, 1, 4.0, 2, 2), (2, 1, 5.0, 1, 2)]
    plan = latest.select("user_id", "item_id", "rating")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_streamed_batches_are_merged_into_snapshots(spark, odd, tmp_path):
    _, first, second = _halves(spark, odd)
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    for delivery in (first, second, first.limit(5)):
        delivery.coalesce(1).write.mode("append").parquet(landing)
        jobs.rating_upsert_stream(spark, landing, table, checkpoint, merge_every=2)
    assert (tmp_path / "table" / "snapshots" / "batch_id=1").is_dir()
    assert not list((tmp_path / "checkpoint").rglob("state"))  # nothing grows in memory from batch to batch
    assert _rows(jobs.current_ratings(spark, table)) == _rows(ratings.latest_ratings(first.unionByName(second)))


def test_daily_totals_count_late_and_repeated_rows(spark, odd, tmp_path):
    _, first, second = _halves(spark, odd)
    late = first.limit(3).withColumn("user_id", F.col("user_id") + 1_000_000)
    landing, totals, checkpoint = (str(tmp_path / name) for name in ("landing", "totals", "checkpoint"))
    for delivery in (first, second, first.limit(5), late):
        delivery.coalesce(1).write.mode("append").parquet(landing)
        jobs.item_daily_stream(spark, landing, totals, checkpoint)
    distinct = (first.unionByName(second).unionByName(late).where("rating IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL")
                .withColumn("day", utc_day("rated_at")).select("item_id", "day", "user_id", "rated_at", "rating").distinct())
    want = distinct.groupBy("item_id", "day").agg(F.count("*"), F.size(F.collect_set(F.struct("user_id"))), F.round(F.avg("rating"), 9))
    got = jobs.item_day_totals(spark, totals).withColumn("avg_rating", F.round("avg_rating", 9))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert not list((tmp_path / "checkpoint").rglob("state"))  # nothing grows in memory from batch to batch
