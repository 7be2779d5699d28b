"""Posts: lexicon sentiment, keyword search, retweet canonicalisation and
per-hashtag and per-author profiles."""

from __future__ import annotations

import math
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.functions.columns import utc_day, words
from sparkmill.operators import links, sentiment, sketches
from sparkmill.sources.files import read_input
from sparkmill.sources.tables import POSTS_SCHEMA, read_opinion_lexicon, read_posts, table_path
from sparkmill.workspace import run_dir

DEFAULT_TERM = "deeplearning"


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id: repeated deliveries are identical copies."""
    return posts.dropDuplicates(["post_id"])


def scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = distinct_posts(read_posts(spark, data_dir))
    return sentiment.score_texts(posts, read_opinion_lexicon(spark, data_dir))


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_posts(spark, data_dir).select("post_id", "polarity", "subjectivity", "matches")


def _check_term(term: str) -> str:
    if not re.fullmatch(r"[^\W_]+", term):
        raise ValueError("the search term must be one word of letters and digits")
    return term.lower()


def keyword_matches(posts: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Posts with non-null text containing ``term`` as a whole word or hashtag, any case.

    A cheap substring test runs first so that only candidate texts are split into words.
    """
    t = _check_term(term)
    text = F.col("text")
    return posts.where(text.isNotNull() & F.lower(text).contains(t) & F.array_contains(words(text), t))


def post_keyword_search(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    posts = distinct_posts(keyword_matches(read_posts(spark, data_dir), term))
    return posts.select("post_id", "author", "posted_at", "text")


def keyword_sentiment(posts: DataFrame, lexicon: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    found = distinct_posts(keyword_matches(posts, term)).select("post_id", "posted_at", "text")
    return sentiment.score_texts(found, lexicon)


def search_and_score(spark: SparkSession, posts_path: str, lexicon: DataFrame, out_path: str,
                     term: str = DEFAULT_TERM) -> str:
    """Job: read posts with the declared schema, search for ``term``, score, write Parquet."""
    posts = read_input(spark, posts_path, POSTS_SCHEMA)
    keyword_sentiment(posts, lexicon, term).write.mode("errorifexists").parquet(out_path)
    return out_path


def post_keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    out = os.path.join(run_dir(spark, "post_keyword_sentiment"), "scored")
    search_and_score(spark, table_path(data_dir, "posts"), read_opinion_lexicon(spark, data_dir), out)
    return spark.read.parquet(out).select("post_id", "posted_at", "text", "polarity", "subjectivity", "matches")


def post_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per post and the original post every retweet chain leads to."""
    posts = read_posts(spark, data_dir)
    per_post = posts.groupBy("post_id").agg(F.count(F.lit(1)).alias("deliveries"),
                                            F.first("retweet_of", ignorenulls=True).alias("retweet_of"))
    roots = links.resolve_chains(per_post.select(F.col("post_id").alias("node"), F.col("retweet_of").alias("target")))
    return per_post.join(roots, per_post["post_id"] == roots["node"], "left").select(
        "post_id", F.col("deliveries").cast("bigint"), F.col("retweet_of").isNotNull().alias("is_retweet"),
        F.col("root").alias("canonical_id"))


def _tags(col: str = "hashtags") -> F.Column:
    return F.array_distinct(F.transform(F.col(col), lambda t: F.lower(t)))


def hashtag_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lower-cased hashtag and UTC day: posts, posts with text, mean polarity."""
    s = scored_posts(spark, data_dir)
    tagged = s.select("post_id", utc_day("posted_at").alias("day"), "text", "polarity",
                      F.explode(_tags()).alias("tag"))
    return tagged.groupBy("tag", "day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("text").alias("scored_posts"),
        F.avg(F.when(F.col("text").isNotNull(), F.col("polarity"))).alias("avg_polarity"))


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_posts(spark, data_dir)
    has_text = F.col("text").isNotNull()
    return s.groupBy("author").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("retweet_of").alias("retweets"),
        F.avg(F.when(has_text, F.col("polarity"))).alias("avg_polarity"),
        F.avg(F.when(has_text, F.col("subjectivity"))).alias("avg_subjectivity"),
        F.avg(F.when(has_text, (F.col("polarity") < 0).cast("double"))).alias("negative_share"))


def hashtag_top_approx(spark: SparkSession, data_dir: str, k: int = 20, error_share: float = 0.001) -> DataFrame:
    """Most used hashtags from a mergeable Misra-Gries summary.

    The summary size is chosen so that every count is at most
    ``error_share * distinct posts`` below the truth.
    """
    posts = distinct_posts(read_posts(spark, data_dir).select("post_id", "hashtags"))
    pairs = posts.select("post_id", F.explode(_tags()).alias("tag")).persist()
    stats = pairs.agg(F.count(F.lit(1)).alias("n")).first()
    n_posts = posts.count()
    m = max(1000, math.ceil((stats["n"] or 0) / max(error_share * max(n_posts, 1), 1e-9)) + 1)
    top = sketches.top_k_heavy(pairs, "tag", k, m=m)
    return top.select("rank", "tag", F.col("approx").cast("bigint").alias("approx_posts"))


# ------------------------------------------------------------------------
# DuckDB statements that recompute post tables from the raw posts.

KEYWORD_SEARCH_SQL = r"""
SELECT DISTINCT post_id, author, posted_at, text FROM posts
WHERE text IS NOT NULL
  AND list_contains(regexp_split_to_array(lower(text), '[^\p{L}\p{N}]+'), 'deeplearning')
"""

CANONICAL_SHAPE_SQL = """
SELECT post_id, count(*)::BIGINT AS deliveries, bool_or(retweet_of IS NOT NULL) AS is_retweet
FROM posts GROUP BY post_id
"""
