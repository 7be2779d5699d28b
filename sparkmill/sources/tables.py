"""Declared schemas and readers for the raw input tables.

Every reader takes the folder that holds the tables (or the path of one
table) and reads it with a declared schema, so that a file with a drifted
layout fails loudly instead of being re-inferred on every run, and so that
Parquet column pruning and filter pushdown apply from the first step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CENSUS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("workclass", T.StringType()),
    T.StructField("fnlwgt", T.IntegerType()),
    T.StructField("education", T.StringType()),
    T.StructField("education_num", T.IntegerType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("capital_gain", T.IntegerType()),
    T.StructField("capital_loss", T.IntegerType()),
    T.StructField("hours_per_week", T.IntegerType()),
    T.StructField("native_region", T.StringType()),
    T.StructField("income", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

METRO_PRICES_SCHEMA = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("size_rank", T.IntegerType()),
    T.StructField("popest2014", T.LongType()),
    T.StructField("median2015", T.DoubleType()),
])

SKILL_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("release_year", T.IntegerType()),
])

MOVIE_RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("retweet_of", T.LongType()),
])

OPINION_LEXICON_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("sense", T.IntegerType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()),
    T.StructField("intensity", T.DoubleType()),
])

MEASUREMENTS_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("height_cm", T.IntegerType()),
    T.StructField("weight_kg", T.IntegerType()),
    T.StructField("shoe_size", T.IntegerType()),
    T.StructField("label", T.StringType()),
])

SCHEMAS = {
    "census": CENSUS_SCHEMA,
    "metro_prices": METRO_PRICES_SCHEMA,
    "skill_lines": SKILL_LINES_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "movie_ratings": MOVIE_RATINGS_SCHEMA,
    "posts": POSTS_SCHEMA,
    "opinion_lexicon": OPINION_LEXICON_SCHEMA,
    "measurements": MEASUREMENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census")


def read_metro_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metro_prices")


def read_skill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "skill_lines")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def read_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def read_opinion_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "opinion_lexicon")


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")
