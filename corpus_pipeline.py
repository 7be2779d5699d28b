"""Prepares documents for training a language model: drops toxic, low-quality, repeated and
benchmark-leaking ones, and encodes the rest.

Each stage gets what its predecessor kept. ``run`` writes every stage's result to the shared
folder before the next one reads it, so a lost executor or a restart repeats one stage only.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm import bpe, leaks, perplexity, simhash, toxicity
from sparkmill.llm.text import broadcast_if_small
from sparkmill.workspace import run_dir


def _keep(docs: DataFrame, judge: Callable[[DataFrame, Callable[[str], str]], DataFrame]) -> DataFrame:
    """The rows that ``judge`` keeps, with the columns of ``docs``. ``judge`` sees them under
    other names, which its second argument tells, so that no column it adds can clash."""
    names = [f"_{i}" for i in range(len(docs.columns))]
    named = dict(zip(docs.columns, names))
    return judge(docs.toDF(*names), named.__getitem__).select(*names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity. Without labels all stay."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _keep(docs, lambda d, name: toxicity.with_toxicity(d, model, name("text")).where("predicted = 0"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents no more perplexing than those labelled good in their language."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return _keep(docs, lambda d, name: perplexity.with_verdict(
        d, trusted.select(F.col("doc_id").alias(name("doc_id"))), name("doc_id"), name("lang"), name("text")).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id. Rows that share an id
    are one document."""
    groups = simhash.near_duplicates(docs)
    copies = broadcast_if_small(groups.where("doc_id <> component_id").select("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _keep(docs, lambda d, name: leaks.with_leaks(d, benchmark, text=name("text")).where("size(leaks) = 0"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens, their number, and checksums of the tokens and of the text that
    they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.with_round_trip(docs, vocabulary, cleared=True, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
