"""Each operator applied to a whole table of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm import (bpe, centroids, host_rules, leaks, negatives, perplexity, ppm, similar_sets, simhash,
                           token_counts, toxicity, warc)
from sparkmill.workspace import cut_lineage, run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(of: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2,048-token context."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, _tokenizer("word_bpe_49k.json"), cleared=True)


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good, and the verdict."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return perplexity.with_verdict(docs, trusted, cleared=True)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's byte-level BPE encoding and of the text decoded from it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.with_round_trip(docs, _tokenizer("byte_bpe_50k.json"), cleared=True)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document repeats, with at most a fifth of its words edited."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = leaks.with_leaks(docs, _table(spark, folder, "benchmark"), cleared=True)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model fitted on four folds of the labels out of five."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(_fold(5) != 0))
    scored = toxicity.with_toxicity(docs, model, cleared=True)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def host_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether its own text and its source pass."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    measured = cut_lineage(host_rules.with_measures(docs, cleared=True))
    return host_rules.with_verdicts(measured, "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "source", "host_rate")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to compressed WARC archives and report what reading them back gives."""
    archives = run_dir(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                      "refers_to")


def partial_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by byte contexts and by word frequencies, learnt from
    nine folds out of ten."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = ppm.score(docs, docs.where(_fold(10) != 0))
    return scored.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def hard_negative_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector. Each seventh vector carries the next label, as
    noise in the labels that mining has to stand."""
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding", shifted.alias("label"))
    return negatives.hard_negatives(vectors, "vec_id % 50 = 0")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of all vectors, with exact distances and a checksum of every centroid."""
    return centroids.cluster(_table(spark, folder, "embeddings"))


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar_sets.similar_documents(_table(spark, folder, "documents"))
