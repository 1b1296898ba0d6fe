"""The operators applied to whole tables: ``(spark, root)`` with ``root`` holding
``documents.parquet``, ``labels.parquet`` and the other tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstats.llm import (
    contamination,
    lexical_search,
    near_duplicates,
    packing,
    passages,
    pii,
    quality,
    repeated_bytes,
    source_divergence,
    token_shards,
    top_k,
    toxicity,
)
from dockstats.session import fresh_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file that the queries use, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and offending spans of every document."""
    return toxicity.toxicity_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces and their places in 4096-token sequences."""
    return packing.pack_documents(table(spark, root, "documents"), word_tokenizer())


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.pii_report(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    return quality.quality_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k.top_k(table(spark, root, "embeddings"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(table(spark, root, "documents"), n=4, percent=85)


def training_order(spark: SparkSession, root: str) -> DataFrame:
    """All documents' tokens written in training order; where each sequence lies."""
    return token_shards.write_shards(table(spark, root, "documents"), word_tokenizer(), fresh_dir(spark, "token-shards"), key=1)


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination.contamination_report(table(spark, root, "documents"), table(spark, root, "benchmark"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps once passages of 50 words seen before are gone."""
    return passages.drop_repeated_passages(table(spark, root, "documents"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.ranked_search(table(spark, root, "documents"), table(spark, root, "benchmark"))


def differing_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in wording, and by which terms."""
    return source_divergence.source_divergence(table(spark, root, "documents"))


def without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much each document loses once strings of 50 bytes seen before are gone."""
    kept = repeated_bytes.drop_repeated_bytes(table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
