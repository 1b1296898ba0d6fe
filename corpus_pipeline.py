"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes what the one before it kept. All but the last return the columns
of ``documents``; results are written to the shared folder between stages, so a
stage never repeats the work of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstats.llm import contamination, near_duplicates, packing, pii, toxicity
from dockstats.llm.queries import table, word_tokenizer
from dockstats.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return toxicity.drop_toxic(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, directly or
    through others, the one with the smallest id stays."""
    groups = near_duplicates.near_duplicate_groups(docs, n=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a twentieth or more of their words in benchmark passages go."""
    report = contamination.contamination_report(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(report.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data gives way to the name of its kind; every document stays."""
    return pii.mask_pii(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in 4096-token sequences."""
    return packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(folder := fresh_dir(spark, "corpus"))
        docs = spark.read.parquet(folder)
    return STAGES[-1][1](spark, docs, sf_dir)
