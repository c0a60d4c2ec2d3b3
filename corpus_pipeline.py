"""Prepare a document corpus for training: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All stages
but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import bpe, jaccard_join, line_dedup, mixing, quality_rules
from cohortflow.llm.frames import free_name, saved


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs, bpe.load_vocabulary())


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stand elsewhere before; those left without any text go."""
    removed = free_name(docs, "n_removed_lines")
    edited = line_dedup.drop_repeated_lines(docs, removed_col=removed).where(f"{removed} = 0 or trim(text) <> ''")
    changed = F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return edited.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).drop(removed)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.drop_near_copies(docs).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated to their source's target weight, in random order."""
    return mixing.mix_sources(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the token ids of their texts."""
    return bpe.with_token_ids(docs, bpe.load_vocabulary())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("source mixing", mixed_sources),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "corpus-stage")
    return docs
