"""Prepares a document table for language-model training, stage by stage.

Every stage takes what the one before kept: toxic documents go, of near-
duplicates one stays, documents that repeat benchmark items go, sources are
mixed to their weights, and the rest is written as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskflow.llm import binary, decontaminate, mixing, simhash, toxicity
from deskflow.session import scratch_root
from deskflow.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    labels = spark.read.parquet(table_path(folder, "labels"))
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.keep_one(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontaminate.without_benchmark(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.take_copies(mixing.mix_sources(docs)).select(*docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    path = scratch_root(spark, "corpus-ids")
    binary.write_token_ids(docs, path)
    return binary.read_token_ids(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark),
    ("mix", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` of ``folder``; each stage's result is
    written to the shared checkpoint folder before the next one reads it."""
    out = scratch_root(spark, "corpus")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
