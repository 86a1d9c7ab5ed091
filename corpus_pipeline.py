"""From raw documents to packed training sequences, one written table per stage.

Each stage takes the documents that the one before it kept.  All stages but the last return
documents with their columns unchanged; the last returns where each piece of text goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alignsort.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from alignsort.operators.ordering import pin


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("remove_toxic", remove_toxic),
    ("remove_copies", remove_copies),
    ("remove_near_copies", remove_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each result to the shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = pin(stage(spark, docs, tables_dir), name)
    return docs
