"""Turn a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
``benchmark`` and ``labels``, and works on all documents the stage before kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ticklens.llm.decontamination import decontaminate
from ticklens.llm.exact_dedup import drop_copies
from ticklens.llm.packing import pack_documents
from ticklens.llm.simhash import drop_near_duplicates
from ticklens.llm.tables import written
from ticklens.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that quote benchmark items."""
    return decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place what is left in sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near-duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
