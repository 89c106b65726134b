"""Find equal texts through an extendible-hash index kept as shared files.

The index starts as one bucket of hashed texts.  While a bucket holds too many
distinct hashes, the directory doubles and the bucket splits on one more
leading bit.  Every entry of the index names its bucket, but Spark deals the
texts out by their hash and bytes, so buckets are no unit of work.  Only equal
bytes make a group.  Copies are combined before the shuffle, so a text that
makes up much of the corpus travels once per task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.tables import filtered, one_row_each, row_key, written

BUCKET_TEXTS = 100_000
DEPTH = 16


def split_directory(loads: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of every slot of a full directory, from the number of hashes in each slot."""
    depth = len(loads).bit_length() - 1
    directory, n_buckets = np.zeros(1, np.int64), 1
    for level in range(depth):
        held = np.bincount(directory, loads.reshape(len(directory), -1).sum(axis=1), n_buckets)
        overfull = np.flatnonzero(held > capacity)
        if not len(overfull):
            break
        # only buckets that one slot points to can be overfull here: the others stopped splitting
        directory = np.repeat(directory, 2)
        upper = np.flatnonzero(np.isin(directory, overfull) & (np.arange(len(directory)) % 2 == 1))
        directory[upper] = n_buckets + np.arange(len(upper))
        n_buckets += len(upper)
    return np.repeat(directory, len(loads) // len(directory))


def index_texts(docs: DataFrame, bucket_texts: int = BUCKET_TEXTS, key=F.xxhash64) -> DataFrame:
    """The index: one row per distinct text with ``bucket, key, text_sha256, keep_id, group_size``."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", key("text"))
    slot = F.shiftrightunsigned("key", 64 - DEPTH)
    held = texts.select("key").distinct().groupBy(slot.alias("slot")).count().toPandas()
    loads = np.zeros(1 << DEPTH, np.int64)
    loads[held["slot"].astype(int)] = held["count"]
    directory = spark.createDataFrame(list(enumerate(split_directory(loads, bucket_texts).tolist())), "slot long, bucket long")
    entries = texts.withColumn("slot", slot).join(F.broadcast(directory), "slot").groupBy("bucket", "key", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return written(entries.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "text-index")


def copy_groups(docs: DataFrame, bucket_texts: int = BUCKET_TEXTS, key=F.xxhash64) -> DataFrame:
    """Per document the group of equal texts it is in: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when all their bytes are; null counts as empty.  Of a group
    the largest doc_id stays (null ids only if there is no other).
    """
    index = index_texts(docs, bucket_texts, key)
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", key(text).alias("key"), F.sha2(text, 256).alias("text_sha256")).join(
        index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of every group of equal texts, with its own columns.

    It is a row with the largest doc_id of the group; one without id stays only
    if no row of the group has one.  Rows that share a doc_id but not the text
    are judged apart.
    """
    def keep(rows: DataFrame) -> DataFrame:
        kept = index_texts(rows).select(row_key(F.col("keep_id"), F.col("text_sha256")).alias("row_key"))
        text_sha256 = F.sha2(F.coalesce("text", F.lit("")), 256)
        return one_row_each(rows.withColumn("row_key", row_key(F.col("doc_id"), text_sha256)), kept)

    return filtered(docs, keep)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which of each group stays."""
    return copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
