"""Batch readers for the three tick tables.

* ``tick_messages``: raw records of the price topic, Kafka-shaped
  (key, value, topic, partition, offset, timestamp, timestampType).
* ``price_ticks``: decoded tick history (symbol, event_time, open, high, low,
  close, volume), as received; not normalised.
* ``replay_lines``: lines of JSON-lines files dropped into a landing folder
  (file_name, line_no, line, landed_at).

Each reader takes the folder holding ``<name>.parquet``.  Column pruning and
filter pushdown reach the Parquet scan because callers only ``select`` and
``filter`` on the returned DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

KAFKA_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


# Tables of fewer scan splits than this (a few gigabytes) may be dealt anew.
SMALL_SPLITS = 32


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def price_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_ticks")


def spread_small_scan(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer splits than the cluster has cores.

    Message parsing is CPU-heavy per row.  A large table has far more splits
    than cores and is left alone; a small one (a few Parquet row groups) would
    otherwise parse on a few cores only, so it is redistributed round-robin.
    At most ``SMALL_SPLITS`` splits are shuffled, on clusters of any size.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_SPLITS):
        return df.repartition(cores)
    return df


def tick_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spread_small_scan(spark, read_table(spark, folder, "tick_messages"))


def replay_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread_small_scan(spark, read_table(spark, folder, "replay_lines"))
