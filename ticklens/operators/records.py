"""Operators on Kafka-shaped price records.

A record has key, value, topic, partition, offset, timestamp (the broker's
arrival time) and timestampType.  Records with equal (topic, partition,
offset) are one record: a landed topic may hold re-ingested copies.  Producer
retries are different records (new offsets) and stay separate unless a query
removes them explicitly by message content.

Validation and decoding run map-side, before any shuffle, so the
deduplication shuffle only moves the narrow decoded columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions import messages as M

RECORD_KEY = ["topic", "partition", "offset"]
TICK_COLUMNS = ["symbol", "event_time", "open", "high", "low", "close", "volume"]
DECODED_COLUMNS = [*RECORD_KEY, "arrival_time", *TICK_COLUMNS]
DECODED_SCHEMA = ("topic string, partition int, offset long, arrival_time timestamp, symbol string, event_time timestamp, "
                  "open double, high double, low double, close double, volume double")
ARRIVAL_ORDER = ["arrival_time", "partition", "offset"]


def message_records(records: DataFrame) -> DataFrame:
    """topic, partition, offset, arrival_time and the value as UTF-8 ``message`` text."""
    return records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrival_time"),
        M.message_text(F.col("value")).alias("message"),
    )


def unique_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a record are identical in every column, and every column here is
    a deterministic function of the record, so a ``distinct`` over all columns
    removes them.  It plans as a hash aggregate with map-side partial
    aggregation (``dropDuplicates`` on string payloads falls back to a sort).
    """
    return df.distinct()


def classified(records: DataFrame, required: Iterable[str] = M.DEFAULT_REQUIRED, check_timestamp: bool = True,
               keep: Iterable[Column] = (), unique: bool = True) -> DataFrame:
    """Every unique record with ``reason`` and the decoded tick columns (null when rejected).

    ``keep`` adds further columns computed from the raw record (for example a
    hash of the value bytes).  Streams pass ``unique=False``: a Kafka source
    delivers each offset once, and a distinct over a stream would keep
    unbounded state.
    """
    rows = records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrival_time"),
        M.message_text(F.col("value")).alias("message"), *keep,
    )
    out = M.classify(rows, "message", required, check_timestamp).drop("message")
    return unique_records(out) if unique else out


def decoded(records: DataFrame, required: Iterable[str] = M.DEFAULT_REQUIRED, check_timestamp: bool = True,
            keep: Iterable[Column] = (), unique: bool = True) -> DataFrame:
    """Accepted unique records as flat ticks: ``DECODED_COLUMNS`` plus the ``keep`` columns."""
    out = classified(records, required, check_timestamp, keep, unique).where(F.col("reason").isNull())
    return out.drop("reason")


def first_in_arrival_order(df: DataFrame, key: Column | str, carry: list[str]) -> DataFrame:
    """Per ``key``, the row that arrived first by (arrival_time, partition, offset).

    An aggregate of ``min(struct(arrival order..., carry...))``.  Each task first
    reduces its own rows to one per key (Spark sorts them for that), so a key
    with many copies never brings them all to one task.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    order = [F.col(c) for c in ARRIVAL_ORDER]
    first = F.min(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)],
                           *[F.col(c).alias(c) for c in carry]))
    return df.groupBy(key_col.alias("_key")).agg(first.alias("_first")).select(
        *[F.col(f"_first.{c}").alias(c) for c in carry]
    )


def prefix_max_before(df: DataFrame, group: str, order: list[str], value: str, bucket: Column,
                      alias: str = "prior_max") -> DataFrame:
    """Largest ``value`` among earlier rows of the same ``group`` (in ``order``).

    A running maximum over one key would put all of a hot key's rows in one
    task.  Instead rows are split into ``bucket``s (a coarse time bucket that
    agrees with ``order``): within a bucket the running maximum is a window
    over (group, bucket); across buckets a per-bucket maximum is aggregated
    first and the prefix over buckets is a window over one row per
    (group, bucket).  The result is exact and no task holds more than one
    bucket of one key.
    """
    df = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = df.groupBy(group, "_bucket").agg(F.max(value).alias("_bmax"))
    across = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior_buckets = per_bucket.select(group, "_bucket", F.max("_bmax").over(across).alias("_pmax"))
    df = df.withColumn("_imax", F.max(value).over(in_bucket))
    out = df.join(prior_buckets, [group, "_bucket"], "left")
    return out.withColumn(alias, F.greatest(F.col("_imax"), F.col("_pmax"))).drop("_bucket", "_imax", "_pmax")
