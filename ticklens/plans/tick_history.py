"""One clean tick history from the price topic and from landed files.

Every accepted record or line is a sighting of a tick.  Sightings are kept
under their place in the topic or file, so loading one again adds nothing;
the history of the dates they touch is then built anew from all sightings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.functions.text import canonical_symbol
from ticklens.functions.timeutil import utc_date
from ticklens.operators import records as R
from ticklens.plans.landing import decoded_lines, write_line_quarantine, write_quarantine
from ticklens.session import materialize, new_work_path, read_like
from ticklens.sources.tables import replay_lines, tick_messages
from ticklens.sources.versioned import read_versioned, replace_days

PLACE = ["source", "place", "position"]
HISTORY_SCHEMA = ("symbol string, event_time timestamp, open double, high double, low double, close double, volume double, "
                  "topic_copies long, file_copies long, first_seen timestamp")


def record_sightings(accepted: DataFrame) -> DataFrame:
    """Accepted records of the topic as sightings."""
    return accepted.select(F.lit("topic").alias("source"), F.concat_ws("/", "topic", "partition").alias("place"),
                           F.col("offset").alias("position"), F.col("arrival_time").alias("seen"), *R.TICK_COLUMNS)


def line_sightings(accepted: DataFrame) -> DataFrame:
    """Accepted lines of landed files as sightings."""
    return accepted.select(F.lit("file").alias("source"), F.col("file_name").alias("place"),
                           F.col("line_no").cast("long").alias("position"), F.col("landed_at").alias("seen"), *R.TICK_COLUMNS)


def one_spelling(ticks: DataFrame) -> DataFrame:
    """``ticks`` with canonical symbols; Python sees each distinct spelling once."""
    spellings = materialize(ticks.select("symbol").distinct()).withColumn("canonical", canonical_symbol(F.col("symbol")))
    return ticks.join(spellings, "symbol").withColumn("symbol", F.col("canonical")).select(ticks.columns)


def merged_sightings(sightings: DataFrame) -> DataFrame:
    """One row per tick, equal in all seven values, with how often and when it was first seen."""
    def copies(source: str) -> F.Column:
        return F.count_if(F.col("source") == source)

    return sightings.groupBy(*R.TICK_COLUMNS).agg(
        copies("topic").alias("topic_copies"), copies("file").alias("file_copies"), F.min("seen").alias("first_seen"))


def add_to_history(sightings: DataFrame, root: str) -> None:
    """Add sightings that are not known yet, and rebuild the history of their dates.

    ``root`` holds the ``sightings`` by event date and the ``history``.  The
    dates of the batch are rebuilt even if all its sightings are known, so a
    run that failed between the two steps is completed by its rerun.
    """
    spark = sightings.sparkSession
    batch = materialize(one_spelling(sightings.distinct()).withColumn("event_date", utc_date(F.col("event_time"))))
    days = [row[0] for row in batch.select("event_date").distinct().toLocalIterator()]
    if not days:
        return
    log = f"{root}/sightings"
    # an empty append makes the folder, so the first batch is read like any other
    batch.limit(0).write.mode("append").partitionBy("event_date").parquet(log)
    known = read_like(batch, log).where(F.col("event_date").isin(days))
    new = batch.join(known.select("event_date", *PLACE), ["event_date", *PLACE], "left_anti")
    new.select(batch.columns).write.mode("append").partitionBy("event_date").parquet(log)
    touched = read_like(batch, log).where(F.col("event_date").isin(days))
    replace_days(merged_sightings(touched), f"{root}/history", "event_time")


def read_tick_history(spark: SparkSession, root: str) -> DataFrame:
    return read_versioned(spark, f"{root}/history", HISTORY_SCHEMA)


def build_tick_history_to(spark: SparkSession, messages: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Load records and lines into the history below ``root``; rejected ones go to quarantine with their reason."""
    records = materialize(R.classified(messages))
    decoded = materialize(decoded_lines(lines))
    write_quarantine(records, f"{root}/rejected_records")
    write_line_quarantine(decoded, f"{root}/rejected_lines")
    accepted = F.col("reason").isNull()
    add_to_history(record_sightings(records.where(accepted)).unionByName(line_sightings(decoded.where(accepted))), root)
    return read_tick_history(spark, root)


def build_tick_history(spark: SparkSession, folder: str) -> DataFrame:
    """The tick history of the whole topic and all landed files, in a fresh table below the work folder."""
    return build_tick_history_to(spark, tick_messages(spark, folder), replay_lines(spark, folder), new_work_path(spark, "tick_history"))
