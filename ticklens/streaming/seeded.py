"""A live volume leaderboard that starts from landed history instead of zero.

A cut-over offset per partition divides the topic: earlier records are totalled
once from the landed table, the stream counts the others.  The totals and the
cut-over are saved with the job, so a restart neither adds the history again
nor moves the cut-over.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklens.functions import messages as M
from ticklens.functions.exact import exact, to_double
from ticklens.operators import records as R
from ticklens.streaming.jobs import _fs, start_running_volume

CUTOVER_SCHEMA = "topic string, partition int, cutover long"
TOTALS_SCHEMA = "symbol string, x_history decimal(38,8)"


def halfway(history: DataFrame) -> DataFrame:
    """The middle of each partition's landed offsets: ``topic, partition, cutover``."""
    return history.groupBy("topic", "partition").agg(F.expr("(min(offset) + max(offset)) div 2").alias("cutover"))


def starting_offsets(cutovers: DataFrame, partitions: dict[str, int]) -> str:
    """``startingOffsets`` of a Kafka source that begins at the cut-overs.

    ``partitions`` says how many partitions each topic has; those without a
    cut-over are read from their beginning.
    """
    at = {(r.topic, r.partition): r.cutover for r in cutovers.toLocalIterator()}
    return json.dumps({topic: {str(p): at.get((topic, p), -2) for p in range(n)} for topic, n in partitions.items()})


def _side(records: DataFrame, cutovers: DataFrame, landed: bool) -> DataFrame:
    # one row per topic partition, however long the history is
    known = F.broadcast(cutovers.withColumnsRenamed({"topic": "_topic", "partition": "_partition"}))
    here = (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
    before = F.coalesce(F.col("offset") < F.col("cutover"), F.lit(False))
    return records.join(known, here, "left").where(before if landed else ~before).select(records.columns)


def _saved(make, path: str, schema: str, spark: SparkSession) -> DataFrame:
    """The table at ``path``, made first unless an earlier run has finished it."""
    done, fs = _fs(spark, f"{path}/_SUCCESS")
    if not fs.exists(done):
        make().write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _history_totals(history: DataFrame, cutovers: DataFrame) -> DataFrame:
    ticks = R.decoded(_side(history, cutovers, True), M.VOLUME_REQUIRED, check_timestamp=False)
    return ticks.groupBy("symbol").agg(F.sum(F.abs(exact(F.col("volume")))).alias("x_history"))


def seeded_board(totals: DataFrame, live: DataFrame) -> DataFrame:
    """Every symbol of either side ranked by its exact sum; one row per symbol, so one task can order them."""
    both = totals.join(live, "symbol", "full").select(
        "symbol", *[F.coalesce(c, F.lit(0).cast("decimal(38,8)")).alias(c) for c in ("x_history", "x_volume")])
    both = both.withColumn("x_sum", (F.col("x_history") + F.col("x_volume")).cast("decimal(38,8)"))
    place = F.row_number().over(Window.orderBy(F.col("x_sum").desc(), F.col("symbol").asc()))
    return both.select(place.alias("rank"), "symbol", to_double(F.col("x_history")).alias("history_volume"),
                       to_double(F.col("x_volume")).alias("live_volume"), to_double(F.col("x_sum")).alias("cum_volume"))


def start_seeded_volume(records: DataFrame, history: DataFrame, board_path: str, quarantine_path: str, checkpoint_root: str,
                        cutovers: DataFrame | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Every trigger replaces the board: rank, symbol, history_volume, live_volume, cum_volume.

    ``records`` may begin before the cut-over, as a landing folder does; what
    the history has counted is left out.  By default the cut-over is halfway.
    """
    spark = history.sparkSession
    saved = _saved(lambda: halfway(history) if cutovers is None else cutovers, f"{checkpoint_root}/cutovers", CUTOVER_SCHEMA, spark)
    totals = _saved(lambda: _history_totals(history, saved), f"{checkpoint_root}/history", TOTALS_SCHEMA, spark)
    fresh = _side(records, saved, False)

    def publish(live: DataFrame) -> None:
        seeded_board(totals, live).write.mode("overwrite").parquet(board_path)

    return [start_running_volume(fresh, quarantine_path, checkpoint_root, publish, trigger)]


def read_board(spark: SparkSession, board_path: str) -> DataFrame:
    return spark.read.schema("rank int, symbol string, history_volume double, live_volume double, cum_volume double").parquet(board_path)
