"""Classic live mode: the three analyses on the arrival clock, as first deployed.

In classic mode the jobs run on one-minute batches of *arrival* time starting
when the job starts, never read the tick's own timestamp, and keep every
symbol ever seen in their window state:

* Q1 and Q2 slide a 10-minute window every 5 minutes, aligned to the job
  start (the first window covers only 5 minutes).  A symbol that went quiet
  stays in the window with count 0, so its mean is NaN; in Q2, NaN sorts
  above every number and an idle symbol wins.
* Q3 adds each 10-minute window's absolute volume to a running total per
  symbol that never expires, and ranks the totals; idle symbols keep their
  total.

Here the job start is the minute of the first record's arrival.  Results are
in one long table: ``analysis`` (``moving_avg_close``, ``top_profit`` or
``top_volume``), ``window_end``, ``rank`` (null for Q1), ``symbol``, ``value``
(mean close, profit or running volume) and ``n`` (ticks in the window; null
for Q3).  Ties, unordered in classic mode, go to the smaller symbol here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklens.functions import messages as M
from ticklens.functions.exact import exact, to_double
from ticklens.functions.timeutil import MICROS_PER_MINUTE, minutes
from ticklens.operators import rankings, records as R
from ticklens.plans import history as H
from ticklens.session import materialize
from ticklens.sources.tables import read_table, tick_messages

ANALYSES = ("moving_avg_close", "top_profit", "top_volume")
OUTPUT = ["analysis", "window_end", "rank", "symbol", "value", "n"]
NAN = float("nan")


def _job_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted ticks on the arrival clock with ``_start``, the job start (first arrival minute).

    The topic is decoded once with no measure required and written to the
    checkpoint folder; each analysis then keeps the ticks carrying its
    measures, which accepts exactly the records that validation with those
    measures required would accept.  The start comes from the arrival column
    alone, a narrow scan.
    """
    raw = read_table(spark, folder, "tick_messages")
    start = raw.agg(F.min(F.unix_micros("timestamp")).alias("_t")).select(
        (F.col("_t") - F.pmod(F.col("_t"), F.lit(MICROS_PER_MINUTE))).alias("_start"))
    ticks = R.decoded(tick_messages(spark, folder), required=(), check_timestamp=False).select(
        "symbol", "arrival_time", "open", "close", "volume")
    # One row: a proven-size broadcast.
    return materialize(ticks.crossJoin(F.broadcast(start)))


def _with_measures(ticks: DataFrame, required) -> DataFrame:
    cond = F.lit(True)
    for m in required:
        cond = cond & F.col(m).isNotNull()
    return ticks.where(cond)


def _slot_end(step_us: int, extra_steps: int = 0):
    rel = F.unix_micros("arrival_time") - F.col("_start")
    return F.col("_start") + (F.floor(rel / F.lit(step_us)) + 1 + extra_steps) * F.lit(step_us)


def _carry_idle(per_window: DataFrame, step_us: int, measures: list[str]) -> DataFrame:
    """Rows for every symbol at every window end from its first one to the last; idle ones get 0."""
    by_symbol = Window.partitionBy("symbol").orderBy("_end")
    per_window = materialize(per_window)
    last = per_window.agg(F.max("_end").alias("_last"))
    df = per_window.select("symbol", "_end", *measures, F.lead("_end").over(by_symbol).alias("_next"))
    df = df.crossJoin(F.broadcast(last))
    fill_to = F.coalesce(F.col("_next") - F.lit(step_us), F.col("_last"))
    df = df.select("symbol", "_end", *measures,
                   F.explode(F.sequence(F.col("_end"), fill_to, F.lit(step_us))).alias("_at"))
    own = F.col("_at") == F.col("_end")
    return df.select(F.col("_at").alias("_end"), "symbol",
                     *[F.when(own, F.col(m)).otherwise(F.lit(0)).alias(m) for m in measures])


def _price_windows(ticks: DataFrame, length_min: int, slide_min: int) -> DataFrame:
    ticks = _with_measures(ticks, M.PRICE_REQUIRED)
    slide_us, ratio = minutes(slide_min), length_min // slide_min
    ends = F.explode(F.array(*[_slot_end(slide_us, k) for k in range(ratio)]))
    rows = ticks.select("symbol", ends.alias("_end"), exact(F.col("open")).alias("_o"), exact(F.col("close")).alias("_c"))
    per = rows.groupBy("_end", "symbol").agg(F.count(F.lit(1)).alias("n"), F.sum("_o").alias("x_open"),
                                              F.sum("_c").alias("x_close"))
    per = per.select("_end", "symbol", "n", to_double(F.col("x_open")).alias("s_open"),
                     to_double(F.col("x_close")).alias("s_close"))
    return _carry_idle(per, slide_us, ["n", "s_open", "s_close"])


def _mean(total: str, n: str = "n"):
    return F.when(F.col(n) > 0, F.col(total) / F.col(n)).otherwise(F.lit(NAN))


def parity_moving_avg_close(w: DataFrame) -> DataFrame:
    return w.select(F.lit("moving_avg_close").alias("analysis"), F.timestamp_micros("_end").alias("window_end"),
                    F.lit(None).cast("int").alias("rank"), "symbol", _mean("s_close").alias("value"),
                    F.col("n").cast("long").alias("n"))


def parity_top_profit(w: DataFrame) -> DataFrame:
    profits = w.select("_end", "symbol", (_mean("s_close") - _mean("s_open")).alias("value"), "n")
    # Spark orders NaN above every number, as the classic sort does.
    best = rankings.rank_within(profits, "_end", "value", k=1)
    return best.select(F.lit("top_profit").alias("analysis"), F.timestamp_micros("_end").alias("window_end"),
                       F.col("rank").cast("int").alias("rank"), "symbol", "value", F.col("n").cast("long").alias("n"))


def parity_top_volume(ticks: DataFrame, length_min: int = 10, k: int = 4) -> DataFrame:
    ticks = _with_measures(ticks, M.VOLUME_REQUIRED)
    step = minutes(length_min)
    per = ticks.groupBy(_slot_end(step).alias("_end"), "symbol").agg(
        F.sum(F.abs(exact(F.col("volume")))).alias("x_volume"))
    run = rankings.running_totals(per.select(F.timestamp_micros("_end").alias("window_end"), "symbol", "x_volume"),
                                  "x_volume", step)
    ranked = rankings.rank_within(run, "window_end", "cum_x_volume", k)
    return ranked.select(F.lit("top_volume").alias("analysis"), "window_end", F.col("rank").cast("int").alias("rank"),
                         "symbol", to_double(F.col("cum_x_volume")).alias("value"), F.lit(None).cast("long").alias("n"))


def live_parity_analysis(spark: SparkSession, folder: str, analysis: str | None = None) -> DataFrame:
    """One analysis by name, or all three in one long table (the default)."""
    names = [analysis] if analysis else list(ANALYSES)
    ticks = _job_clock(spark, folder)
    # both price analyses read the same windows
    prices = _price_windows(ticks, H.L, H.S) if {"moving_avg_close", "top_profit"} & set(names) else None
    parts = {
        "moving_avg_close": lambda: parity_moving_avg_close(prices),
        "top_profit": lambda: parity_top_profit(prices),
        "top_volume": lambda: parity_top_volume(ticks),
    }
    out = None
    for name in names:
        df = parts[name]().select(*OUTPUT)
        out = df if out is None else out.unionByName(df)
    return out
