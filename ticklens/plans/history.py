"""Queries over the decoded tick history (``price_ticks``).

Q1: mean closing price per symbol over 10-minute windows sliding every 5.
Q2: the symbol with the highest mean close minus mean open per window.
Q3: cumulative absolute traded volume per symbol at every 10-minute interval,
top 4 per interval.

Each function takes the Spark session and the folder holding the tables, and
returns a lazy DataFrame.  Window length, slide and k are parameters with the
defaults above.  Symbols are compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.functions.exact import exact_mean_key, is_finite, mean_double, to_double
from ticklens.functions.timeutil import minutes
from ticklens.operators import rankings, windows
from ticklens.session import materialize
from ticklens.sources.tables import price_ticks

L, S = windows.DEFAULT_LENGTH_MIN, windows.DEFAULT_SLIDE_MIN
TOP_K = 4


# ---------------------------------------------------------------- operators on a tick DataFrame

def moving_avg_close_of(ticks: DataFrame, length_min: int = L, slide_min: int = S,
                        time_col: str = "event_time", offset_min: int = 0) -> DataFrame:
    return windows.moving_avg(ticks, "close", length_min, slide_min, time_col, offset_min)


def window_profit_of(ticks: DataFrame, length_min: int = L, slide_min: int = S,
                     time_col: str = "event_time", offset_min: int = 0) -> DataFrame:
    """window_end, symbol, profit (mean close - mean open), n, plus the exact ``_key``."""
    totals = windows.price_totals(ticks, length_min, slide_min, time_col, offset_min)
    return totals.select(
        "window_end", "symbol",
        mean_double(F.col("x_diff"), F.col("n")).alias("profit"),
        "n",
        exact_mean_key(F.col("x_diff"), F.col("n")).alias("_key"),
    )


def top_profit_of(ticks: DataFrame, length_min: int = L, slide_min: int = S,
                  time_col: str = "event_time", offset_min: int = 0) -> DataFrame:
    profits = window_profit_of(ticks, length_min, slide_min, time_col, offset_min)
    return rankings.best_per_group(profits, "window_end", ["profit", "_key"], ["profit"]).select("window_end", "symbol", "profit")


def running_volume_of(ticks: DataFrame, length_min: int = L, time_col: str = "event_time",
                      offset_min: int = 0, top: int | None = None) -> DataFrame:
    """window_end, symbol, exact x_volume and cum_x_volume, idle intervals carried forward.

    With ``top``, rows that cannot be among that many leaders of their interval may be missing.
    """
    per_window = windows.window_volume(ticks, length_min, time_col, offset_min).select(
        "window_end", "symbol", "x_volume")
    return rankings.running_totals(per_window, "x_volume", minutes(length_min), top=top)


def volume_ranking_of(ticks: DataFrame, length_min: int = L, k: int | None = None,
                      time_col: str = "event_time") -> DataFrame:
    ranked = rankings.rank_within(running_volume_of(ticks, length_min, time_col, top=k), "window_end", "cum_x_volume", k)
    return ranked.select("window_end", "rank", "symbol", to_double(F.col("cum_x_volume")).alias("cum_volume"))


# ---------------------------------------------------------------- queries on the history table

def moving_avg_close(spark: SparkSession, folder: str, length_min: int = L, slide_min: int = S) -> DataFrame:
    """Q1: window_end, symbol, avg_close, n over rows with a symbol and a finite close."""
    return moving_avg_close_of(price_ticks(spark, folder), length_min, slide_min)


def moving_avg_open(spark: SparkSession, folder: str, length_min: int = L, slide_min: int = S) -> DataFrame:
    """Mean opening price: window_end, symbol, avg_open, n."""
    return windows.moving_avg(price_ticks(spark, folder), "open", length_min, slide_min)


def window_price_totals(spark: SparkSession, folder: str, length_min: int = L, slide_min: int = S) -> DataFrame:
    """The mergeable accumulator: window_end, symbol, n, sum_open, sum_close."""
    totals = windows.price_totals(price_ticks(spark, folder), length_min, slide_min)
    return totals.select("window_end", "symbol", "n", to_double(F.col("x_open")).alias("sum_open"),
                         to_double(F.col("x_close")).alias("sum_close"))


def window_profit(spark: SparkSession, folder: str, length_min: int = L, slide_min: int = S) -> DataFrame:
    """Profit of every symbol in every sliding window: window_end, symbol, profit, n."""
    return window_profit_of(price_ticks(spark, folder), length_min, slide_min).drop("_key")


def top_profit(spark: SparkSession, folder: str, length_min: int = L, slide_min: int = S) -> DataFrame:
    """Q2: per window, the symbol with the highest profit (ties to the smaller symbol)."""
    return top_profit_of(price_ticks(spark, folder), length_min, slide_min)


def profit_ranking(spark: SparkSession, folder: str, length_min: int = L, slide_min: int = S) -> DataFrame:
    """All symbols of each window ranked by profit: window_end, rank, symbol, profit."""
    profits = window_profit_of(price_ticks(spark, folder), length_min, slide_min)
    ranked = rankings.rank_within(profits, "window_end", ["profit", "_key"])
    return ranked.select("window_end", "rank", "symbol", "profit")


def profit_win_counts(spark: SparkSession, folder: str, length_min: int = L, slide_min: int = S) -> DataFrame:
    """How often each symbol won Q2: symbol, wins, first_win, last_win."""
    winners = top_profit(spark, folder, length_min, slide_min)
    return winners.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("wins"), F.min("window_end").alias("first_win"), F.max("window_end").alias("last_win")
    )


def window_volume(spark: SparkSession, folder: str, length_min: int = L) -> DataFrame:
    """Absolute volume per symbol and tumbling window: window_end, symbol, volume, n."""
    vol = windows.window_volume(price_ticks(spark, folder), length_min)
    return vol.select("window_end", "symbol", to_double(F.col("x_volume")).alias("volume"), "n")


def window_top_volume(spark: SparkSession, folder: str, length_min: int = L, k: int = TOP_K) -> DataFrame:
    """Per window alone, the k symbols with the largest absolute volume."""
    vol = windows.window_volume(price_ticks(spark, folder), length_min)
    ranked = rankings.rank_within(vol, "window_end", "x_volume", k)
    return ranked.select("window_end", "rank", "symbol", to_double(F.col("x_volume")).alias("volume"))


def running_volume(spark: SparkSession, folder: str, length_min: int = L) -> DataFrame:
    """Per symbol and interval: window volume and running total, idle intervals included."""
    run = running_volume_of(price_ticks(spark, folder), length_min)
    return run.select("window_end", "symbol", to_double(F.col("x_volume")).alias("volume"),
                      to_double(F.col("cum_x_volume")).alias("cum_volume"))


def volume_ranking(spark: SparkSession, folder: str, length_min: int = L) -> DataFrame:
    """Every symbol ranked by cumulative volume at every interval."""
    return volume_ranking_of(price_ticks(spark, folder), length_min)


def top_volume(spark: SparkSession, folder: str, length_min: int = L, k: int = TOP_K) -> DataFrame:
    """Q3: the k symbols with the largest cumulative absolute volume at every interval."""
    return volume_ranking_of(price_ticks(spark, folder), length_min, k)


def volume_pick(spark: SparkSession, folder: str, length_min: int = L) -> DataFrame:
    """The cumulative-volume leader at every interval: window_end, symbol, cum_volume."""
    run = running_volume_of(price_ticks(spark, folder), length_min, top=1)
    best = rankings.best_per_group(run, "window_end", "cum_x_volume", ["cum_x_volume"])
    return best.select("window_end", "symbol", to_double(F.col("cum_x_volume")).alias("cum_volume"))


def volume_leader_changes(spark: SparkSession, folder: str, length_min: int = L) -> DataFrame:
    """Intervals where the cumulative-volume leader changes: previous and new leader.

    Every interval from the first to the last has a leader, so the previous
    leader is found by an equi-join on ``window_end - length``; no global
    ordering of the series is needed.
    """
    leaders = materialize(volume_pick(spark, folder, length_min))
    step = minutes(length_min)
    previous = leaders.select(
        F.timestamp_micros(F.unix_micros("window_end") + F.lit(step)).alias("window_end"),
        F.col("symbol").alias("previous_symbol"),
    )
    changes = leaders.join(previous, "window_end").where(F.col("previous_symbol") != F.col("symbol"))
    return changes.select("window_end", "previous_symbol", "symbol", "cum_volume")


def backtest_picks(spark: SparkSession, folder: str, length_min: int = L, slide_min: int = S) -> DataFrame:
    """How the price of each picked symbol moved: rule, window_end, symbol, entry_price, exit_price, growth.

    The rules are the winner by profit (``profit``) and the leader in cumulative
    volume (``volume``).  Prices are mean closes of the pick's window and of the
    next window that shares no tick with it; they are null where the symbol did
    not trade.
    """
    picks = top_profit(spark, folder, length_min, slide_min).select(F.lit("profit").alias("rule"), "window_end", "symbol").unionByName(
        volume_pick(spark, folder, length_min).select(F.lit("volume").alias("rule"), "window_end", "symbol"))
    # one row per window and symbol, read for both prices
    prices = materialize(moving_avg_close(spark, folder, length_min, slide_min).select("window_end", "symbol", "avg_close"))
    entry = prices.withColumnRenamed("avg_close", "entry_price")
    exit_ = prices.select(F.timestamp_micros(F.unix_micros("window_end") - F.lit(minutes(length_min))).alias("window_end"),
                          "symbol", F.col("avg_close").alias("exit_price"))
    return picks.join(entry, ["window_end", "symbol"], "left").join(exit_, ["window_end", "symbol"], "left").select(
        "rule", "window_end", "symbol", "entry_price", "exit_price",
        F.when(F.col("entry_price") != 0, F.col("exit_price") / F.col("entry_price")).alias("growth"))


def quiet_symbols(spark: SparkSession, folder: str, length_min: int = L, slide_min: int = S) -> DataFrame:
    """Symbols with counted rows in the window ending W - slide but none in the window ending W.

    W runs over window ends up to the last one with counted rows.  Because the
    symbol has no tick in [W - length, W), its latest counted tick before W is
    the latest one of the window ending W - slide, so ``last_seen`` comes from
    that window's maximum event_time.
    """
    counted = price_ticks(spark, folder).where(F.col("symbol").isNotNull() & is_finite(F.col("close")))
    per_window = materialize(counted.groupBy(
        windows.window_end("event_time", length_min, slide_min).alias("window_end"), "symbol").agg(
        F.max("event_time").alias("last_seen")))
    last = per_window.agg(F.max("window_end").alias("_last"))
    shifted = per_window.select(
        F.timestamp_micros(F.unix_micros("window_end") + F.lit(minutes(slide_min))).alias("window_end"),
        "symbol", "last_seen",
    )
    quiet = shifted.join(per_window.select("window_end", "symbol"), ["window_end", "symbol"], "left_anti")
    # ``last`` is a single row: a proven-size broadcast.
    return quiet.crossJoin(F.broadcast(last)).where(F.col("window_end") <= F.col("_last")).drop("_last")


def minute_panes(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute partial totals per symbol: price and volume counts and exact sums."""
    panes = windows.minute_panes(price_ticks(spark, folder))
    return windows.as_doubles(panes, {"x_open": "sum_open", "x_close": "sum_close", "x_volume": "abs_volume"})


def pane_rollup(spark: SparkSession, folder: str, length_min: int = L, slide_min: int = S) -> DataFrame:
    """Sliding-window price totals assembled from one-minute panes (any L/S ratio)."""
    totals = windows.pane_rollup_prices(price_ticks(spark, folder), length_min, slide_min)
    return windows.as_doubles(totals, {"x_open": "sum_open", "x_close": "sum_close"}).select(
        "window_end", "symbol", F.col("n").cast("long").alias("n"), "sum_open", "sum_close")


def history_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows stored more than once (all seven columns equal, nulls equal), with their count."""
    cols = ["symbol", "event_time", "open", "high", "low", "close", "volume"]
    counts = price_ticks(spark, folder).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def report_moving_avg(spark: SparkSession, folder: str, length_min: int = L, slide_min: int = S) -> DataFrame:
    """Q1 report lines: window_end, position, line."""
    from ticklens.operators.reports import moving_avg_lines

    return moving_avg_lines(moving_avg_close(spark, folder, length_min, slide_min))


def report_top_profit(spark: SparkSession, folder: str, length_min: int = L, slide_min: int = S) -> DataFrame:
    """Q2 report block per window: window_end, report."""
    from ticklens.operators.reports import top_profit_report

    return top_profit_report(top_profit(spark, folder, length_min, slide_min))


def report_top_volume(spark: SparkSession, folder: str, length_min: int = L, k: int = TOP_K) -> DataFrame:
    """Q3 report lines: window_end, rank, line."""
    from ticklens.operators.reports import top_volume_lines

    return top_volume_lines(top_volume(spark, folder, length_min, k))
