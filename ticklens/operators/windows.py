"""Windowed totals per symbol: sliding and tumbling windows, minute panes.

Windows are aligned to 1970-01-01 00:00 UTC, half-open ``[start, end)`` and
labelled by ``window_end``.  A sliding window of length L and slide S places
each tick in L/S windows; Spark plans this as an ``Expand`` followed by a
partial (map-side) and a final hash aggregate, so only one row per
(window, symbol, map task) crosses the shuffle.  Skewed symbols therefore do
not concentrate raw ticks in one task.

Totals are exact decimals (see :mod:`ticklens.functions.exact`); output columns
are doubles.  A row "counts" for a measure when its symbol is not null and the
measure's inputs are finite numbers; repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ticklens.functions.exact import exact, is_finite, mean_double, to_double
from ticklens.functions.timeutil import MICROS_PER_MINUTE, bucket_end, minutes

RUNNING_DECIMAL = DecimalType(36, 8)
DEFAULT_LENGTH_MIN = 10
DEFAULT_SLIDE_MIN = 5


def _interval(mins: int) -> str:
    return f"{mins} minutes"


def window_end(time_col: str, length_min: int, slide_min: int | None = None, offset_min: int = 0) -> Column:
    """End of the window(s) holding ``time_col``; sliding windows expand rows.

    ``offset_min`` shifts the alignment from the epoch (Spark's ``startTime``).
    """
    if slide_min is None or slide_min == length_min:
        return bucket_end(F.col(time_col), minutes(length_min), minutes(offset_min % length_min))
    start = _interval(offset_min % slide_min)
    return F.window(time_col, _interval(length_min), _interval(slide_min), start).end


def price_totals(
    ticks: DataFrame,
    length_min: int = DEFAULT_LENGTH_MIN,
    slide_min: int = DEFAULT_SLIDE_MIN,
    time_col: str = "event_time",
    offset_min: int = 0,
) -> DataFrame:
    """Mergeable accumulator per (window_end, symbol) over rows with finite open and close.

    Returns window_end, symbol, n and the exact decimals ``x_open``, ``x_close``
    and ``x_diff`` (sum of close - open, taken per row).
    """
    counted = ticks.where(F.col("symbol").isNotNull() & is_finite(F.col("open")) & is_finite(F.col("close")))
    counted = counted.select(
        window_end(time_col, length_min, slide_min, offset_min).alias("window_end"),
        "symbol",
        exact(F.col("open")).alias("_o"),
        exact(F.col("close")).alias("_c"),
    )
    return counted.groupBy("window_end", "symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_o").alias("x_open"),
        F.sum("_c").alias("x_close"),
        F.sum(F.col("_c") - F.col("_o")).alias("x_diff"),
    )


def measure_totals(
    ticks: DataFrame,
    measure: str,
    length_min: int = DEFAULT_LENGTH_MIN,
    slide_min: int | None = DEFAULT_SLIDE_MIN,
    time_col: str = "event_time",
    absolute: bool = False,
    offset_min: int = 0,
) -> DataFrame:
    """n and exact sum ``x_<measure>`` per (window_end, symbol) over rows with a finite measure."""
    value = exact(F.col(measure))
    if absolute:
        value = F.abs(value)
    counted = ticks.where(F.col("symbol").isNotNull() & is_finite(F.col(measure))).select(
        window_end(time_col, length_min, slide_min, offset_min).alias("window_end"), "symbol", value.alias("_v")
    )
    return counted.groupBy("window_end", "symbol").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_v").alias(f"x_{measure}")
    )


def moving_avg(ticks: DataFrame, measure: str = "close", length_min: int = DEFAULT_LENGTH_MIN,
               slide_min: int = DEFAULT_SLIDE_MIN, time_col: str = "event_time", offset_min: int = 0) -> DataFrame:
    """Mean of ``measure`` per symbol and sliding window: window_end, symbol, avg_<measure>, n."""
    totals = measure_totals(ticks, measure, length_min, slide_min, time_col, offset_min=offset_min)
    return totals.select(
        "window_end", "symbol", mean_double(F.col(f"x_{measure}"), F.col("n")).alias(f"avg_{measure}"), "n"
    )


def window_volume(ticks: DataFrame, length_min: int = DEFAULT_LENGTH_MIN, time_col: str = "event_time",
                  offset_min: int = 0) -> DataFrame:
    """Sum of absolute volumes per symbol and tumbling window: window_end, symbol, x_volume, n."""
    return measure_totals(ticks, "volume", length_min, None, time_col, absolute=True, offset_min=offset_min)


def candles(ticks: DataFrame, length_min: int = DEFAULT_LENGTH_MIN) -> DataFrame:
    """Per symbol and tumbling window: window_end, symbol, open, high, low, close, volume, n.

    ``ticks`` are decoded records.  The first tick by event time, then arrival
    order, gives the opening price and the last one the closing price; volumes
    add up without their sign.
    """
    place = F.struct("event_time", "arrival_time", "partition", "offset", "topic")
    prices = ("open", "high", "low", "close")
    return ticks.groupBy(window_end("event_time", length_min).alias("window_end"), "symbol").agg(
        F.min_by("open", place).alias("open"), F.max(F.greatest(*prices)).alias("high"),
        F.min(F.least(*prices)).alias("low"), F.max_by("close", place).alias("close"),
        to_double(F.sum(F.abs(exact(F.col("volume"))))).alias("volume"), F.count(F.lit(1)).alias("n"))


def minute_panes(ticks: DataFrame, time_col: str = "event_time") -> DataFrame:
    """One-minute partial totals per symbol, for every pane and symbol with any row.

    Returns pane_end, symbol, n_price, x_open, x_close (rows with finite open
    and close), n_volume and x_volume (absolute volume of rows with finite
    volume).  Sums over no rows are 0.
    """
    price_ok = is_finite(F.col("open")) & is_finite(F.col("close"))
    vol_ok = is_finite(F.col("volume"))
    zero = F.lit(0).cast("decimal(36,8)")
    rows = ticks.where(F.col("symbol").isNotNull()).select(
        bucket_end(F.col(time_col), MICROS_PER_MINUTE).alias("pane_end"),
        "symbol",
        price_ok.cast("int").alias("_p"),
        F.when(price_ok, exact(F.col("open"))).alias("_o"),
        F.when(price_ok, exact(F.col("close"))).alias("_c"),
        vol_ok.cast("int").alias("_vn"),
        F.abs(exact(F.col("volume"))).alias("_v"),
    )
    return rows.groupBy("pane_end", "symbol").agg(
        F.sum("_p").cast("long").alias("n_price"),
        F.coalesce(F.sum("_o"), zero).alias("x_open"),
        F.coalesce(F.sum("_c"), zero).alias("x_close"),
        F.sum("_vn").cast("long").alias("n_volume"),
        F.coalesce(F.sum("_v"), zero).alias("x_volume"),
    )


def rollup_panes(panes: DataFrame, length_min: int, slide_min: int,
                 measures: tuple[str, ...] = ("n", "x_open", "x_close")) -> DataFrame:
    """Sliding-window totals from one-minute panes without copying panes per window.

    ``panes`` has pane_end, symbol and additive ``measures``.  Panes are first
    added into slide buckets (the first window end that holds them); each
    window's total is then a difference of running sums over the buckets,
    ``cum(E) - cum(E - L)``, so the work per symbol is proportional to the
    number of output windows, not to L/S times the number of panes.  This
    keeps daily windows sliding every minute cheap.

    Only windows holding at least one pane are returned.
    """
    if length_min % slide_min:
        raise ValueError("the slide must divide the window length")
    ratio = length_min // slide_min
    slide_us = minutes(slide_min)
    span_us = ratio * slide_us
    pane_us = F.unix_micros("pane_end")
    # First window end at or after the pane end, on the slide grid.
    first_end = (pane_us + F.lit(slide_us - 1)) - F.pmod(pane_us + F.lit(slide_us - 1), F.lit(slide_us))
    buckets = panes.groupBy(first_end.alias("_e"), "symbol").agg(*[F.sum(m).alias(m) for m in measures])

    by_symbol = Window.partitionBy("symbol").orderBy("_e")
    prev_e = F.lag("_e").over(by_symbol)
    next_e = F.lead("_e").over(by_symbol)
    buckets = buckets.select(
        "*",
        F.when(prev_e.isNull() | (F.col("_e") - prev_e > F.lit(span_us)), 1).otherwise(0).alias("_new"),
        next_e.alias("_next"),
    )
    buckets = buckets.withColumn("_island", F.sum("_new").over(by_symbol.rowsBetween(Window.unboundedPreceding, 0)))
    # Grid points from this bucket up to the next bucket of the same island, or
    # to the last window end this bucket reaches.
    last_point = F.when(
        F.col("_next").isNotNull() & (F.col("_next") - F.col("_e") <= F.lit(span_us)), F.col("_next") - F.lit(slide_us)
    ).otherwise(F.col("_e") + F.lit(span_us - slide_us))
    grid = buckets.select(
        "symbol", "_island", "_e", *measures,
        F.explode(F.sequence(F.col("_e"), last_point, F.lit(slide_us))).alias("_end"),
    )
    own = F.col("_end") == F.col("_e")
    zero = {m: F.lit(0) for m in measures}
    grid = grid.select(
        "symbol", "_island", "_end",
        *[F.when(own, F.col(m)).otherwise(zero[m]).alias(m) for m in measures],
    )
    # Running sums are narrowed to decimal(36,8) so that subtracting two of them
    # stays at scale 8 (Spark drops scale when a difference exceeds 38 digits).
    kinds = dict(grid.dtypes)

    def narrow(c: Column, m: str) -> Column:
        return c.cast(RUNNING_DECIMAL) if kinds[m].startswith("decimal") else c

    running = Window.partitionBy("symbol").orderBy("_end").rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.select(
        "symbol", "_island", "_end",
        *[narrow(F.col(m), m).alias(m) for m in measures],
        *[narrow(F.sum(m).over(running), m).alias(f"_cum_{m}") for m in measures],
    )
    in_island = Window.partitionBy("symbol", "_island").orderBy("_end")
    out = []
    for m in measures:
        before_island = F.first(F.col(f"_cum_{m}") - F.col(m)).over(in_island)
        lagged = F.lag(f"_cum_{m}", ratio).over(in_island)
        out.append((F.col(f"_cum_{m}") - F.coalesce(lagged, before_island)).alias(m))
    return grid.select(F.timestamp_micros("_end").alias("window_end"), "symbol", *out)


def pane_rollup_prices(ticks: DataFrame, length_min: int = DEFAULT_LENGTH_MIN, slide_min: int = DEFAULT_SLIDE_MIN,
                       time_col: str = "event_time") -> DataFrame:
    """Price totals per sliding window assembled from one-minute panes."""
    panes = minute_panes(ticks, time_col).where(F.col("n_price") > 0).select(
        "pane_end", "symbol", F.col("n_price").alias("n"), "x_open", "x_close"
    )
    return rollup_panes(panes, length_min, slide_min)


def as_doubles(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename exact decimal columns to their double outputs, e.g. {"x_open": "sum_open"}."""
    cols = [to_double(F.col(c)).alias(mapping[c]) if c in mapping else F.col(c) for c in df.columns]
    return df.select(*cols)
