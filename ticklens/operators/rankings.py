"""Rankings, top-k and running totals over windowed results.

Rankings are always taken after aggregation, so a window's partition holds at
most one row per symbol.  Ties are broken by symbol in code-point order (Spark
compares strings by UTF-8 bytes, which orders code points the same way).
Comparisons use exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.timeutil import MICROS_PER_DAY
from ticklens.session import materialize


def rank_within(df: DataFrame, group: str, key: str | list[str], k: int | None = None, tie: str = "symbol") -> DataFrame:
    """Add ``rank`` (1, 2, ... without gaps) within ``group`` by ``key`` (one or more columns) descending.

    With ``k`` only ranks 1..k are kept; Spark then plans a partial
    ``WindowGroupLimit`` before the shuffle, so each map task ships at most k
    rows per group.
    """
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(group).orderBy(*[F.col(c).desc() for c in keys], F.col(tie).asc())
    out = df.withColumn("rank", F.row_number().over(w))
    if k is not None:
        out = out.where(F.col("rank") <= k)
    return out


def best_per_group(df: DataFrame, group: str, key: str | list[str], carry: list[str], tie: str = "symbol") -> DataFrame:
    """The row with the largest ``key`` (one or more columns) per ``group`` (ties to the smaller ``tie``).

    An aggregate of ``min(struct(-key, tie, ...))``: each task reduces its rows
    to one per group before the shuffle, which a window function would not do.
    """
    keys = [key] if isinstance(key, str) else key
    best = F.min(F.struct(*[(-F.col(c)).alias(f"_k{i}") for i, c in enumerate(keys)], F.col(tie).alias("_t"), *[F.col(c).alias(c) for c in carry]))
    out = df.groupBy(group).agg(best.alias("_best"))
    return out.select(group, F.col("_best._t").alias(tie), *[F.col(f"_best.{c}").alias(c) for c in carry])


def running_totals(
    per_window: DataFrame,
    measure: str,
    step_us: int,
    until: Column | None = None,
    top: int | None = None,
) -> DataFrame:
    """Carry a per-symbol running total across every interval, idle ones included.

    ``per_window`` has window_end, symbol and an additive exact ``measure``.
    Output: one row per symbol and window_end from the symbol's first window to
    ``until`` (default: the last window_end of any symbol), with ``measure``
    (0 where the symbol was idle) and ``cum_<measure>``.

    The running sum is taken once per observed window (one window-function
    pass partitioned by symbol, whose rows are already aggregated per window),
    then each row is copied forward with ``explode(sequence(...))`` until the
    symbol's next observed window; no join is needed to fill the gaps.

    With ``top``, for a ``measure`` that is never negative, rows that cannot be
    among the ``top`` largest totals of their interval are left out before they
    are copied forward, so idle symbols far from the top cost nothing.
    """
    total = f"cum_{measure}"
    by_symbol = Window.partitionBy("symbol").orderBy("window_end")
    # Aggregated rows (symbols x intervals traded in) feed several branches; write them once.
    runs = materialize(per_window.select(
        "symbol",
        F.unix_micros("window_end").alias("_end"),
        F.col(measure),
        F.sum(measure).over(by_symbol.rowsBetween(Window.unboundedPreceding, 0)).alias(total),
        F.unix_micros(F.lead("window_end").over(by_symbol)).alias("_next"),
    ))
    if until is None:
        last = runs.agg(F.max("_end").alias("_last"))
    else:
        last = per_window.sparkSession.range(1).select(F.unix_micros(until).alias("_last"))
    # One row with the last interval end: a proven-size broadcast.
    df = runs.crossJoin(F.broadcast(last)).where(F.col("_end") <= F.col("_last")).select(
        "symbol", measure, total, "_end", F.col("_end").alias("_from"),
        F.least(F.coalesce(F.col("_next") - F.lit(step_us), F.col("_last")), F.col("_last")).alias("_to"))
    if top is not None:
        df = _near_the_top(df, total, _daily_floors(runs, total, top), step_us)
    df = df.withColumn("_at", F.explode(F.sequence("_from", "_to", F.lit(step_us))))
    zero = F.lit(0).cast(per_window.schema[measure].dataType)
    return df.select(
        F.timestamp_micros("_at").alias("window_end"),
        "symbol",
        F.when(F.col("_at") == F.col("_end"), F.col(measure)).otherwise(zero).alias(measure),
        total,
    )


def _day(micros: Column) -> Column:
    return F.floor(micros / F.lit(MICROS_PER_DAY)).alias("_day")


def _daily_floors(runs: DataFrame, total: str, k: int) -> DataFrame:
    """Per day a total that ``k`` symbols had reached before it began: ``_day, _floor``.

    Totals never fall, so the k-th largest of any interval of the day is at
    least this.  Only symbols that traded on a day are compared for it; the
    last window therefore sees one row per day.
    """
    reached = runs.groupBy(_day(F.col("_end")), "symbol").agg(F.max(total).alias("_reached"))
    kth = rank_within(reached, "_day", "_reached", k).groupBy("_day").agg(
        F.max(F.when(F.col("rank") == k, F.col("_reached"))).alias("_reached"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    return kth.select("_day", F.max("_reached").over(earlier).alias("_floor"))


def _near_the_top(runs: DataFrame, total: str, floors: DataFrame, step_us: int) -> DataFrame:
    """The parts of ``runs``, cut by day, whose total reaches the floor of the day."""
    def reaching(rows: DataFrame) -> DataFrame:
        # a day without a floor, such as the first, keeps all its rows
        return rows.join(floors, "_day", "left").where(F.col("_floor").isNull() | (F.col(total) >= F.col("_floor"))).drop("_floor")

    # most runs end here, before they are spread over the days they last
    near = reaching(runs.withColumn("_day", _day(F.col("_from")))).drop("_day")
    days = near.withColumn("_day", F.explode(F.sequence(_day(F.col("_from")), _day(F.col("_to")))))
    # interval ends of a day: the first multiple of the step after _from that is no earlier than midnight
    midnight = F.col("_day") * F.lit(MICROS_PER_DAY)
    skipped = F.greatest(F.ceil((midnight - F.col("_from")) / F.lit(step_us)), F.lit(0))
    cut = reaching(days).withColumn("_to", F.least(F.col("_to"), midnight + F.lit(MICROS_PER_DAY - 1))).withColumn(
        "_from", F.col("_from") + skipped * F.lit(step_us))
    return cut.where(F.col("_from") <= F.col("_to")).drop("_day")
