"""Laws of the window operators on generated ticks."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticklens.operators import windows
from ticklens.plans import history

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "symbol string, event_time timestamp, open double, high double, low double, close double, volume double"

# Generated ticks: a few symbols, prices with at most 8 decimals, times over two hours.
price = st.integers(min_value=1, max_value=10**10).map(lambda c: c / 10**8)
tick = st.tuples(st.sampled_from(["A", "B", "c", "A "]), st.integers(0, 7200), price, price,
                 st.integers(-10**9, 10**9).map(lambda c: c / 100))
ticks = st.lists(tick, min_size=1, max_size=40)


def frame(spark, rows, partitions=1):
    data = [(s, T0 + dt.timedelta(seconds=t), o, None, None, c, v) for s, t, o, c, v in rows]
    return spark.createDataFrame(data, SCHEMA).repartition(partitions)


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ticks, shape=st.sampled_from([(10, 5), (6, 2), (60, 1), (15, 15)]))
def test_pane_rollup_equals_direct_windows(spark, rows, shape):
    length, slide = shape
    df = frame(spark, rows)
    direct = windows.price_totals(df, length, slide).select("window_end", "symbol", "n", "x_open", "x_close")
    rolled = windows.pane_rollup_prices(df, length, slide)
    assert collect(direct, "window_end", "symbol", "n", "x_open", "x_close") == collect(
        rolled.select("window_end", "symbol", F.col("n").cast("long"), "x_open", "x_close"),
        "window_end", "symbol", "n", "x_open", "x_close")
    # Every tick is counted length/slide times.
    assert sum(r[2] for r in collect(direct, "window_end", "symbol", "n")) == len(rows) * (length // slide)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ticks)
def test_order_and_partitioning_change_nothing(spark, rows):
    a = history.moving_avg_close_of(frame(spark, rows, 1))
    b = history.moving_avg_close_of(frame(spark, list(reversed(rows)), 3))
    assert collect(a, "window_end", "symbol", "avg_close", "n") == collect(b, "window_end", "symbol", "avg_close", "n")
    pa = history.top_profit_of(frame(spark, rows, 1))
    pb = history.top_profit_of(frame(spark, list(reversed(rows)), 4))
    assert collect(pa, "window_end", "symbol", "profit") == collect(pb, "window_end", "symbol", "profit")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ticks)
def test_running_volume_never_falls_and_ends_at_the_total(spark, rows):
    run = collect(history.running_volume_of(frame(spark, rows, 2)), "symbol", "window_end", "cum_x_volume")
    by_symbol = {}
    for s, _, c in run:
        by_symbol.setdefault(s, []).append(c)
    for s, cums in by_symbol.items():
        assert cums == sorted(cums)
        total = sum(abs(round(v * 100)) for sym, _, _, _, v in rows if sym == s) / 100
        assert float(cums[-1]) == total
    ends = {e for _, e, _ in run}
    last = max(ends)
    assert all(max(e for sym, e, _ in run if sym == s) == last for s in by_symbol)


def test_means_are_rounded_once(spark):
    from decimal import Decimal
    from fractions import Fraction

    from ticklens.functions.exact import mean_double

    rng = random.Random(7)
    rows = [(Decimal(rng.randrange(1, 10 ** rng.randrange(3, 20))).scaleb(-8), rng.randrange(1, 5000)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "total decimal(38,8), n long")
    for r in df.select("total", "n", mean_double(F.col("total"), F.col("n")).alias("mean")).collect():
        assert r.mean == float(Fraction(r.total) / r.n), (r.total, r.n)


def test_huge_prices_count_and_win(spark):
    rows = [("A", 1.0, 1e21), ("A", 1.0, 3e21), ("B", 1.0, 2.0), ("C", 5e20, 1.0)]
    ticks = spark.createDataFrame([(s, dt.datetime(2024, 1, 1), o, c) for s, o, c in rows],
                                  "symbol string, event_time timestamp, open double, close double")
    means = {r.symbol: r.avg_close for r in history.moving_avg_close_of(ticks).collect()}
    assert means == {"A": 2e21, "B": 2.0, "C": 1.0}
    assert {(r.symbol, r.profit) for r in history.top_profit_of(ticks).collect()} == {("A", 2e21)}
