"""Leaders of running totals, found without a row for every idle symbol."""

import random

from pyspark.sql import functions as F

from ticklens.functions.timeutil import MICROS_PER_DAY, MICROS_PER_MINUTE
from ticklens.operators import rankings

STEP = 10 * MICROS_PER_MINUTE


def test_leaders_equal_those_of_all_totals(spark):
    # invented volumes over nine days: symbols go quiet for days, tie and overtake each other
    rng = random.Random(7)
    rows = {(s, rng.randrange(9 * 144)): rng.choice([0, 1, 1, 5, 50]) for s in "ABCDEFGHIJ" for _ in range(rng.choice([1, 4, 40]))}
    per_window = spark.createDataFrame([(s, (at + 1) * STEP, v) for (s, at), v in rows.items()], "symbol string, e long, x long").select(
        F.timestamp_micros("e").alias("window_end"), "symbol", F.col("x").cast("decimal(28,8)").alias("x"))
    everyone = rankings.running_totals(per_window, "x", STEP)
    for k in (1, 3, 20):
        near = rankings.running_totals(per_window, "x", STEP, top=k)
        expected = rankings.rank_within(everyone, "window_end", "cum_x", k)
        got = rankings.rank_within(near, "window_end", "cum_x", k)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_quiet_symbols_make_no_rows(spark):
    # 2 leaders trade every day, 300 symbols only once on the first
    day = F.col("d") * MICROS_PER_DAY + STEP
    leaders = spark.range(2).crossJoin(spark.range(30).toDF("d")).select(
        F.timestamp_micros(day).alias("window_end"), F.concat(F.lit("lead"), "id").alias("symbol"), F.lit(9).cast("decimal(28,8)").alias("x"))
    quiet = spark.range(300).select(F.timestamp_micros(F.lit(STEP)).alias("window_end"), F.concat(F.lit("quiet"), "id").alias("symbol"),
                                    F.lit(1).cast("decimal(28,8)").alias("x"))
    rows = rankings.running_totals(leaders.unionByName(quiet), "x", STEP, top=2)
    assert rows.where("symbol like 'quiet%'").agg(F.max("window_end") < F.timestamp_micros(F.lit(MICROS_PER_DAY + STEP))).first()[0]
