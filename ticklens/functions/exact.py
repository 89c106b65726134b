"""Exact arithmetic for prices and volumes.

Prices carry at most 8 decimals, so a tick value is represented exactly as
``decimal(36,8)``.  Sums are taken over that type (Spark widens the buffer to
``decimal(38,8)``), which makes totals independent of row order and
partitioning, unlike floating-point sums.  Values whose magnitude reaches
1e28 do not fit and become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TICK_DECIMAL = DecimalType(36, 8)
# Scale used when two exact means are compared (ranking ties).
MEAN_DECIMAL = DecimalType(38, 18)


def is_finite(c: Column) -> Column:
    """True when ``c`` is a non-null, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def exact(c: Column) -> Column:
    """The value as an exact decimal; null when null, non-finite or too large."""
    return F.when(is_finite(c), c.try_cast(TICK_DECIMAL))


def to_double(c: Column) -> Column:
    """An exact decimal rounded to the nearest double."""
    return c.cast("double")


def exact_mean_key(total: Column, n: Column) -> Column:
    """Exact mean as a high-scale decimal, to tell means apart that round to the same double.

    Null for totals of 1e20 and more: order by the rounded mean first.
    """
    return total.try_cast(MEAN_DECIMAL) / n.cast("decimal(20,0)")


def mean_double(total: Column, n: Column) -> Column:
    """Mean of an exact total over ``n`` rows, rounded once to the nearest double.

    The quotient is taken in decimal with more digits than a double has and
    read as text, since both a double division and a scaled-back quotient would
    round a second time.  Totals under 10 get eighteen more decimals and those
    under 1e9 ten.
    """
    rows = n.cast("decimal(10,0)")
    tiny = total.try_cast("decimal(9,8)") * F.lit(10**18).cast("decimal(19,0)") / rows
    small = total.try_cast("decimal(17,8)") * F.lit(10**10).cast("decimal(11,0)") / rows
    large = total.try_cast("decimal(27,8)") / rows
    return F.coalesce(F.concat(tiny.cast("decimal(38,17)"), F.lit("E-18")).cast("double"),
                      F.concat(small.cast("decimal(38,17)"), F.lit("E-10")).cast("double"), large.cast("double"),
                      total.cast("double") / n.cast("double"))
