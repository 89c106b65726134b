"""Time bucketing that does not depend on the session time zone.

All windows are aligned to 1970-01-01 00:00 UTC and are half-open
``[start, end)``.  Arithmetic is done on epoch microseconds, so a session set
to any time zone yields the same buckets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_micros(ts: Column, step_micros: int, offset_micros: int = 0) -> Column:
    """Epoch microseconds of the start of the ``step_micros`` bucket holding ``ts``.

    Buckets start at multiples of the step after ``offset_micros`` past the epoch.
    """
    us = F.unix_micros(ts)
    return us - F.pmod(us - F.lit(offset_micros), F.lit(step_micros))


def floor_time(ts: Column, step_micros: int) -> Column:
    """``ts`` truncated to a multiple of ``step_micros`` since the epoch."""
    return F.timestamp_micros(floor_micros(ts, step_micros))


def bucket_end(ts: Column, step_micros: int, offset_micros: int = 0) -> Column:
    """End of the half-open bucket of width ``step_micros`` that holds ``ts``."""
    return F.timestamp_micros(floor_micros(ts, step_micros, offset_micros) + F.lit(step_micros))


def utc_hour(ts: Column) -> Column:
    return floor_time(ts, MICROS_PER_HOUR)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def minutes(n: int) -> int:
    return n * MICROS_PER_MINUTE
