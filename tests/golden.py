"""Small hand-made tick sets shared by the tests (invented prices, not market data)."""

from __future__ import annotations

import datetime as dt
import json

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made up for the tests: ten ticks on 2024-01-01 covering window boundaries,
# ties, negative profit and volume, an idle symbol and an empty interval.
GOLDEN = [
    ("00:00:00", "BTC", 100, 104, -10),
    ("00:01:00", "ETH", 50, 51, 30),
    ("00:04:59", "BTC", 104, 106, 20),
    ("00:05:00", "ETH", 51, 58, -5),
    ("00:06:00", "LTC", 20, 19, 8),
    ("00:07:00", "XRP", 2, 6, 8),
    ("00:09:00", "ADA", 1, 1, 1),
    ("00:10:00", "BTC", 106, 105, -40),
    ("00:16:00", "LTC", 19, 17, 50),
    ("00:31:00", "BTC", 105, 104, 2),
]

PRICE_SCHEMA = ("symbol string, event_time timestamp, open double, high double, low double, "
                "close double, volume double")


def utc(hms: str) -> dt.datetime:
    """A time on 2024-01-01 as an aware UTC datetime, for building input rows."""
    h, m, s = (int(x) for x in hms.split(":"))
    return T0 + dt.timedelta(hours=h, minutes=m, seconds=s)


def at(hms: str) -> dt.datetime:
    """A time on 2024-01-01 as Spark returns it under a UTC session (naive)."""
    return utc(hms).replace(tzinfo=None)


def price_rows(ticks=GOLDEN):
    return [(s, utc(t), float(o), float(max(o, c)), float(min(o, c)), float(c), float(v)) for t, s, o, c, v in ticks]


def message(t: str, sym: str, o, c, v) -> str:
    return json.dumps({"symbol": sym, "timestamp": "2024-01-01 " + t,
                       "priceData": {"close": c, "high": max(o, c), "low": min(o, c), "open": o, "volume": v}})


def write_history(spark, folder: str, ticks=GOLDEN) -> str:
    spark.createDataFrame(price_rows(ticks), PRICE_SCHEMA).coalesce(1).write.parquet(f"{folder}/price_ticks.parquet")
    return folder
