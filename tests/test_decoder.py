"""Message validation and decoding: single cases and whole tables against a plain-Python decoder."""

import os

import pyarrow.parquet as pq
import pytest

from ticklens.functions import messages as M
from tests.reference_decoder import decode

# Made up for the tests: one well-formed message and variations of it.
BASE = ('{"symbol":"QXA","timestamp":"2024-05-17 09:41:00","priceData":'
        '{"close":12.75,"high":13.1,"low":12.4,"open":12.5,"volume":-340.25}}')

CASES = [
    (BASE, None),
    (BASE.replace("12.75", '"2.5"'), None),
    (BASE.replace(',"high":13.1,"low":12.4', ""), None),
    (BASE.replace('"2024-05-17 09:41:00"', "1715938860"), "bad_timestamp"),
    (BASE.replace('"2024-05-17 09:41:00"', '"2024-05-17T09:41:00Z"'), "bad_timestamp"),
    (BASE.replace('"2024-05-17 09:41:00"', '"2024/05/17 09:41:00"'), "bad_timestamp"),
    (BASE.replace('"2024-05-17 09:41:00"', '"2024-02-30 00:00:00"'), "bad_timestamp"),
    (BASE.replace('"timestamp":"2024-05-17 09:41:00",', ""), "bad_timestamp"),
    (BASE.replace('"symbol":"QXA",', ""), "missing_field"),
    (BASE.replace('"symbol":"QXA"', '"symbol":null'), "missing_field"),
    (BASE.replace(',"volume":-340.25', ""), "missing_field"),
    (BASE.replace("-340.25", "null"), "missing_field"),
    ('{"symbol":"QXA","timestamp":"2024-05-17 09:41:00"}', "missing_field"),
    (BASE.replace('"symbol"', '"Symbol"'), "unknown_field"),
    (BASE.replace('"volume"', '"vwap":1,"volume"'), "unknown_field"),
    (BASE[:-1] + ',"venue":"x"}', "unknown_field"),
    (BASE.replace("12.75", '"abc"'), "bad_number"),
    (BASE.replace("12.75", '"NaN"'), "bad_number"),
    (BASE.replace("12.75", '"Infinity"'), "bad_number"),
    (BASE.replace("12.75", "1e400"), "bad_number"),
    (BASE.replace("12.75", "123456789012345678901"), "bad_number"),
    (BASE.replace("12.75", '""'), "bad_number"),
    (BASE.replace("13.1", "true"), "bad_number"),
    (BASE.replace("12.75", "NaN"), "malformed"),
    (BASE[:-5], "malformed"),
    ("{'symbol':'BTC'}", "malformed"),
    ('[{"symbol":"QXA"}]', "malformed"),
    ("null", "malformed"),
    ("", "malformed"),
    ("   ", "malformed"),
    (None, "malformed"),
    (BASE + "}", "malformed"),
    (BASE + "]", "malformed"),
    (BASE + "] junk", "malformed"),
    (BASE + "]," + "[{}", "malformed"),
    (BASE.replace("QXA", "Q]A"), None),
    (BASE.replace("12.75", '"2.5\\n"'), "bad_number"),
    ('{"a":1,"a":2}', "malformed"),
    ("   " + BASE + " " * 3000, None),
    (BASE.replace('"BTC"', '"BTC\\u200b"'), None),
]


def test_single_cases(spark):
    df = spark.createDataFrame([(m,) for m, _ in CASES], "message string")
    got = [r.reason for r in M.classify(df).collect()]
    assert got == [r for _, r in CASES]
    assert [decode(m)[0] for m, _ in CASES] == got


def test_decoded_fields(spark):
    df = spark.createDataFrame([(BASE.replace("12.75", '"2.5"'),), (BASE.replace('"QXA"', '"QXA\\u200b"'),)],
                               "message string")
    rows = M.classify(df).collect()
    assert rows[0].close == 2.5 and rows[0].volume == -340.25 and rows[0].symbol == "QXA"
    assert rows[1].symbol == "QXA\u200b"
    assert rows[0].event_time.isoformat() == "2024-05-17T09:41:00"


def test_required_measures_and_arrival_clock(spark):
    no_volume = BASE.replace(',"volume":-340.25', "")
    no_time = BASE.replace('"timestamp":"2024-05-17 09:41:00",', "")
    df = spark.createDataFrame([(no_volume,), (no_time,)], "message string")
    assert [r.reason for r in M.classify(df, required=M.PRICE_REQUIRED).collect()] == [None, "bad_timestamp"]
    assert [r.reason for r in M.classify(df, required=M.VOLUME_REQUIRED, check_timestamp=False).collect()] == [
        "missing_field", None]


def test_event_time_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(BASE,)], "message string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = M.classify(df).selectExpr("unix_seconds(event_time) AS s").first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert seconds == 1715938860
