"""Validation and decoding of JSON price messages as Spark column expressions.

A message looks like::

    {"symbol": "BTC", "timestamp": "2024-05-17 09:41:00",
     "priceData": {"close": 12.75, "high": 13.1, "low": 12.4,
                   "open": 12.5, "volume": -340.25}}

Parsing uses Spark's strict variant parser (``try_parse_json``), which rejects
single quotes, bare ``NaN`` tokens, leading zeros and duplicate keys.  The text
is parsed wrapped in ``[...]`` so that trailing content after the object also
counts as invalid JSON.  Everything stays inside JVM expressions.

A rejected message gets the first reason that applies, in this order:

* ``malformed``: null, empty or blank text, invalid JSON, or not an object;
* ``unknown_field``: a key other than the known ones, at either level
  (case-sensitive);
* ``bad_number``: a present, non-null price field that is neither a JSON number
  nor a string holding one, or is not finite, or has magnitude >= 1e20;
* ``missing_field``: symbol, priceData or a required measure absent or null;
* ``bad_timestamp``: timestamp absent, not text of the form
  ``yyyy-MM-dd HH:mm:ss``, or not a valid UTC time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys allowed at the top level of a message and inside priceData.
TOP_LEVEL_KEYS = ("symbol", "timestamp", "priceData")
PRICE_FIELDS = ("close", "high", "low", "open", "volume")

# Measures required by default, and by the price (Q1/Q2) and volume (Q3) jobs.
DEFAULT_REQUIRED = ("open", "close", "volume")
PRICE_REQUIRED = ("open", "close")
VOLUME_REQUIRED = ("volume",)

# Rejection reasons, in order of precedence.
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
BAD_NUMBER = "bad_number"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
REASONS = (MALFORMED, UNKNOWN_FIELD, BAD_NUMBER, MISSING_FIELD, BAD_TIMESTAMP)

# A number written as text: sign, digits, optional fraction and exponent.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Event time text, read as UTC.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Larger prices and volumes are taken for faults of the sender.
MAX_MAGNITUDE = 1e20


# The message fields as text: numbers, booleans and nested values are rendered
# as JSON text, JSON null and absent keys both become SQL null.
RECORD_TYPE = (
    "struct<symbol:string,timestamp:string,"
    "priceData:struct<" + ",".join(f"{f}:string" for f in PRICE_FIELDS) + ">>"
)


def parse_message(message: Column) -> Column:
    """The message as a variant; null unless the text is exactly one JSON value.

    The parser stops at the end of the first value, so the text is parsed inside
    an array.  A ``]`` of its own could close that array early; such a text must
    also be the value of an object, which a ``]`` cannot close.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), message, F.lit("]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"m":'), message, F.lit("}")))
    whole = ~F.contains(message, F.lit("]")) | member.isNotNull()
    # inside the lambda the parsed text is a variable; named twice outside, it would be parsed twice
    return F.get(F.transform(F.array(items), lambda x: F.when((F.size(x) == 1) & whole, F.element_at(x, 1))), 0)


def _materialize(df: DataFrame, keep: list[Column], value: Column) -> DataFrame:
    """Attach the fields of struct ``value`` behind a one-row ``inline``.

    The generator is a plan boundary: filters on the attached columns are not
    pushed below it, so the expensive expression is evaluated once per row and
    never copied into pushed-down predicates.
    """
    return df.select(*keep, F.inline(F.array(value)))


def _classify(df: DataFrame, message: str, required: tuple[str, ...], check_timestamp: bool) -> DataFrame:
    base = [F.col(c) for c in df.columns]
    fields = PRICE_FIELDS
    s1 = _materialize(df, base, F.struct(parse_message(F.col(message)).alias("_json")))
    js = F.col("_json")
    s2 = _materialize(s1, base, F.struct(
        F.try_variant_get(js, "$", RECORD_TYPE).alias("_rec"),
        F.map_keys(F.try_variant_get(js, "$", "map<string,variant>")).alias("_top"),
        F.map_keys(F.try_variant_get(js, "$.priceData", "map<string,variant>")).alias("_pdk"),
    ))
    rec = F.col("_rec")
    text = {f: rec["priceData"][f] for f in fields}
    s3 = s2.select(
        *base, "_top", "_pdk",
        rec["symbol"].alias("_symbol"),
        rec["priceData"].isNotNull().alias("_has_prices"),
        *[text[f].alias(f"_t_{f}") for f in fields],
        *[text[f].try_cast("double").alias(f"_d_{f}") for f in fields],
        F.when(rec["timestamp"].rlike(TIMESTAMP_TEXT),
               F.try_to_timestamp(F.concat(rec["timestamp"], F.lit("Z")), F.lit(TIMESTAMP_FORMAT + "X"))
               ).alias("_event_time"),
    )
    number = {f: F.when(F.col(f"_t_{f}").rlike(NUMBER_TEXT) & (F.abs(F.col(f"_d_{f}")) < F.lit(MAX_MAGNITUDE)), F.col(f"_d_{f}"))
              for f in fields}
    s4 = s3.select(*base, "_top", "_pdk", "_symbol", "_has_prices", "_event_time",
                   *[F.col(f"_t_{f}").isNotNull().alias(f"_has_{f}") for f in fields], *[number[f].alias(f"_num_{f}") for f in fields])
    msg = F.col(message)
    top = F.col("_top")
    malformed = msg.isNull() | msg.rlike(r"^\s*$") | top.isNull()
    unknown = F.exists(top, lambda k: ~k.isin(*TOP_LEVEL_KEYS)) | F.coalesce(
        F.exists(F.col("_pdk"), lambda k: ~k.isin(*PRICE_FIELDS)), F.lit(False)
    )
    bad_number = F.lit(False)
    for f in fields:
        bad_number = bad_number | (F.col(f"_has_{f}") & F.col(f"_num_{f}").isNull())
    missing = F.col("_symbol").isNull() | ~F.col("_has_prices")
    for f in required:
        missing = missing | ~F.col(f"_has_{f}")
    reason = (
        F.when(malformed, F.lit(MALFORMED))
        .when(unknown, F.lit(UNKNOWN_FIELD))
        .when(bad_number, F.lit(BAD_NUMBER))
        .when(missing, F.lit(MISSING_FIELD))
    )
    if check_timestamp:
        reason = reason.when(F.col("_event_time").isNull(), F.lit(BAD_TIMESTAMP))
    return _materialize(s4, base, F.struct(
        reason.alias("reason"), "_symbol", "_event_time", *[f"_num_{f}" for f in fields]))


def classify(
    df: DataFrame,
    message: str = "message",
    required: Iterable[str] = DEFAULT_REQUIRED,
    check_timestamp: bool = True,
) -> DataFrame:
    """Add ``reason`` (null when accepted) and the decoded tick fields.

    Adds ``symbol``, ``event_time``, ``open``, ``high``, ``low``, ``close`` and
    ``volume``; they are null for rejected rows.  ``required`` names the
    measures that must be present; ``check_timestamp=False`` accepts messages
    whose timestamp is unusable (for jobs on the arrival clock).
    """
    required = tuple(required)
    unknown = set(required) - set(PRICE_FIELDS)
    if unknown:
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    out = _classify(df, message, required, check_timestamp)
    ok = F.col("reason").isNull()
    decoded = [
        F.when(ok, F.col("_symbol")).alias("symbol"),
        F.when(ok, F.col("_event_time")).alias("event_time"),
        *[F.when(ok, F.col(f"_num_{f}")).alias(f) for f in ("open", "high", "low", "close", "volume")],
    ]
    return out.select(*df.columns, "reason", *decoded)


def message_text(value: Column) -> Column:
    """Kafka value bytes as UTF-8 text; null stays null."""
    return value.cast("string")
