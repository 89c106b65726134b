"""A plain-Python decoder used by the tests as an independent check.

It follows the documented rules with the standard ``json`` module, one
message at a time.  It is far too slow for real data and exists only to
cross-check the Spark expressions on small inputs.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

TOP = {"symbol", "timestamp", "priceData"}
FIELDS = ("close", "high", "low", "open", "volume")
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
STAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def _reject_constant(name):
    raise ValueError(name)


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _number(v):
    """(ok, value) for a JSON number or numeric string; ok=None when absent/null."""
    if v is None:
        return None, None
    if isinstance(v, bool):
        return False, None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and NUMBER.fullmatch(v):
        x = float(v)
    else:
        return False, None
    if not math.isfinite(x) or abs(x) >= 1e20:
        return False, None
    return True, x


def decode(text, required=("open", "close", "volume"), check_timestamp=True):
    """Return (reason, tick) where tick is a dict of decoded fields or None."""
    if text is None or text.strip() == "":
        return "malformed", None
    try:
        obj = json.loads(text, parse_constant=_reject_constant, object_pairs_hook=_pairs)
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    prices = obj.get("priceData")
    if set(obj) - TOP or (isinstance(prices, dict) and set(prices) - set(FIELDS)):
        return "unknown_field", None
    values = {}
    prices = prices if isinstance(prices, dict) else {}
    for f in FIELDS:
        ok, x = _number(prices.get(f))
        if ok is False:
            return "bad_number", None
        values[f] = x
    sym = obj.get("symbol")
    if sym is None or obj.get("priceData") is None or any(values[f] is None for f in required):
        return "missing_field", None
    ts = obj.get("timestamp")
    event_time = None
    if isinstance(ts, str) and STAMP.fullmatch(ts):
        try:
            event_time = datetime.strptime(ts, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
        except ValueError:
            event_time = None
    if check_timestamp and event_time is None:
        return "bad_timestamp", None
    symbol = sym if isinstance(sym, str) else json.dumps(sym)
    return None, {"symbol": symbol, "event_time": event_time, **values}
