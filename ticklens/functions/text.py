"""Text helpers: Java-style number rendering and symbol canonical forms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Zero-width characters removed from canonical symbols: U+200B to U+200D and U+FEFF.
ZERO_WIDTH = "\u200b\u200c\u200d\ufeff"


def _significant_digits(text: Column) -> Column:
    mantissa = F.regexp_replace(F.split(text, "E").getItem(0), r"[-.]", "")
    return F.length(F.regexp_replace(F.regexp_replace(mantissa, r"^0+", ""), r"0+$", ""))


def _scientific(x: Column, digits: int) -> Column:
    """``x`` as d.dddEn with ``digits`` significant digits, trailing zeros dropped."""
    raw = F.format_string(f"%.{digits - 1}E", x)
    mantissa = F.split(raw, "E").getItem(0)
    exponent = F.split(raw, "E").getItem(1).cast("int").cast("string")
    if digits > 1:
        mantissa = F.regexp_replace(mantissa, r"0+$", "")
        mantissa = F.regexp_replace(mantissa, r"\.$", ".0")
    else:
        mantissa = F.concat(mantissa, F.lit(".0"))
    return F.concat(mantissa, F.lit("E"), exponent)


def java_double(x: Column) -> Column:
    """Render a double the way Java prints it, with the fewest round-trip digits.

    Plain notation with at least one fractional digit when
    ``0.001 <= |x| < 1e7`` (``54.5``, ``4.0``, ``-1.0``), else ``d.dddEn``
    (``1.23456789E7``, ``1.0E-4``).  Spark's cast to string follows the JVM's
    ``Double.toString``, which on some JVMs emits a digit more than needed for
    a few large values; for scientific notation the shortest round-trip form
    is searched with ``format_string``.
    """
    text = x.cast("string")
    candidates = [F.when(_scientific(x, d).cast("double") == x, _scientific(x, d)) for d in range(1, 18)]
    shortest = F.coalesce(*candidates, text)
    scientific = text.contains("E") & (_significant_digits(text) >= 16)
    return F.when(x.isNull(), F.lit(None)).when(scientific, shortest).otherwise(text)


def canonical_symbol_text(symbol: str | None, zero_width: str = ZERO_WIDTH) -> str | None:
    """Compatibility-normalised (NFKC), zero-width-free, trimmed, upper-cased symbol."""
    if symbol is None:
        return None
    s = unicodedata.normalize("NFKC", symbol)
    s = s.translate({ord(c): None for c in zero_width})
    return s.strip().upper()


def _canonical_udf():
    # Built in a closure so that the function is shipped to Python workers by
    # value and workers need no access to this package.
    zero_width = ZERO_WIDTH

    def canonical(symbols: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(s):
            if s is None:
                return None
            s = ud.normalize("NFKC", s).translate({ord(c): None for c in zero_width})
            return s.strip().upper()

        return symbols.map(one)

    return F.pandas_udf(canonical, StringType())


canonical_symbol = _canonical_udf()
canonical_symbol.__doc__ = "Vectorised :func:`canonical_symbol_text`; applied to distinct spellings only."
