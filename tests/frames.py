"""Comparison of query results with expected rows."""

from __future__ import annotations

import math

import pandas as pd


def normalise(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    out = df[cols].copy()
    for c in cols:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out.sort_values(cols, na_position="first").reset_index(drop=True)


def _close(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float) or isinstance(b, float):
        return b is not None and math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, cols: list[str] | None = None) -> None:
    cols = cols or list(got.columns)
    assert list(sorted(got.columns)) == list(sorted(expected.columns)), (got.columns, expected.columns)
    a, b = normalise(got, cols), normalise(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for c in cols:
        left = a[c].astype(object).where(a[c].notna(), None).tolist()
        right = b[c].astype(object).where(b[c].notna(), None).tolist()
        bad = [i for i, (x, y) in enumerate(zip(left, right)) if not _close(x, y)]
        assert not bad, f"column {c} differs at {len(bad)} rows, first {left[bad[0]]!r} vs {right[bad[0]]!r}"
