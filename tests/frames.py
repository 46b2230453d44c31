"""Comparison of a Spark result with an expected pandas frame, ignoring row order."""

from __future__ import annotations

import datetime

import pandas as pd
from pandas.api.types import is_datetime64_any_dtype, is_numeric_dtype


def _plain(v):
    """Decimals as floats and dates as timestamps, so both engines' values compare."""
    if hasattr(v, "as_tuple"):
        return float(v)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    return v


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[ns]")
        elif is_numeric_dtype(out[c]) and out[c].dtype != bool:
            out[c] = out[c].astype("float64")
        elif out[c].dtype == object:
            out[c] = out[c].map(_plain)
    key = out.astype(str)
    order = key.sort_values(list(key.columns)).index
    return out.loc[order].reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    pd.testing.assert_frame_equal(
        normalized(actual), normalized(expected), check_dtype=False, check_exact=False, rtol=1e-9, atol=1e-9
    )
