"""Order-free comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pandas as pd


def _cell(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        # absolute rounding for small values, twelve significant digits for large sums
        return float(f"{round(value, digits):.12g}") + 0.0
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        # pandas may carry a DATE column as midnight timestamps
        return datetime(value.year, value.month, value.day)
    if isinstance(value, (str, bool, int)):
        return value
    if isinstance(value, np.ndarray):
        return tuple(_cell(v, digits) for v in value.tolist())
    if hasattr(value, "item"):
        return _cell(value.item(), digits)
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, (list, tuple)) or hasattr(value, "tolist"):
        items = value.tolist() if hasattr(value, "tolist") else value
        return tuple(_cell(v, digits) for v in items)
    if isinstance(value, dict):
        return tuple(sorted((k, _cell(v, digits)) for k, v in value.items()))
    return value


def _rows(frame: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    frame = frame.astype(object).where(frame.notna(), None)
    rows = [tuple(_cell(v, digits) for v in row) for row in frame[columns].itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    """Same column names and the same multiset of rows (floats rounded)."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    columns = list(expected.columns)
    left, right = _rows(actual, columns, digits), _rows(expected, columns, digits)
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
