"""Comparison helpers for tests."""

from __future__ import annotations

import decimal
import math


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalized tuples: an order-insensitive multiset."""
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=_sort_key)


def rows_of(df) -> list[tuple]:
    return bag(df.collect())
