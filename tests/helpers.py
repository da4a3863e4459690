"""Comparison helpers for query results."""

from __future__ import annotations

import collections
import datetime as dt
import decimal


def norm(value):
    """A comparable form of a result value from Spark or DuckDB."""
    if isinstance(value, float):
        return round(value, 4)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return value
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    """Equal as multisets: order and repeats of rows both considered, order ignored."""
    return collections.Counter(got) == collections.Counter(expected)
