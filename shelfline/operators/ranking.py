"""Ordering and top-k of report rows.

A sort followed by a limit is planned by Spark as ``TakeOrderedAndProject``:
every task keeps only its own k best rows and the driver merges k x tasks
rows, so a top-k never sorts the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ranked(df: DataFrame, measure: str, tie_breaks: list[Column], k: int | None = None) -> DataFrame:
    """Rows by ``measure`` descending (NULL last), then the tie-breaks; optionally the top ``k``."""
    ordered = df.orderBy(F.desc_nulls_last(measure), *tie_breaks)
    return ordered.limit(k) if k is not None else ordered
