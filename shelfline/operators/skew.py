"""Joins whose left side may hold a large share of its rows under a few keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is frequent with more than one in this many rows, so there are fewer frequent keys than this.
FREQUENT_SHARE = 1000


def left_join_spread(left: DataFrame, right: DataFrame, key: str, condition: Column | None = None, share: int = FREQUENT_SHARE) -> DataFrame:
    """A left join on the equally named column ``key`` that never gathers the rows of a frequent key in one task.

    The rows of frequent keys stay where they are and meet the few matching
    rows of ``right`` by a broadcast; rows without a key need no join at all; only the
    others are shuffled. ``right`` should hold few rows per key. The result has
    ``key`` once, then the other columns of both sides.
    """
    known = left.filter(F.col(key).isNotNull())
    counts = known.groupBy(key).agg(F.count("*").alias("rows"))
    total = counts.agg(F.sum("rows")).first()[0] or 0
    frequent = [row[key] for row in counts.filter(F.col("rows") * share > total).select(key).collect()]
    is_frequent = F.col(key).isin(frequent) if frequent else F.lit(False)
    others = [name for name in left.columns if name != key], [name for name in right.columns if name != key]
    named = right.withColumnRenamed(key, "right_key")

    def joined(rows: DataFrame, partners: DataFrame) -> DataFrame:
        on = F.col(key) == F.col("right_key")
        return rows.join(partners, on if condition is None else on & condition, "left").select(key, *others[0], *others[1])

    is_partner = F.col("right_key").isin(frequent) if frequent else F.lit(False)
    empty = [F.lit(None).cast(right.schema[name].dataType).alias(name) for name in others[1]]
    parts = [joined(known.filter(~is_frequent), named), left.filter(F.col(key).isNull()).select(key, *others[0], *empty)]
    if frequent:
        parts.append(joined(known.filter(is_frequent), F.broadcast(named.filter(is_partner))))
    return reduce(DataFrame.union, parts)
