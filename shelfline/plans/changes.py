"""What changed between the snapshots of two days, so that others can take over changes instead of whole tables.

Two snapshots are compared as sets of rows. Each distinct row is marked with the
snapshots that hold it; those held by one of them only are the changes, and a key
with such a row has changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.operators.snapshots import iso
from shelfline.session import work_area
from shelfline.sources.feed import RECORD_COLUMNS, landed_replies, parse_records
from shelfline.sources.tables import SourceTables

FIRST, SECOND = 1, 2

# The key of each compared table; the columns may be NULL, and NULL equals NULL.
KEYS = {"orders": ("order_id", "line_no"), "clients": ("id",), "out_of_stock": ("product_id", "store_id")}


def row_changes(first: DataFrame, second: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The distinct rows that only one snapshot holds, with ``held_by`` and ``change``.

    ``held_by`` is 1 for the first snapshot and 2 for the second; ``change`` tells
    whether the row's key was ``added``, ``removed`` or ``changed``.
    """
    both = first.withColumn("side", F.lit(FIRST)).union(second.select(first.columns).withColumn("side", F.lit(SECOND)))
    # Dealt out by key, rows need no second shuffle to be compared and then seen per key.
    rows = both.repartition(*keys).groupBy(first.columns).agg(F.bit_or("side").alias("held_by"))
    sides = F.bit_or("held_by").over(Window.partitionBy(*keys))
    change = F.when(sides == FIRST, "removed").when(sides == SECOND, "added").otherwise("changed")
    return rows.withColumn("change", change).filter(F.col("held_by") != FIRST | SECOND)


def with_changes(first: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of the second snapshot, from those of the first and the changes between them."""
    removed, added = (changes.filter(F.col("held_by") == side).select(first.columns) for side in (FIRST, SECOND))
    return first.subtract(removed).union(added)


def snapshots_of(src: SourceTables, day: str | None) -> dict[str, DataFrame]:
    """The compared tables as they were at the end of a day; empty without a day."""
    if day is None:
        return {name: df.limit(0) for name, df in snapshots_of(src, "1970-01-01").items()}
    end = F.timestamp_add("DAY", F.lit(1), F.to_timestamp(F.lit(f"{iso(day)} 00:00:00+00:00")))
    records = parse_records(landed_replies(src.replies().filter(F.col("request_date") == F.lit(day))))
    return {
        "orders": src.retail("orders").filter(F.col("loaded_at") < end),
        "clients": src.retail("clients").filter(F.col("updated_at") < end),
        "out_of_stock": records.select([name for name in RECORD_COLUMNS if name != "date"]),
    }


def snapshot_changes(first: dict[str, DataFrame], second: dict[str, DataFrame], folder: str) -> DataFrame:
    """Compare all tables and report ``table_name, key_1, key_2, change`` per changed key.

    The changed rows of each table are stored as ``<folder>/<table>``, where
    :func:`with_changes` can take them from.
    """
    spark, found = next(iter(first.values())).sparkSession, []
    for name, keys in KEYS.items():
        path = f"{folder.rstrip('/')}/{name}"
        row_changes(first[name], second[name], keys).write.parquet(path)
        columns = [F.col(key).cast("bigint") for key in keys] + [F.lit(None).cast("bigint")] * (2 - len(keys))
        named = [column.alias(f"key_{i + 1}") for i, column in enumerate(columns)]
        found.append(spark.read.parquet(path).select(F.lit(name).alias("table_name"), *named, "change").distinct())
    return reduce(DataFrame.union, found)


def run_snapshot_changes(
    spark: SparkSession, source_dir: str, from_date: str | None = None, to_date: str | None = None
) -> DataFrame:
    """The keys that changed between two days, by default the last two with a landed feed reply."""
    src = SourceTables(spark, source_dir)
    if from_date is None or to_date is None:
        last = landed_replies(src.replies()).select("request_date").orderBy(F.desc("request_date")).limit(2).collect()
        days = [row.request_date for row in last] + [None, None]
        from_date, to_date = from_date or days[1], to_date or days[0]
    return snapshot_changes(snapshots_of(src, from_date), snapshots_of(src, to_date), work_area(spark, "changes"))
