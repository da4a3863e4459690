"""Hold back a day's orders whose values are distributed unlike those of the weeks before.

Each load day is summed up as one count per value and column. These counts are all
that later days are compared with, so the rows themselves are read once. The
distance between a day and its baseline is that of Kolmogorov and Smirnov: the
largest difference between the shares of rows with a value up to any given one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.columns import utc_date
from shelfline.operators.snapshots import SILVER, SnapshotStore
from shelfline.session import stored, work_area
from shelfline.sources.tables import SourceTables

COLUMNS = ("quantity", "unit_price", "status")
LIMIT = 1.95
BASELINE_DAYS = 28


def value_counts(orders: DataFrame, column: str) -> DataFrame:
    """``load_date, value, rows`` of one column; ``orders`` has distinct rows with ``load_date``."""
    return orders.groupBy("load_date", F.col(column).alias("value")).agg(F.count("*").alias("rows"))


def column_drift(counts: DataFrame, column: str, limit: float = LIMIT) -> DataFrame:
    """``load_date, column_name, row_count, distance, drifted`` of every load day.

    The baseline of a day are all rows of the 28 dates before it; a day without one
    has no distance and has not drifted.
    """
    days = counts.select("load_date").distinct()
    later = F.explode(F.sequence(F.date_add("load_date", 1), F.date_add("load_date", BASELINE_DAYS)))
    before = counts.select(later.alias("load_date"), "value", "rows").join(days, "load_date", "left_semi")
    own = counts.select("load_date", "value", F.col("rows").alias("n"), F.lit(0).cast("long").alias("m"))
    both = own.union(before.select("load_date", "value", F.lit(0).cast("long"), "rows"))
    per_value = both.groupBy("load_date", "value").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    whole = Window.partitionBy("load_date")
    up_to = whole.orderBy(F.asc_nulls_first("value"))
    shares = [F.try_divide(F.sum(side).over(up_to), F.sum(side).over(whole)) for side in ("n", "m")]
    compared = per_value.select("load_date", "n", "m", F.abs(shares[0] - shares[1]).alias("apart"))
    found = compared.groupBy("load_date").agg(
        F.sum("n").alias("row_count"), F.sum("m").alias("baseline"), F.max("apart").alias("distance")
    )
    n, m = F.col("row_count"), F.col("baseline")
    drifted = F.coalesce(F.col("distance") > limit * F.sqrt(F.try_divide(n + m, n * m)), F.lit(False))
    return found.select("load_date", F.lit(column).alias("column_name"), "row_count", "distance", drifted.alias("drifted"))


def load_undrifted_days(
    orders: DataFrame, store: SnapshotStore, columns: tuple[str, ...] = COLUMNS, limit: float = LIMIT, table: str = "checked_orders"
) -> DataFrame:
    """Write the distinct rows of every load day without a drifted column to silver; the drift of all days.

    A silver snapshot's ``run_date`` is the load day.
    """
    dated = stored(orders.distinct().withColumn("load_date", utc_date("loaded_at")), "orders-by-load-day")
    drift = reduce(DataFrame.union, (column_drift(value_counts(dated, name), name, limit) for name in columns))
    drift = stored(drift, "orders-drift")
    bad = drift.filter("drifted").select("load_date")
    store.write_days(dated.join(bad, "load_date", "left_anti").withColumnRenamed("load_date", "run_date"), SILVER, table)
    return drift


def run_orders_drift_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The drift of each load day's orders in ``source_dir``; only days without any reach silver."""
    return load_undrifted_days(SourceTables(spark, source_dir).retail("orders"), SnapshotStore(spark, work_area(spark, "lake")))
