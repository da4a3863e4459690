"""Keep silver orders up to date by loading only the days that arrived since the last run.

Silver is a table that only grows: the distinct order lines of each load day (the
UTC date of ``loaded_at``) lie in a partition of their own. Beside it stands a
record of the finished load days with their counts. A run writes the days after
the last finished one and then adds them to the record, in one file. If it stops
before that, the next run writes the same partitions again; earlier ones are never
touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.columns import utc_date
from shelfline.operators.snapshots import iso
from shelfline.session import work_area
from shelfline.sources.tables import ORDERS_DDL, SourceTables

RECORD_DDL = "load_date DATE, rows_read BIGINT, rows_added BIGINT, new_lines BIGINT, changed_lines BIGINT"
LINE = ["order_id", "line_no"]


class OrdersByLoadDay:
    """Silver orders in partitions by load day, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows_path = f"{root.rstrip('/')}/silver/orders_by_load_day"
        self.record_path = f"{root.rstrip('/')}/silver/orders_load_days"

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
            return self.spark.createDataFrame([], schema)

    def finished_days(self) -> DataFrame:
        """One row per finished load day with its counts."""
        return self._read(self.record_path, RECORD_DDL)

    def _rows(self) -> DataFrame:
        return self._read(self.rows_path, f"{ORDERS_DDL}, load_date DATE")

    def read(self) -> DataFrame:
        """The distinct order lines of all finished load days."""
        last = self.last_finished_day()
        return self._rows().filter(F.col("load_date") <= F.lit(last)).drop("load_date")

    def last_finished_day(self) -> dt.date | None:
        return self.finished_days().agg(F.max("load_date")).first()[0]

    def load(self, orders: DataFrame, until: str | dt.date | None = None) -> None:
        """Add the load days after the last finished one, up to ``until``.

        ``until`` should be a day that is over: rows that arrive later on a
        finished day are not seen again.
        """
        last = self.last_finished_day()
        new = orders
        if last:  # a range of the timestamp itself can be pushed down to the source
            new = new.filter(F.col("loaded_at") >= F.timestamp_add("DAY", F.lit(1), _midnight(last)))
        if until:
            new = new.filter(F.col("loaded_at") < F.timestamp_add("DAY", F.lit(1), _midnight(iso(until))))
        dated = new.withColumn("load_date", utc_date("loaded_at"))
        (
            dated.distinct()
            .hint("rebalance", "load_date")  # about one file a day, and several for a large one
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_date")
            .parquet(self.rows_path)
        )
        report = self._report(dated, last)
        report.coalesce(1).write.mode("append").parquet(self.record_path)

    def _report(self, dated: DataFrame, last: dt.date | None) -> DataFrame:
        read = dated.groupBy("load_date").agg(F.count("*").alias("rows_read"))
        stored = self._rows()
        is_new = F.lit(True) if last is None else F.col("load_date") > F.lit(last)
        added = stored.filter(is_new).join(read.select("load_date"), "load_date", "left_semi")
        lines = added.groupBy("load_date", *LINE).agg(F.count("*").alias("rows"))
        # The first load day of each line, among the new days and before them.
        first = lines.groupBy(*LINE).agg(F.min("load_date").alias("first_day"))
        earlier = stored.filter(~is_new).select(*LINE).distinct().withColumn("known", F.lit(True))
        first = first.join(earlier, LINE, "left")
        unseen = F.col("known").isNull() & (F.col("first_day") == F.col("load_date"))
        counts = lines.join(first, LINE).groupBy("load_date").agg(
            F.sum("rows").alias("rows_added"), F.count_if(unseen).alias("new_lines"), F.count_if(~unseen).alias("changed_lines")
        )
        return read.join(counts, "load_date").select("load_date", "rows_read", "rows_added", "new_lines", "changed_lines")


def _midnight(day: str | dt.date) -> F.Column:
    return F.to_timestamp(F.lit(f"{day} 00:00:00+00:00"))


def run_orders_incremental_load(
    spark: SparkSession, source_dir: str, first_until: str = "2026-11-30", root: str | None = None
) -> DataFrame:
    """Load the orders in ``source_dir`` in two runs, the first up to ``first_until``; counts per load day."""
    silver = OrdersByLoadDay(spark, root or work_area(spark, "lake"))
    orders = SourceTables(spark, source_dir).retail("orders")
    silver.load(orders, first_until)
    silver.load(orders)
    return silver.finished_days()


# --- results stated in SQL ----------------------------------------------------------

ORDERS_PER_LOAD_DAY_SQL = """
WITH r AS (SELECT *, CAST(loaded_at AS DATE) AS load_date FROM shop_orders),
d AS (SELECT DISTINCT * FROM r),
g AS (SELECT load_date, order_id, line_no, count(*) AS n FROM d GROUP BY load_date, order_id, line_no),
l AS (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY load_date) = 1 AS is_new FROM g),
c AS (SELECT load_date, CAST(sum(n) AS BIGINT) AS added, count(*) FILTER (is_new) AS new_lines,
             count(*) FILTER (NOT is_new) AS changed_lines FROM l GROUP BY load_date)
SELECT load_date, (SELECT count(*) FROM r WHERE r.load_date = c.load_date), added, new_lines, changed_lines FROM c
"""
