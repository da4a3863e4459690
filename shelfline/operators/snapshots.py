"""Dated snapshots of every layer in one storage root.

Layout: ``<root>/<layer>/<table>/run_date=YYYY-MM-DD/``. Because the run date
is a partition directory, a reader of several days gets ``run_date`` as a
column and Spark prunes the days a filter excludes without listing their
files.

Writes of one day replace that day's directory and nothing else, so a rerun
of the same date converges to the state of a single clean run and other days
are never touched. Writes of many days at once use dynamic partition
overwrite, which replaces exactly the days present in the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.sources.csv_snapshot import read_csv, write_csv

BRONZE = "bronze"
SILVER = "silver"


def iso(run_date: str | dt.date) -> str:
    """Validate a run date and return it as ``YYYY-MM-DD``."""
    if isinstance(run_date, dt.date):
        return run_date.isoformat()
    return dt.date.fromisoformat(run_date).isoformat()


class SnapshotStore:
    """Reads and writes dated snapshots under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def path(self, layer: str, table: str, run_date: str | dt.date) -> str:
        return f"{self.table_path(layer, table)}/run_date={iso(run_date)}"

    # one day

    def write_parquet(self, df: DataFrame, layer: str, table: str, run_date) -> str:
        target = self.path(layer, table, run_date)
        df.write.mode("overwrite").option("compression", "zstd").parquet(target)
        return target

    def read_parquet(self, layer: str, table: str, run_date) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table, run_date))

    def write_csv(self, df: DataFrame, layer: str, table: str, run_date) -> str:
        target = self.path(layer, table, run_date)
        write_csv(df, target)
        return target

    def read_csv(self, layer: str, table: str, run_date, schema: StructType | str) -> DataFrame:
        return read_csv(self.spark, self.path(layer, table, run_date), schema)

    # many days

    def write_days(self, df: DataFrame, layer: str, table: str, fmt: str = "parquet") -> None:
        """Replace the days present in ``df`` (column ``run_date``), keep all others.

        Rows are clustered by day first, so each day is written by one task as
        one file instead of one small file per task and day.
        """
        (
            df.repartition("run_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_date")
            .format(fmt)
            .save(self.table_path(layer, table))
        )

    def read_days(
        self,
        layer: str,
        table: str,
        schema: StructType | str,
        start=None,
        end=None,
    ) -> DataFrame:
        """All snapshots of a table with ``run_date`` as a column, optionally a window of days.

        ``schema`` must include ``run_date DATE``; the window filter on it is a
        partition filter, so days outside the window are never listed or read.
        A table with no snapshot yet reads as empty.
        """
        try:
            df = self.spark.read.schema(schema).parquet(self.table_path(layer, table))
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
            return self.spark.createDataFrame([], schema)
        if start is not None:
            df = df.filter(F.col("run_date") >= F.lit(iso(start)).cast("date"))
        if end is not None:
            df = df.filter(F.col("run_date") <= F.lit(iso(end)).cast("date"))
        return df
