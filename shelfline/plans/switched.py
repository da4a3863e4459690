"""A warehouse whose tables all change at one moment.

Every refresh writes its tables under a version of its own. Readers take the version
named last in a small table of published versions, to which a refresh adds one row
in one file when its last table is complete. Until then, and after a
refresh that stopped halfway, they find the tables of the refresh before it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.snapshots import iso
from shelfline.plans.ingest import daily_silver_state
from shelfline.plans.warehouse import GOLD_TABLES, ParquetWarehouse, Warehouse, build_gold, refresh
from shelfline.session import work_area
from shelfline.sources.feed import landed_replies
from shelfline.sources.tables import SourceTables

PUBLISHED_DDL = "number BIGINT, version STRING, run_date DATE"


class SwitchedWarehouse:
    """Gold tables as Parquet folders ``<root>/<version>/<table>``, and the versions published so far."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def current(self) -> tuple[int, str | None, object]:
        """Number, version and run date of the last refresh that was finished."""
        try:
            published = self.spark.read.schema(PUBLISHED_DDL).parquet(f"{self.root}/published")
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
            return 0, None, None
        last = published.orderBy(F.desc("number"), "version").first()
        return (last["number"], last["version"], last["run_date"]) if last else (0, None, None)

    def refresh(self, tables: dict[str, DataFrame], run_date: str, through=lambda warehouse: warehouse) -> DataFrame:
        """Write all gold tables and then show them together; ``table_name, rows_written``.

        ``through`` may wrap the warehouse that the tables are written to.
        """
        version = f"version-{uuid.uuid4().hex}"
        report = refresh(tables, through(ParquetWarehouse(f"{self.root}/{version}")), f"{self.root}/staging")
        row = self.spark.range(1).select(
            F.lit(self.current()[0] + 1).cast("long").alias("number"), F.lit(version).alias("version"),
            F.lit(iso(run_date)).cast("date").alias("run_date"),
        )
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/published")
        return report

    def read(self) -> dict[str, DataFrame]:
        """The five tables of one finished refresh; none before the first."""
        version = self.current()[1]
        return {name: self.spark.read.parquet(f"{self.root}/{version}/{name}") for name in GOLD_TABLES} if version else {}


class Interrupted(Exception):
    """A refresh was stopped on purpose."""


@dataclass
class StopsBefore(Warehouse):
    """A warehouse that fails when a certain table is to be written, to rehearse a failed refresh."""

    inner: Warehouse
    table: str

    def replace(self, name: str, df: DataFrame) -> None:
        if name == self.table:
            raise Interrupted(name)
        self.inner.replace(name, df)


def seen_by_readers(warehouse: SwitchedWarehouse, moment: str) -> list[tuple]:
    """``(moment, table_name, run_date, row_count)`` of the visible tables."""
    run_date = warehouse.current()[2]
    return [(moment, name, run_date, table.count()) for name, table in warehouse.read().items()]


def run_warehouse_switch(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """What readers find after a refresh for the day before, a stopped one for ``run_date``, and a finished one."""
    src, root = SourceTables(spark, source_dir), work_area(spark, "warehouse")
    landed = landed_replies(src.replies()).select("request_date")
    run_date = run_date or landed.agg(F.max("request_date")).first()[0]
    previous = landed.filter(F.col("request_date") < F.lit(run_date)).agg(F.max("request_date")).first()[0]
    warehouse, seen = SwitchedWarehouse(spark, f"{root}/gold"), []

    def gold(day: str) -> dict[str, DataFrame]:
        return build_gold(*daily_silver_state(spark, src, f"{root}/lake", day))

    if previous:
        warehouse.refresh(gold(previous), previous)
    seen += seen_by_readers(warehouse, "first")
    tables = gold(run_date)
    try:
        warehouse.refresh(tables, run_date, lambda inner: StopsBefore(inner, "facts_orders"))
    except Interrupted:
        seen += seen_by_readers(warehouse, "stopped")
    warehouse.refresh(tables, run_date)
    seen += seen_by_readers(warehouse, "finished")
    return spark.createDataFrame(seen, "moment STRING, table_name STRING, run_date DATE, row_count BIGINT")
