"""Source tables read from a relational database over JDBC.

A plain JDBC read runs on a single connection and a single task. For large
tables, pass a numeric ``partition_column``: its bounds are asked from the
database (one aggregate query it answers itself), and the read is split into
``num_partitions`` strides, each read by its own task and connection. The
bounds only set the strides; rows outside them still land in the first or
last partition, so nothing is filtered.

Several connections do not read one consistent snapshot of a table that is
changing; use partitioned reads for tables that are append-only or quiet
while they are copied.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 10000


@dataclass(frozen=True)
class Partitioning:
    """How to split the read of one table across tasks."""

    column: str
    num_partitions: int


@dataclass
class JdbcTables:
    """Reads whole tables of one database; usable as a table reader for the jobs."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    partitioning: Mapping[str, Partitioning] = field(default_factory=dict)
    fetch_size: int = DEFAULT_FETCH_SIZE

    def _reader(self):
        reader = self.spark.read.format("jdbc").option("url", self.url).option("fetchsize", str(self.fetch_size))
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader

    def bounds(self, table: str, column: str) -> tuple[int, int] | None:
        """``(min, max)`` of a column, computed by the database; None for an empty table."""
        query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
        row = self._reader().option("query", query).load().first()
        if row is None or row["lo"] is None:
            return None
        return int(row["lo"]), int(row["hi"])

    def read(self, table: str) -> DataFrame:
        """The whole table; split into strides when a partitioning is configured for it."""
        reader = self._reader().option("dbtable", table)
        split = self.partitioning.get(table)
        if split and split.num_partitions > 1:
            limits = self.bounds(table, split.column)
            if limits is not None:
                lo, hi = limits
                reader = (
                    reader.option("partitionColumn", split.column)
                    .option("lowerBound", str(lo))
                    .option("upperBound", str(hi + 1))
                    .option("numPartitions", str(split.num_partitions))
                )
        return reader.load()
