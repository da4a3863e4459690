"""JDBC reads: the options a read sends, checked with a stand-in reader (no database is opened)."""

from __future__ import annotations

from pyspark.sql.types import StructType

from shelfline.plans.warehouse import JdbcWarehouse
from shelfline.sources.jdbc import JdbcTables, Partitioning


class Row(dict):
    def __getitem__(self, key):
        return dict.get(self, key)


class FakeReader:
    """Records options; ``load`` answers bounds queries with ``bounds`` and tables with a marker."""

    def __init__(self, log, bounds):
        self.log, self.bounds, self.opts = log, bounds, {}

    def format(self, name):
        self.opts["format"] = name
        return self

    def option(self, key, value):
        self.opts[key] = value
        return self

    def load(self):
        self.log.append(dict(self.opts))
        reader = self

        class Loaded:
            def first(self):
                return reader.bounds

        return Loaded()


class FakeSpark:
    def __init__(self, bounds):
        self.log, self.bounds = [], bounds

    @property
    def read(self):
        return FakeReader(self.log, self.bounds)


def test_partitioned_read_uses_database_bounds():
    spark = FakeSpark(Row(lo=10, hi=99))
    tables = JdbcTables(spark, "jdbc:postgresql://db/shop", {"user": "etl"}, {"shop_orders": Partitioning("order_id", 4)})
    tables.read("shop_orders")
    bounds_query, table_read = spark.log
    assert bounds_query["query"] == "SELECT MIN(order_id) AS lo, MAX(order_id) AS hi FROM shop_orders"
    assert table_read["dbtable"] == "shop_orders"
    assert (table_read["partitionColumn"], table_read["lowerBound"], table_read["upperBound"], table_read["numPartitions"]) == (
        "order_id", "10", "100", "4",
    )
    assert table_read["user"] == "etl" and table_read["fetchsize"] == "10000"


def test_empty_or_unpartitioned_tables_read_on_one_connection():
    spark = FakeSpark(Row(lo=None, hi=None))
    tables = JdbcTables(spark, "jdbc:postgresql://db/shop", partitioning={"shop_orders": Partitioning("order_id", 4)})
    tables.read("shop_orders")
    tables.read("stores")
    assert all("partitionColumn" not in opts for opts in spark.log)
    assert spark.log[-1]["dbtable"] == "stores"


def test_jdbc_warehouse_keeps_table_definition_on_overwrite():
    calls = {}

    class Writer:
        def mode(self, m):
            calls["mode"] = m
            return self

        def option(self, k, v):
            calls[k] = v
            return self

        def jdbc(self, url, table, properties):
            calls.update(url=url, table=table, properties=properties)

    class Frame:
        write = Writer()
        schema = StructType([])

        def withColumns(self, records):
            assert not records
            return self

        def coalesce(self, n):
            calls["partitions"] = n
            return self

    JdbcWarehouse("jdbc:postgresql://wh/dw", {"user": "etl"}, write_partitions=8).replace("dim_clients", Frame())
    assert calls == {
        "partitions": 8, "mode": "overwrite", "truncate": "true", "batchsize": "10000",
        "url": "jdbc:postgresql://wh/dw", "table": "dim_clients", "properties": {"user": "etl"},
    }
