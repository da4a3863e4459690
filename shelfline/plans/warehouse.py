"""The gold layer: dimension and fact tables published to a warehouse.

Dimensions denormalise a silver base table with the labels of its code
tables. Joins are inner, as the warehouse model defines them: a base row
whose code is NULL or unknown is dropped (see the orphan audit in
:mod:`shelfline.plans.audits`), and a code with two labels repeats the row.

The code tables are tiny, so Spark's size statistics plan these joins as
broadcast hash joins without a shuffle of the base table; if a code table
ever outgrows the broadcast threshold, the planner falls back to a
sort-merge join on its own. No broadcast is forced.

A refresh computes all five tables before it replaces the first one, then replaces them in a fixed order. A failure while publishing
leaves a mix of old and new tables; rerunning the refresh repairs it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.session import remove_folder, work_area
from shelfline.sources.feed import SUPPLIER_DDL, feed_records
from shelfline.sources.tables import SourceTables

GOLD_TABLES = ("dim_clients", "dim_stores", "dim_products", "facts_out_of_stock", "facts_orders")


# --- transforms over silver tables ------------------------------------------


def dim_clients(clients: DataFrame, areas: DataFrame) -> DataFrame:
    """``client_id, client_name, area`` for every client whose area has a label."""
    return clients.join(areas, clients["location_area_id"] == areas["area_id"]).select(
        clients["id"].alias("client_id"), clients["fullname"].alias("client_name"), areas["area"]
    )


def dim_stores(stores: DataFrame, store_types: DataFrame, areas: DataFrame) -> DataFrame:
    """``store_id, area, type`` for every store whose type and area have labels."""
    return (
        stores.join(store_types, stores["store_type_id"] == store_types["store_type_id"])
        .join(areas, stores["location_area_id"] == areas["area_id"])
        .select(stores["store_id"], areas["area"], store_types["type"])
    )


def dim_products(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """``product_id, product_name, department, aisle`` for products with both labels."""
    return (
        products.join(aisles, products["aisle_id"] == aisles["aisle_id"])
        .join(departments, products["department_id"] == departments["department_id"])
        .select(products["product_id"], products["product_name"], departments["department"], aisles["aisle"])
    )


def facts_out_of_stock(feed_day: DataFrame) -> DataFrame:
    """One run date's silver feed records, with the record date named ``oos_date``."""
    return feed_day.withColumnsRenamed({"date": "oos_date"}).select(
        "oos_date", "product_id", "store_id", "qty_on_hand", "supplier", "comment"
    )


def facts_orders(orders: DataFrame) -> DataFrame:
    """Silver order lines, unchanged and not checked against the dimensions."""
    return orders


def published(name: str, df: DataFrame) -> DataFrame:
    """A gold table in its published order: dimensions ascend by their id."""
    key = {"dim_clients": "client_id", "dim_stores": "store_id", "dim_products": "product_id"}.get(name)
    return df.orderBy(F.asc_nulls_first(key)) if key else df


def build_gold(silver: Mapping[str, DataFrame], feed_day: DataFrame) -> dict[str, DataFrame]:
    """The five gold tables from silver retail tables and one day of the silver feed."""
    return {
        "dim_clients": dim_clients(silver["clients"], silver["location_areas"]),
        "dim_stores": dim_stores(silver["stores"], silver["store_types"], silver["location_areas"]),
        "dim_products": dim_products(silver["products"], silver["aisles"], silver["departments"]),
        "facts_out_of_stock": facts_out_of_stock(feed_day),
        "facts_orders": facts_orders(silver["orders"]),
    }


# --- warehouses -------------------------------------------------------------


class Warehouse:
    """Where gold tables are published; ``replace`` swaps a whole table."""

    def check(self, tables: Mapping[str, DataFrame]) -> None:
        """Raise an error if some table cannot be stored here; called before the first replace."""

    def replace(self, name: str, df: DataFrame) -> None:
        raise NotImplementedError

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        raise NotImplementedError


@dataclass
class ParquetWarehouse(Warehouse):
    """Gold tables as Parquet folders ``<root>/<table>``."""

    root: str

    def replace(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.root.rstrip('/')}/{name}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.root.rstrip('/')}/{name}")


@dataclass
class CatalogWarehouse(Warehouse):
    """Gold tables as managed tables of the session catalog, in ``database``."""

    database: str

    def replace(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").saveAsTable(f"{self.database}.{name}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(f"{self.database}.{name}")


@dataclass
class JdbcWarehouse(Warehouse):
    """Gold tables in a relational warehouse reached over JDBC.

    ``properties`` carries the driver, user and password. ``truncate`` keeps
    the table's definition, indexes and grants on overwrite; ``write_partitions``
    caps the number of concurrent connections. Relational columns are scalar, so
    the supplier of an out-of-stock record is stored as JSON text and read back
    as the record it was; a NULL supplier stays NULL.
    """

    url: str
    properties: dict = field(default_factory=dict)
    truncate: bool = True
    batch_size: int = 10000
    write_partitions: int | None = None

    def stored(self, df: DataFrame) -> DataFrame:
        """``df`` with its records as JSON text."""
        keep_nulls = {"ignoreNullFields": "false"}
        records = [f.name for f in df.schema.fields if isinstance(f.dataType, StructType)]
        return df.withColumns({name: F.to_json(name, keep_nulls) for name in records})

    def check(self, tables: Mapping[str, DataFrame]) -> None:
        for name, df in tables.items():
            jvm = df.sparkSession._jvm
            dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
            types = jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils
            for column in self.stored(df)._jdf.schema().fields():
                kind = column.dataType()
                if dialect.getJDBCType(kind).isEmpty() and types.getCommonJDBCType(kind).isEmpty():
                    raise TypeError(f"{name}.{column.name()}: the warehouse has no type for {kind.simpleString()}")

    def replace(self, name: str, df: DataFrame) -> None:
        out = self.stored(df)
        out = out.coalesce(self.write_partitions) if self.write_partitions else out
        (
            out.write.mode("overwrite")
            .option("truncate", str(self.truncate).lower())
            .option("batchsize", str(self.batch_size))
            .jdbc(self.url, name, properties=dict(self.properties))
        )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        df = spark.read.jdbc(self.url, name, properties=dict(self.properties))
        return df.withColumn("supplier", F.from_json("supplier", SUPPLIER_DDL)) if "supplier" in df.columns else df


# Gold tables that are a silver snapshot as it stands, with nothing left to compute.
SILVER_AS_IS = ("facts_orders",)


def refresh(tables: Mapping[str, DataFrame], warehouse: Warehouse, staging: str) -> DataFrame:
    """Publish the five gold tables, read from silver snapshots, and report ``table_name, rows_written``.

    Every table that has to be computed is first written as Parquet under
    ``staging``, a new folder in the shared lake that is deleted at the end.
    Only when all are staged are the warehouse tables replaced, in order: a
    failure while computing changes nothing in the warehouse, and the
    replacing writes read stable data without recomputing any lineage. The
    orders fact is the silver snapshot itself, so it is published from there.
    """
    spark = next(iter(tables.values())).sparkSession
    warehouse.check(tables)
    computed = [name for name in GOLD_TABLES if name not in SILVER_AS_IS]
    folder = f"{staging}/{uuid.uuid4().hex}"
    try:
        # The tables are independent: stage them as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=len(computed)) as pool:
            list(pool.map(lambda name: tables[name].write.parquet(f"{folder}/{name}"), computed))
        counts = []
        for name in GOLD_TABLES:
            ready = spark.read.parquet(f"{folder}/{name}") if name in computed else tables[name]
            rows = Observation()
            warehouse.replace(name, published(name, ready).observe(rows, F.count(F.lit(1)).alias("rows")))
            counts.append((name, int(rows.get["rows"])))
    finally:
        remove_folder(spark, folder)
    return spark.createDataFrame(counts, "table_name STRING, rows_written BIGINT")


def publish(spark: SparkSession, name: str, df: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace warehouse table ``name`` with ``df`` and return the table as published.

    Without a warehouse, a Parquet warehouse in a fresh work area is used.
    """
    target = warehouse or ParquetWarehouse(work_area(spark, "warehouse"))
    target.replace(name, published(name, df))
    return published(name, target.read(spark, name))


# --- jobs over a folder of source tables --------------------------------------


def latest_landed_date(replies: DataFrame) -> str:
    """The latest request date that has a landable reply (one small aggregate)."""
    from shelfline.sources.feed import landed_replies

    row = landed_replies(replies).agg(F.max("request_date").alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("no request date has a landable reply")
    return row["d"]


def run_dim_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clients dimension: each silver client with its area name.

    Reads the source tables in ``source_dir``.
    """
    src = SourceTables(spark, source_dir)
    gold = dim_clients(src.retail("clients").distinct(), src.code_table("location_areas").distinct())
    return publish(spark, "dim_clients", gold)


def run_dim_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stores dimension: each silver store with its area and store type names.

    Reads the source tables in ``source_dir``.
    """
    src = SourceTables(spark, source_dir)
    gold = dim_stores(
        src.retail("stores").distinct(),
        src.code_table("store_types").distinct(),
        src.code_table("location_areas").distinct(),
    )
    return publish(spark, "dim_stores", gold)


def run_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The products dimension: each silver product with its department and aisle names.

    Reads the source tables in ``source_dir``.
    """
    src = SourceTables(spark, source_dir)
    gold = dim_products(
        src.retail("products").distinct(),
        src.code_table("aisles").distinct(),
        src.code_table("departments").distinct(),
    )
    return publish(spark, "dim_products", gold)


def run_facts_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders fact: distinct order lines, unchanged; from the source tables in ``source_dir``."""
    return publish(spark, "facts_orders", facts_orders(SourceTables(spark, source_dir).retail("orders").distinct()))


def run_facts_out_of_stock(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """One day's out-of-stock facts; fails when that day has no landed reply."""
    from shelfline.plans.ingest import FeedNotLanded
    from shelfline.sources.feed import landed_replies

    replies = SourceTables(spark, source_dir).replies()
    day = run_date or latest_landed_date(replies)
    of_day = replies.filter(F.col("request_date") == F.lit(day))
    if landed_replies(of_day).isEmpty():
        raise FeedNotLanded({day: "not landed"})
    return publish(spark, "facts_out_of_stock", facts_out_of_stock(feed_records(of_day)))


def run_warehouse_refresh(
    spark: SparkSession, source_dir: str, run_date: str | None = None, root: str | None = None
) -> DataFrame:
    """Refresh a Parquet warehouse from one day's silver state, by default the latest landed day's."""
    from shelfline.plans.ingest import daily_silver_state

    src = SourceTables(spark, source_dir)
    root = root or work_area(spark, "warehouse")
    silver, feed_day = daily_silver_state(spark, src, f"{root}/lake", run_date)
    return refresh(build_gold(silver, feed_day), ParquetWarehouse(f"{root}/gold"), f"{root}/lake/gold_staging")


# --- results stated in SQL ----------------------------------------------------------
# The gold tables stated over the raw source tables; tests compare the jobs with it.


def _codes(table: str) -> str:
    return f"SELECT DISTINCT code_id, label FROM lookups WHERE source_table = '{table}'"


DIM_CLIENTS_BODY_SQL = f"""
SELECT c.id AS client_id, c.fullname AS client_name, a.label AS area
FROM (SELECT DISTINCT * FROM shoppers) c
JOIN ({_codes('location_areas')}) a ON c.location_area_id = a.code_id"""

DIM_STORES_BODY_SQL = f"""
SELECT s.store_id, a.label AS area, t.label AS type
FROM (SELECT DISTINCT * FROM stores) s
JOIN ({_codes('store_types')}) t ON s.store_type_id = t.code_id
JOIN ({_codes('location_areas')}) a ON s.location_area_id = a.code_id"""

DIM_PRODUCTS_BODY_SQL = f"""
SELECT p.product_id, p.product_name, d.label AS department, a.label AS aisle
FROM (SELECT DISTINCT * FROM products) p
JOIN ({_codes('aisles')}) a ON p.aisle_id = a.code_id
JOIN ({_codes('departments')}) d ON p.department_id = d.code_id"""

DIM_CLIENTS_SQL = DIM_CLIENTS_BODY_SQL + "\nORDER BY client_id"
DIM_STORES_SQL = DIM_STORES_BODY_SQL + "\nORDER BY store_id"
DIM_PRODUCTS_SQL = DIM_PRODUCTS_BODY_SQL + "\nORDER BY product_id"
FACTS_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"
