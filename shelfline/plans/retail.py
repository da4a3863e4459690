"""Reports over the retail warehouse: order facts, dimensions and the feed.

Order lines are by far the largest input and are heavily skewed (one product
or one store can carry a large share of all lines). Every report therefore
aggregates the order lines per join key first - per product, per store, per
client and order, per product and day - and joins the dimensions only to
those partial results. Map-side partial aggregation collapses a hot key
inside each task before the shuffle, and a dimension row repeated k times
still counts each line k times because it repeats the partial result k times.

All money is summed exactly as decimals; ``status`` never filters lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.columns import exact_total, int_total, iso_date, money_product, utc_date
from shelfline.operators.ranking import ranked
from shelfline.plans import warehouse as wh
from shelfline.sources.feed import feed_records
from shelfline.sources.tables import SourceTables

REPORT_SIZE = 10


def _line_totals(facts: DataFrame, *keys: str) -> DataFrame:
    """``keys, lines, units, revenue`` per key over order lines with non-NULL keys."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return (
        facts.filter(cond)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(money_product("quantity", "unit_price")).alias("revenue"),
        )
    )


def orders_per_area(facts: DataFrame, clients: DataFrame) -> DataFrame:
    """``area, order_lines, orders, units`` through the clients dimension."""
    per_order = _line_totals(facts, "client_id", "order_id")
    joined = per_order.join(clients.select("client_id", "area"), "client_id")
    return joined.groupBy("area").agg(
        F.sum("lines").cast("bigint").alias("order_lines"),
        F.count_distinct("order_id").alias("orders"),
        int_total("units").alias("units"),
    )


def revenue_per_department(facts: DataFrame, products: DataFrame) -> DataFrame:
    """``department, order_lines, revenue`` through the products dimension."""
    per_product = _line_totals(facts, "product_id")
    joined = per_product.join(products.select("product_id", "department"), "product_id")
    return joined.groupBy("department").agg(
        F.sum("lines").cast("bigint").alias("order_lines"),
        exact_total("revenue").alias("revenue"),
    )


def orders_per_store_type(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """``type, order_lines, stores, units`` through the stores dimension."""
    per_store = _line_totals(facts, "store_id")
    joined = per_store.join(stores.select("store_id", "type"), "store_id")
    return joined.groupBy("type").agg(
        F.sum("lines").cast("bigint").alias("order_lines"),
        F.count_distinct("store_id").alias("stores"),
        int_total("units").alias("units"),
    )


def top_products_by_quantity(facts: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """The ``k`` products with the most units ordered (products without a row still count)."""
    per_product = _line_totals(facts, "product_id").select(
        "product_id",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.col("lines").alias("order_lines"),
    )
    return ranked(per_product, "units", [F.asc("product_id")], k)


def top_clients_by_revenue(facts: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """The ``k`` clients who spent the most; ``orders`` counts their distinct orders."""
    per_client = (
        facts.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            exact_total(money_product("quantity", "unit_price")).alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    return ranked(per_client, "revenue", [F.asc("client_id")], k)


def daily_order_volume(facts: DataFrame) -> DataFrame:
    """``order_date, order_lines, orders, units, revenue`` per UTC order day."""
    return (
        facts.groupBy(utc_date("order_ts").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.count_distinct("order_id").alias("orders"),
            int_total("quantity").alias("units"),
            exact_total(money_product("quantity", "unit_price")).alias("revenue"),
        )
        .orderBy("order_date")
    )


def clients_per_area(clients: DataFrame) -> DataFrame:
    return clients.groupBy("area").agg(F.count_distinct("client_id").alias("clients"))


def stores_per_area_and_type(stores: DataFrame) -> DataFrame:
    return stores.groupBy("area", "type").agg(F.count_distinct("store_id").alias("stores"))


def products_per_aisle(products: DataFrame) -> DataFrame:
    return products.groupBy("department", "aisle").agg(F.count_distinct("product_id").alias("products"))


def stockout_days_per_department(feed: DataFrame, products: DataFrame) -> DataFrame:
    """``department, product_days, products``: distinct (run_date, product) reports per department."""
    days = feed.filter(F.col("product_id").isNotNull()).select("run_date", "product_id").distinct()
    departments = products.select("product_id", "department").distinct()
    return days.join(departments, "product_id").groupBy("department").agg(
        F.count(F.lit(1)).alias("product_days"),
        F.count_distinct("product_id").alias("products"),
    )


def stockouts_per_area(feed: DataFrame, stores: DataFrame) -> DataFrame:
    """``area, reports, products, stores``: distinct stock-out reports per store area."""
    reports = (
        feed.filter(F.col("product_id").isNotNull() & F.col("store_id").isNotNull())
        .select("run_date", "product_id", "store_id")
        .distinct()
    )
    return reports.join(stores.select("store_id", "area"), "store_id").groupBy("area").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("store_id").alias("stores"),
    )


def orders_on_stockout_days(facts: DataFrame, feed: DataFrame) -> DataFrame:
    """``product_id, lines, stockout_days, units``: lines ordered on a day their product was reported out.

    A stock-out day is the record's own date, when it is a valid ``YYYY-MM-DD``;
    the store plays no part.
    """
    stockout_days = (
        feed.filter(F.col("product_id").isNotNull())
        .select("product_id", iso_date("date").alias("day"))
        .filter(F.col("day").isNotNull())
        .distinct()
    )
    per_day = (
        facts.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", utc_date("order_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    )
    return per_day.join(stockout_days, ["product_id", "day"]).groupBy("product_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("stockout_days"),
        int_total("units").alias("units"),
    )


# --- jobs over a folder of source tables ------------------------------------------


def _facts(src: SourceTables, *columns: str) -> DataFrame:
    """The distinct order lines with only the columns a report uses."""
    return wh.facts_orders(src.distinct_versions("orders", *columns))


def _dim_clients(src: SourceTables) -> DataFrame:
    return wh.dim_clients(src.distinct_versions("clients", "fullname", "location_area_id"), src.code_table("location_areas").distinct())


def _dim_stores(src: SourceTables) -> DataFrame:
    return wh.dim_stores(
        src.retail("stores").distinct(),
        src.code_table("store_types").distinct(),
        src.code_table("location_areas").distinct(),
    )


def _dim_products(src: SourceTables) -> DataFrame:
    return wh.dim_products(
        src.retail("products").distinct(),
        src.code_table("aisles").distinct(),
        src.code_table("departments").distinct(),
    )


def run_orders_per_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, orders and units per client area; from the source tables in ``source_dir``."""
    src = SourceTables(spark, source_dir)
    return orders_per_area(_facts(src, "client_id", "quantity", "unit_price"), _dim_clients(src))


def run_revenue_per_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and exact revenue per product department; from the source tables in ``source_dir``."""
    src = SourceTables(spark, source_dir)
    return revenue_per_department(_facts(src, "product_id", "quantity", "unit_price"), _dim_products(src))


def run_orders_per_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, stores and units per store type; from the source tables in ``source_dir``."""
    src = SourceTables(spark, source_dir)
    return orders_per_store_type(_facts(src, "store_id", "quantity", "unit_price"), _dim_stores(src))


def run_top_products_by_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the most units ordered; from the source tables in ``source_dir``."""
    return top_products_by_quantity(_facts(SourceTables(spark, source_dir), "product_id", "quantity", "unit_price"))


def run_top_clients_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten clients who spent the most; from the source tables in ``source_dir``."""
    return top_clients_by_revenue(_facts(SourceTables(spark, source_dir), "client_id", "quantity", "unit_price"))


def run_daily_order_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, orders, units and exact revenue per UTC order day.

    Reads the source tables in ``source_dir``.
    """
    return daily_order_volume(_facts(SourceTables(spark, source_dir), "order_ts", "quantity", "unit_price"))


def run_clients_per_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct clients per area in the clients dimension; from the source tables in ``source_dir``."""
    return clients_per_area(_dim_clients(SourceTables(spark, source_dir)))


def run_stores_per_area_and_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct stores per area and store type; from the source tables in ``source_dir``."""
    return stores_per_area_and_type(_dim_stores(SourceTables(spark, source_dir)))


def run_products_per_aisle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct products per department and aisle; from the source tables in ``source_dir``."""
    return products_per_aisle(_dim_products(SourceTables(spark, source_dir)))


def run_stockout_days_per_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct out-of-stock product-days and products per department.

    Reads the source tables in ``source_dir``.
    """
    src = SourceTables(spark, source_dir)
    return stockout_days_per_department(feed_records(src.replies()), _dim_products(src))


def run_stockouts_per_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct out-of-stock reports, products and stores per store area.

    Reads the source tables in ``source_dir``.
    """
    src = SourceTables(spark, source_dir)
    return stockouts_per_area(feed_records(src.replies()), _dim_stores(src))


def run_orders_on_stockout_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, order lines placed on a day the feed reported it out of stock.

    Reads the source tables in ``source_dir``.
    """
    src = SourceTables(spark, source_dir)
    return orders_on_stockout_days(_facts(src, "product_id", "quantity", "order_ts"), feed_records(src.replies()))


# --- results stated in SQL ----------------------------------------------------------
# Each report stated over the raw source tables; tests compare the jobs with it.

_FACTS = "facts AS (SELECT DISTINCT * FROM shop_orders)"
_UTC_DAY = "DATE '1970-01-01' + CAST(floor(epoch_us({}) / 86400000000) AS INTEGER)"
_REVENUE = "CAST(coalesce(sum(f.quantity * f.unit_price), 0) AS DECIMAL(38,2))"

ORDERS_PER_AREA_SQL = f"""
WITH {_FACTS}, dim AS ({wh.DIM_CLIENTS_BODY_SQL})
SELECT d.area, count(*) AS order_lines, count(DISTINCT f.order_id) AS orders,
       coalesce(sum(f.quantity), 0) AS units
FROM facts f JOIN dim d ON f.client_id = d.client_id
GROUP BY d.area
"""

REVENUE_PER_DEPARTMENT_SQL = f"""
WITH {_FACTS}, dim AS ({wh.DIM_PRODUCTS_BODY_SQL})
SELECT d.department, count(*) AS order_lines, {_REVENUE} AS revenue
FROM facts f JOIN dim d ON f.product_id = d.product_id
GROUP BY d.department
"""

ORDERS_PER_STORE_TYPE_SQL = f"""
WITH {_FACTS}, dim AS ({wh.DIM_STORES_BODY_SQL})
SELECT d.type, count(*) AS order_lines, count(DISTINCT f.store_id) AS stores,
       coalesce(sum(f.quantity), 0) AS units
FROM facts f JOIN dim d ON f.store_id = d.store_id
GROUP BY d.type
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
WITH {_FACTS}
SELECT product_id, coalesce(sum(quantity), 0) AS units, count(*) AS order_lines
FROM facts WHERE product_id IS NOT NULL
GROUP BY product_id
ORDER BY units DESC, product_id ASC
LIMIT 10
"""

TOP_CLIENTS_BY_REVENUE_SQL = f"""
WITH {_FACTS}
SELECT f.client_id, {_REVENUE} AS revenue, count(DISTINCT f.order_id) AS orders
FROM facts f WHERE f.client_id IS NOT NULL
GROUP BY f.client_id
ORDER BY revenue DESC, f.client_id ASC
LIMIT 10
"""

DAILY_ORDER_VOLUME_SQL = f"""
WITH {_FACTS}
SELECT {_UTC_DAY.format('f.order_ts')} AS order_date, count(*) AS order_lines,
       count(DISTINCT f.order_id) AS orders, coalesce(sum(f.quantity), 0) AS units, {_REVENUE} AS revenue
FROM facts f
GROUP BY 1
ORDER BY 1
"""

CLIENTS_PER_AREA_SQL = f"""
SELECT area, count(DISTINCT client_id) AS clients FROM ({wh.DIM_CLIENTS_BODY_SQL}) d GROUP BY area
"""

STORES_PER_AREA_AND_TYPE_SQL = f"""
SELECT area, type, count(DISTINCT store_id) AS stores FROM ({wh.DIM_STORES_BODY_SQL}) d GROUP BY area, type
"""

PRODUCTS_PER_AISLE_SQL = f"""
SELECT department, aisle, count(DISTINCT product_id) AS products
FROM ({wh.DIM_PRODUCTS_BODY_SQL}) d GROUP BY department, aisle
"""
