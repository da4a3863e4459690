"""Data-quality audits of what the warehouse model silently does.

* :func:`dimension_orphans` lists the base rows that the inner lookup joins of
  the dimensions drop, per missing key value.
* :func:`key_conflicts` lists source keys that keep several distinct rows
  after whole-row deduplication: silver keeps all of them and gold repeats
  the entity once per version.
* :func:`feed_date_quality` sorts every landed day's records by the date they
  carry: the request date, an earlier or later date, a year-day-month date,
  or no readable date at all.
* :func:`late_order_lines` measures how long order lines take to reach the
  source table, per order day, which bounds how far back a daily load must
  look to catch late lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.columns import iso_date, utc_date
from shelfline.sources.feed import feed_records
from shelfline.sources.tables import CODE_TABLES, SourceTables

# (dimension, lookup, base table, base key column) of every lookup join in gold.
DIMENSION_LINKS = (
    ("dim_clients", "location_areas", "clients", "location_area_id"),
    ("dim_stores", "store_types", "stores", "store_type_id"),
    ("dim_stores", "location_areas", "stores", "location_area_id"),
    ("dim_products", "aisles", "products", "aisle_id"),
    ("dim_products", "departments", "products", "department_id"),
)

# Key columns of each deduplicated table: table -> (id column, line column or None).
TABLE_KEYS: dict[str, tuple[str, str | None]] = {
    "orders": ("order_id", "line_no"),
    "clients": ("id", None),
    "products": ("product_id", None),
    "stores": ("store_id", None),
    **{name: (id_col, None) for name, (id_col, _) in CODE_TABLES.items()},
}


def dimension_orphans(silver: Mapping[str, DataFrame]) -> DataFrame:
    """``dimension, lookup, key_value, rows_dropped`` for NULL or unknown lookup keys.

    ``silver`` holds the distinct rows of the base tables and the code tables.
    A base row lacking two lookups counts under both.
    """
    parts = []
    for dimension, lookup, base, key in DIMENSION_LINKS:
        code_id = CODE_TABLES[lookup][0]
        codes = silver[lookup].select(F.col(code_id).alias("code"))
        lost = silver[base].join(codes, F.col(key) == F.col("code"), "left_anti")
        parts.append(
            lost.groupBy(F.col(key).cast("int").alias("key_value")).agg(
                F.lit(dimension).alias("dimension"),
                F.lit(lookup).alias("lookup"),
                F.count(F.lit(1)).alias("rows_dropped"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("dimension", "lookup", "key_value", "rows_dropped")


def key_conflicts(silver: Mapping[str, DataFrame], codes: DataFrame | None = None) -> DataFrame:
    """``table_name, id, line_no, versions`` for keys with two or more distinct rows.

    ``silver`` holds the distinct rows of each table named in :data:`TABLE_KEYS`.
    ``codes`` may instead carry every code table at once, as the distinct
    ``source_table, code_id, label`` rows of ``lookups``: one scan and one
    aggregation then cover them all. A NULL key is a group of its own.
    """
    parts = []
    if codes is not None:
        parts.append(
            codes.groupBy(F.col("source_table").alias("table_name"), F.col("code_id").cast("bigint").alias("id"))
            .agg(F.count(F.lit(1)).alias("versions"))
            .filter(F.col("versions") > 1)
            .select("table_name", "id", F.lit(None).cast("int").alias("line_no"), "versions")
        )
    for table, (id_col, line_col) in TABLE_KEYS.items():
        if table not in silver:
            continue
        line = F.col(line_col).cast("int") if line_col else F.lit(None).cast("int")
        parts.append(
            silver[table]
            .groupBy(F.col(id_col).cast("bigint").alias("id"), line.alias("line_no"))
            .agg(F.count(F.lit(1)).alias("versions"))
            .filter(F.col("versions") > 1)
            .select(F.lit(table).alias("table_name"), "id", "line_no", "versions")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def feed_date_quality(feed: DataFrame) -> DataFrame:
    """Per landed day, how many distinct records carry which kind of date.

    ``same_day``: the record date equals the request date; ``earlier`` /
    ``later``: another valid ``YYYY-MM-DD`` date before / after it;
    ``day_month_swapped``: not a valid ``YYYY-MM-DD`` date but a valid
    ``YYYY-DD-MM`` one; ``unreadable``: anything else, NULL included.
    """
    day = iso_date("date")
    swapped = F.when(
        F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(F.col("date"), "yyyy-dd-MM")
    )
    kind = (
        F.when(day == F.col("run_date"), F.lit("same_day"))
        .when(day < F.col("run_date"), F.lit("earlier"))
        .when(day > F.col("run_date"), F.lit("later"))
        .when(swapped.isNotNull(), F.lit("day_month_swapped"))
        .otherwise(F.lit("unreadable"))
    )
    kinds = ["same_day", "earlier", "later", "day_month_swapped", "unreadable"]
    return (
        feed.groupBy("run_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            *[F.count_if(kind == F.lit(k)).alias(k) for k in kinds],
        )
        .orderBy("run_date")
    )


# Upper ends of the delay buckets, in days, between order day and load day.
DELAY_BUCKETS = (("same_day", 0), ("next_day", 1), ("within_week", 7))


def late_order_lines(facts: DataFrame) -> DataFrame:
    """Per UTC order day: lines by how many days after the order day they were loaded.

    ``same_day`` (loaded on the order day or before it), ``next_day``,
    ``within_week`` (2 to 7 days), ``later`` (more than 7), and the largest
    delay seen.
    """
    delay = F.datediff(utc_date("loaded_at"), utc_date("order_ts"))
    lower = None
    buckets = []
    for name, upper in DELAY_BUCKETS:
        cond = delay <= upper if lower is None else (delay > lower) & (delay <= upper)
        buckets.append(F.count_if(cond).alias(name))
        lower = upper
    return (
        facts.groupBy(utc_date("order_ts").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            *buckets,
            F.count_if(delay > lower).alias("later"),
            F.max(delay).alias("max_delay_days"),
        )
        .orderBy("order_date")
    )


def _silver(src: SourceTables, names) -> dict[str, DataFrame]:
    return {name: src.retail(name).distinct() for name in names}


def run_dimension_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base rows the dimensions drop, per missing lookup key; from the source tables in ``source_dir``."""
    src = SourceTables(spark, source_dir)
    names = ("stores", "products", "location_areas", "store_types", "aisles", "departments")
    clients = src.distinct_versions("clients", "location_area_id")
    return dimension_orphans({"clients": clients, **_silver(src, names)})


def run_feed_date_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed feed day, records by the kind of date they carry.

    Reads the source tables in ``source_dir``.
    """
    return feed_date_quality(feed_records(SourceTables(spark, source_dir).replies()))


def run_late_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC order day, order lines by how many days later they were loaded.

    Reads the source tables in ``source_dir``.
    """
    return late_order_lines(SourceTables(spark, source_dir).distinct_versions("orders", "order_ts"))


def run_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys that keep two or more distinct rows after deduplication.

    Reads the source tables in ``source_dir``.
    """
    src = SourceTables(spark, source_dir)
    versions = {name: src.distinct_versions(name) for name in ("orders", "clients")}
    silver = versions | _silver(src, ("products", "stores"))
    codes = (
        src.raw("lookups")
        .filter(F.col("source_table").isin(*CODE_TABLES))
        .select("source_table", "code_id", "label")
        .distinct()
    )
    return key_conflicts(silver, codes)


# --- results stated in SQL ----------------------------------------------------------
# Both audits stated over the raw source tables; tests compare the jobs with it.

_BASE_SQL = {
    "clients": "(SELECT DISTINCT * FROM shoppers)",
    "stores": "(SELECT DISTINCT * FROM stores)",
    "products": "(SELECT DISTINCT * FROM products)",
}

DIMENSION_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{dimension}' AS dimension, '{lookup}' AS lookup, CAST(b.{key} AS INTEGER) AS key_value, "
    f"count(*) AS rows_dropped FROM {_BASE_SQL[base]} b "
    f"WHERE b.{key} IS NULL OR b.{key} NOT IN (SELECT code_id FROM lookups WHERE source_table = '{lookup}') "
    f"GROUP BY b.{key}"
    for dimension, lookup, base, key in DIMENSION_LINKS
)

_KEYED_SQL = {
    "orders": ("(SELECT DISTINCT * FROM shop_orders)", "order_id", "line_no"),
    "clients": ("(SELECT DISTINCT * FROM shoppers)", "id", None),
    "products": ("(SELECT DISTINCT * FROM products)", "product_id", None),
    "stores": ("(SELECT DISTINCT * FROM stores)", "store_id", None),
    **{
        name: (f"(SELECT DISTINCT code_id, label FROM lookups WHERE source_table = '{name}')", "code_id", None)
        for name in CODE_TABLES
    },
}

KEY_CONFLICTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, CAST(t.{id_col} AS BIGINT) AS id, "
    f"{'CAST(t.' + line + ' AS INTEGER)' if line else 'CAST(NULL AS INTEGER)'} AS line_no, count(*) AS versions "
    f"FROM {source} t GROUP BY t.{id_col}{', t.' + line if line else ''} HAVING count(*) > 1"
    for table, (source, id_col, line) in _KEYED_SQL.items()
)

_UTC_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_us({}) / 86400000000) AS INTEGER))"
_DELAY = f"({_UTC_DAY.format('loaded_at')} - {_UTC_DAY.format('order_ts')})"

LATE_ORDER_LINES_SQL = f"""
SELECT {_UTC_DAY.format('order_ts')} AS order_date, count(*) AS order_lines,
       count(*) FILTER (WHERE {_DELAY} <= 0) AS same_day,
       count(*) FILTER (WHERE {_DELAY} = 1) AS next_day,
       count(*) FILTER (WHERE {_DELAY} BETWEEN 2 AND 7) AS within_week,
       count(*) FILTER (WHERE {_DELAY} > 7) AS later,
       max({_DELAY}) AS max_delay_days
FROM (SELECT DISTINCT * FROM shop_orders) o
GROUP BY 1
ORDER BY 1
"""
