"""Daily ingestion: source tables and feed replies to bronze, bronze to silver.

Bronze keeps what the sources gave, whole and unchanged: one headed CSV
snapshot per retail table and one raw JSON document per feed date. Silver
holds the distinct rows of each bronze snapshot as Parquet, typed by a
declared schema and checked by a validation gate before it is written.

Every snapshot lives under its run date (see
:class:`shelfline.operators.snapshots.SnapshotStore`), and every write
replaces only its own day, so reruns are idempotent and other days are never
touched. Row counts are taken with :class:`pyspark.sql.Observation` during
the write itself, not by a second scan.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.columns import iso_date
from shelfline.operators import quality
from shelfline.operators.snapshots import BRONZE, SILVER, SnapshotStore, iso
from shelfline.session import work_area
from shelfline.sources import feed
from shelfline.sources.tables import ORDERS_DDL, RETAIL_SCHEMAS, RETAIL_TABLES, SourceTables

FEED_TABLE = "out_of_stock"
DEFAULT_RUN_DATE = "2026-12-31"
FEED_START, FEED_END = "2026-01-01", "2026-12-31"
PARALLEL_TABLES = 4


class FeedNotLanded(Exception):
    """Requested feed dates had no landable reply."""

    def __init__(self, failed: dict[str, str]):
        self.failed = failed
        shown = ", ".join(f"{d}={o}" for d, o in sorted(failed.items())[:10])
        super().__init__(f"{len(failed)} feed date(s) not landed: {shown}")


def _observed_write(df: DataFrame, write: Callable[[DataFrame], object]) -> int:
    """Run ``write`` on ``df`` and return the number of rows it wrote."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


# --- retail tables ------------------------------------------------------------


def table_to_bronze(df: DataFrame, store: SnapshotStore, table: str, run_date: str) -> int:
    """Land a whole source table as the day's headed CSV snapshot; rows landed."""
    return _observed_write(df, lambda d: store.write_csv(d, BRONZE, table, run_date))


def extract_tables(
    tables: Mapping[str, DataFrame], store: SnapshotStore, run_date: str, parallel: int = PARALLEL_TABLES
) -> DataFrame:
    """Land every table; ``table_name, rows_landed``. Tables are landed concurrently."""
    names = list(tables)
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(names)))) as pool:
        landed = list(pool.map(lambda n: table_to_bronze(tables[n], store, n, run_date), names))
    spark = store.spark
    return spark.createDataFrame(list(zip(names, landed)), "table_name STRING, rows_landed BIGINT")


def table_to_silver(
    store: SnapshotStore,
    table: str,
    run_date: str,
    schema: str | None = None,
    rules: Mapping[str, Column] | None = None,
) -> tuple[int, int]:
    """Type, deduplicate and validate one bronze snapshot into silver.

    Returns ``(rows_in, rows_out)``. If a rule fails, :class:`GateFailed` is
    raised before anything is written, so the day's previous silver snapshot
    (if any) stays as it was.
    """
    obs_in = Observation()
    bronze = store.read_csv(BRONZE, table, run_date, schema or RETAIL_SCHEMAS[table])
    distinct = bronze.observe(obs_in, F.count(F.lit(1)).alias("rows")).distinct()
    if rules:
        distinct = distinct.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            quality.check(distinct, rules, table)
            rows_out = _observed_write(distinct, lambda d: store.write_parquet(d, SILVER, table, run_date))
        finally:
            distinct.unpersist()
    else:
        rows_out = _observed_write(distinct, lambda d: store.write_parquet(d, SILVER, table, run_date))
    return int(obs_in.get["rows"]), rows_out


def load_tables(
    store: SnapshotStore,
    run_date: str,
    tables: tuple[str, ...] = RETAIL_TABLES,
    rules: Mapping[str, Mapping[str, Column]] | None = None,
    parallel: int = PARALLEL_TABLES,
    schemas: Mapping[str, str] | None = None,
) -> DataFrame:
    """Move each table's bronze snapshot to silver; ``table_name, rows_in, rows_out``.

    ``schemas`` declares the columns of tables beyond the retail ones.

    A table that fails its gate is not written; the others still are, and the
    first failure is raised once all tables have been tried.
    """
    rules, schemas = rules or {}, schemas or {}
    errors: list[Exception] = []

    def load(name: str):
        try:
            return table_to_silver(store, name, run_date, schemas.get(name), rules.get(name))
        except quality.GateFailed as exc:
            errors.append(exc)
            return None

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        results = list(pool.map(load, tables))
    if errors:
        raise errors[0]
    rows = [(name, r[0], r[1]) for name, r in zip(tables, results)]
    return store.spark.createDataFrame(rows, "table_name STRING, rows_in BIGINT, rows_out BIGINT")


def read_silver_tables(store: SnapshotStore, run_date: str, tables=RETAIL_TABLES) -> dict[str, DataFrame]:
    return {name: store.read_parquet(SILVER, name, run_date) for name in tables}


# --- feed ---------------------------------------------------------------------


def feed_to_bronze(
    replies: DataFrame, store: SnapshotStore, start: str, end: str, allow_empty: bool = False
) -> DataFrame:
    """Land each requested day's landed reply body, unchanged, as its bronze document.

    Returns the outcome of every day in ``[start, end]`` (materialised). Days
    without a landable reply are not written; unless ``allow_empty`` they are
    reported as :class:`FeedNotLanded` after the landed days are written.
    """
    start, end = iso(start), iso(end)
    in_range = replies.filter(F.col("request_date").between(start, end))
    # One row per requested day: bounded by the length of the range.
    rows = feed.outcomes(in_range, start, end).collect()
    out = store.spark.createDataFrame(rows, "request_date STRING, outcome STRING, reply_id BIGINT, records BIGINT")
    # The bodies were read to classify the replies; the landed ones are now found by their id.
    landed = in_range.join(out.filter(F.col("outcome") == feed.LANDED), ["request_date", "reply_id"], "left_semi")
    bodies = landed.groupBy("request_date").agg(F.max_by("body", "fetched_at").alias("value"))
    store.write_days(bodies.select("value", F.col("request_date").cast("date").alias("run_date")), BRONZE, FEED_TABLE, fmt="text")
    failed = {r["request_date"]: r["outcome"] for r in rows if r["outcome"] != feed.LANDED}
    if failed and not allow_empty:
        raise FeedNotLanded(failed)
    return out


REPLY_LOG = "replies"


def fetch_replies(store: SnapshotStore, start: str, end: str, api_options: Mapping[str, str]) -> DataFrame:
    """Ask the live API for every day of ``[start, end]`` and append the replies to the reply log.

    The API is read once, through :class:`shelfline.sources.rest.OutOfStockApi`,
    and its replies are written before anything else uses them, so later
    steps never fetch again. The log under ``<root>/replies`` only grows:
    each fetch is a new reply in a folder of its own, and the latest landable
    one of a day wins downstream. Returns the replies of this fetch.
    """
    from shelfline.sources.rest import OutOfStockApi

    spark = store.spark
    spark.dataSource.register(OutOfStockApi)
    fetched = spark.read.format(OutOfStockApi.name()).options(**api_options).option("start", iso(start)).option(
        "end", iso(end)
    ).load()
    folder = f"{store.root}/{REPLY_LOG}/fetch={uuid.uuid4().hex}"
    fetched.write.parquet(folder)
    return spark.read.schema(feed.REPLY_DDL).parquet(folder)


def live_feed(
    store: SnapshotStore, start: str, end: str, api_options: Mapping[str, str]
) -> Callable[[], DataFrame]:
    """The API as the feed of :class:`SourceTables`: asked at the first use, and only once."""
    return cache(lambda: fetch_replies(store, start, end, api_options))


def read_reply_log(store: SnapshotStore) -> DataFrame:
    """Every reply fetched so far, as rows of the recorded reply table."""
    return store.spark.read.schema(feed.REPLY_DDL).parquet(f"{store.root}/{REPLY_LOG}").drop("fetch")


def read_bronze_feed(store: SnapshotStore, start: str | None = None, end: str | None = None) -> DataFrame:
    """Landed feed documents: ``run_date, body`` (one row per landed day)."""
    try:
        df = store.spark.read.text(store.table_path(BRONZE, FEED_TABLE), wholetext=True)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return store.spark.createDataFrame([], "run_date DATE, body STRING")
    if start is not None:
        df = df.filter(F.col("run_date") >= F.lit(iso(start)).cast("date"))
    if end is not None:
        df = df.filter(F.col("run_date") <= F.lit(iso(end)).cast("date"))
    # The text writer ends every document with one line separator; drop exactly that one.
    body = F.expr("substring(value, 1, length(value) - 1)")
    return df.select(F.col("run_date").cast("date").alias("run_date"), body.alias("body"))


def feed_days_to_silver(
    store: SnapshotStore,
    start: str | None = None,
    end: str | None = None,
    rules: Mapping[str, Column] | None = None,
    days: list[str] | None = None,
) -> DataFrame:
    """Parse, deduplicate and validate landed days into per-day silver snapshots.

    ``start``/``end`` bound the days read; ``days`` (ISO dates) picks exact
    days. The gate runs per day: a day that fails is not written, the others
    are. Returns ``run_date, silver_rows`` for the days written and raises
    nothing.
    """
    bronze = read_bronze_feed(store, start, end)
    if days is not None:
        bronze = bronze.filter(F.col("run_date").isin([dt.date.fromisoformat(d) for d in days]))
    # Clustering by day satisfies the distinct's distribution, so the whole
    # job shuffles once and every day ends up in a single task.
    parsed = feed.parse_records(bronze, date_column="run_date")
    records = parsed.repartition("run_date").distinct()
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rules:
            names = list(rules)
            per_day = records.groupBy("run_date").agg(
                *[F.count_if(~F.coalesce(rules[n], F.lit(False))).alias(n) for n in names]
            )
            bad = [r["run_date"] for r in per_day.collect() if any(r[n] for n in names)]
            if bad:
                records = records.filter(~F.col("run_date").isin(bad))
        counts = records.groupBy("run_date").agg(F.count(F.lit(1)).alias("silver_rows")).collect()
        store.write_days(records, SILVER, FEED_TABLE)
    finally:
        records.unpersist()
    return store.spark.createDataFrame(counts, "run_date DATE, silver_rows BIGINT")


def read_silver_feed(store: SnapshotStore, start=None, end=None) -> DataFrame:
    """Silver feed snapshots with ``run_date``; a window reads only its own days."""
    df = store.read_days(SILVER, FEED_TABLE, feed.SILVER_FEED_DDL, start, end)
    return df.select("run_date", *feed.RECORD_COLUMNS)


def feed_backfill(replies: DataFrame, store: SnapshotStore, start: str, end: str) -> DataFrame:
    """Land and load every day of ``[start, end]`` independently.

    One day's empty or failed reply neither stops nor changes the others.
    Returns ``run_date, outcome, silver_rows`` for every day in the range.
    """
    report = feed_to_bronze(replies, store, start, end, allow_empty=True)
    landed_days = [r["request_date"] for r in report.filter(F.col("outcome") == feed.LANDED).collect()]
    if landed_days:
        written = feed_days_to_silver(store, min(landed_days), max(landed_days), days=landed_days)
    else:
        written = store.spark.createDataFrame([], "run_date DATE, silver_rows BIGINT")
    return report.join(
        written.select(F.date_format("run_date", "yyyy-MM-dd").alias("request_date"), "silver_rows"),
        "request_date",
        "left",
    ).select(
        F.col("request_date").cast("date").alias("run_date"),
        "outcome",
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
    )


# --- the day's silver state, used by the warehouse refresh -----------------------


def land_and_load_day(spark: SparkSession, src: SourceTables, root: str, run_date: str) -> SnapshotStore:
    """Bronze, then silver, for one day: the retail tables and the feed of ``run_date``."""
    store = SnapshotStore(spark, root)
    extract_tables(src.retail_tables(), store, run_date)
    feed_to_bronze(src.replies(), store, run_date, run_date)
    load_tables(store, run_date)
    feed_days_to_silver(store, run_date, run_date)
    return store


def daily_silver_state(spark: SparkSession, src: SourceTables, root: str, run_date: str | None = None):
    """Land and load one day, then read its silver tables and silver feed back."""
    from shelfline.plans.warehouse import latest_landed_date

    run_date = run_date or latest_landed_date(src.replies())
    store = land_and_load_day(spark, src, root, run_date)
    silver = read_silver_tables(store, run_date)
    feed_day = read_silver_feed(store, run_date, run_date)
    return silver, feed_day


# --- jobs over a folder of source tables ------------------------------------------


def run_orders_to_bronze(spark: SparkSession, source_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Land the whole orders table as CSV and return the rows read back from the snapshot."""
    store = SnapshotStore(spark, work_area(spark, "lake"))
    table_to_bronze(SourceTables(spark, source_dir).retail("orders"), store, "orders", run_date)
    return store.read_csv(BRONZE, "orders", run_date, ORDERS_DDL)


def run_daily_bronze_extract(spark: SparkSession, source_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The eight retail tables landed as CSV, rows landed per table.

    Reads the source tables in ``source_dir``.
    """
    store = SnapshotStore(spark, work_area(spark, "lake"))
    return extract_tables(SourceTables(spark, source_dir).retail_tables(), store, run_date)


def run_orders_to_silver(spark: SparkSession, source_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Land orders in bronze, load them to silver without rules, return the silver snapshot."""
    store = SnapshotStore(spark, work_area(spark, "lake"))
    table_to_bronze(SourceTables(spark, source_dir).retail("orders"), store, "orders", run_date)
    table_to_silver(store, "orders", run_date)
    return store.read_parquet(SILVER, "orders", run_date)


def run_daily_silver_load(spark: SparkSession, source_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The eight retail tables moved to silver, rows in and out per table.

    Reads the source tables in ``source_dir``.
    """
    store = SnapshotStore(spark, work_area(spark, "lake"))
    extract_tables(SourceTables(spark, source_dir).retail_tables(), store, run_date)
    return load_tables(store, run_date)


def run_orders_validation_gate(spark: SparkSession, source_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Gate the day's orders with the order rules; return the violations per rule.

    The silver snapshot is written only when every count is zero.
    """
    store = SnapshotStore(spark, work_area(spark, "lake"))
    table_to_bronze(SourceTables(spark, source_dir).retail("orders"), store, "orders", run_date)
    rules = quality.order_rules()
    try:
        table_to_silver(store, "orders", run_date, rules=rules)
    except quality.GateFailed as failed:
        return spark.createDataFrame(list(failed.violations.items()), "rule STRING, violations BIGINT")
    distinct = store.read_parquet(SILVER, "orders", run_date)
    return quality.violation_counts(distinct, rules)


def rental_rules() -> dict[str, dict[str, Column]]:
    """What the rows of the rental tables must have: the key and times that their database always fills."""
    filled = {
        "actor": ["actor_id", "last_update"],
        "film_actor": ["actor_id", "film_id", "last_update"],
        "film_category": ["category_id", "last_update"],
        "inventory": ["inventory_id", "store_id", "last_update"],
        "rental": ["rental_id", "rental_date", "customer_id", "staff_id"],
        "payment": ["payment_id", "payment_date", "customer_id"],
        "category": ["category_id"],
    }
    return {table: {f"not_null_{name}": F.col(name).isNotNull() for name in names} for table, names in filled.items()}


def land_and_load_tables(
    tables: Mapping[str, DataFrame], store: SnapshotStore, run_date: str, rules: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Land any tables in bronze and load their distinct rows to silver; ``table_name, rows_landed, silver_rows``.

    Columns and types are those of the given tables.
    """
    extract_tables(tables, store, run_date)
    schemas = {name: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema) for name, df in tables.items()}
    loaded = load_tables(store, run_date, tuple(tables), rules, schemas=schemas)
    return loaded.withColumnsRenamed({"rows_in": "rows_landed", "rows_out": "silver_rows"})


def run_rental_daily_load(spark: SparkSession, source_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The rental database's seven tables landed and loaded, so that the film reports can leave it alone."""
    store = SnapshotStore(spark, work_area(spark, "lake"))
    return land_and_load_tables(SourceTables(spark, source_dir).rental_tables(), store, run_date, rental_rules())


def run_feed_to_bronze(
    spark: SparkSession, source_dir: str, start: str = FEED_START, end: str = FEED_END, allow_empty: bool = True
) -> DataFrame:
    """Per requested day, the outcome of the feed and the landed reply.

    Reads the source tables in ``source_dir``. Unless ``allow_empty``, a day that is not landed is an error.
    """
    store = SnapshotStore(spark, work_area(spark, "lake"))
    return feed_to_bronze(SourceTables(spark, source_dir).replies(), store, start, end, allow_empty)


def run_feed_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every landable day, load all of them to silver, return the silver feed."""
    store = SnapshotStore(spark, work_area(spark, "lake"))
    replies = SourceTables(spark, source_dir).replies()
    day = iso_date("request_date")
    bounds = replies.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if bounds["lo"] is None:
        return read_silver_feed(store)
    feed_to_bronze(replies, store, bounds["lo"], bounds["hi"], allow_empty=True)
    feed_days_to_silver(store)
    return read_silver_feed(store)


def run_feed_backfill(spark: SparkSession, source_dir: str, start: str = FEED_START, end: str = FEED_END) -> DataFrame:
    """Per day of a range, the feed outcome and the silver rows written.

    Reads the source tables in ``source_dir``.
    """
    store = SnapshotStore(spark, work_area(spark, "lake"))
    return feed_backfill(SourceTables(spark, source_dir).replies(), store, start, end)


def run_feed_history_window(
    spark: SparkSession, source_dir: str, start: str = "2026-03-01", end: str = "2026-03-31"
) -> DataFrame:
    """Load the window's days of the feed and read them back."""
    store = SnapshotStore(spark, work_area(spark, "lake"))
    feed_backfill(SourceTables(spark, source_dir).replies(), store, start, end)
    return read_silver_feed(store, start, end)


# --- results stated in SQL ----------------------------------------------------------
# What the table jobs report, stated over the raw source tables.

_RETAIL_SQL = {
    "orders": "SELECT * FROM shop_orders",
    "clients": "SELECT * FROM shoppers",
    "products": "SELECT * FROM products",
    "stores": "SELECT * FROM stores",
    **{
        name: f"SELECT code_id, label FROM lookups WHERE source_table = '{name}'"
        for name in ("location_areas", "store_types", "aisles", "departments")
    },
}

ORDERS_AS_LANDED_SQL = "SELECT * FROM shop_orders"

SILVER_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"

ROWS_LANDED_PER_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_landed FROM ({sql}) t" for name, sql in _RETAIL_SQL.items()
)

ROWS_IN_AND_OUT_PER_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql}) a) AS rows_in, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM ({sql}) b) c) AS rows_out"
    for name, sql in _RETAIL_SQL.items()
)

_RENTAL_SQL = {
    name: f"SELECT * FROM {name}" for name in ("actor", "film_actor", "film_category", "inventory", "rental", "payment")
} | {"category": "SELECT code_id, label FROM lookups WHERE source_table = 'category'"}

RENTAL_ROWS_PER_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql}) a), (SELECT count(*) FROM (SELECT DISTINCT * FROM ({sql}) b) c)"
    for name, sql in _RENTAL_SQL.items()
)

_RULE_SQL = {
    "not_null_order_id": "order_id IS NOT NULL",
    "not_null_product": "product_id IS NOT NULL",
    "positive_quantity": "quantity > 0",
    "price_not_negative": "unit_price >= 0",
    "known_status": "lower(trim(status, ' ' || chr(9))) IN ('placed', 'paid', 'shipped', 'cancelled', 'returned')",
}

ORDER_RULE_VIOLATIONS_SQL = "WITH d AS (SELECT DISTINCT * FROM shop_orders)\n" + "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE NOT coalesce({cond}, false)) AS violations FROM d"
    for rule, cond in _RULE_SQL.items()
)


def run_feed_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys and JSON value types of the records in every date's landed reply."""
    return feed.field_profile(SourceTables(spark, source_dir).replies())
