"""Command line for schedulers: run one day, backfill the feed, or print a report.

Examples::

    spark-submit -m shelfline day --source /exports --lake hdfs:///lake \\
        --warehouse-url jdbc:postgresql://wh/dw --warehouse-user etl --run-date 2026-05-08
    python -m shelfline backfill --source /exports --lake /lake --start 2026-01-01 --end 2026-03-31
    python -m shelfline report top_actors --source /exports

Passwords are read from the environment variables ``SHELFLINE_WAREHOUSE_PASSWORD``,
``SHELFLINE_DATABASE_PASSWORD`` and ``SHELFLINE_API_PASSWORD``, never from the
command line.
"""

from __future__ import annotations

import argparse
import os
import sys

from shelfline.operators.quality import GateFailed
from shelfline.operators.snapshots import SnapshotStore
from shelfline.plans import audits, current, daily, history, ingest, rental, retail
from shelfline.plans import warehouse as wh
from shelfline.session import build_session
from shelfline.sources.jdbc import JdbcTables
from shelfline.sources.tables import SourceTables

# Reports that read only the source tables, by name.
REPORTS = {
    "films_per_category": rental.run_films_per_category,
    "top_actors": rental.run_top_actors,
    "top_actors_by_id": rental.run_top_actors_by_id,
    "top_category_by_payment_count": rental.run_top_category_by_payment_count,
    "top_category_by_revenue": rental.run_top_category_by_revenue,
    "revenue_per_category": rental.run_revenue_per_category,
    "monthly_category_revenue": rental.run_monthly_category_revenue,
    "top_actors_by_revenue": rental.run_top_actors_by_revenue,
    "rental_chain_orphans": rental.run_rental_chain_orphans,
    "orders_per_area": retail.run_orders_per_area,
    "revenue_per_department": retail.run_revenue_per_department,
    "top_products_by_quantity": retail.run_top_products_by_quantity,
    "orders_per_store_type": retail.run_orders_per_store_type,
    "stockout_days_per_department": retail.run_stockout_days_per_department,
    "orders_on_stockout_days": retail.run_orders_on_stockout_days,
    "clients_per_area": retail.run_clients_per_area,
    "stores_per_area_and_type": retail.run_stores_per_area_and_type,
    "products_per_aisle": retail.run_products_per_aisle,
    "daily_order_volume": retail.run_daily_order_volume,
    "top_clients_by_revenue": retail.run_top_clients_by_revenue,
    "stockouts_per_area": retail.run_stockouts_per_area,
    "latest_order_lines": current.run_latest_order_lines,
    "current_clients": current.run_current_clients,
    "client_history": history.run_client_history,
    "stockout_episodes": history.run_stockout_episodes,
    "film_peak_demand": history.run_film_peak_demand,
    "lost_sales_estimate": history.run_lost_sales_estimate,
    "dimension_orphans": audits.run_dimension_orphans,
    "key_conflicts": audits.run_key_conflicts,
    "feed_date_quality": audits.run_feed_date_quality,
    "late_order_lines": audits.run_late_order_lines,
    "feed_field_profile": ingest.run_feed_field_profile,
}


def _warehouse(args) -> wh.Warehouse:
    if args.warehouse_url:
        props = {"user": args.warehouse_user or "", "password": os.environ.get("SHELFLINE_WAREHOUSE_PASSWORD", "")}
        if args.warehouse_driver:
            props["driver"] = args.warehouse_driver
        return wh.JdbcWarehouse(args.warehouse_url, props)
    if args.warehouse_db:
        return wh.CatalogWarehouse(args.warehouse_db)
    return wh.ParquetWarehouse(args.warehouse_path or f"{args.lake.rstrip('/')}/gold")


def _add_sources(command: argparse.ArgumentParser) -> None:
    """Where the tables and the feed come from: exports, or the live database and API."""
    command.add_argument("--source", help="folder of <table>.parquet source exports")
    command.add_argument("--database-url", help="read the retail tables from this JDBC database instead")
    command.add_argument("--database-user")
    command.add_argument("--database-driver")
    command.add_argument("--table", action="append", default=[], metavar="NAME=SOURCE", help="a table's name in the source")
    command.add_argument("--api-url", help="ask this API for the feed instead of reading recorded replies")
    command.add_argument("--api-user")
    command.add_argument("--api-auth-endpoint", default="auth")
    command.add_argument("--api-data-endpoint", default="out_of_stock")


def _sources(spark, args, start: str, end: str) -> SourceTables:
    reader, feed = None, None
    if args.database_url:
        props = {"user": args.database_user or "", "password": os.environ.get("SHELFLINE_DATABASE_PASSWORD", "")}
        if args.database_driver:
            props["driver"] = args.database_driver
        reader = JdbcTables(spark, args.database_url, props).read
    if args.api_url:
        options = {
            "base_url": args.api_url,
            "username": args.api_user or "",
            "password": os.environ.get("SHELFLINE_API_PASSWORD", ""),
            "auth_endpoint": args.api_auth_endpoint,
            "data_endpoint": args.api_data_endpoint,
        }
        feed = ingest.live_feed(SnapshotStore(spark, args.lake), start, end, options)
    names = dict(item.split("=", 1) for item in args.table)
    return SourceTables(spark, args.source, reader, names, feed)


def _print(df) -> None:
    """All rows of a report."""
    df.show(max(df.count(), 1), False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    day = sub.add_parser("day", help="land, load and publish one run date")
    _add_sources(day)
    day.add_argument("--lake", required=True, help="root of the bronze and silver snapshots")
    day.add_argument("--run-date", required=True)
    day.add_argument("--warehouse-url")
    day.add_argument("--warehouse-user")
    day.add_argument("--warehouse-driver")
    day.add_argument("--warehouse-db", help="publish as catalog tables of this database")
    day.add_argument("--warehouse-path", help="publish as Parquet folders under this path")

    backfill = sub.add_parser("backfill", help="land and load the feed for a range of dates")
    _add_sources(backfill)
    backfill.add_argument("--lake", required=True)
    backfill.add_argument("--start", required=True)
    backfill.add_argument("--end", required=True)

    report = sub.add_parser("report", help="print one report")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--source", required=True)
    report.add_argument("--rows", type=int, help="print at most this many rows")

    args = parser.parse_args(argv)
    spark = build_session()
    try:
        _run(spark, args)
    except (ingest.FeedNotLanded, GateFailed) as stopped:
        print(f"shelfline: {stopped}", file=sys.stderr)
        return 2
    return 0


def _run(spark, args) -> None:
    if args.command == "day":
        src = _sources(spark, args, args.run_date, args.run_date)
        _print(daily.run_day(src, SnapshotStore(spark, args.lake), _warehouse(args), args.run_date))
    elif args.command == "backfill":
        replies = _sources(spark, args, args.start, args.end).replies()
        _print(ingest.feed_backfill(replies, SnapshotStore(spark, args.lake), args.start, args.end))
    else:
        found = REPORTS[args.name](spark, args.source)
        _print(found.limit(args.rows) if args.rows else found)


if __name__ == "__main__":
    sys.exit(main())
