"""Daily sales per store from a stream of order lines."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from conftest import duckdb_over
from helpers import rows_of, same_rows
from pyspark.sql import functions as F

from shelfline.sources.tables import ORDERS_DDL
from shelfline.streaming import store_sales


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_totals_equal_sql(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    expected = [tuple(row) for row in duckdb_over(folder).execute(store_sales.STORE_SALES_SQL).fetchall()]
    assert same_rows(rows_of(store_sales.run_live_store_sales(spark, folder)), expected)


def test_any_order_of_arrival_and_a_failure_between(spark, data_dir, scratch, monkeypatch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/shop_orders.parquet")
    lines.repartition(6, F.rand(3)).write.parquet(f"{scratch}/lines")
    expected = duckdb_over(f"{data_dir}/sf0.001").execute(store_sales.STORE_SALES_SQL).fetchall()
    whole = store_sales.StoreTotals.add

    def fails(self, changes, batch_id):
        if batch_id == 3:
            changes.write.parquet(f"{scratch}/lost")
            raise RuntimeError("stopped by the test")
        whole(self, changes, batch_id)

    places = (f"{scratch}/lines", f"{scratch}/totals", f"{scratch}/checkpoint")
    monkeypatch.setattr(store_sales.StoreTotals, "add", fails)
    with pytest.raises(Exception, match="stopped by the test"):
        store_sales.start(spark, *places, files_per_trigger=1).awaitTermination()
    totals = store_sales.StoreTotals(spark, places[1])
    halfway = totals.current().agg(F.sum("orders")).first()[0]
    assert 0 < halfway < sum(row[2] for row in expected)
    monkeypatch.setattr(store_sales.StoreTotals, "add", whole)
    store_sales.start(spark, *places, files_per_trigger=1).awaitTermination()
    assert same_rows(rows_of(totals.current()), [tuple(row) for row in expected])


def test_a_correction_moves_a_line_to_another_store(spark, scratch):
    day = dt.datetime(2026, 3, 1, 12)
    price = decimal.Decimal("2.50")

    def line(number, store, quantity, hour, order_ts=day):
        return (1, number, None, store, 5, quantity, price, "paid", None, None, order_ts, day + dt.timedelta(hours=hour))

    arrivals = [
        [line(1, 7, 2, 5), line(2, 7, None, 0)],
        [line(1, 7, 9, 1), line(1, 7, 2, 5)],  # an earlier version and a repeated row change nothing
        [line(1, None, 3, 6), line(2, 8, -1, 3, day - dt.timedelta(days=30))],
    ]
    found = []
    for n, rows in enumerate(arrivals):
        spark.createDataFrame(rows, ORDERS_DDL).coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        store_sales.start(spark, f"{scratch}/lines", f"{scratch}/totals", f"{scratch}/checkpoint").awaitTermination()
        found.append({tuple(r) for r in store_sales.StoreTotals(spark, f"{scratch}/totals").current().collect()})
    first = {(7, day.date(), 1, 2, decimal.Decimal("5.00"))}
    assert found[0] == found[1] == first
    assert found[2] == {
        (None, day.date(), 1, 3, decimal.Decimal("7.50")),
        (8, dt.date(2026, 1, 30), 1, -1, decimal.Decimal("-2.50")),
    }
