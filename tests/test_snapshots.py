"""Snapshots round-trip exactly; reruns replace only their own day."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from helpers import rows_of, same_rows
from shelfline.operators import quality
from shelfline.operators.snapshots import BRONZE, SILVER, SnapshotStore
from shelfline.plans import ingest
from shelfline.sources.tables import ORDERS_DDL, SourceTables

# Text values made up for the test, each one a way CSV can lose data.
AWKWARD_TEXT = [
    None, "", " ", "\t", "  lead", "trail  ", 'say "hi", ok', "two\nlines", "cr\r\nlf", "\\N",
    "é", "Ünïcödé 中文", ",", '"', '""', "x\ty", "#hash", "null", "NULL", "\n", " \t padded \t ",
    "x" * 5000,
]


def awkward_orders(spark):
    ts = dt.datetime(2026, 1, 2, 3, 4, 5, 123456, tzinfo=dt.timezone.utc)
    rows = [
        (i, 1, None if i % 3 else 7, 3001, 100001, i - 5, Decimal("1.10"), " Paid\t", text, text, ts, ts)
        for i, text in enumerate(AWKWARD_TEXT)
    ]
    rows.append(rows[0])  # an exact repeat must survive the landing
    return spark.createDataFrame(rows, ORDERS_DDL)


def test_csv_snapshot_is_lossless(spark, scratch):
    store = SnapshotStore(spark, scratch)
    orders = awkward_orders(spark)
    assert ingest.table_to_bronze(orders.repartition(3), store, "orders", "2026-01-02") == len(AWKWARD_TEXT) + 1
    back = store.read_csv(BRONZE, "orders", "2026-01-02", ORDERS_DDL)
    assert same_rows(rows_of(back), rows_of(orders))


def test_snapshots_take_little_space(spark, data_dir, scratch):
    def size(path):
        return sum(os.path.getsize(f"{path}/{name}") for name in os.listdir(path) if name.startswith("part-"))

    store, orders = SnapshotStore(spark, scratch), spark.read.parquet(f"{data_dir}/sf0.01/shop_orders.parquet")
    path = store.path(BRONZE, "orders", "2026-01-02")
    store.write_csv(orders, BRONZE, "orders", "2026-01-02")
    text = sum(len(row.value.encode()) + 1 for row in spark.read.text(path).collect())
    assert size(path) < text / 2
    orders.write.option("compression", "snappy").parquet(f"{scratch}/plain")
    assert size(store.write_parquet(orders, SILVER, "orders", "2026-01-02")) < 0.9 * size(f"{scratch}/plain")


def test_orders_to_bronze_round_trips_the_source(spark, data_dir):
    src = f"{data_dir}/odd"
    assert same_rows(rows_of(ingest.run_orders_to_bronze(spark, src)), rows_of(SourceTables(spark, src).raw("shop_orders")))


def test_rerun_replaces_only_its_day(spark, scratch):
    store = SnapshotStore(spark, scratch)
    one = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "area_id INT, area STRING")
    other = spark.createDataFrame([(9, "z")], "area_id INT, area STRING")
    ingest.table_to_bronze(other, store, "location_areas", "2026-01-01")
    ingest.table_to_silver(store, "location_areas", "2026-01-01")
    for _ in range(2):
        ingest.table_to_bronze(one, store, "location_areas", "2026-01-02")
        assert ingest.table_to_silver(store, "location_areas", "2026-01-02") == (3, 2)
    assert sorted(rows_of(store.read_parquet(SILVER, "location_areas", "2026-01-02"))) == [(1, "a"), (2, "b")]
    assert rows_of(store.read_parquet(SILVER, "location_areas", "2026-01-01")) == [(9, "z")]


def test_failed_gate_keeps_previous_snapshot(spark, scratch):
    store = SnapshotStore(spark, scratch)
    good = spark.createDataFrame([(1, "a")], "area_id INT, area STRING")
    bad = spark.createDataFrame([(None, "a"), (2, None)], "area_id INT, area STRING")
    rules = {"has_id": spark_col("area_id").isNotNull(), "has_label": spark_col("area").isNotNull()}
    ingest.table_to_bronze(good, store, "location_areas", "2026-01-02")
    ingest.table_to_silver(store, "location_areas", "2026-01-02", rules=rules)
    ingest.table_to_bronze(bad, store, "location_areas", "2026-01-02")
    with pytest.raises(quality.GateFailed) as failed:
        ingest.table_to_silver(store, "location_areas", "2026-01-02", rules=rules)
    assert failed.value.violations == {"has_id": 1, "has_label": 1}
    assert rows_of(store.read_parquet(SILVER, "location_areas", "2026-01-02")) == [(1, "a")]


def spark_col(name):
    from pyspark.sql import functions as F

    return F.col(name)


def test_gate_counts_null_results_as_violations(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "quantity INT")
    counts = {r[0]: r[1] for r in quality.violation_counts(df, {"positive": spark_col("quantity") > 0}).collect()}
    assert counts == {"positive": 2}
    assert quality.check(df, {}) == {}


def test_order_rules_trim_and_lower_status(spark):
    df = spark.createDataFrame(
        [(1, 2, 1, Decimal("1.00"), " Paid\t"), (1, 2, 1, Decimal("1.00"), "lost"), (None, None, 0, Decimal("-1"), None)],
        "order_id BIGINT, product_id BIGINT, quantity INT, unit_price DECIMAL(10,2), status STRING",
    )
    counts = {r[0]: r[1] for r in quality.violation_counts(df, quality.order_rules()).collect()}
    assert counts == {
        "not_null_order_id": 1, "not_null_product": 1, "positive_quantity": 1,
        "price_not_negative": 1, "known_status": 2,
    }


def test_feed_days_land_once_and_window_reads_only_its_days(spark, data_dir, scratch):
    store = SnapshotStore(spark, scratch)
    replies = SourceTables(spark, f"{data_dir}/sf0.01").replies()
    first = ingest.feed_backfill(replies, store, "2026-01-01", "2026-02-28")
    again = ingest.feed_backfill(replies, store, "2026-02-01", "2026-03-31")
    landed_days = sorted(os.listdir(store.table_path(SILVER, ingest.FEED_TABLE)))
    before = rows_of(ingest.read_silver_feed(store))
    ingest.feed_backfill(replies, store, "2026-01-01", "2026-03-31")
    assert same_rows(rows_of(ingest.read_silver_feed(store)), before)
    assert landed_days == sorted(os.listdir(store.table_path(SILVER, ingest.FEED_TABLE)))
    feb = {r["run_date"]: r["silver_rows"] for r in first.collect() if r["run_date"].month == 2}
    assert feb == {r["run_date"]: r["silver_rows"] for r in again.collect() if r["run_date"].month == 2}
    window = ingest.read_silver_feed(store, "2026-02-01", "2026-02-28")
    assert {r["run_date"].month for r in window.collect()} <= {2}
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "run_date" in plan


def test_empty_feed_day_raises_unless_allowed(spark, scratch):
    store = SnapshotStore(spark, scratch)
    replies = spark.createDataFrame(
        [(1, "2026-05-01", dt.datetime(2026, 5, 2, tzinfo=dt.timezone.utc), 200, "[]")],
        "reply_id BIGINT, request_date STRING, fetched_at TIMESTAMP, http_status INT, body STRING",
    )
    with pytest.raises(ingest.FeedNotLanded):
        ingest.feed_to_bronze(replies, store, "2026-05-01", "2026-05-01")
    report = ingest.feed_to_bronze(replies, store, "2026-05-01", "2026-05-01", allow_empty=True)
    assert [tuple(r) for r in report.collect()] == [("2026-05-01", "empty", None, None)]
    assert not os.path.exists(store.path(BRONZE, ingest.FEED_TABLE, "2026-05-01"))


def test_landed_body_is_stored_unchanged(spark, scratch):
    body = '[\n    {"date": "2026-05-01", "product_id": 1, "comment": "caf\\u00e9 \\"q\\""}\n]\n'
    replies = spark.createDataFrame(
        [(1, "2026-05-01", dt.datetime(2026, 5, 2, tzinfo=dt.timezone.utc), 200, body)],
        "reply_id BIGINT, request_date STRING, fetched_at TIMESTAMP, http_status INT, body STRING",
    )
    store = SnapshotStore(spark, scratch)
    ingest.feed_to_bronze(replies, store, "2026-05-01", "2026-05-01")
    assert [r["body"] for r in ingest.read_bronze_feed(store).collect()] == [body]


def test_feed_gate_holds_back_only_the_failing_day(spark, scratch):
    t = dt.datetime(2026, 5, 9, tzinfo=dt.timezone.utc)
    # Replies made up for the test: the second day reports a negative quantity.
    replies = spark.createDataFrame(
        [
            (1, "2026-05-01", t, 200, '[{"product_id": 1, "qty_on_hand": 0}]'),
            (2, "2026-05-02", t, 200, '[{"product_id": 2, "qty_on_hand": -4}]'),
        ],
        "reply_id BIGINT, request_date STRING, fetched_at TIMESTAMP, http_status INT, body STRING",
    )
    store = SnapshotStore(spark, scratch)
    ingest.feed_to_bronze(replies, store, "2026-05-01", "2026-05-02")
    written = ingest.feed_days_to_silver(store, rules={"stock_not_negative": spark_col("qty_on_hand") >= 0})
    assert [(str(r[0]), r[1]) for r in written.collect()] == [("2026-05-01", 1)]
    assert [str(r["run_date"]) for r in ingest.read_silver_feed(store).collect()] == ["2026-05-01"]


def test_failing_table_is_not_loaded_and_the_others_are(spark, scratch):
    store = SnapshotStore(spark, scratch)
    good = spark.createDataFrame([(1, "Mall")], "store_type_id INT, type STRING")
    bad = spark.createDataFrame([(None, "a")], "area_id INT, area STRING")
    ingest.table_to_bronze(good, store, "store_types", "2026-01-02")
    ingest.table_to_bronze(bad, store, "location_areas", "2026-01-02")
    rules = {"location_areas": {"has_id": spark_col("area_id").isNotNull()}}
    with pytest.raises(quality.GateFailed):
        ingest.load_tables(store, "2026-01-02", tables=("store_types", "location_areas"), rules=rules)
    assert rows_of(store.read_parquet(SILVER, "store_types", "2026-01-02")) == [(1, "Mall")]
    assert not os.path.exists(store.path(SILVER, "location_areas", "2026-01-02"))
