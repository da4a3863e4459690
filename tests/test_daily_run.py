"""The daily run: layer order, a failed feed stops before silver, reruns converge."""

from __future__ import annotations

import os

import pytest

from helpers import rows_of, same_rows
from shelfline.operators.snapshots import BRONZE, SnapshotStore
from shelfline.plans import daily, ingest
from shelfline.plans import warehouse as wh
from shelfline.sources.tables import RETAIL_SCHEMAS, RETAIL_TABLES, SourceTables


def test_daily_run_reports_every_layer(spark, data_dir, scratch):
    src = SourceTables(spark, f"{data_dir}/sf0.001")
    run_date = wh.latest_landed_date(src.replies())
    report = daily.run_day(src, SnapshotStore(spark, f"{scratch}/lake"), wh.ParquetWarehouse(f"{scratch}/gold"), run_date)
    got = {(r[0], r[1]): r[2] for r in report.collect()}
    assert len(got) == 23
    assert got[("bronze", "orders")] == src.raw("shop_orders").count()
    assert got[("silver", "orders")] == src.raw("shop_orders").distinct().count()
    assert got[("gold", "facts_orders")] == got[("silver", "orders")]
    assert got[("gold", "facts_out_of_stock")] == got[("silver", "out_of_stock")]
    gold = wh.ParquetWarehouse(f"{scratch}/gold").read(spark, "dim_clients")
    assert same_rows(rows_of(gold), rows_of(wh.run_dim_clients(spark, f"{data_dir}/sf0.001")))


def test_unlanded_feed_stops_before_silver(spark, data_dir, scratch):
    src = SourceTables(spark, f"{data_dir}/sf0.001")
    with pytest.raises(ingest.FeedNotLanded):
        daily.run_day(src, SnapshotStore(spark, f"{scratch}/lake"), wh.ParquetWarehouse(f"{scratch}/gold"), "2025-06-01")
    assert not os.path.exists(f"{scratch}/lake/silver")
    assert not os.path.exists(f"{scratch}/gold")


def test_rerun_after_stops_equals_one_clean_run(spark, data_dir, scratch):
    src = SourceTables(spark, f"{data_dir}/sf0.001")
    run_date = wh.latest_landed_date(src.replies())
    places = {n: (SnapshotStore(spark, f"{scratch}/{n}"), wh.ParquetWarehouse(f"{scratch}/{n}-gold")) for n in ("stopped", "clean")}
    stopped = daily.run_with_stops(src, *places["stopped"], run_date)
    clean = daily.run_day(src, *places["clean"], run_date)
    assert sorted(rows_of(stopped)) == sorted(rows_of(clean))

    def contents(store, gold) -> dict:
        found = {("gold", t): gold.read(spark, t) for t in wh.GOLD_TABLES}
        found |= {("silver", t): df for t, df in ingest.read_silver_tables(store, run_date).items()}
        found |= {("bronze", t): store.read_csv(BRONZE, t, run_date, RETAIL_SCHEMAS[t]) for t in RETAIL_TABLES}
        return found | {("bronze", "feed"): ingest.read_bronze_feed(store), ("silver", "feed"): ingest.read_silver_feed(store)}

    expected = contents(*places["clean"])
    for name, df in contents(*places["stopped"]).items():
        assert same_rows(rows_of(df), rows_of(expected[name])), name


def test_resume_skips_finished_steps_and_reruns_unfinished(spark, data_dir, scratch):
    src = SourceTables(spark, f"{data_dir}/sf0.001")
    run_date = wh.latest_landed_date(src.replies())
    store = SnapshotStore(spark, f"{scratch}/lake")
    gold = wh.ParquetWarehouse(f"{scratch}/gold")
    seen = []

    def stop_in_gold(step):
        seen.append(step)
        if step == "gold":
            raise daily.StoppedRun(step)

    with pytest.raises(daily.StoppedRun):
        daily.run_day(src, store, gold, run_date, on_step=stop_in_gold)
    assert seen == ["bronze", "silver", "gold"]

    seen.clear()
    resumed = daily.run_day(src, store, gold, run_date, on_step=seen.append, resume=True)
    assert seen == ["gold"]

    seen.clear()
    again = daily.run_day(src, store, gold, run_date, on_step=seen.append, resume=True)
    assert seen == []
    clean = daily.run_day(src, SnapshotStore(spark, f"{scratch}/other"), wh.ParquetWarehouse(f"{scratch}/g2"), run_date)
    assert sorted(rows_of(resumed)) == sorted(rows_of(again)) == sorted(rows_of(clean))


def test_a_day_from_database_tables_and_the_api(spark, data_dir, scratch):
    exports = SourceTables(spark, f"{data_dir}/sf0.001")
    database = {name: exports.retail(name) for name in RETAIL_TABLES}
    options = {
        "base_url": "fake://ok",
        "auth_endpoint": "auth",
        "data_endpoint": "out_of_stock",
        "username": "someone",
        "password": "not-a-real-password",
        "transport": "fake_feed_api:transport",
    }

    def sources(store, base):
        live = ingest.live_feed(store, "2026-05-01", "2026-05-01", options | {"base_url": base})
        return SourceTables(spark, reader=database.__getitem__, names={n: n for n in RETAIL_TABLES}, feed=live)

    store, gold = SnapshotStore(spark, f"{scratch}/lake"), wh.ParquetWarehouse(f"{scratch}/gold")
    report = {(r[0], r[1]): r[2] for r in daily.run_day(sources(store, "fake://ok"), store, gold, "2026-05-01").collect()}
    assert report[("bronze", "aisles")] == database["aisles"].count()
    assert report[("bronze", "out_of_stock")] == 2
    assert report[("gold", "facts_out_of_stock")] == 1
    # An empty reply ends a later run of the day, although an earlier reply had records.
    with pytest.raises(ingest.FeedNotLanded):
        daily.run_day(sources(store, "fake://empty"), store, gold, "2026-05-01")
