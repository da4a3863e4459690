"""The REST data source speaks the API's protocol and feeds the bronze landing."""

from __future__ import annotations

import pytest

from shelfline.operators.snapshots import SnapshotStore
from shelfline.plans import ingest
from shelfline.sources import feed
from shelfline.sources.rest import OutOfStockApi


def api(spark, base, start="2026-05-01", end="2026-05-04", **extra):
    spark.dataSource.register(OutOfStockApi)
    reader = (
        spark.read.format("oos_api")
        .option("base_url", base)
        .option("auth_endpoint", "auth")
        .option("data_endpoint", "out_of_stock")
        .option("username", "someone")
        .option("password", "not-a-real-password")
        .option("start", start)
        .option("end", end)
        .option("transport", "fake_feed_api:transport")
    )
    for key, value in extra.items():
        reader = reader.option(key, value)
    return reader.load()


def test_fetches_every_date_in_parallel_partitions(spark, scratch):
    replies = api(spark, "fake://ok", partitions="2")
    assert replies.rdd.getNumPartitions() == 2
    rows = replies.collect()
    assert sorted(r["request_date"] for r in rows) == ["2026-05-01", "2026-05-02", "2026-05-03", "2026-05-04"]
    assert {r["http_status"] for r in rows} == {200}
    assert len({r["reply_id"] for r in rows}) == 4
    store = SnapshotStore(spark, scratch)
    report = ingest.feed_to_bronze(spark.createDataFrame(rows, replies.schema), store, "2026-05-01", "2026-05-04")
    assert {r["outcome"] for r in report.collect()} == {"landed"}
    assert {r["records"] for r in report.collect()} == {2}


@pytest.mark.parametrize("base", ["fake://refused", "fake://tokenless"])
def test_login_failures_raise(spark, base):
    with pytest.raises(Exception, match="login"):
        api(spark, base).collect()


def test_data_errors_become_reply_rows(spark):
    replies = api(spark, "fake://broken")
    outcomes = {r[0]: r[1] for r in feed.outcomes(replies, "2026-05-01", "2026-05-04").collect()}
    assert outcomes == {"2026-05-01": "landed", "2026-05-02": "http_error", "2026-05-03": "landed", "2026-05-04": "http_error"}


def test_empty_feed_is_an_error_unless_allowed(spark, scratch):
    rows = api(spark, "fake://empty").collect()
    replies = spark.createDataFrame(rows, feed.REPLY_DDL)
    with pytest.raises(ingest.FeedNotLanded):
        ingest.feed_to_bronze(replies, SnapshotStore(spark, scratch), "2026-05-01", "2026-05-04")
    report = ingest.feed_to_bronze(replies, SnapshotStore(spark, scratch), "2026-05-01", "2026-05-04", allow_empty=True)
    assert {r["outcome"] for r in report.collect()} == {"empty"}


def test_request_date_format_is_an_option(spark):
    rows = api(spark, "fake://ok", start="2026-05-08", end="2026-05-08", date_format="%Y-%d-%m").collect()
    assert rows[0]["request_date"] == "2026-05-08"
    assert '"date": "2026-08-05"' in rows[0]["body"]


def test_fetched_replies_feed_the_pipeline(spark, scratch):
    store = SnapshotStore(spark, scratch)
    options = {
        "base_url": "fake://broken", "auth_endpoint": "auth", "data_endpoint": "out_of_stock",
        "username": "someone", "password": "not-a-real-password", "transport": "fake_feed_api:transport",
    }
    log = ingest.fetch_replies(store, "2026-05-01", "2026-05-03", options)
    assert log.count() == 3
    ingest.fetch_replies(store, "2026-05-03", "2026-05-04", options)
    report = ingest.feed_backfill(ingest.read_reply_log(store), store, "2026-05-01", "2026-05-04")
    got = {str(r[0]): (r[1], r[2]) for r in report.collect()}
    assert got == {
        "2026-05-01": ("landed", 1), "2026-05-02": ("http_error", 0),
        "2026-05-03": ("landed", 1), "2026-05-04": ("http_error", 0),
    }
