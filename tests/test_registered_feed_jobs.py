"""The feed jobs over a folder of exports, against the feed records computed directly."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import rows_of, same_rows
from shelfline.plans import ingest
from shelfline.sources import feed
from shelfline.streaming import feed_ingest


@pytest.fixture(scope="module", params=["file", "folder"])
def exports(request, spark, data_dir, tmp_path_factory):
    """An export of the replies as one file or as a folder of parts, with one reply in another year."""
    root = str(tmp_path_factory.mktemp("exports"))
    replies = spark.read.parquet(f"{data_dir}/sf0.001/oos_replies.parquet")
    late = [(10**9, "2027-01-05", dt.datetime(2027, 1, 6, tzinfo=dt.timezone.utc), 200, '[{"product_id": "12"}]')]
    replies = replies.unionByName(spark.createDataFrame(late, feed.REPLY_DDL))
    target = f"{root}/oos_replies.parquet"
    if request.param == "folder":
        replies.repartition(3).write.parquet(target)
    else:
        replies.toPandas().to_parquet(target, coerce_timestamps="us", index=False)
    return root


def records(spark, exports):
    return feed.feed_records(spark.read.parquet(f"{exports}/oos_replies.parquet"))


def test_stream_and_batch_load_every_landed_day(spark, exports):
    expected = rows_of(records(spark, exports).select("run_date", *feed.RECORD_COLUMNS))
    assert same_rows(rows_of(feed_ingest.run_feed_incremental_ingest(spark, exports)), expected)
    assert same_rows(rows_of(ingest.run_feed_to_silver(spark, exports)), expected)


def test_window_loads_any_year(spark, exports):
    got = ingest.run_feed_history_window(spark, exports, "2027-01-01", "2027-01-31")
    assert [(r["run_date"], r["product_id"]) for r in got.collect()] == [(dt.date(2027, 1, 5), 12)]


def test_outcomes_and_profile(spark, exports):
    replies = spark.read.parquet(f"{exports}/oos_replies.parquet")
    outcomes = feed.outcomes(replies, ingest.FEED_START, ingest.FEED_END)
    assert same_rows(rows_of(ingest.run_feed_to_bronze(spark, exports)), rows_of(outcomes))
    assert same_rows(rows_of(ingest.run_feed_field_profile(spark, exports)), rows_of(feed.field_profile(replies)))


def test_days_without_a_reply_are_an_error_if_empty_ones_are_not_allowed(spark, exports):
    with pytest.raises(ingest.FeedNotLanded):
        ingest.run_feed_to_bronze(spark, exports, allow_empty=False)
