"""Incremental feed ingest: any arrival order, restarts, same result as the batch job."""

from __future__ import annotations

from helpers import rows_of, same_rows
from shelfline.operators.snapshots import SnapshotStore
from shelfline.plans import ingest
from shelfline.sources import feed
from shelfline.streaming import feed_ingest


def test_stream_in_pieces_with_restart_equals_batch(spark, data_dir, scratch):
    replies = spark.read.parquet(f"{data_dir}/sf0.01/oos_replies.parquet")
    # Newest replies arrive first and the rest weeks later, in two runs of the stream.
    late, early = replies.filter("fetched_at < '2026-06-01'"), replies.filter("fetched_at >= '2026-06-01'")
    early.repartition(3).write.mode("append").parquet(f"{scratch}/in")
    run = lambda: feed_ingest.start(
        spark, f"{scratch}/in", f"{scratch}/lake", f"{scratch}/checkpoint", files_per_trigger=1
    ).awaitTermination()
    run()
    late.repartition(4).write.mode("append").parquet(f"{scratch}/in")
    run()
    run()
    got = ingest.read_silver_feed(SnapshotStore(spark, f"{scratch}/lake"))
    assert same_rows(rows_of(got), rows_of(feed.feed_records(replies).select(*got.columns)))


def test_stream_of_odd_replies_arriving_newest_first(spark, scratch):
    from test_feed import made_up_replies

    rows = sorted(made_up_replies(), key=lambda r: r[2], reverse=True)
    for i in range(3):
        spark.createDataFrame(rows[i::3], feed.REPLY_DDL).write.mode("append").parquet(f"{scratch}/in")
        feed_ingest.start(spark, f"{scratch}/in", f"{scratch}/lake", f"{scratch}/checkpoint").awaitTermination()
    got = ingest.read_silver_feed(SnapshotStore(spark, f"{scratch}/lake"))
    expected = feed.feed_records(spark.createDataFrame(rows, feed.REPLY_DDL))
    assert same_rows(rows_of(got), rows_of(expected.select(*got.columns)))
