"""Continuous ingestion of out-of-stock feed replies with Structured Streaming.

Replies arrive as Parquet files (one row per API reply). The stream keeps, per
request date, the latest landable reply seen so far - latest ``fetched_at``,
ties to the larger ``reply_id`` - as a streaming aggregation in Spark's state
store. In update mode every micro-batch emits only the dates whose reply
changed, and ``foreachBatch`` rewrites exactly those days of the silver feed
with dynamic partition overwrite.

Because "latest reply wins" is decided by the aggregate and not by arrival
order, replies may arrive in any order and weeks late. Rewriting a day is
idempotent, so a micro-batch replayed after a crash or a restart from the
checkpoint neither loses nor duplicates records. The state holds one reply
per calendar day and therefore stays bounded without a watermark, which
would otherwise drop late replies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.functions.columns import iso_date
from shelfline.operators.snapshots import SILVER, SnapshotStore
from shelfline.plans.ingest import FEED_TABLE, read_silver_feed
from shelfline.session import work_area
from shelfline.sources import feed


def latest_landable(replies: DataFrame) -> DataFrame:
    """Per request date, the latest landable reply: ``request_date, fetched_at, reply_id, body``."""
    landable = feed.classify(replies).filter(
        (F.col("kind") == feed.LANDED) & iso_date("request_date").isNotNull()
    )
    # Structs compare field by field: the latest fetch wins, then the larger id.
    latest = F.max(F.struct("fetched_at", "reply_id", "body")).alias("latest")
    return landable.groupBy("request_date").agg(latest).select("request_date", "latest.*")


def _replace_days(store: SnapshotStore):
    def write(batch: DataFrame, batch_id: int) -> None:
        records = feed.parse_records(batch).repartition("run_date").distinct()
        store.write_days(records, SILVER, FEED_TABLE)

    return write


def start(
    spark: SparkSession,
    replies_dir: str,
    lake_root: str,
    checkpoint: str,
    file_pattern: str | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream from the Parquet files in ``replies_dir`` into the silver feed.

    ``file_pattern`` (a glob such as ``oos_replies*.parquet``) restricts the
    stream to matching file names when the folder holds other files too.

    ``available_now`` processes everything present and stops (a scheduled
    incremental run); otherwise the stream keeps running. Restarting with the
    same ``checkpoint`` resumes where the previous run stopped.
    """
    reader = spark.readStream.schema(feed.REPLY_DDL)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    replies = reader.parquet(replies_dir)
    writer = (
        latest_landable(replies)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_days(SnapshotStore(spark, lake_root)))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_feed_incremental_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the recorded replies as a stream, restart once from the checkpoint, return the silver feed.

    The export may be one file or a folder of part files; as a pattern, its
    name is looked up as either.
    """
    root = work_area(spark, "feed-stream")
    for _ in range(2):
        export = f"{source_dir.rstrip('/')}/oos_replies.parque[t]"
        query = start(spark, export, f"{root}/lake", f"{root}/checkpoint")
        query.awaitTermination()
    return read_silver_feed(SnapshotStore(spark, f"{root}/lake"))
