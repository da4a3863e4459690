"""Daily sales per store, kept current while order lines arrive.

The stream keeps the latest version of every line as Spark state. An entry holds a block of
orders with neighbouring ids, because each entry costs a call into Python.
When lines of an order arrive, only the difference they make to the totals
leaves the state: a corrected line takes its earlier version out again, also
from another store or date, and a repeated or outdated row makes no difference.

Each micro-batch adds its differences to the totals of the batch before and stores the
result in a folder of its own. A batch that is repeated after a stop
starts from the same totals and state, so nothing is lost or counted
twice. The totals have one row per store and day, however many lines there are. Lines
may arrive at any time, so the state keeps every order; there is no watermark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfline.functions.columns import money_product, utc_date
from shelfline.session import remove_folder, work_area
from shelfline.sources.tables import ORDERS_DDL

# Orders whose ids differ only below this share a state entry, which so stays small.
BLOCK = 64

# Counts per store and day; ``lines`` tells when nothing is left of a day.
SUMS = ("orders", "lines", "units", "revenue")
TOTALS_DDL = "store_id BIGINT, order_date DATE, orders BIGINT, lines BIGINT, units BIGINT, revenue DECIMAL(38,2)"

# Store ids are text here, because pandas would turn a column of numbers with NULLs into floats.
STATE_DDL = "lines ARRAY<STRUCT<order_id: BIGINT, line_no: INT, loaded: BIGINT, store: STRING, day: INT, units: BIGINT, revenue: DECIMAL(38,2)>>"
CHANGE_DDL = "store STRING, day INT, orders BIGINT, lines BIGINT, units BIGINT, revenue DECIMAL(38,2)"


def _day_sums(lines: Iterable[tuple]) -> dict[tuple, tuple]:
    """What the lines of some orders add to each store and day."""
    cells: dict[tuple, list] = {}
    for order_id, _, _, store, day, units, revenue in lines:
        cells.setdefault((store, day), []).append((order_id, units, revenue))
    return {
        cell: (len({line[0] for line in held}), len(held), sum(line[1] for line in held), sum(line[2] for line in held))
        for cell, held in cells.items()
    }


def order_changes(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in the arrived lines of a block of orders; give the differences they make per store and day."""
    latest = {tuple(line[:2]): tuple(line) for line in state.get[0]} if state.exists else {}
    before = _day_sums(latest.values())
    for rows in arrived:
        for _, *values in rows.itertuples(index=False, name=None):
            line = tuple(values)
            if line[:2] not in latest or latest[line[:2]][2] < line[2]:
                latest[line[:2]] = line
    after = _day_sums(latest.values())
    state.update((list(latest.values()),))
    nothing = (0,) * len(SUMS)
    changes = [
        (*cell, *(new - old for new, old in zip(after.get(cell, nothing), before.get(cell, nothing))))
        for cell in {**before, **after}
        if after.get(cell) != before.get(cell)
    ]
    yield pd.DataFrame(changes, columns=["store", "day", *SUMS])


def line_changes(lines: DataFrame) -> DataFrame:
    """Differences to the totals, from a stream of order lines."""
    nothing = F.lit(0).cast("decimal(38,2)")
    prepared = lines.select(
        F.floor(F.col("order_id") / BLOCK).alias("block"),
        "order_id",
        "line_no",
        F.unix_micros("loaded_at").alias("loaded"),
        F.col("store_id").cast("string").alias("store"),
        F.unix_date(utc_date("order_ts")).alias("day"),
        F.coalesce(F.col("quantity").cast("bigint"), F.lit(0)).alias("units"),
        F.coalesce(money_product("quantity", "unit_price").cast("decimal(38,2)"), nothing).alias("revenue"),
    )
    return prepared.groupBy("block").applyInPandasWithState(
        order_changes, CHANGE_DDL, STATE_DDL, "update", GroupStateTimeout.NoTimeout
    )


class StoreTotals:
    """The totals after each micro-batch, in one folder per batch; a folder counts once it is complete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[int] = []

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}"

    def _read(self, before: int | None = None) -> DataFrame:
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/batch=*/_SUCCESS")
        found = done.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(done) or []
        batches = [int(status.getPath().getParent().getName().split("=")[1]) for status in found]
        batches = [batch for batch in batches if before is None or batch < before]
        if not batches:
            return self.spark.createDataFrame([], TOTALS_DDL)
        return self.spark.read.schema(TOTALS_DDL).parquet(self._folder(max(batches)))

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Store the totals after a micro-batch, and drop those that this run wrote two batches ago."""
        arrived = changes.select(F.col("store").cast("bigint").alias("store_id"), F.date_from_unix_date("day").alias("order_date"), *SUMS)
        sums = [F.sum(name).alias(name) for name in SUMS]
        totals = self._read(before=batch_id).unionByName(arrived).groupBy("store_id", "order_date").agg(*sums)
        totals = totals.withColumn("revenue", F.col("revenue").cast("decimal(38,2)")).filter("lines > 0")
        totals.write.mode("overwrite").parquet(self._folder(batch_id))
        self._written.append(batch_id)
        if len(self._written) > 2:
            remove_folder(self.spark, self._folder(self._written.pop(0)))

    def current(self) -> DataFrame:
        """``store_id, order_date, orders, units, revenue`` as of the last complete micro-batch."""
        return self._read().drop("lines")


def start(
    spark: SparkSession,
    lines_dir: str,
    totals_root: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from the Parquet files of order lines in ``lines_dir`` into the totals.

    ``available_now`` takes in what is present and stops; otherwise the stream keeps
    running. Starting again with the same ``checkpoint`` and ``totals_root`` goes
    on where the last run stopped.
    """
    reader = spark.readStream.schema(ORDERS_DDL)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    changes = line_changes(reader.parquet(lines_dir))
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(StoreTotals(spark, totals_root).add)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_live_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the order lines as a stream, start it again from its checkpoint, return the totals.

    The export may be one file or a folder of part files; as a pattern, its
    name is looked up as either.
    """
    root = work_area(spark, "store-sales")
    for _ in range(2):
        export = f"{source_dir.rstrip('/')}/shop_orders.parque[t]"
        start(spark, export, f"{root}/totals", f"{root}/checkpoint").awaitTermination()
    return StoreTotals(spark, f"{root}/totals").current()


# --- results stated in SQL ----------------------------------------------------------

STORE_SALES_SQL = """
WITH lines AS (
    SELECT DISTINCT order_id, line_no, loaded_at, store_id, order_ts, quantity, unit_price FROM shop_orders
), latest AS (
    SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
)
SELECT store_id, CAST(order_ts AS DATE) AS order_date, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2)) AS revenue
FROM latest GROUP BY ALL
"""
