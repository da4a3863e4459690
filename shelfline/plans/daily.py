"""One day of the retail pipeline, end to end: bronze, then silver, then gold.

The order is strict: every bronze landing (the retail tables and the day's
feed) finishes before any silver load starts, and every silver load before
the warehouse refresh. The run date is always an argument; nothing reads the
clock. If the day's feed has no landable reply the run stops before silver,
so no warehouse table changes.

Every step overwrites its own day, so restarting a stopped or failed run for
the same date, once or many times, ends in the state of one clean run. Each
step's state (started, or finished with its report) is recorded in one small
table under ``<lake>/_runs/run_date=<day>/``; a run started with
``resume=True`` skips the steps that already finished, so a failure while
publishing does not cost another copy of every source table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans import ingest
from shelfline.plans import warehouse as wh
from shelfline.operators.snapshots import BRONZE, SILVER, SnapshotStore, iso
from shelfline.session import work_area
from shelfline.sources.tables import RETAIL_SCHEMAS, SourceTables

REPORT_DDL = "layer STRING, table_name STRING, row_count BIGINT"
MARKER_DDL = "step STRING, state STRING, layer STRING, table_name STRING, row_count BIGINT"

StepHook = Callable[[str], None]
Rows = list[tuple[str, str, int]]


def _bronze(src: SourceTables, store: SnapshotStore, warehouse: wh.Warehouse, run_date: str) -> Rows:
    # The feed comes first: without it the day ends before any table is copied.
    feed = ingest.feed_to_bronze(src.replies(), store, run_date, run_date)
    tables = ingest.extract_tables(src.retail_tables(), store, run_date)
    return [("bronze", r["table_name"], r["rows_landed"]) for r in tables.collect()] + [
        ("bronze", ingest.FEED_TABLE, r["records"]) for r in feed.collect()
    ]


def _silver(src: SourceTables, store: SnapshotStore, warehouse: wh.Warehouse, run_date: str) -> Rows:
    tables = ingest.load_tables(store, run_date)
    feed = ingest.feed_days_to_silver(store, run_date, run_date)
    return [("silver", r["table_name"], r["rows_out"]) for r in tables.collect()] + [
        ("silver", ingest.FEED_TABLE, r["silver_rows"]) for r in feed.collect()
    ]


def _gold(src: SourceTables, store: SnapshotStore, warehouse: wh.Warehouse, run_date: str) -> Rows:
    silver = ingest.read_silver_tables(store, run_date)
    feed_day = ingest.read_silver_feed(store, run_date, run_date)
    staging = f"{store.root}/gold_staging/run_date={run_date}"
    gold = wh.refresh(wh.build_gold(silver, feed_day), warehouse, staging)
    return [("gold", r["table_name"], r["rows_written"]) for r in gold.collect()]


STEPS = (("bronze", _bronze), ("silver", _silver), ("gold", _gold))


def _marker_path(store: SnapshotStore, run_date: str) -> str:
    return f"{store.root}/_runs/run_date={run_date}"


def _save_marks(store: SnapshotStore, run_date: str, marks: dict[str, tuple[str, Rows]]) -> None:
    """Replace the day's step states: step -> (``started`` or ``done``, report rows)."""
    rows = [
        (step, state, *row) for step, (state, report) in marks.items() for row in (report or [(None, None, None)])
    ]
    store.spark.createDataFrame(rows, MARKER_DDL).coalesce(1).write.mode("overwrite").json(
        _marker_path(store, run_date)
    )


def _load_marks(store: SnapshotStore, run_date: str) -> dict[str, tuple[str, Rows]]:
    """The day's recorded step states; empty when the day never ran."""
    try:
        rows = store.spark.read.schema(MARKER_DDL).json(_marker_path(store, run_date)).collect()
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return {}
    marks: dict[str, tuple[str, Rows]] = {}
    for r in rows:
        state, report = marks.get(r["step"], (r["state"], []))
        if r["layer"] is not None:
            report.append((r["layer"], r["table_name"], r["row_count"]))
        marks[r["step"]] = (state, report)
    return marks


def run_day(
    src: SourceTables,
    store: SnapshotStore,
    warehouse: wh.Warehouse,
    run_date: str,
    on_step: StepHook | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run one day and report ``layer, table_name, row_count``.

    Each step records in the lake that it started and, with its report, that
    it finished. With ``resume=True`` the steps that already finished for this
    run date, in order from the first, are not run again; the first step that
    did not finish, and every step after it, runs in full. Without it every
    step runs. ``on_step`` is called with each step name, after the step is
    marked as started and before it does any work; a scheduler can use it for
    progress reporting or to stop a run.
    """
    hook = on_step or (lambda step: None)
    run_date = iso(run_date)
    recorded = _load_marks(store, run_date) if resume else {}
    finished: dict[str, tuple[str, Rows]] = {}
    skipping = resume
    for name, step in STEPS:
        if skipping and recorded.get(name, ("", []))[0] == "done":
            finished[name] = recorded[name]
            continue
        skipping = False
        # Recording this step as started also drops any later step of an earlier run.
        _save_marks(store, run_date, {**finished, name: ("started", [])})
        hook(name)
        finished[name] = ("done", step(src, store, warehouse, run_date))
    if len(finished) != len(recorded) or any(recorded.get(n) != m for n, m in finished.items()):
        _save_marks(store, run_date, finished)
    rows = [row for _, report in finished.values() for row in report]
    return store.spark.createDataFrame(rows, REPORT_DDL)


def run_daily_etl_run(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """Run the latest landed feed date (by default) in a fresh lake and warehouse."""
    src = SourceTables(spark, source_dir)
    run_date = run_date or wh.latest_landed_date(src.replies())
    root = work_area(spark, "daily")
    return run_day(src, SnapshotStore(spark, f"{root}/lake"), wh.ParquetWarehouse(f"{root}/gold"), run_date)


class StoppedRun(Exception):
    """A run stopped on purpose."""


STOP_MESSAGE = "stopped inside a write"


def _write_half(df: DataFrame, write: Callable[[DataFrame], object]) -> None:
    """Let ``write`` fail after some of its tasks have written their rows."""
    fails = F.when(F.spark_partition_id() == 1, F.raise_error(F.lit(STOP_MESSAGE)).cast("boolean")).otherwise(True)
    try:
        write(df.repartition(4).filter(fails))
    except Exception as stopped:
        if STOP_MESSAGE not in str(stopped):
            raise
        raise StoppedRun(STOP_MESSAGE) from stopped
    raise AssertionError("the write was meant to fail")


class _StoppingWarehouse(wh.Warehouse):
    """A warehouse that fails while it replaces its third table."""

    def __init__(self, target: wh.Warehouse):
        self.target, self.replaced = target, 0

    def replace(self, name: str, df: DataFrame) -> None:
        self.replaced += 1
        if self.replaced == 3:
            _write_half(df, lambda half: self.target.replace(name, half))
        self.target.replace(name, df)


def run_with_stops(src: SourceTables, store: SnapshotStore, warehouse: wh.Warehouse, run_date: str) -> DataFrame:
    """Stop a day's run at several points, resuming it every time, then finish it.

    The attempts stop before silver, inside silver (while the orders table is
    half written), before gold, and inside gold (while the third table is half
    replaced). Finished steps are not run again. The report, and every
    snapshot and table, equal those of one uninterrupted run.
    """

    def stop_before(at: str) -> StepHook:
        def hook(step: str) -> None:
            if step == at:
                raise StoppedRun(at)

        return hook

    def crash_inside_silver(step: str) -> None:
        if step == "silver":
            bronze = store.read_csv(BRONZE, "orders", run_date, RETAIL_SCHEMAS["orders"])
            _write_half(bronze, lambda half: store.write_parquet(half, SILVER, "orders", run_date))

    attempts = [
        (stop_before("silver"), warehouse),
        (crash_inside_silver, warehouse),
        (stop_before("gold"), warehouse),
        (None, _StoppingWarehouse(warehouse)),
    ]
    for number, (hook, target) in enumerate(attempts):
        try:
            run_day(src, store, target, run_date, on_step=hook, resume=number > 0)
        except StoppedRun:
            continue
        raise AssertionError("the run was meant to stop")
    return run_day(src, store, warehouse, run_date, resume=True)


def run_rerun_after_failure(spark: SparkSession, source_dir: str, run_date: str | None = None) -> DataFrame:
    """A day stopped at several points and resumed each time: rows per layer and table at its end."""
    src = SourceTables(spark, source_dir)
    run_date = run_date or wh.latest_landed_date(src.replies())
    root = work_area(spark, "rerun")
    report = run_with_stops(src, SnapshotStore(spark, f"{root}/lake"), wh.ParquetWarehouse(f"{root}/gold"), run_date)
    return report.orderBy("layer", "table_name")
