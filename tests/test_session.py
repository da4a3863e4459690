"""Session helpers: work areas under the shared checkpoint folder, validated run dates."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfline.operators.snapshots import SnapshotStore, iso
from shelfline.session import build_session, checkpoint_root, work_area


def test_work_areas_are_fresh_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = work_area(spark, "lake"), work_area(spark, "lake")
    assert first != second
    assert first.startswith(root + "/lake-") and second.startswith(root + "/lake-")


def test_build_session_turns_on_adaptive_execution_and_utc(spark):
    session = build_session(shuffle_partitions=8)
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"
    assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"


def test_run_dates_are_iso_days(spark, scratch):
    assert iso("2026-05-08") == "2026-05-08"
    assert iso(dt.date(2026, 5, 8)) == "2026-05-08"
    for bad in ("2026-13-01", "08.05.2026", "2026-5-8"):
        with pytest.raises(ValueError):
            iso(bad)
    assert SnapshotStore(spark, scratch).path("silver", "orders", "2026-05-08").endswith(
        "/silver/orders/run_date=2026-05-08"
    )
