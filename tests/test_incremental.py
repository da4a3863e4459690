"""Loading orders by load day: any split into runs, stops and repeats end in the same silver rows."""

from __future__ import annotations

import pytest

from helpers import rows_of, same_rows
from shelfline.plans import ingest
from shelfline.plans.incremental import OrdersByLoadDay
from shelfline.sources.tables import SourceTables


class Stopped(Exception):
    pass


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stopped_and_repeated_runs_give_the_rows_of_a_full_load(spark, data_dir, scratch, monkeypatch, tables):
    orders = SourceTables(spark, f"{data_dir}/{tables}").retail("orders")
    whole = OrdersByLoadDay(spark, f"{scratch}/whole")
    whole.load(orders)
    silver = OrdersByLoadDay(spark, f"{scratch}/parts")
    assert silver.read().count() == 0 and silver.finished_days().count() == 0
    silver.load(orders, "2026-04-10")
    before = rows_of(silver.read())

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(silver, "_report", stop)  # the rows are written, their days are not yet in the record
        silver.load(orders, "2026-08-01")
    assert same_rows(rows_of(silver.read()), before)
    for until in ("2026-08-01", "2026-08-01", "2026-03-01", None, None):
        silver.load(orders, until)
    expected = rows_of(ingest.run_orders_to_silver(spark, f"{data_dir}/{tables}"))
    assert same_rows(rows_of(silver.read()), expected)
    assert same_rows(rows_of(silver.finished_days()), rows_of(whole.finished_days()))
