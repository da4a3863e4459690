"""Physical plans: pruned scans, top-k without a full sort, no cartesian product or Python UDF."""

from __future__ import annotations

import pytest

from shelfline.plans import audits, rental, retail, warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    rental.run_top_actors, rental.run_top_category_by_revenue, rental.run_rental_chain_orphans,
    retail.run_orders_per_area, retail.run_revenue_per_department, retail.run_orders_on_stockout_days,
    audits.run_key_conflicts,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan


def test_top_k_is_take_ordered(spark, data_dir):
    plan = plan_of(rental.run_top_actors(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = rental.run_top_actors(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<inventory_id:bigint>" in plan or "struct<inventory_id:bigint>" in plan
    assert "rental_date" not in plan


def test_run_date_filter_reaches_the_reply_scan(spark, data_dir):
    from pyspark.sql import functions as F

    from shelfline.sources.feed import feed_records
    from shelfline.sources.tables import SourceTables

    replies = SourceTables(spark, f"{data_dir}/sf0.001").replies()
    df = warehouse.facts_out_of_stock(feed_records(replies.filter(F.col("request_date") == "2026-01-10")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(request_date,2026-01-10)" in plan


def test_lookup_scan_pushes_source_table_filter(spark, data_dir):
    from shelfline.sources.tables import SourceTables

    src = SourceTables(spark, f"{data_dir}/sf0.001")
    dim = warehouse.dim_clients(src.retail("clients").distinct(), src.code_table("location_areas").distinct())
    assert "EqualTo(source_table,location_areas)" in plan_of(dim)


ORDER_REPORTS = [
    retail.run_orders_per_area, retail.run_revenue_per_department, retail.run_top_products_by_quantity,
    retail.run_orders_per_store_type, retail.run_orders_on_stockout_days, retail.run_daily_order_volume,
    retail.run_top_clients_by_revenue, audits.run_late_order_lines, audits.run_key_conflicts,
]


@pytest.mark.parametrize("job", ORDER_REPORTS, ids=lambda j: j.__name__)
def test_order_reports_do_not_read_notes(spark, data_dir, job):
    assert "note" not in plan_of(job(spark, f"{data_dir}/sf0.001"))
