"""Bucketed payment and rental tables: same results, no shuffle of either table."""

from __future__ import annotations

from helpers import rows_of
from shelfline.plans import rental
from shelfline.sources.tables import SourceTables


def test_bucketed_rentals_join_without_exchange(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    src = SourceTables(spark, folder)
    spark.sql("CREATE DATABASE IF NOT EXISTS rental_bucketed")
    bucketed = rental.co_locate_rentals(src, "rental_bucketed", buckets=8)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        categories = src.code_table("category")
        args = (bucketed.raw("payment"), bucketed.raw("rental"), src.raw("inventory"), src.raw("film_category"), categories)
        spend = rental.category_spend(*args)
        rows = sorted(rows_of(spend), key=str)
        plan = spend._jdf.queryExecution().executedPlan().toString()
        plain = (src.raw("payment"), src.raw("rental"), src.raw("inventory"), src.raw("film_category"), categories)
        unbucketed = rental.category_spend(*plain)
        plain_rows = sorted(rows_of(unbucketed), key=str)
        plain_plan = unbucketed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert rows == plain_rows
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning(rental_id" in plain_plan
    assert "Exchange hashpartitioning(rental_id" not in plan
