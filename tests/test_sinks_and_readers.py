"""Gold tables published as catalog tables; source tables read through any reader."""

from __future__ import annotations

from helpers import rows_of, same_rows
from shelfline.plans import rental
from shelfline.plans import warehouse as wh
from shelfline.sources.tables import SourceTables


def test_catalog_warehouse_replaces_tables(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS gold_test")
    target = wh.CatalogWarehouse("gold_test")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "client_id BIGINT, area STRING")
    target.replace("dim_example", first)
    target.replace("dim_example", first.limit(1))
    assert target.read(spark, "dim_example").count() == 1


def test_source_tables_from_any_reader(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    loaded = {}

    def reader(name):
        loaded[name] = True
        return spark.read.parquet(f"{folder}/{name}.parquet")

    src = SourceTables(spark, reader=reader)
    via_reader = rental.top_actors(src.raw("rental"), src.raw("inventory"), src.raw("film_actor"), src.raw("actor"))
    assert same_rows(rows_of(via_reader), rows_of(rental.run_top_actors(spark, folder)))
    assert set(loaded) == {"rental", "inventory", "film_actor", "actor"}
    assert src.code_table("category").columns == ["category_id", "name"]
