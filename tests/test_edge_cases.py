"""Hand-sized inputs for NULLs, orphans, repeated keys, namesakes and count versus sum."""

from __future__ import annotations

from decimal import Decimal

import pytest

from helpers import rows_of
from shelfline.plans import audits, rental, retail, warehouse


@pytest.fixture()
def rental_tables(spark):
    t = {
        "category": spark.createDataFrame(
            [(1, "Action"), (2, "Drama"), (3, "Unused")], "category_id INT, name STRING"
        ),
        "film_category": spark.createDataFrame(
            [(10, 1), (11, 1), (12, 2), (13, 99), (None, 2)], "film_id BIGINT, category_id INT"
        ),
        "actor": spark.createDataFrame(
            [(1, "Ann", "Lee"), (2, "Ann", "Lee"), (3, "Bo", "Kim"), (4, "Cy", None)],
            "actor_id BIGINT, first_name STRING, last_name STRING",
        ),
        "film_actor": spark.createDataFrame(
            [(1, 10), (2, 10), (3, 10), (3, 12), (4, 12)], "actor_id BIGINT, film_id BIGINT"
        ),
        "inventory": spark.createDataFrame([(100, 10), (101, 12), (102, 13)], "inventory_id BIGINT, film_id BIGINT"),
        "rental": spark.createDataFrame(
            [(1000, 100), (1001, 100), (1002, 101), (1003, None)], "rental_id BIGINT, inventory_id BIGINT"
        ),
        "payment": spark.createDataFrame(
            [
                (1000, Decimal("1.00"), "2026-01-05 10:00:00"),
                (1000, Decimal("1.00"), "2026-01-31 23:59:59"),
                (1001, Decimal("1.00"), "2026-02-01 00:00:00"),
                (1002, Decimal("9.99"), "2026-02-03 00:00:00"),
                (1002, None, "2026-02-03 00:00:00"),
                (9999, Decimal("50.00"), "2026-02-04 00:00:00"),
            ],
            "rental_id BIGINT, amount DECIMAL(5,2), payment_date STRING",
        ).selectExpr("rental_id", "amount", "CAST(payment_date AS TIMESTAMP) AS payment_date"),
    }
    return t


def spend_inputs(t):
    return t["payment"], t["rental"], t["inventory"], t["film_category"], t["category"]


def test_films_per_category_null_group_and_repeats(rental_tables):
    t = rental_tables
    got = rows_of(rental.films_per_category(t["film_category"], t["category"]))
    assert got == [("Action", 2), ("Drama", 1), (None, 1)]


def test_top_actors_merges_namesakes_and_null_names(rental_tables):
    t = rental_tables
    got = rows_of(rental.top_actors(t["rental"], t["inventory"], t["film_actor"], t["actor"]))
    assert got == [("Ann Lee", 4), ("Bo Kim", 3), (None, 1)]


def test_top_actors_by_id_keeps_namesakes_apart(rental_tables):
    t = rental_tables
    got = rows_of(rental.top_actors(t["rental"], t["inventory"], t["film_actor"], t["actor"], by_id=True))
    assert got == [(3, "Bo Kim", 3), (1, "Ann Lee", 2), (2, "Ann Lee", 2), (4, None, 1)]


def test_count_and_sum_pick_different_categories(rental_tables):
    t = rental_tables
    assert rows_of(rental.top_category_by_payment_count(*spend_inputs(t))) == [("Action", 3)]
    assert rows_of(rental.top_category_by_revenue(*spend_inputs(t))) == [("Drama", 9.99)]
    assert rows_of(rental.revenue_per_category(*spend_inputs(t))) == [("Drama", 1, 9.99), ("Action", 3, 3.0)]


def test_monthly_revenue_splits_by_utc_month(rental_tables):
    got = rows_of(rental.monthly_category_revenue(*spend_inputs(rental_tables)))
    months = {(str(m), c): (n, r) for m, c, n, r in got}
    assert months == {
        ("2026-01-01", "Action"): (2, 2.0),
        ("2026-02-01", "Action"): (1, 1.0),
        ("2026-02-01", "Drama"): (1, 9.99),
    }


def test_all_null_amounts_give_null_revenue(spark):
    payment = spark.createDataFrame(
        [(1, None, "2026-03-01 00:00:00")], "rental_id BIGINT, amount DECIMAL(5,2), payment_date STRING"
    ).selectExpr("rental_id", "amount", "CAST(payment_date AS TIMESTAMP) AS payment_date")
    rental_ = spark.createDataFrame([(1, 5)], "rental_id BIGINT, inventory_id BIGINT")
    inventory = spark.createDataFrame([(5, 7)], "inventory_id BIGINT, film_id BIGINT")
    fc = spark.createDataFrame([(7, 1)], "film_id BIGINT, category_id INT")
    cat = spark.createDataFrame([(1, "Horror")], "category_id INT, name STRING")
    assert rows_of(rental.revenue_per_category(payment, rental_, inventory, fc, cat)) == [("Horror", 0, None)]


def test_chain_orphans_by_cause(rental_tables):
    got = {r[0]: (r[1], r[2]) for r in rows_of(rental.rental_chain_orphans(rental_tables))}
    assert got["payment_to_rental"] == (0, 1)
    assert got["rental_to_inventory"] == (1, 0)
    assert got["inventory_to_film_category"] == (0, 0)
    assert got["inventory_to_film_actor"] == (0, 1)
    assert got["film_actor_to_actor"] == (0, 0)
    assert got["film_category_to_category"] == (0, 1)


@pytest.fixture()
def retail_silver(spark):
    return {
        "clients": spark.createDataFrame(
            [(1, "A", 1), (2, "B", 99), (3, "C", None), (4, "D", 2)],
            "id BIGINT, fullname STRING, location_area_id INT",
        ),
        "location_areas": spark.createDataFrame([(1, "North"), (2, "South"), (2, "Sud")], "area_id INT, area STRING"),
        "stores": spark.createDataFrame(
            [(1, 1, 1), (2, 9, 1), (3, 1, 99)], "store_id BIGINT, store_type_id INT, location_area_id INT"
        ),
        "store_types": spark.createDataFrame([(1, "Mall")], "store_type_id INT, type STRING"),
        "products": spark.createDataFrame(
            [(1, "Milk", 1, 1), (2, "Soap", 9, 1), (3, "Tea", 1, None)],
            "product_id BIGINT, product_name STRING, aisle_id INT, department_id INT",
        ),
        "aisles": spark.createDataFrame([(1, "dairy")], "aisle_id INT, aisle STRING"),
        "departments": spark.createDataFrame([(1, "food")], "department_id INT, department STRING"),
    }


def test_dimensions_drop_orphans_and_repeat_on_two_labels(retail_silver):
    s = retail_silver
    clients = rows_of(warehouse.published("dim_clients", warehouse.dim_clients(s["clients"], s["location_areas"])))
    assert sorted(clients) == [(1, "A", "North"), (4, "D", "South"), (4, "D", "Sud")]
    assert [r[0] for r in clients] == [1, 4, 4]
    assert rows_of(warehouse.dim_stores(s["stores"], s["store_types"], s["location_areas"])) == [(1, "North", "Mall")]
    assert rows_of(warehouse.dim_products(s["products"], s["aisles"], s["departments"])) == [(1, "Milk", "food", "dairy")]


def test_dimension_orphans_count_per_missing_key(retail_silver):
    got = sorted(rows_of(audits.dimension_orphans(retail_silver)), key=str)
    assert ("dim_clients", "location_areas", 99, 1) in got
    assert ("dim_clients", "location_areas", None, 1) in got
    assert ("dim_stores", "store_types", 9, 1) in got
    assert ("dim_stores", "location_areas", 99, 1) in got
    assert ("dim_products", "aisles", 9, 1) in got
    assert ("dim_products", "departments", None, 1) in got
    assert len(got) == 6


def test_facts_keep_versions_and_drop_exact_repeats(spark):
    orders = spark.createDataFrame(
        [(1, 5), (1, 5), (1, 6), (2, None), (2, None)], "order_id BIGINT, quantity INT"
    )
    assert sorted(rows_of(warehouse.facts_orders(orders.distinct())), key=str) == [(1, 5), (1, 6), (2, None)]


@pytest.fixture()
def facts(spark):
    rows = [
        # order_id, line_no, client_id, store_id, product_id, quantity, unit_price, order_ts
        (1, 1, 10, 100, 7, 2, "1.50", "2026-01-01 23:59:59"),
        (1, 2, 10, 100, 8, -1, "3.00", "2026-01-02 00:00:00"),
        (2, 1, None, 101, 7, None, "9.99", "2026-01-02 10:00:00"),
        (3, 1, 11, None, None, 4, None, "2026-01-02 11:00:00"),
        (4, 1, 12, 100, 7, 0, "0.00", "2026-01-03 11:00:00"),
    ]
    return spark.createDataFrame(
        rows,
        "order_id BIGINT, line_no INT, client_id BIGINT, store_id BIGINT, product_id BIGINT, "
        "quantity INT, unit_price STRING, order_ts STRING",
    ).selectExpr(
        "order_id", "line_no", "client_id", "store_id", "product_id", "quantity",
        "CAST(unit_price AS DECIMAL(10,2)) AS unit_price", "CAST(order_ts AS TIMESTAMP) AS order_ts",
    )


def test_daily_volume_uses_utc_days_and_exact_money(facts):
    got = {str(r[0]): r[1:] for r in rows_of(retail.daily_order_volume(facts))}
    assert got["2026-01-01"] == (1, 1, 2, Decimal("3.00"))
    assert got["2026-01-02"] == (3, 3, 3, Decimal("-3.00"))
    assert got["2026-01-03"] == (1, 1, 0, Decimal("0.00"))


def test_top_products_and_clients(facts):
    assert rows_of(retail.top_products_by_quantity(facts)) == [(7, 2, 3), (8, -1, 1)]
    assert rows_of(retail.top_clients_by_revenue(facts)) == [
        (10, Decimal("0.00"), 1),
        (11, Decimal("0.00"), 1),
        (12, Decimal("0.00"), 1),
    ]


def test_orders_on_stockout_days_match_record_date_and_product(spark, facts):
    feed = spark.createDataFrame(
        [
            ("2026-01-05", "2026-01-01", 7, 1),
            ("2026-01-05", "2026-01-01", 7, 2),
            ("2026-01-05", "2026-13-01", 8, 1),
            ("2026-01-05", "2026-01-02", None, 1),
            ("2026-01-05", "2026-01-03", 7, 1),
        ],
        "run_date STRING, date STRING, product_id BIGINT, store_id BIGINT",
    ).selectExpr("CAST(run_date AS DATE) AS run_date", "date", "product_id", "store_id")
    assert rows_of(retail.orders_on_stockout_days(facts, feed)) == [(7, 2, 2, 2)]
