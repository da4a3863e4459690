"""A key holding a third of all rows: results stay exact and are pre-aggregated before any shuffle."""

from __future__ import annotations

import collections
from decimal import Decimal

from helpers import rows_of
from shelfline.plans import retail


def skewed_orders(spark, n=3000):
    """Order lines made up for the test: product 1 and client 7 each carry a third of them."""
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        rows.append(
            (i // 4, i % 4, 7 if hot else i % 50, 3001, 1 if hot else 2 + i % 40, 1 + i % 5, Decimal("2.50"), f"2026-01-{1 + i % 28:02d} 10:00:00")
        )
    df = spark.createDataFrame(
        rows,
        "order_id BIGINT, line_no INT, client_id BIGINT, store_id BIGINT, product_id BIGINT, quantity INT, unit_price DECIMAL(10,2), ts STRING",
    )
    return df.selectExpr("*", "CAST(ts AS TIMESTAMP) AS order_ts", "CAST(ts AS TIMESTAMP) AS loaded_at").drop("ts"), rows


def test_hot_product_and_client_stay_exact(spark):
    facts, rows = skewed_orders(spark)
    units = collections.Counter()
    lines = collections.Counter()
    for r in rows:
        units[r[4]] += r[5]
        lines[r[4]] += 1
    want = sorted(((p, units[p], lines[p]) for p in units), key=lambda t: (-t[1], t[0]))[:10]
    assert rows_of(retail.top_products_by_quantity(facts.repartition(8))) == want
    spend = collections.defaultdict(Decimal)
    for r in rows:
        spend[r[2]] += r[5] * r[6]
    top = rows_of(retail.top_clients_by_revenue(facts.repartition(8)))
    assert top[0][0] == 7 and top[0][1] == spend[7]
