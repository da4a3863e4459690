"""Basket rules against a count of every set of products, on baskets made up for the test."""

from __future__ import annotations

import collections
import itertools
import random

import pytest

from helpers import rows_of
from shelfline.plans import baskets


def plain_rules(orders: list[set[int]], min_support: float, min_confidence: float) -> set[tuple]:
    counts = collections.Counter(
        items for order in orders for size in range(1, len(order) + 1) for items in itertools.combinations(sorted(order), size)
    )
    found = set()
    for items, count in counts.items():
        if len(items) > 1 and count >= 2 and count >= min_support * len(orders):
            for consequent in items:
                antecedent = tuple(item for item in items if item != consequent)
                confidence = count / counts[antecedent]
                if confidence >= min_confidence:
                    lift = confidence / (counts[(consequent,)] / len(orders))
                    found.add((antecedent, consequent, count, round(confidence, 4), round(lift, 4)))
    return found


@pytest.mark.parametrize("min_support,min_confidence", [("0.05", 0.3), ("0.0005", 0.1), ("0.5", 0.1)])
def test_rules_equal_a_count_of_all_sets(spark, min_support, min_confidence):
    rnd = random.Random(6)
    orders = [{1, *rnd.choices(range(2, 12), k=rnd.randrange(6))} for _ in range(120)] + [{7}]
    lines = [(i, product) for i, order in enumerate(orders) for product in [*order, *list(order)[:1], None]]
    rows = spark.createDataFrame([*lines, (500, None), (None, 3)], "order_id long, product_id long")
    got = rows_of(baskets.basket_rules(baskets.baskets_of(rows), min_support, min_confidence))
    got = [(tuple(row[0]), *row[1:]) for row in got]
    assert len(got) == len(set(got))
    assert set(got) == plain_rules(orders, float(min_support), min_confidence)
    assert baskets.basket_rules(baskets.baskets_of(rows.limit(0))).count() == 0
