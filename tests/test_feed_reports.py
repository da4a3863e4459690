"""Reports over the silver feed, checked against plain Python over the same tables."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

import feed_brute
from shelfline.plans import ingest, retail, warehouse


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct(rows):
    seen = collections.OrderedDict()
    for r in rows:
        seen.setdefault(tuple(r.values()), r)
    return list(seen.values())


def codes(folder, name):
    return {(r["code_id"], r["label"]) for r in table(folder, "lookups") if r["source_table"] == name}


def dim_products(folder):
    aisles, departments = codes(folder, "aisles"), codes(folder, "departments")
    return [
        (p["product_id"], p["product_name"], d, a)
        for p in distinct(table(folder, "products"))
        for a_id, a in aisles if p["aisle_id"] == a_id
        for d_id, d in departments if p["department_id"] == d_id
    ]


def dim_stores(folder):
    types, areas = codes(folder, "store_types"), codes(folder, "location_areas")
    return [
        (s["store_id"], a, t)
        for s in distinct(table(folder, "stores"))
        for t_id, t in types if s["store_type_id"] == t_id
        for a_id, a in areas if s["location_area_id"] == a_id
    ]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_stockout_days_per_department(spark, folder):
    feed = feed_brute.silver(table(folder, "oos_replies"))
    days = {(r[0], r[2]) for r in feed if r[2] is not None}
    pairs = {(p[0], p[2]) for p in dim_products(folder)}
    expected = collections.defaultdict(lambda: (set(), set()))
    for run_date, product in days:
        for pid, dept in pairs:
            if pid == product:
                expected[dept][0].add((run_date, product))
                expected[dept][1].add(product)
    want = {dept: (len(a), len(b)) for dept, (a, b) in expected.items()}
    got = {r[0]: (r[1], r[2]) for r in retail.run_stockout_days_per_department(spark, folder).collect()}
    assert got == want


def test_stockouts_per_area(spark, folder):
    feed = feed_brute.silver(table(folder, "oos_replies"))
    reports = {(r[0], r[2], r[3]) for r in feed if r[2] is not None and r[3] is not None}
    joined = [(area, p, s) for (_, p, s) in reports for sid, area, _ in dim_stores(folder) if sid == s]
    want = {}
    for area in {j[0] for j in joined}:
        rows = [j for j in joined if j[0] == area]
        want[area] = (len(rows), len({j[1] for j in rows}), len({j[2] for j in rows}))
    got = {r[0]: tuple(r[1:]) for r in retail.run_stockouts_per_area(spark, folder).collect()}
    assert got == want


def test_orders_on_stockout_days(spark, folder):
    feed = feed_brute.silver(table(folder, "oos_replies"))

    def day(text):
        try:
            return dt.date.fromisoformat(text) if text and len(text) == 10 and text[4] == "-" else None
        except ValueError:
            return None

    stockouts = {(r[2], day(r[1])) for r in feed if r[2] is not None and day(r[1]) is not None}
    want = collections.defaultdict(lambda: [0, set(), 0])
    for o in distinct(table(folder, "shop_orders")):
        key = (o["product_id"], o["order_ts"].astimezone(dt.timezone.utc).date())
        if o["product_id"] is not None and key in stockouts:
            w = want[o["product_id"]]
            w[0] += 1
            w[1].add(key[1])
            w[2] += o["quantity"] or 0
    got = {r[0]: tuple(r[1:]) for r in retail.run_orders_on_stockout_days(spark, folder).collect()}
    assert got == {p: (w[0], len(w[1]), w[2]) for p, w in want.items()}


def test_facts_out_of_stock_is_one_day_of_the_feed(spark, folder):
    replies = table(folder, "oos_replies")
    last = max(feed_brute.landed(replies))
    want = {r[1:] for r in feed_brute.silver(replies) if r[0].isoformat() == last}
    got = warehouse.run_facts_out_of_stock(spark, folder)
    assert got.columns == ["oos_date", "product_id", "store_id", "qty_on_hand", "supplier", "comment"]
    rows = [(r[0], r[1], r[2], r[3], tuple(r[4]) if r[4] else None, r[5]) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_backfill_reports_every_day(spark, folder):
    replies = table(folder, "oos_replies")
    outcomes = feed_brute.outcomes(replies, "2026-01-01", "2026-12-31")
    per_day = collections.Counter(r[0] for r in feed_brute.silver(replies))
    want = {(dt.date.fromisoformat(d), o, per_day.get(dt.date.fromisoformat(d), 0)) for d, o, _, _ in outcomes}
    got = {tuple(r) for r in ingest.run_feed_backfill(spark, folder).collect()}
    assert got == want
    window = ingest.run_feed_history_window(spark, folder).collect()
    march = {r for r in feed_brute.silver(replies) if r[0].month == 3}
    assert {(r[0], r[1], r[2], r[3], r[4], tuple(r[5]) if r[5] else None, r[6]) for r in window} == march


def test_facts_out_of_stock_fails_for_a_day_without_landed_reply(spark, folder):
    with pytest.raises(ingest.FeedNotLanded):
        warehouse.run_facts_out_of_stock(spark, folder, run_date="2025-06-01")


def test_feed_date_quality(spark, folder):
    from shelfline.plans import audits

    def kind(run_date, text):
        def parse(t, swap):
            if t is None or len(t) != 10 or t[4] != "-" or t[7] != "-" or not (t[:4] + t[5:7] + t[8:]).isdigit():
                return None
            y, a, b = int(t[:4]), int(t[5:7]), int(t[8:])
            try:
                return dt.date(y, b, a) if swap else dt.date(y, a, b)
            except ValueError:
                return None

        day = parse(text, False)
        if day is not None:
            return "same_day" if day == run_date else ("earlier" if day < run_date else "later")
        return "day_month_swapped" if parse(text, True) is not None else "unreadable"

    kinds = ["same_day", "earlier", "later", "day_month_swapped", "unreadable"]
    want = {}
    for r in feed_brute.silver(table(folder, "oos_replies")):
        counts = want.setdefault(r[0], collections.Counter())
        counts["records"] += 1
        counts[kind(r[0], r[1])] += 1
    want = {d: (c["records"], *[c[k] for k in kinds]) for d, c in want.items()}
    got = {r[0]: tuple(r[1:]) for r in audits.run_feed_date_quality(spark, folder).collect()}
    assert got == want
