"""Property: for any JSON records, the typed feed and its profile equal the plain-Python rules."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import feed_brute
from shelfline.sources import feed

# Scalars of every JSON type; integers stay within what a decimal can hold.
scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**30), max_value=10**30),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8),
    st.sampled_from(["7", "007", "12345678901234567890", "-3", " 5", "", "1.5"]),
)
values = st.recursive(scalars, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3), max_leaves=6)
keys = st.sampled_from(["date", "product_id", "store_id", "qty_on_hand", "supplier", "comment", "extra", ""])
suppliers = st.dictionaries(st.sampled_from(["code", "eta_days", "other"]), values, max_size=3)
records = st.dictionaries(keys, st.one_of(values, suppliers), max_size=7)
elements = st.one_of(records, records, records, values)
bodies = st.lists(elements, min_size=1, max_size=6)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bodies, min_size=1, max_size=3))
def test_any_records_match_the_rules(spark, day_bodies):
    fetched = dt.datetime(2026, 5, 9, tzinfo=dt.timezone.utc)
    rows = [
        (i + 1, f"2026-05-0{i + 1}", fetched, 200, json.dumps(body, indent=i))
        for i, body in enumerate(day_bodies)
    ]
    dicts = [dict(zip(["reply_id", "request_date", "fetched_at", "http_status", "body"], r)) for r in rows]
    replies = spark.createDataFrame(rows, feed.REPLY_DDL)
    got = {
        (r[0], r[1], r[2], r[3], r[4], tuple(r[5]) if r[5] is not None else None, r[6])
        for r in feed.feed_records(replies).collect()
    }
    assert got == feed_brute.silver(dicts)
    assert {(r[0], r[1]): r[2] for r in feed.field_profile(replies).collect()} == feed_brute.profile(dicts)
