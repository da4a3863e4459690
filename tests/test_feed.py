"""Feed replies: outcomes, typed records and the field profile against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import feed_brute
from shelfline.sources import feed

UTC = dt.timezone.utc


def replies_df(spark, rows):
    return spark.createDataFrame(rows, feed.REPLY_DDL)


def silver_rows(df):
    return {
        (r["run_date"], r["date"], r["product_id"], r["store_id"], r["qty_on_hand"],
         tuple(r["supplier"]) if r["supplier"] is not None else None, r["comment"])
        for r in df.collect()
    }


def recorded(data_dir, tables):
    return pq.read_table(f"{data_dir}/{tables}/oos_replies.parquet").to_pylist()


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_recorded_replies_match_plain_python(spark, data_dir, tables):
    rows = recorded(data_dir, tables)
    replies = spark.read.parquet(f"{data_dir}/{tables}/oos_replies.parquet")
    got = feed.feed_records(replies)
    assert got.count() == len(feed_brute.silver(rows))
    assert silver_rows(got) == feed_brute.silver(rows)
    assert {(r[0], r[1]): r[2] for r in feed.field_profile(replies).collect()} == feed_brute.profile(rows)
    outcomes = [tuple(r) for r in feed.outcomes(replies, "2026-01-01", "2026-12-31").orderBy("request_date").collect()]
    assert outcomes == feed_brute.outcomes(rows, "2026-01-01", "2026-12-31")


def made_up_replies():
    """Replies invented for the test: every odd body shape the feed can send."""
    t = lambda h: dt.datetime(2026, 5, 1, h, tzinfo=UTC)
    return [
        # two fetches of one day: the later one wins
        (1, "2026-05-01", t(1), 200, '[{"date": "2026-05-01", "product_id": 1, "store_id": 5, "qty_on_hand": 0}]'),
        (2, "2026-05-01", t(2), 200, '[{"date": "2026-05-01", "product_id": "2", "store_id": 5, "qty_on_hand": 0},'
                                     ' {"date": "2026-05-01", "product_id": "2", "store_id": 5, "qty_on_hand": 0}]'),
        # same fetch time: the larger reply id wins
        (3, "2026-05-02", t(3), 200, '[{"product_id": 3}]'),
        (4, "2026-05-02", t(3), 200, '[{"product_id": 4, "comment": "caf\\u00e9"}]'),
        # a later reply that is not landable changes nothing
        (5, "2026-05-02", t(9), 200, "[]"),
        # odd values: digit string with a sign, fraction, non-object elements, nested supplier
        (6, "2026-05-03", t(4), 200, '[{"product_id": "-7"}, {"product_id": 7.5}, {"product_id": -8}, 3, null,'
                                     ' {"supplier": {"code": "S-1", "eta_days": null}, "qty_on_hand": "x"},'
                                     ' {"product_id": " 9", "store_id": 12, "extra": true, "date": "2026-31-05"},'
                                     ' {"product_id": "12\\n"}]'),
        # empty, truncated, trailing text, an error status, a NULL body
        (7, "2026-05-04", t(5), 200, "[]"),
        (8, "2026-05-05", t(5), 200, '[{"product_id": 1}, {"product'),
        (9, "2026-05-06", t(5), 200, '[{"product_id": 1}] trailing'),
        (10, "2026-05-07", t(5), 500, '{"message": "Internal Server Error"}'),
        (11, "2026-05-08", t(5), 200, None),
        (12, "2026-05-09", t(5), 404, None),
        (13, "2026-05-09", t(6), 200, '{"not": "an array"}'),
        # a request date not written as YYYY-MM-DD never names a day
        (14, "2026-5-1", t(7), 200, '[{"product_id": 99}]'),
    ]


def test_only_whole_json_arrays_are_landed(spark):
    bodies = {
        '[{"product_id": 1, "product_id": 2}]': "landed",
        "[null]": "landed",
        ' [{"product_id": 1}] \n': "landed",
        '[{"product_id": 1}] x]': "bad_body",
        '[{"product_id": 1}] [2]': "bad_body",
        '[{"product_id": 1}], [2]': "bad_body",
        '[{"product_id": 1}]]': "bad_body",
        '[1]}, "w": [2]': "bad_body",
        '"text"': "bad_body",
        "": "bad_body",
        "[{'product_id': 1}]": "bad_body",
        '[{"comment": "two\nlines"}]': "bad_body",
    }
    at = dt.datetime(2026, 5, 2, tzinfo=UTC)
    rows = [(i, f"2026-05-{i + 1:02}", at, 200, body) for i, body in enumerate(bodies)]
    replies = replies_df(spark, rows)
    got = {r["request_date"]: r["outcome"] for r in feed.outcomes(replies, "2026-05-01", "2026-05-12").collect()}
    assert got == {f"2026-05-{i + 1:02}": outcome for i, outcome in enumerate(bodies.values())}
    records = {r["run_date"].day: r["product_id"] for r in feed.feed_records(replies).collect()}
    assert records == {1: 2, 2: None, 3: 1}


LARGE_BODY = """
from pyspark.sql import SparkSession, functions as F
from shelfline.sources import feed
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
one = F.concat(F.lit('{"product_id": 7, "comment": "'), F.repeat(F.lit("x"), F.col("id").cast("int") + 1_000_000), F.lit('"}'))
body = F.concat(F.lit("["), F.array_join(F.array_repeat(one, 141), ","), F.lit("]"))
row = [F.lit(1), F.lit("2026-05-01"), F.expr("timestamp'2026-05-02'"), F.lit(200), body]
replies = spark.range(1).select(*row).toDF("reply_id", "request_date", "fetched_at", "http_status", "body")
print([tuple(r) for r in feed.outcomes(replies, "2026-05-01", "2026-05-01").collect()])
print([r.product_id for r in feed.feed_records(replies).select("product_id").collect()])
"""


def test_a_body_of_141_megabytes_is_landed():
    # A session of its own, as the body needs more memory than the tests' session has.
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--driver-memory 6g pyspark-shell", "PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", LARGE_BODY], env=env, capture_output=True, text=True)
    assert done.stdout.splitlines()[-2:] == ["[('2026-05-01', 'landed', 1, 141)]", "[7]"], done.stderr[-2000:]


def test_made_up_bodies_match_plain_python(spark):
    rows = made_up_replies()
    dicts = [dict(zip(["reply_id", "request_date", "fetched_at", "http_status", "body"], r)) for r in rows]
    replies = replies_df(spark, rows)
    assert silver_rows(feed.feed_records(replies)) == feed_brute.silver(dicts)
    assert {(r[0], r[1]): r[2] for r in feed.field_profile(replies).collect()} == feed_brute.profile(dicts)
    got = [tuple(r) for r in feed.outcomes(replies, "2026-05-01", "2026-05-10").orderBy("request_date").collect()]
    assert got == feed_brute.outcomes(dicts, "2026-05-01", "2026-05-10")
    outcome = {r[0]: r[1] for r in got}
    assert outcome["2026-05-04"] == "empty"
    assert outcome["2026-05-05"] == "bad_body"
    assert outcome["2026-05-06"] == "bad_body"
    assert outcome["2026-05-07"] == "http_error"
    assert outcome["2026-05-09"] == "bad_body"
    assert outcome["2026-05-10"] == "no_reply"


def test_product_id_rules(spark):
    rows = made_up_replies()
    got = {r["product_id"] for r in feed.feed_records(replies_df(spark, rows)).filter("run_date = '2026-05-03'").collect()}
    assert got == {None, -8}
