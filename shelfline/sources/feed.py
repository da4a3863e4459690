"""The out-of-stock feed: replies of a dated API and the records inside them.

The API answers one request per date with a JSON array of out-of-stock
records. Replies are kept as rows ``(reply_id, request_date, fetched_at,
http_status, body)``, whether they come from the recorded reply table or from
the live API source in :mod:`shelfline.sources.rest`.

A reply is *landable* when its status is 200 and its body is a JSON array with
at least one element. A date may be asked for many times (retries, re-runs,
backfills); the date's *landed* reply is its landable reply with the latest
``fetched_at``, ties going to the larger ``reply_id``.

Records are typed with declared fields (:data:`RECORD_FIELDS`), applied
element by element, so one malformed element never discards its neighbours:
a non-object element becomes a record of NULLs, a field of the wrong JSON
type becomes NULL (nothing is converted), and the product id also accepts a
string of ASCII digits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.columns import iso_date
from shelfline.functions.json_values import (
    identifier,
    json_array,
    json_array_size,
    json_type,
    keep_last_of_repeated_keys,
    member,
    typed,
)

# Declared record fields and their types. A value is taken only when its JSON
# type matches; the product id also accepts a string of ASCII digits.
RECORD_FIELDS = (
    ("date", "string"),
    ("product_id", "identifier"),
    ("store_id", "bigint"),
    ("qty_on_hand", "int"),
    ("supplier", (("code", "string"), ("eta_days", "int"))),
    ("comment", "string"),
)

RECORD_COLUMNS = ("date", "product_id", "store_id", "qty_on_hand", "supplier", "comment")

SUPPLIER_DDL = "STRUCT<code: STRING, eta_days: INT>"

SILVER_FEED_DDL = (
    "run_date DATE, date STRING, product_id BIGINT, store_id BIGINT, qty_on_hand INT, "
    f"supplier {SUPPLIER_DDL}, comment STRING"
)

REPLY_DDL = "reply_id BIGINT, request_date STRING, fetched_at TIMESTAMP, http_status INT, body STRING"

# Outcome of one requested date, from best to worst.
LANDED, EMPTY, BAD_BODY, HTTP_ERROR, NO_REPLY = "landed", "empty", "bad_body", "http_error", "no_reply"


def classify(replies: DataFrame) -> DataFrame:
    """Replies with ``records`` (element count of the body, or NULL) and ``kind``.

    ``kind`` is ``landed`` for a landable reply, ``empty`` for a 200 with an
    empty array, ``bad_body`` for a 200 whose body is not a JSON array, and
    ``http_error`` for any other status. The elements are counted but not
    typed; only landed replies are parsed into records.
    """
    ok = F.col("http_status") == 200
    return replies.withColumn("records", json_array_size(F.col("body")).cast("bigint")).withColumn(
        "kind",
        F.when(~ok, F.lit(HTTP_ERROR))
        .when(F.col("records").isNull(), F.lit(BAD_BODY))
        .when(F.col("records") == 0, F.lit(EMPTY))
        .otherwise(F.lit(LANDED)),
    )


def _latest(value: Column) -> Column:
    """``value`` of the latest landable reply of the group (NULL if it has none)."""
    order = F.when(F.col("kind") == LANDED, F.struct("fetched_at", "reply_id"))
    return F.max_by(value, order)


def landed_replies(replies: DataFrame) -> DataFrame:
    """One row per date with a landable reply: its latest landable reply.

    Columns: ``request_date, reply_id, fetched_at, body, records`` where
    ``records`` counts the body's elements, repeats included. Only replies
    whose request date is written ``YYYY-MM-DD`` can be landed.
    """
    # A day is named by its ISO request date; a reply for any other spelling
    # can never be that day's snapshot.
    landable = classify(replies).filter((F.col("kind") == LANDED) & iso_date("request_date").isNotNull())
    latest = _latest(F.struct("reply_id", "fetched_at", "body", "records"))
    return (
        landable.groupBy("request_date")
        .agg(latest.alias("r"))
        .select("request_date", "r.reply_id", "r.fetched_at", "r.body", "r.records")
    )


def date_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per calendar day in ``[start, end]``, column ``day`` (DATE)."""
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if last < first:
        raise ValueError(f"empty date range {start}..{end}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def outcomes(replies: DataFrame, start: str, end: str) -> DataFrame:
    """Outcome of every requested day in ``[start, end]``, from one pass over the replies.

    Columns: ``request_date`` (ISO string), ``outcome``, ``reply_id`` and
    ``records`` of the landed reply (NULL when the day is not landed).
    """
    spark = replies.sparkSession
    rank = (
        F.when(F.col("kind") == LANDED, 4)
        .when(F.col("kind") == EMPTY, 3)
        .when(F.col("kind") == BAD_BODY, 2)
        .otherwise(1)
    )
    per_day = classify(replies).groupBy("request_date").agg(
        F.max(rank).alias("rank"), _latest(F.struct("reply_id", "records")).alias("landed")
    )
    days = date_range(spark, start, end).select(F.date_format("day", "yyyy-MM-dd").alias("request_date"))
    outcome = (
        F.when(F.col("rank") == 4, F.lit(LANDED))
        .when(F.col("rank") == 3, F.lit(EMPTY))
        .when(F.col("rank") == 2, F.lit(BAD_BODY))
        .when(F.col("rank") == 1, F.lit(HTTP_ERROR))
        .otherwise(F.lit(NO_REPLY))
    )
    return days.join(per_day, "request_date", "left").select(
        "request_date", outcome.alias("outcome"), "landed.*"
    )


def _field(obj: Column, name: str, kind) -> Column:
    value = member(obj, name)
    if kind == "identifier":
        return identifier(value)
    if isinstance(kind, tuple):
        inner = [_field(value, sub, sub_kind).alias(sub) for sub, sub_kind in kind]
        return F.when(F.schema_of_variant(value).startswith("OBJECT"), F.struct(*inner))
    return typed(value, kind)


def parse_records(bodies: DataFrame, date_column: str = "request_date") -> DataFrame:
    """Typed feed records of landed bodies, repeats still in.

    ``bodies`` has a body column ``body`` and a date column; the result has
    ``run_date`` (DATE) and the fields of :data:`RECORD_FIELDS`.
    """
    keep_last_of_repeated_keys(bodies.sparkSession)
    elements = bodies.select(
        F.col(date_column).try_cast("date").alias("run_date"),
        F.explode(json_array(F.col("body"))).alias("element"),
    )
    return elements.select(
        "run_date", *[_field(F.col("element"), name, kind).alias(name) for name, kind in RECORD_FIELDS]
    )


def feed_records(replies: DataFrame) -> DataFrame:
    """The silver feed: distinct typed records of every date's landed reply."""
    return parse_records(landed_replies(replies)).distinct()


def field_profile(replies: DataFrame) -> DataFrame:
    """``field, json_type, records``: top-level keys and value types of landed records.

    Every element of every landed body counts, repeats included. An element
    that is not an object is listed under field ``''`` with its own type.
    """
    keep_last_of_repeated_keys(replies.sparkSession)
    elements = landed_replies(replies).select(F.explode(json_array(F.col("body"))).alias("element"))
    as_object = F.try_variant_get(F.col("element"), "$", "map<string,variant>")
    fields = elements.select(
        F.when(
            as_object.isNull(),
            F.map_from_arrays(F.array(F.lit("")), F.array(F.col("element"))),
        )
        .otherwise(as_object)
        .alias("fields")
    ).select(F.explode("fields").alias("field", "value"))
    return fields.groupBy("field", json_type(F.col("value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("records")
    )

