"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Exactly four, two and two ASCII digits: the only accepted calendar date form.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first last``; NULL when either part is NULL, nothing trimmed or re-cased."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def iso_date(text: Column | str) -> Column:
    """The date written as ``YYYY-MM-DD``; NULL for any other form or an impossible day."""
    c = _col(text)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def money_product(quantity: Column | str, price: Column | str) -> Column:
    """Exact line amount ``quantity * price`` as a decimal; NULL if either is NULL."""
    return _col(quantity).cast("decimal(10,0)") * _col(price)


def exact_total(amount: Column | str) -> Column:
    """Exact decimal sum as DECIMAL(38,2), 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(_col(amount)).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))


def int_total(value: Column | str) -> Column:
    """Sum of an integer column, NULLs ignored, 0 when there is nothing to add."""
    return F.coalesce(F.sum(_col(value)).cast("bigint"), F.lit(0).cast("bigint"))
