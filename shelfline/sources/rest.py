"""The out-of-stock REST API as a Spark data source.

Protocol of the API: log in with ``POST <base>/<auth_endpoint>`` and a JSON
body ``{"username", "password"}``; the token is the reply's ``access_token``.
Then, per date, ``GET <base>/<data_endpoint>`` with a JSON *body*
``{"date": ...}`` and the header ``Authorization: jwt <token>``.

Usage::

    spark.dataSource.register(OutOfStockApi)
    replies = (spark.read.format("oos_api")
               .option("base_url", url).option("auth_endpoint", "auth")
               .option("data_endpoint", "out_of_stock")
               .option("username", user).option("password", secret)
               .option("start", "2026-05-01").option("end", "2026-05-31")
               .load())

The requested dates are split into ``partitions`` input partitions (default:
one per date, at most 8), so fetches run in parallel on the executors while
the number of concurrent API sessions stays capped. Each task logs in once.
Every reply becomes a row with the columns of the recorded reply table, so
the rest of the pipeline treats live and recorded replies alike. An error
status of a data call is kept as a reply row (it is that date's outcome); a
failed login, or one without a token, fails the read with its status.

Every action on the DataFrame fetches again: persist or write the replies
once, and build the reports from that. Credentials stay in the options and
never enter a row.

``transport`` names an importable ``module:function`` with the signature
``(method, url, headers, json_body, timeout) -> (status, text)``; the default
uses the standard library. It is imported on the executors.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from shelfline.sources.feed import REPLY_DDL

DEFAULT_TIMEOUT = 60.0
MAX_DEFAULT_PARTITIONS = 8


class ApiError(Exception):
    """The API refused the login or gave no token."""


def urllib_transport(method: str, url: str, headers: dict, json_body: dict, timeout: float) -> tuple[int, str]:
    """Send one JSON request and return ``(status, body text)``."""
    request = urllib.request.Request(url, data=json.dumps(json_body).encode(), headers=headers, method=method)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as reply:
            return reply.status, reply.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _load_transport(spec: str | None):
    if not spec:
        return urllib_transport
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


class DatePartition(InputPartition):
    def __init__(self, index: int, dates: list[str]):
        super().__init__(index)
        self.dates = dates


class OutOfStockReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        start = dt.date.fromisoformat(options["start"])
        end = dt.date.fromisoformat(options.get("end", options["start"]))
        self.dates = [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]

    def partitions(self):
        wanted = int(self.options.get("partitions", min(len(self.dates), MAX_DEFAULT_PARTITIONS)))
        n = max(1, min(wanted, len(self.dates)))
        return [DatePartition(i, self.dates[i::n]) for i in range(n)]

    def read(self, partition: DatePartition):
        opts = self.options
        send = _load_transport(opts.get("transport"))
        timeout = float(opts.get("timeout", DEFAULT_TIMEOUT))
        base = opts["base_url"].rstrip("/")
        headers = {"content-type": "application/json"}
        status, text = send(
            "POST",
            f"{base}/{opts['auth_endpoint']}",
            headers,
            {"username": opts.get("username"), "password": opts.get("password")},
            timeout,
        )
        if status != 200:
            raise ApiError(f"login refused with HTTP {status}")
        token = (json.loads(text) or {}).get("access_token") if text else None
        if not token:
            raise ApiError("login reply carries no access_token")
        auth = {**headers, "Authorization": f"jwt {token}"}
        request_format = opts.get("date_format", "%Y-%m-%d")
        for day in partition.dates:
            asked = dt.date.fromisoformat(day).strftime(request_format)
            status, text = send("GET", f"{base}/{opts['data_endpoint']}", auth, {"date": asked}, timeout)
            fetched = dt.datetime.now(dt.timezone.utc)
            reply_id = time.time_ns() // 1000 * 100 + partition.value % 100
            yield (reply_id, day, fetched, int(status), text)


class OutOfStockApi(DataSource):
    """Replies of the out-of-stock API for a range of dates, one row per request."""

    @classmethod
    def name(cls) -> str:
        return "oos_api"

    def schema(self) -> str:
        return REPLY_DDL

    def reader(self, schema) -> OutOfStockReader:
        return OutOfStockReader(self.options)
