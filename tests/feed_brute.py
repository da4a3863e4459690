"""Plain-Python statement of the feed rules, used to check the Spark jobs."""

from __future__ import annotations

import collections
import datetime as dt
import json
import re


def landable(body):
    """The parsed array when the body is a JSON array with at least one element."""
    if body is None:
        return None
    try:
        parsed = json.loads(body)
    except ValueError:
        return None
    return parsed if isinstance(parsed, list) and parsed else None


def iso_day(text) -> bool:
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return False
    try:
        dt.date.fromisoformat(text)
    except ValueError:
        return False
    return True


def kind(reply) -> str:
    if reply["http_status"] != 200:
        return "http_error"
    try:
        parsed = json.loads(reply["body"]) if reply["body"] is not None else None
    except ValueError:
        parsed = None
    if not isinstance(parsed, list):
        return "bad_body"
    return "landed" if parsed else "empty"


def landed(replies) -> dict:
    """request_date -> (reply, parsed array) of the latest landable reply."""
    best = {}
    for r in replies:
        if r["http_status"] != 200 or landable(r["body"]) is None or not iso_day(r["request_date"]):
            continue
        key = (r["fetched_at"], r["reply_id"])
        if r["request_date"] not in best or key > (best[r["request_date"]][0]["fetched_at"], best[r["request_date"]][0]["reply_id"]):
            best[r["request_date"]] = (r, landable(r["body"]))
    return best


def outcomes(replies, start: str, end: str) -> list[tuple]:
    order = ["landed", "empty", "bad_body", "http_error"]
    by_date = collections.defaultdict(list)
    for r in replies:
        by_date[r["request_date"]].append(kind(r))
    chosen = landed(replies)
    out = []
    day, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    while day <= last:
        d = day.isoformat()
        kinds = by_date.get(d)
        outcome = min(kinds, key=order.index) if kinds else "no_reply"
        if d in chosen:
            out.append((d, outcome, chosen[d][0]["reply_id"], len(chosen[d][1])))
        else:
            out.append((d, outcome, None, None))
        day += dt.timedelta(days=1)
    return out


INT_BITS = {"bigint": 64, "int": 32}


def _typed(v, kind_):
    if kind_ == "str":
        return v if isinstance(v, str) else None
    bits = INT_BITS[kind_]
    if isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return v
    return None


def product_id(v):
    if isinstance(v, int) and not isinstance(v, bool):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v) if int(v) < 2**63 else None
    return None


def silver(replies) -> set[tuple]:
    out = set()
    for d, (_, elements) in landed(replies).items():
        for e in elements:
            e = e if isinstance(e, dict) else {}
            sup = e.get("supplier")
            sup = (_typed(sup.get("code"), "str"), _typed(sup.get("eta_days"), "int")) if isinstance(sup, dict) else None
            out.add(
                (
                    dt.date.fromisoformat(d),
                    _typed(e.get("date"), "str"),
                    product_id(e.get("product_id")),
                    _typed(e.get("store_id"), "bigint"),
                    _typed(e.get("qty_on_hand"), "int"),
                    sup,
                    _typed(e.get("comment"), "str"),
                )
            )
    return out


def json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def profile(replies) -> dict:
    counts = collections.Counter()
    for _, elements in landed(replies).values():
        for e in elements:
            if isinstance(e, dict):
                for key, value in e.items():
                    counts[(key, json_type(value))] += 1
            else:
                counts[("", json_type(e))] += 1
    return dict(counts)
