"""A made-up out-of-stock API for tests; the base URL picks the scenario.

``fake://ok`` answers every date, ``fake://refused`` rejects the login,
``fake://tokenless`` logs in without a token, ``fake://broken`` fails data
calls with 500 on even days, ``fake://empty`` returns empty arrays.
"""

from __future__ import annotations

import json

TOKEN = "t"


def transport(method, url, headers, json_body, timeout):
    scenario = url.split("/")[2]
    if url.endswith("/auth"):
        assert method == "POST" and set(json_body) == {"username", "password"}
        if scenario == "refused":
            return 401, '{"message": "bad credentials"}'
        if scenario == "tokenless":
            return 200, "{}"
        return 200, json.dumps({"access_token": TOKEN})
    assert method == "GET" and url.endswith("/out_of_stock")
    if headers.get("Authorization") != f"jwt {TOKEN}" or set(json_body) != {"date"}:
        return 401, '{"message": "unauthorized"}'
    day = json_body["date"]
    if scenario == "empty":
        return 200, "[]"
    if scenario == "broken" and int(day[-2:]) % 2 == 0:
        return 500, '{"message": "Internal Server Error"}'
    records = [{"date": day, "product_id": 100 + int(day[-2:]), "store_id": 3001, "qty_on_hand": 0}] * 2
    return 200, json.dumps(records, indent=4)
