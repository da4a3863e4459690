"""Shared lines against a plain pass over all documents, on small rows made for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from shelfline.llm import line_dedup

SCHEMA = "doc_id long, text string, kept string, dropped string, position int"


def plain_lines(rows: dict[int, str | None]) -> dict[int, tuple]:
    def key(line: str) -> str:
        stripped = line.strip(" \t\n\x0b\x0c\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in stripped)

    holders = defaultdict(set)
    for doc, text in rows.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in rows.items():
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc == max(holders[key(x)])]
        out[doc] = (len(lines), len(lines) - len(stay), "\n".join(stay))
    return out


def rows_for_test() -> dict[int, str | None]:
    rnd = random.Random(11)
    shared = [
        "All rights reserved by nobody",
        "  ALL rights RESERVED by nobody\t",
        "ÉÉÉÉ a line of twenty ch",
        "éÉÉÉ a line of twenty ch",
        "nineteen characters",
        "exactly twenty chars",
        " exactly twenty chars",
        "",
        " ",
    ]
    rows: dict[int, str | None] = {1: None, 2: "", 3: "\n\n", 4: "no line feed"}
    for doc in range(10, 60):
        lines = rnd.choices(shared, k=rnd.randrange(1, 8)) + [f"a line that only document {doc} has"]
        rnd.shuffle(lines)
        rows[doc] = "\n".join(lines)
    rows[100] = "\n".join(["All rights reserved by nobody", "own words of this document"] * 20_000)
    rows[101] = "All rights reserved by nobody"
    return rows


def test_lines_equal_a_plain_pass(spark):
    rows = rows_for_test()
    docs = spark.createDataFrame([(i, t, "a", "b", 1) for i, t in rows.items()], SCHEMA)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.line_report(docs).collect()}
    expected = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in plain_lines(rows).items()}
    assert got == expected
    left = line_dedup.drop_shared_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {i: t for i, (_, _, t) in plain_lines(rows).items()}


def test_repeated_rows_and_empty_table(spark):
    line = "a notice long enough to count"
    docs = spark.createDataFrame([(7, line, "a", "b", 1)] * 3 + [(5, line, "a", "b", 1)], SCHEMA)
    assert sorted((r.doc_id, r.text) for r in line_dedup.drop_shared_lines(docs).collect()) == [(5, "")] + [(7, line)] * 3
    assert line_dedup.line_report(docs.limit(0)).count() == 0
