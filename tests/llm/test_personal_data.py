"""Personal data spans against Python's regular expressions. All persons' data here is made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from shelfline.llm import personal_data

SCHEMA = "doc_id long, text string, kind string, end string"


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, p, ok in rules for m in re.finditer(p, text) if ok(m[0])]


def rows_for_test() -> list[tuple]:
    rnd = random.Random(6)
    parts = ["a", "_", "@", ".", "b-c", "+", "1", "4", " ", "-", "(", ")", "255", "256", "0007", "é", "😀", "\n"]
    parts += ["x.y@mail.example", "4111 1111 1111 1111", "+1 (555) 010-9999", "10.0.0.1", "4111111111111111"]
    texts = [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "+1" + " " * 3000, "a" * 40_000, "1." * 30_000, "x@y" + ".z" * 20_000]
    texts += ["".join(rnd.choices(parts, k=rnd.randrange(1, 25))) for _ in range(900)]
    texts.append("call +1 (555) 010-9999 now, " * 4000)
    return [(i, t, "x", "y") for i, t in enumerate(texts)]


def test_base_spans_equal_plain_search(spark):
    rows = rows_for_test()
    got = {r.doc_id: r for r in personal_data.personal_data_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        spans = plain_spans(text or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert got[doc].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), (text or "")[:200]
        for name in personal_data.BASE:
            assert got[doc][f"n_{name}"] == sum(k == name for k, *_ in spans)
        assert got[doc].spans.startswith(listed)


def test_checksums_and_context_decide_on_added_kinds(spark):
    texts = {
        1: "Pay to DE89 3704 0044 0532 0130 00 today",
        2: "Pay to DE88370400440532013000 today",
        3: "GB82WEST12345698765432",
        4: "her SSN: 219-09-9999",
        5: "part 219-09-9999",
        6: "ssn 000-12-3456",
    }
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: r.spans for r in personal_data.personal_data_report(docs).collect()}
    assert got == {1: "iban:7:34", 2: "", 3: "iban:0:22", 4: "ssn:9:20", 5: "", 6: ""}


def test_one_label_counts_for_a_whole_list(spark):
    text = "her SSN: 219-09-9999, 234-56-7890, 345-67-8901" + " and more words" * 5 + " 456-78-9012"  # made up for the test
    docs = spark.createDataFrame([(1, text, "x", "y")], SCHEMA)
    assert personal_data.personal_data_report(docs).first().spans == "ssn:9:20,ssn:22:33,ssn:35:46"


def test_text_after_an_account_number_is_not_part_of_it(spark):
    spanish, belgian = "ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034"  # published examples
    texts = {1: f"{spanish} 12 May", 2: f"{belgian} EURO 2024", 3: f"{spanish} {belgian}"}
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: [s for s in r.spans.split(",") if "iban" in s] for r in personal_data.personal_data_report(docs).collect()}
    assert got == {1: ["iban:0:29"], 2: ["iban:0:19"], 3: ["iban:0:29", "iban:30:49"]}


def test_repeated_rows_empty_table_and_no_python(spark):
    docs = spark.createDataFrame([(1, "a@b.cd", "x", "y")] * 3, SCHEMA)
    report = personal_data.personal_data_report(docs)
    assert [tuple(r)[:5] for r in report.collect()] == [(1, 1, 0, 0, 0)] * 3
    assert personal_data.personal_data_report(docs.limit(0)).count() == 0
    assert "Python" not in report._jdf.queryExecution().toString()
