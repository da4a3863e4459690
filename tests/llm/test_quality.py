"""Quality measures against a plain count of windows, on small rows made for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from shelfline.llm import quality

SCHEMA = "doc_id long, text string, m string, n_words string"


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = text.split("\n")
    repeats = [x for i, x in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", x) and x in lines[:i]]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(repeats), len(inside)


def rows_for_test() -> list[tuple]:
    rnd = random.Random(7)
    letters = ["a", "b", "É", "#", "x y", "z\x1c", " "]
    texts = [None, "", "  \n\t", "one", "one two", "a b a b a b a b", "x y z\nx y z\n\n\n x y z", "|" * 50]
    texts += ["".join(rnd.choice(letters) + rnd.choice([" ", " ", "\n", "\t", ""]) for _ in range(n)) for n in range(90)]
    texts.append(" ".join(f"w{i}" for i in range(60_000)))
    texts.append(" ".join(f"w{i}" for i in range(80)))
    texts.append(" ".join(["same old words again"] * 5000))
    return [(i, t, "x", "y") for i, t in enumerate(texts)]


def test_counts_equal_a_plain_count(spark):
    rows = rows_for_test()
    got = {r.doc_id: r for r in quality.quality_report(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()}
    for doc, text, *_ in rows:
        if len(text or "") > 200_000:
            continue
        expected = plain_measures(text)
        assert tuple(got[doc][name] for name in quality.COUNTS) == expected, text
        assert got[doc].base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (got[doc].base_failed and got[doc].kept)
    long_text, plain_text, copies = (got[len(rows) - k] for k in (3, 2, 1))
    assert long_text.kept and long_text.n_repeat_words == 0
    assert plain_text.kept
    assert copies.base_failed


def test_later_copies_of_a_passage_are_measured():
    passage, filler = [f"p{i}" for i in range(20)], [f"f{i}" for i in range(60)]
    measured = dict(zip(quality.COUNTS + quality.SHARES, quality.measure(" ".join(passage + filler + passage)), strict=True))
    chars = sum(map(len, passage))
    total = 2 * chars + sum(map(len, filler))
    for length in quality.MAX_NGRAM_SHARE:
        assert measured[f"share_{length}_grams"] == chars / total
    assert measured["share_lines"] == 0


def test_numbering_of_windows_stays_exact_for_many_words(monkeypatch):
    import numpy as np

    numbers = np.random.default_rng(2).integers(0, 4, 300)
    numbers[0] = 1 << 22
    codes = quality.exact_triples(numbers)
    windows = list(zip(numbers, numbers[1:], numbers[2:], strict=False))
    assert len(set(codes.tolist())) == len(set(windows)) == len(set(zip(codes.tolist(), windows, strict=True)))


def test_dropping_keeps_columns_and_good_rows(spark):
    docs = spark.createDataFrame(rows_for_test(), SCHEMA)
    left = quality.drop_poor_texts(docs)
    verdict = {r.doc_id for r in quality.quality_report(docs).collect() if r.kept}
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == verdict
    assert quality.drop_poor_texts(docs.limit(0)).count() == 0
