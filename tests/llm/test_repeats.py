"""Periodic runs against a plain search for every period, on words made up for the test."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import repeats

SCHEMA = "runs string, text string, doc_id long, n_words string"


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch with a period, kept if no smaller period fits it."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        at = 0
        while at < n - period:
            end = at
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            stretch = words[at : at + length]
            smaller = any(all(a == b for a, b in zip(stretch, stretch[q:])) for q in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def plain_text(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


PART = st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=7), st.integers(1, 7))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.lists(PART, max_size=5), max_size=4))
def test_runs_equal_a_plain_search(parts):
    texts = [[word for part, times in text for word in part * times] for text in parts] + [["a"] * 9]
    for words, runs in zip(texts, repeats.periodic_runs(texts), strict=True):
        assert [tuple(run) for run in runs.tolist()] == plain_runs(words)
        assert repeats.collapsed(words, runs) == plain_text(words, plain_runs(words))


def test_documents_of_all_kinds(spark):
    rnd = random.Random(5)
    texts = [None, "", " \n\t", "one", "a " * 70_000, "x y z\x0b" * 5, "x y z w " * 3 + "x y z"]
    texts += [" ".join(rnd.choices("ab", k=rnd.randrange(60))) for _ in range(40)]
    rows = [("x", text, i, "y") for i, text in enumerate(texts)]
    got = repeats.with_runs(spark.createDataFrame(rows + rows[3:5], SCHEMA)).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        words = repeats.WORD.findall(texts[row.doc_id] or "")
        runs = [(0, 70_000, 1)] if row.doc_id == 4 else plain_runs(words)
        assert (row.n_words, [tuple(run) for run in row.runs]) == (len(words), runs)
        assert row.text == plain_text(words, runs)
    assert repeats.with_runs(spark.createDataFrame([], SCHEMA)).count() == 0
