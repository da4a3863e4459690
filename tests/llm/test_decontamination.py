"""Leaked items against a plain greedy string tiling, on small rows made for the test."""

from __future__ import annotations

import random

import numpy as np

from shelfline.llm import decontamination
from shelfline.llm.decontamination import BenchmarkIndex

SCHEMA = "doc_id long, text string, item string, leak string"


def plain_tiling(item: list, text: list, shortest: int) -> int:
    """Mark the longest common unmarked run, again and again."""
    item, text, covered = list(item), list(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                k = 0
                while i + k < len(item) and j + k < len(text) and item[i + k] == text[j + k] is not None:
                    k += 1
                best = max(best, (k, i, j))
        size, i, j = best
        if size < shortest:
            return covered
        covered += size
        item[i : i + size] = [None] * size
        text[j : j + size] = [None] * size


def test_tiling_covers_as_much_as_a_plain_one():
    rnd = random.Random(3)
    wins = 0
    for _ in range(250):
        item = [rnd.randrange(30) for _ in range(rnd.randrange(5, 30))]
        cut = rnd.randrange(len(item))
        text = item[cut:] + [rnd.randrange(30) for _ in range(rnd.randrange(6))] + item[:cut]
        if rnd.random() < 0.5:
            text[rnd.randrange(len(text))] = 99
        got = decontamination.tiled_words(np.array(item), np.array(text), 3)
        wins += got == plain_tiling(item, text, 3)
    assert wins >= 245  # ties between equally long runs may be marked in another order


def sentences(rnd: random.Random, n: int) -> list[str]:
    return [" ".join(f"w{rnd.randrange(400)}" for _ in range(8)) + "." for _ in range(n)]


def test_leaks_are_found_and_clean_texts_stay(spark):
    rnd = random.Random(9)
    items = {i: sentences(rnd, 5) for i in range(20)}
    bench_rows = [(i, " ".join(s)) for i, s in items.items()] + [(50, None), (51, "too short"), (0, " ".join(items[0]))]
    bench = spark.createDataFrame(bench_rows, "item_id long, text string")
    reordered = items[3][::-1]
    docs = {
        1: " ".join(sentences(rnd, 30)),
        2: " ".join(sentences(rnd, 9) + items[2] + sentences(rnd, 9)),
        3: "\n\n".join(x.upper() for x in reordered),
        4: " ".join(items[4][:2] + sentences(rnd, 5)),
        5: None,
        6: "",
        7: "w1 " * 30_000,
        8: " ".join(sentences(rnd, 4000) + items[8] + items[9]),
        9: " ".join(items[0]),
    }
    table = spark.createDataFrame([(i, t, "a", "b") for i, t in docs.items()], SCHEMA)
    found = decontamination.leaked_items(table, bench)
    assert sorted((r.doc_id, r.benchmark_item) for r in found.collect()) == [(2, 2), (3, 3), (8, 8), (8, 9), (9, 0), (9, 0)]
    left = decontamination.drop_leaked(table, bench)
    assert left.columns == table.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 4, 5, 6, 7]


def test_blocks_of_the_benchmark_give_the_same_leaks(spark):
    rnd = random.Random(10)
    items = [(i, " ".join(sentences(rnd, 3))) for i in range(30)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    blocks = list(decontamination.benchmark_blocks(bench, block_chars=500))
    text = " ".join(t for _, t in items[:7])
    assert len(blocks) > 3
    assert sorted(x for b in blocks for x in b.leaks(text)) == sorted(BenchmarkIndex(items).leaks(text))


def test_empty_tables(spark):
    bench = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some words of a document here", "a", "b")], SCHEMA)
    assert decontamination.leaked_items(docs, bench).count() == 0
    assert decontamination.drop_leaked(docs, bench).count() == 1
    assert decontamination.leaked_items(docs.limit(0), bench).count() == 0
