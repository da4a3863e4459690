"""SimHash groups against a comparison of all pairs, on small rows made for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from shelfline.llm import simhash

WORDS = "amber birch cedar delta ember flint grove hazel inlet jetty knoll larch maple north ocean pearl".split()
SCHEMA = "doc_id long, text string, source string, bits string"


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", lowered) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits: dict[int, int], most: int = 4) -> dict[int, int]:
    group = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for i in bits:
            for j in bits:
                if (bits[i] ^ bits[j]).bit_count() <= most and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def odd_rows(seed: int = 3) -> list[tuple]:
    rnd = random.Random(seed)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "One"), (6, "a b"), (7, "É é"), (8, "word " * 9000)]
    for base in range(6):
        words = rnd.choices(WORDS, k=180)
        for copy in range(7):
            changed = list(words)
            for _ in range(copy // 2):
                changed[rnd.randrange(len(changed))] = rnd.choice(WORDS)
            rows.append((100 + base * 10 + copy, " ".join(changed)))
    return rows + [rows[-1]]


def test_groups_equal_all_pairs(spark):
    rows = odd_rows()
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in rows], SCHEMA)
    got = simhash.near_duplicates(docs).collect()
    bits = {i: plain_fingerprint(t) for i, t in rows}
    assert len(got) == len(rows)
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{b:016x}" for i, b in bits.items()}
    assert {r.doc_id: r.component_id for r in got} == plain_groups(bits)


@pytest.mark.parametrize("limit", [3, 1000])
def test_crowded_buckets_lose_no_link(spark, limit):
    rnd = random.Random(5)
    centre = rnd.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.choice([1, 2, 3, 5, 9]))) for _ in range(120)}
    values |= {rnd.getrandbits(64) for _ in range(20)}
    frame = spark.createDataFrame([(simhash.signed(v),) for v in values], "bits long")
    links = simhash.close_links(frame, bucket_limit=limit)
    root = dict(simhash.connected_components(links).collect())
    got = {v: root.get(simhash.signed(v), simhash.signed(v)) for v in values}
    expected = plain_groups({i: v for i, v in enumerate(sorted(values))})
    order = sorted(values)
    for i, v in enumerate(order):
        for j, w in enumerate(order[:i]):
            assert (got[v] == got[w]) == (expected[i] == expected[j])


def test_masks_cover_every_close_pair():
    for blocks in (5, 6, 8):
        masks = simhash.block_masks(blocks, 4)
        rnd = np.random.default_rng(1)
        for _ in range(200):
            flips = sum(1 << int(b) for b in rnd.choice(64, 4, replace=False))
            assert any(flips & mask == 0 for mask in masks)


def test_one_document_of_each_group_stays(spark):
    rows = odd_rows(8)
    docs = spark.createDataFrame([(i, t, "s", None) for i, t in rows], SCHEMA)
    left = simhash.drop_near_duplicates(docs)
    groups = plain_groups({i: plain_fingerprint(t) for i, t in rows})
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(groups.values()))


def test_missing_and_repeated_ids_lose_no_text(spark):
    one, two, three, four = (" ".join(random.Random(i).choices(WORDS, k=150)) for i in range(4))
    rows = [(None, one), (None, one), (None, two), (1, two), (5, three), (5, four), (2, three)]
    docs = spark.createDataFrame([(i, t, "s", None) for i, t in rows], SCHEMA)
    left = {(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()}
    assert left == {(None, one), (1, two), (2, three), (5, four)}
    assert simhash.drop_near_duplicates(docs).count() == 4


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0
