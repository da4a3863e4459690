"""The quality model: held-out accuracy on texts made up for the test, and its parts against plain versions."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from shelfline.llm import quality_model

SCHEMA = "score string, text string, doc_id long, good int, lang string"


def made_up_texts(count: int) -> list[tuple]:
    rnd, rows = random.Random(4), []
    for i in range(count):
        words = ["".join(rnd.choices("abcdeilnorst", k=rnd.randrange(2, 9))) for _ in range(rnd.randrange(4, 60))]
        good = int(rnd.random() < 0.7)
        rows.append(("x", " ".join(words) + "." if good else "*** ".join(words) + "!!", i, good, "en"))
    return rows


def test_held_out_texts_are_judged_right(spark):
    rows = made_up_texts(700)
    docs = spark.createDataFrame(rows, SCHEMA)
    model = quality_model.trained_model(docs.filter("doc_id < 500"))
    held_out = quality_model.scored(docs.filter("doc_id >= 500"), model).collect()
    right = sum((row.score >= quality_model.GOOD) == rows[row.doc_id][3] for row in held_out)
    assert len(held_out) == 200 and right >= 190
    odd = [("x", None, 1, 1, None), ("x", "", 2, None, None), ("x", "é" * 3_000_000, 3, 0, None), ("x", "", 2, None, None)]
    scores = {row.doc_id: row.score for row in quality_model.scored(spark.createDataFrame(odd, SCHEMA), model).collect()}
    assert scores[1] == scores[2] and all(0 <= score <= 1 for score in scores.values())
    assert quality_model.scored(docs.limit(0), model).count() == 0


def test_one_class_or_no_label_gives_every_text_the_same_score(spark):
    docs = spark.createDataFrame(made_up_texts(30), SCHEMA)
    for rows, low, high in ((docs.filter("good = 1"), 0.9, 1), (docs.filter("good = 0"), 0, 0.2), (docs.limit(0), 0.5, 0.5)):
        model = quality_model.trained_model(rows)
        assert low <= model.score("any text") == model.score(None) <= high


@pytest.mark.parametrize("part_bytes", [1 << 20, 7])
def test_buckets_are_those_of_all_ngrams(monkeypatch, part_bytes):
    monkeypatch.setattr(quality_model, "PART_BYTES", part_bytes)
    for text in ("", "a", "ab", "abab", "naïve café, 12 words of text"):
        found, data = set(), text.encode()
        for length in quality_model.LENGTHS:
            for at in range(len(data) - length + 1):
                number = 0
                for byte in data[at : at + length]:
                    number = (number * 0x01000193 + byte + 1) % (1 << 32)
                found.add((number * 0x9E3779B1 % (1 << 32)) >> (32 - quality_model.BUCKET_BITS))
        assert quality_model.buckets(text).tolist() == sorted(found)


def test_descent_finds_the_widest_margin():
    ratios = np.ones(quality_model.BUCKETS, dtype=np.float32)
    texts = [np.array(t) for t in ([0, 1], [0, 2], [3, 1], [3, 2])] * 5
    model = quality_model.fitted(ratios, texts, np.array([True, True, False, False] * 5))
    margins = [model.margin(t) for t in texts[:4]]
    assert np.allclose(margins, [1, 1, -1, -1], atol=0.05)


def test_held_out_part_follows_the_checksum_of_the_id(spark):
    rows = spark.range(50).select("id", quality_model.in_held_out_part("id").alias("out")).collect()
    assert all(row.out == (zlib.crc32(str(row.id).encode()) % 4 == 2) for row in rows)
