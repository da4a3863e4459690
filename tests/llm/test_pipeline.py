"""The whole pipeline on small rows made for the test."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [f"word{i}" for i in range(900)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark, scratch):
    rnd = random.Random(1)

    def prose(lines: int) -> list[str]:
        return [" ".join(rnd.choices(WORDS, k=12)) for _ in range(lines)]

    item, copy, notice = prose(3), prose(20), "this notice stands in many documents"
    texts = {1: None, 2: "too short", 3: "again and again " * 60, 4: "\n".join(copy), 5: "\n".join(copy)}
    texts |= {6: "\n".join(prose(12) + item)}
    texts |= {i: "\n".join([notice, *prose(15)]) for i in range(10, 16)}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, " ".join(item))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, seen = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        seen.append({r.doc_id: r for r in docs.collect()})
        if number < 4:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    many = set(range(10, 16))
    assert set(seen[0]) == set(seen[1]) == {4, 5, 6} | many
    assert [i for i in many if notice in seen[1][i].text] == [15]
    assert all(r.n_chars == len(r.text) for r in seen[1].values())
    assert set(seen[2]) == {4, 6} | many
    assert set(seen[3]) == set(seen[4]) == {4} | many
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == set(seen[4])
