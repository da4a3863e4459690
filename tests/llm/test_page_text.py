"""Main text extraction: parsing, gradients and held-out accuracy. All pages are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfline.llm import block_labeller, page_text
from shelfline.llm.page_blocks import FEATURES, page_blocks

WORDS = "amber birch cedar delta ember flint grove hazel inlet jetty, knoll. larch maple north".split()


def prose(rnd: random.Random, words: int) -> str:
    return " ".join(rnd.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def labeller():
    rnd = random.Random(1)
    texts = [prose(rnd, rnd.randrange(1, 60)) for _ in range(300)]
    made = block_labeller.BlockLabeller(FEATURES)
    made.fit([page_text.labelled_page(texts, rnd) for _ in range(600)])
    return made


def test_blocks_follow_the_markup():
    page = """<!DOCTYPE html><title>no</title><style>p{}</style><script>var t="</p>";</script>
    <body class="x"><div id=mainPart>a &amp;&nbsp; b<!-- <p>no</p> --><p>one <b>bo</b>ld<br>two<p>three</div><li>fo
    ur</li>&lt;tag&gt; <a href="/x>y">link</a><p"""
    blocks = page_blocks(page)
    assert [b.text for b in blocks] == ["a & b", "one bold", "two", "three", "fo ur", "<tag> link"]
    assert blocks[0].path == ("body", ".x", "div", ".main", ".part")
    assert blocks[3].path[-1] == "p" and blocks[3].path.count("p") == 1
    assert blocks[5].link_chars == 4
    assert page_blocks(None) == page_blocks("") == page_blocks("<p> </p>") == []


def test_gradients_equal_differences():
    rnd = np.random.default_rng(3)
    rows, lengths = rnd.normal(size=(7, 5)).astype(np.float32), np.array([3, 4])
    for backward in (False, True):
        one = block_labeller.Direction(5, backward, rnd)
        goal = rnd.normal(size=(7, block_labeller.HIDDEN)).astype(np.float32)
        one.forward(rows, lengths, remember=True)
        found = one.gradients(rows, goal)
        for name, weight in one.weights.items():
            for at in [(0, 0), (1, 20), (3, 37), (4, 60)]:
                weight[at] += 0.01
                up = (one.forward(rows, lengths) * goal).sum()
                weight[at] -= 0.02
                down = (one.forward(rows, lengths) * goal).sum()
                weight[at] += 0.01
                assert abs((up - down) / 0.02 - found[name][at]) < 2e-2


def test_held_out_layouts_are_labelled(labeller):
    rnd = random.Random(99)
    texts = [prose(rnd, rnd.randrange(1, 80)) for _ in range(200)]
    pages = [page_text.labelled_page(texts, rnd) for _ in range(200)]
    scores = labeller.scores(np.vstack([x for x, _ in pages]), np.array([len(x) for x, _ in pages]))
    assert ((scores >= 0.5) == np.concatenate([y for _, y in pages])).mean() > 0.98


def test_pages_of_every_kind(spark, labeller):
    rnd = random.Random(5)
    body = [prose(rnd, 40) for _ in range(4)]
    article = "".join(f"<p>{t}</p>" for t in body)
    around = '<nav><a href="/">Home</a></nav>{}<div class="comments"><p>' + prose(rnd, 30) + "</p></div><footer>end</footer>"
    pages = {
        1: (around.format(f"<article>{article}</article>"), " ".join(body)),
        2: (around.format(f'<div class="content">{article}</div>'), " ".join(body)),
        3: (None, ""),
        4: ("", ""),
        5: ("<nav>only a menu</nav>", ""),
        6: ("<article>" + "<p>long text</p>" * 20_000, " ".join(["long text"] * 20_000)),
    }
    table = spark.createDataFrame([(i, "u", h, "x") for i, (h, _) in pages.items()], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extracted(table.union(table), labeller).collect()}
    assert got == {i: (t, len(t)) for i, (_, t) in pages.items()}
    assert page_text.extracted(table.limit(0)).count() == 0
