"""Extract the main text of web pages: the article without menus, notices, adverts or comments.

A page is read as a sequence of text blocks. A recurrent labeller sees the
names on each block's path (tags, classes, ids) and its words, both hashed,
reads the sequence in both directions and keeps the blocks of the article.

The labeller is trained on pages laid out anew: texts of a bounded sample of
pages are put into layouts with known roles, in which articles and the parts
around them carry the names that web pages usually give them.

Results by case: a NULL, empty or textless page has an empty text; unclosed
tags and cut-off pages are read as far as they go; repeated rows give equal
rows; an empty table gives an empty result; only ``page_id``, ``url`` and
``html`` are read.
"""

from __future__ import annotations

import html
import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.block_labeller import BlockLabeller
from shelfline.llm.page_blocks import FEATURES, block_features, page_blocks

# Pages whose texts fill the layouts, and layouts to learn from.
SAMPLE_PAGES = 200
LAYOUTS = 900

# Pages labelled at a time.
CHUNK_PAGES = 256

# Starts each article text of a laid-out page, to tell it after parsing.
MARK = "\x02"

ARTICLE = ["<article>", "<main>", "<main><article>", '<div class="content">', '<div id="article-body">', "<section>"]
ARTICLE += ['<div class="post entry">', '<div role="main">', "<div>", "", '<div class="story text">', '<div id="main">']
ASIDE = {
    "menu": ["<nav>", '<div class="menu">', '<ul class="navbar navigation">', '<div id="breadcrumb">', '<div role="navigation">'],
    "header": ["<header>", '<div class="header">', '<div id="masthead banner">', '<div class="top site-header">'],
    "footer": ["<footer>", '<div class="footer">', '<div id="copyright">', '<div class="bottom site-footer">'],
    "sidebar": ["<aside>", '<div class="sidebar">', '<div class="related">', '<div id="widget recommended">', '<div class="share social">'],
    "notice": ['<div class="cookie notice">', '<div id="consent">', '<div class="newsletter popup">', '<div role="alert" class="warning">'],
    "advert": ['<div class="ad">', '<div class="ads advert">', '<div id="sponsored promo">', '<section class="advertisement">'],
    "form": ["<form>", '<form class="search login">', '<form id="subscribe signup">'],
    "comments": ['<div class="comments">', '<section id="comment list">', '<ol class="comment replies">', '<div class="discussion">'],
}
TEXT_TAGS = ["<h2>", "<li>", "<blockquote>", "<div>", "<td>"]
PARTS_BEFORE = ["menu", "header", "notice", "advert", "form", "sidebar"]
PARTS_AFTER = ["comments", "sidebar", "advert", "form", "notice", "menu", "footer"]
PARTS_INSIDE = ["advert", "comments", "sidebar", "form", "notice", "header"]


def closed(opening: str) -> str:
    """The end tags of some start tags."""
    return "".join(f"</{part.split()[0].rstrip('>')}>" for part in reversed(opening.split("<")[1:]))


def laid_out(texts: list[str], rnd: random.Random) -> str:
    """A page with ``texts`` in known roles; those of its article start with :data:`MARK`."""

    def words() -> str:
        text = rnd.choice(texts)
        return html.escape(text if rnd.random() < 0.6 else " ".join(text.split()[: rnd.randrange(1, 12)]))

    def part(role: str) -> str:
        opening = rnd.choice(ASIDE[role])
        if role == "menu" or rnd.random() < 0.25:
            items = "".join(f'<li><a href="/x">{words()[:20]}</a></li>' for _ in range(rnd.randrange(1, 8)))
            return f"{opening}<ul>{items}</ul>{closed(opening)}"
        tag = rnd.choice(["", "<p>", "<div>", "<span>", "<h3>", "<p>"])
        return opening + "<br>".join(tag + words() + closed(tag) for _ in range(rnd.randrange(1, 4))) + closed(opening)

    opening, body = rnd.choice(ARTICLE), []
    for number in range(rnd.choice([1, 2, 4, 8, 14])):
        tag = "<h1>" if number == 0 and rnd.random() < 0.7 else rnd.choice(["<p>"] * 8 + TEXT_TAGS)
        body.append(tag + MARK + words() + (closed(tag) if rnd.random() < 0.9 else ""))
        if rnd.random() < 0.08:
            body.append(part(rnd.choice(PARTS_INSIDE)))
    before = [part(role) for role in PARTS_BEFORE if rnd.random() < 0.4]
    after = [part(role) for role in PARTS_AFTER if rnd.random() < 0.4]
    return "<html><body>" + "".join([*before, opening, *body, closed(opening), *after])


def labelled_page(texts: list[str], rnd: random.Random) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the blocks of a page laid out at random."""
    blocks = page_blocks(laid_out(texts, rnd))
    labels = np.array([block.text.startswith(MARK) for block in blocks])
    for block in blocks:
        block.text = block.text.removeprefix(MARK)
    return block_features(blocks), labels


def trained_labeller(pages: DataFrame, sample: int = SAMPLE_PAGES, layouts: int = LAYOUTS) -> BlockLabeller:
    """A labeller that has learnt from the texts of at most ``sample`` pages."""
    rows = pages.select("html").filter("html IS NOT NULL").orderBy(F.xxhash64("html")).limit(sample).collect()
    texts = [block.text for row in rows for block in page_blocks(row[0])] or ["text"]
    labeller, rnd = BlockLabeller(FEATURES), random.Random(1)
    labeller.fit([labelled_page(texts, rnd) for _ in range(layouts)])
    return labeller


def main_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    """The main text of each page."""
    blocks = [page_blocks(page) for page in pages]
    out, order = [""] * len(pages), sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
    for at in range(0, len(order), CHUNK_PAGES):
        chunk = order[at : at + CHUNK_PAGES]
        rows = np.vstack([block_features(blocks[i]) for i in chunk])
        lengths = np.array([len(blocks[i]) for i in chunk])
        chosen = np.split(labeller.scores(rows, lengths) >= 0.5, np.cumsum(lengths)[:-1])
        for i, keep in zip(chunk, chosen, strict=True):
            out[i] = " ".join(block.text for block, main in zip(blocks[i], keep, strict=True) if main)
    return out


def extracted(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every page."""
    labeller = labeller or trained_labeller(pages)

    @F.pandas_udf("string")
    def text_of(htmls: pd.Series) -> pd.Series:
        return pd.Series(main_texts(list(htmls), labeller), dtype=object)

    found = pages.select("page_id", "url", text_of("html").alias("text"))
    return found.select("*", F.length("text").cast("long").alias("n_chars"))


def run_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extracted(spark.read.parquet(f"{source_dir.rstrip('/')}/pages.parquet"))
