"""Benchmark decontamination: find documents that hold test items, also in another order.

A document leaks an item if at least ``min_coverage`` of the item's words lie
in matching passages of the document. Passages are matched by greedy string
tiling: the longest common run of words is marked first, marked words cannot
match again, and shorter runs follow, down to ``seed_words`` words. Candidate
runs are found with rolling hashes of decreasing length (running Karp-Rabin).
As every tile stands for its own words wherever they are, an item whose
sentences were moved around is still covered.

A document and an item are tiled only if they share word n-grams that could
cover enough of the item. The n-grams of the benchmark are held as a sorted
array in every task, so documents are neither shuffled nor exploded. The array
is built for one block of the benchmark at a time (``BLOCK_CHARS`` characters),
which bounds its size for a benchmark of any size.

Results by case: words are runs of letters and digits, compared in lower case;
an item with fewer than ``seed_words`` words cannot be told from ordinary
language and is not looked for; NULL texts match nothing; repeated items give
one row each; empty tables give an empty result; other columns pass through
:func:`drop_leaked`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from shelfline.llm.ngrams import rolling_hashes
from shelfline.llm.tables import documents

WORD = re.compile(r"\w+")
SEED_WORDS = 5
MIN_COVERAGE = 0.8

# Characters of benchmark text held by a task at a time.
BLOCK_CHARS = 8_000_000

LEAKS = ArrayType(
    StructType(
        [StructField("item", LongType()), StructField("words", LongType()), StructField("coverage", DoubleType())]
    )
)


def _matches(item: np.ndarray, text: np.ndarray, free: tuple, length: int) -> list[tuple[int, int, int]]:
    """``(size, item start, text start)`` of common runs of at least ``length`` unmarked words."""
    item_free, text_free = free
    where: dict[int, list[int]] = {}
    for at, code in enumerate(rolling_hashes(text, length).tolist()):
        if text_free[at : at + length].all():
            where.setdefault(code, []).append(at)
    found = []
    for start, code in enumerate(rolling_hashes(item, length).tolist()):
        if code not in where or not item_free[start : start + length].all():
            continue
        best = (0, 0, 0)
        marked = np.flatnonzero(~item_free[start:])
        most = int(marked[0]) if len(marked) else len(item) - start
        for at in where[code]:
            size = 0
            while (
                size < most
                and at + size < len(text)
                and text_free[at + size]
                and item[start + size] == text[at + size]
            ):
                size += 1
            best = max(best, (size, start, at))
            if size == most:
                break
        if best[0] >= length:
            found.append(best)
    return found


def tiled_words(item: np.ndarray, text: np.ndarray, shortest: int = SEED_WORDS) -> int:
    """How many words of ``item`` greedy string tiling covers with runs of ``text``.

    Negative numbers in ``text`` match nothing.
    """
    item_free, text_free = np.ones(len(item), dtype=bool), text >= 0
    length, covered = max(shortest, len(item) // 2), 0
    while True:
        found = sorted(_matches(item, text, (item_free, text_free), length), reverse=True)
        marked = False
        for size, start, at in found:
            if item_free[start : start + size].all() and text_free[at : at + size].all():
                item_free[start : start + size] = text_free[at : at + size] = False
                covered, marked = covered + size, True
        if marked:  # runs that were cut by a mark may still be this long
            continue
        if length == shortest:
            return covered
        length = max(shortest, length // 2)


class BenchmarkIndex:
    """The n-grams of some benchmark items, and the items' words as numbers."""

    def __init__(self, items: list[tuple[int, str | None]], seed_words: int = SEED_WORDS):
        self.seed_words = seed_words
        self.numbers: dict[str, int] = {}
        self.items: list[tuple[int, np.ndarray]] = []
        codes, owners, starts = [], [], []
        for name, text in items:
            words = WORD.findall((text or "").lower())
            if len(words) < seed_words:
                continue
            coded = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words], dtype=np.int64)
            seeds = rolling_hashes(coded, seed_words)
            codes.append(seeds)
            owners.append(np.full(len(seeds), len(self.items)))
            starts.append(np.arange(len(seeds)))
            self.items.append((name, coded))
        if self.items:
            code = np.concatenate(codes)
            order = np.argsort(code, kind="stable")
            self.codes, self.owners, self.starts = (
                part[order] for part in (code, np.concatenate(owners), np.concatenate(starts))
            )

    def leaks(self, text: str | None, min_coverage: float = MIN_COVERAGE) -> list[tuple[int, int, float]]:
        """``(item, words, coverage)`` of every item the text leaks."""
        if not text or not self.items:
            return []
        words = WORD.findall(text.lower())
        coded = np.fromiter((self.numbers.get(w, -1) for w in words), dtype=np.int64, count=len(words))
        seeds = rolling_hashes(coded, self.seed_words)
        at = np.searchsorted(self.codes, seeds)
        shared = np.flatnonzero(self.codes[np.minimum(at, len(self.codes) - 1)] == seeds)
        if not len(shared):
            return []
        passages = self._passages(coded, shared)
        found = []
        for owner, reach in self._candidates(np.unique(seeds[shared])):
            name, item = self.items[owner]
            if reach >= min_coverage * len(item):
                covered = tiled_words(item, passages, self.seed_words)
                if covered >= min_coverage * len(item):
                    found.append((name, len(item), covered / len(item)))
        return found

    def _passages(self, coded: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """The words of the text inside shared n-grams, with -1 between passages."""
        inside = np.zeros(len(coded), dtype=bool)
        for i in range(self.seed_words):
            inside[shared + i] = True
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        return np.where(inside, coded, -1)[kept]

    def _candidates(self, seeds: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items that share n-grams, each with the words these n-grams reach."""
        lo, hi = np.searchsorted(self.codes, seeds), np.searchsorted(self.codes, seeds, side="right")
        rows = np.concatenate([np.arange(a, b) for a, b in zip(lo, hi, strict=True)])
        order = np.lexsort((self.starts[rows], self.owners[rows]))
        owners, starts = self.owners[rows][order], self.starts[rows][order]
        gap = np.full(len(starts), self.seed_words)
        same = owners[1:] == owners[:-1]
        gap[1:][same] = np.minimum(starts[1:] - starts[:-1], self.seed_words)[same]
        for owner in np.unique(owners):
            yield int(owner), int(gap[owners == owner].sum())


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[BenchmarkIndex]:
    """Indexes over the benchmark (``item_id``, ``text``), one bounded block of items at a time."""
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    for block in range(blocks):
        part = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield BenchmarkIndex([tuple(row) for row in part.select("item_id", "text").toLocalIterator()])


def _leaks_of(index: BenchmarkIndex, min_coverage: float):
    @F.pandas_udf(LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([index.leaks(t, min_coverage) for t in texts])

    return leaks


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``(doc_id, benchmark_item, item_words, coverage)`` for every item a document leaks."""
    parts = []
    for index in benchmark_blocks(benchmark):
        found = docs.select("doc_id", F.explode(_leaks_of(index, min_coverage)("text")).alias("leak"))
        parts.append(
            found.select(
                "doc_id",
                F.col("leak.item").alias("benchmark_item"),
                F.col("leak.words").alias("item_words"),
                F.col("leak.coverage").alias("coverage"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents that leak no benchmark item, with the same columns."""
    for index in benchmark_blocks(benchmark):
        docs = docs.filter(F.size(_leaks_of(index, min_coverage)("text")) == 0)
    return docs


def benchmark_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")


def run_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that hold benchmark items, to keep them out of the training data."""
    return leaked_items(documents(spark, source_dir), benchmark_table(spark, source_dir))
