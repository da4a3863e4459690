"""Find runs of words that repeat with a period, and drop all but their first period.

A run is a stretch of words in which every word equals the one ``period`` words
on, for the smallest such period, as long as possible. It counts if it holds at
least :data:`MIN_PERIODS` periods and :data:`MIN_WORDS` words.

Runs are found with a dictionary of basic factors: all stretches of 1, 2, 4, ...
words are numbered so that equal ones share a number. Where a stretch comes back
within twice its length, and once more at the same distance, that distance is
proposed as a period. A run of four periods always holds such a stretch, namely
one that its period holds only once. Proposals are extended to both sides by
comparing stretches from long to short, and equal results are merged. The work
grows with n log n for n words, whatever they repeat.

Results by case: a NULL or empty text has no words and no runs; repeated rows
give equal rows; an empty table gives an empty result; only ``doc_id`` and
``text`` are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(r"[^ \t-\r]+")

MIN_PERIODS, MIN_WORDS = 4, 6

# Texts are searched together until they hold this many words.
CHUNK_WORDS = 100_000

RUNS_DDL = "array<struct<start: bigint, length: bigint, period: bigint>>"
RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


class Factors:
    """The numbered stretches of 1, 2, 4, ... words, as far as some stretch occurs twice."""

    def __init__(self, words: np.ndarray):
        size = self.size = len(words)
        self.levels: list[np.ndarray] = []
        self.proposals: list[tuple[np.ndarray, np.ndarray]] = []
        places, keys, length = np.arange(size), words.astype(np.int64), 1
        while len(places):
            order = np.argsort(keys, kind="stable")
            sorted_places, sorted_keys = places[order], keys[order]
            same = sorted_keys[1:] == sorted_keys[:-1]
            # A stretch that occurs once keeps a number of its own.
            level = np.arange(size, 2 * size)
            level[sorted_places] = np.r_[0, np.cumsum(~same)]
            self.levels.append(level)
            ahead = np.zeros(size, dtype=np.int64)
            ahead[sorted_places[:-1][same]] = np.diff(sorted_places)[same]
            again = np.zeros(size, dtype=bool)
            again[sorted_places[:-1][same]] = again[sorted_places[1:][same]] = True
            near = np.flatnonzero((ahead > 0) & (ahead <= 2 * length))
            near = near[ahead[near + ahead[near]] == ahead[near]]
            self.proposals.append((near, ahead[near]))
            places = np.flatnonzero(again[:-length] & again[length:])
            keys, length = level[places] * (2 * size) + level[places + length], 2 * length

    def runs(self) -> np.ndarray:
        """``(start, length, period)`` of every run, by start and then period."""
        place, period = (np.concatenate(parts) for parts in zip(*self.proposals, strict=True))
        end, start = place.copy(), place.copy()
        for number in range(len(self.levels) - 1, -1, -1):
            level, length = self.levels[number], 1 << number
            fits = end + period + length <= self.size
            there = np.where(fits, end + period, 0)
            end += length * (fits & (level[np.minimum(end, self.size - 1)] == level[there]))
            back = start - length
            fits = back >= 0
            start -= length * (fits & (level[back] == level[np.minimum(back + period, self.size - 1)]))
        length = end - start + period
        found = np.stack([start, length, period], axis=1)
        return np.unique(found[length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)], axis=0)


def periodic_runs(texts: list[list[str]]) -> Iterator[np.ndarray]:
    """The runs of each text, given as words."""
    sizes = np.array([len(words) for words in texts])
    # A word of its own after each text keeps runs apart.
    starts = np.cumsum(sizes + 1) - sizes - 1
    flat = pa.array([word for words in texts for word in words], pa.string())
    numbers = np.arange(int(sizes.sum()) + len(texts)) + len(flat)
    inside = np.ones(len(numbers), dtype=bool)
    inside[starts + sizes] = False
    numbers[inside] = flat.dictionary_encode().indices.to_numpy()
    runs = Factors(numbers).runs()
    first = np.searchsorted(runs[:, 0], [*starts, len(numbers)])
    for number, start in enumerate(starts):
        own = runs[first[number] : first[number + 1]].copy()
        own[:, 0] -= start
        yield own


def collapsed(words: list[str], runs: np.ndarray) -> str:
    """The words without those that lie in a run after its first period."""
    if not len(runs):
        return " ".join(words)
    step = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(step, runs[:, 0] + runs[:, 2], 1)
    np.add.at(step, runs[:, 0] + runs[:, 1], -1)
    return " ".join(words[i] for i in np.flatnonzero(np.cumsum(step[:-1]) == 0))


def with_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, text)`` for every document.

    ``runs`` are in order of start and period, counted in words from 0; ``text``
    is the collapsed text with one space between its words.
    """

    def search(ids: list[int], texts: list[list[str]]) -> pa.RecordBatch:
        found = list(periodic_runs(texts))
        listed = [[{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()] for runs in found]
        columns = [pa.array(ids, pa.int64()), pa.array([len(words) for words in texts], pa.int64()), pa.array(listed, RUNS)]
        columns.append(pa.array([collapsed(words, runs) for words, runs in zip(texts, found, strict=True)], pa.string()))
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "text"])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                ids.append(doc_id.as_py())
                texts.append(WORD.findall(text.as_py() or ""))
                held += len(texts[-1])
                if held >= CHUNK_WORDS:
                    yield search(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield search(ids, texts)

    rows = docs.selectExpr("cast(doc_id AS bigint) AS doc_id", "text")
    return rows.mapInArrow(chunks, f"doc_id bigint, n_words bigint, runs {RUNS_DDL}, text string")
