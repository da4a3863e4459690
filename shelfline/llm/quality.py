"""Quality rules: drop short texts and texts that repeat themselves.

Besides word, symbol and line counts, the rules measure repetition coverage:
which share of a text's word characters lies in later copies of a word n-gram,
for several n-gram lengths, and in later copies of a line. N-grams are found by
rolling hashes over the numbered words of a text.

Results by case: a NULL or blank text has no words and fails; texts of any
length are measured whole; every row is judged by itself, so repeated rows get
equal verdicts; an empty table gives an empty result; other columns pass
through :func:`drop_poor_texts` unchanged.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from shelfline.llm.ngrams import rolling_hashes
from shelfline.llm.tables import documents

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Characters that str.split() takes for blanks though they belong to words here.
WIDER_BLANK = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

MIN_WORDS = 50
MAX_REPEAT_WORD_PERCENT = 50

# Largest share of word characters that may lie in later copies of n-grams of
# each length, and of lines. Longer n-grams repeat less by chance.
MAX_NGRAM_SHARE = {5: 0.20, 7: 0.18, 10: 0.15}
MAX_LINE_SHARE = 0.20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = [*(f"share_{n}_grams" for n in MAX_NGRAM_SHARE), "share_lines"]
MEASURES = StructType(
    [StructField(name, LongType()) for name in COUNTS] + [StructField(name, DoubleType()) for name in SHARES]
)


def split_words(text: str) -> list[str]:
    """The words of a text: runs without ASCII blanks."""
    return WORD.findall(text) if WIDER_BLANK.search(text) else text.split()


def numbered(words: list[str]) -> np.ndarray:
    """Each word's number, equal for equal words."""
    numbers: dict[str, int] = {}
    return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))


def exact_triples(numbers: np.ndarray) -> np.ndarray:
    """A number for each window of three words, equal exactly for equal windows."""
    size = int(numbers.max()) + 1
    pairs = numbers[:-2] * size + numbers[1:-1]
    if size >= 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1]
    return pairs * size + numbers[2:]


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a window of ``length`` words at one of ``starts``."""
    steps = np.zeros(size + 1, dtype=np.int64)
    steps[starts] += 1
    steps[starts + length] -= 1
    return np.cumsum(steps[:-1]) > 0


def later_copies(codes: np.ndarray) -> np.ndarray:
    """The positions whose code has occurred before."""
    order = np.argsort(codes, kind="stable")
    ranked = codes[order]
    return order[1:][ranked[1:] == ranked[:-1]]


def measure(text: str | None) -> tuple:
    """The measures of one text, in the order of :data:`MEASURES`."""
    text = text or ""
    words = split_words(text)
    n, chars = len(words), sum(map(len, words))
    seen, dup_lines, dup_line_chars = set(), 0, 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += 1
            dup_line_chars += sum(map(len, split_words(line)))
        elif line.strip(BLANKS):
            seen.add(line)
    repeated, shares = 0, [0.0] * len(MAX_NGRAM_SHARE)
    if n > 3:
        numbers = numbered(words)
        triples = exact_triples(numbers)
        again = later_copies(triples)
        if len(again):
            repeated = int(covered(np.flatnonzero(np.isin(triples, triples[again])), 3, n).sum())
            sizes = np.fromiter(map(len, words), dtype=np.int64, count=n)
            for i, length in enumerate(MAX_NGRAM_SHARE):
                again = later_copies(rolling_hashes(numbers, length)) if n > length else again[:0]
                if not len(again):  # then no longer n-gram repeats either
                    break
                shares[i] = float(sizes[covered(again, length, n)].sum() / chars)
    symbols = sum(map(text.count, SYMBOLS))
    return n, chars, symbols, dup_lines, repeated, *shares, dup_line_chars / max(chars, 1)


@F.pandas_udf(MEASURES)
def text_measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=COUNTS + SHARES)


def base_failed(measures: str) -> Column:
    """Too few words, or over half of them in repeated windows of three."""
    n = F.col(f"{measures}.n_words")
    return (n < MIN_WORDS) | (100 * F.col(f"{measures}.n_repeat_words") > MAX_REPEAT_WORD_PERCENT * n)


def repetitive(measures: str) -> Column:
    """Some n-gram length, or the lines, cover more of the text with copies than allowed."""
    over = F.col(f"{measures}.share_lines") > MAX_LINE_SHARE
    for length, most in MAX_NGRAM_SHARE.items():
        over |= F.col(f"{measures}.share_{length}_grams") > most
    return over


def quality_report(docs: DataFrame) -> DataFrame:
    """The measures and the verdict of every document."""
    measured = docs.select("doc_id", text_measures("text").alias("m"))
    return measured.select(
        "doc_id",
        *(f"m.{name}" for name in COUNTS),
        base_failed("m").alias("base_failed"),
        (~base_failed("m") & ~repetitive("m")).alias("kept"),
        *(f"m.{name}" for name in SHARES),
    )


def drop_poor_texts(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with the same columns."""
    measured = docs.select(F.struct(*docs.columns).alias("doc"), text_measures("text").alias("m"))
    passed = measured.filter(~base_failed("m") & ~repetitive("m"))
    return passed.select(*(F.col("doc").getField(c).alias(c) for c in docs.columns))


def run_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's measures and whether it is fit for training."""
    return quality_report(documents(spark, source_dir))
