"""Score texts for quality with a model that has learnt from labelled ones.

The model is a linear support vector machine over naive Bayes features. A text is
seen as the set of its byte n-grams, hashed to buckets. Each one present is
scaled by the logarithm of how much more often it occurs in good texts than in
poor ones; these ratios come from all labelled texts. A hinge loss is then
minimised by dual coordinate descent, over a sample of about ``max_examples``
labelled texts, drawn by a hash of their id. A logistic curve fitted to margins of texts that the model had not seen
turns margins into probabilities.

Results by case: a NULL text is scored as an empty one, which has no n-grams and
so gets the score of the model's offset; rows without a label are not learnt from;
if all labels are equal, every text gets the same score; repeated rows get equal
scores; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tables import documents

LENGTHS = (1, 2, 3, 4)
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
HASH_BASE, HASH_MIX = np.uint32(0x01000193), np.uint32(0x9E3779B1)

# A longer text is hashed in parts of this many bytes.
PART_BYTES = 1 << 20

MAX_EXAMPLES = 6000
EPOCHS, COST = 12, 1.0

# From this probability on a text counts as good.
GOOD = 0.7


def buckets(text: str | None) -> np.ndarray:
    """The buckets of all byte n-grams of a text, ascending."""
    seen = np.zeros(BUCKETS, dtype=bool)
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    for at in range(0, len(data), PART_BYTES):
        part = data[at : at + PART_BYTES + LENGTHS[-1] - 1].astype(np.uint32) + np.uint32(1)
        hashes = np.zeros(len(part) + 1, dtype=np.uint32)
        for length in LENGTHS[: len(part)]:
            hashes = hashes[:-1] * HASH_BASE + part[length - 1 :]
            seen[(hashes * HASH_MIX) >> np.uint32(32 - BUCKET_BITS)] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class QualityModel:
    """The probability that a text is good: ``1 / (1 + exp(-(slope * margin + offset)))``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 0.0
    offset: float = 0.0

    def margin(self, present: np.ndarray) -> float:
        scaled = self.ratios[present]
        size = math.sqrt(float(scaled @ scaled)) or 1.0
        return float(self.weights[present] @ scaled) / size + self.bias

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * self.margin(buckets(text)) + self.offset))))


def fitted(ratios: np.ndarray, texts: list[np.ndarray], good: np.ndarray, seed: int = 0) -> QualityModel:
    """Minimise the hinge loss over texts given as buckets, one dual variable at a time."""
    rnd, signs = np.random.default_rng(seed), np.where(good, 1.0, -1.0)
    model = QualityModel(ratios, np.zeros(BUCKETS, dtype=np.float32))
    most = COST * len(good) / (2 * np.where(good, max(good.sum(), 1), max((~good).sum(), 1)))
    duals = np.zeros(len(texts))
    sizes = [math.sqrt(float(ratios[t] @ ratios[t])) or 1.0 for t in texts]
    for _ in range(EPOCHS):
        for i in rnd.permutation(len(texts)):
            scaled = ratios[texts[i]] / np.float32(sizes[i])
            margin = float(model.weights[texts[i]] @ scaled) + model.bias
            # A text has length 1, and so has the constant feature behind the bias.
            dual = min(max(duals[i] - (signs[i] * margin - 1) / 2, 0.0), most[i])
            step, duals[i] = (dual - duals[i]) * signs[i], dual
            if step:
                model.weights[texts[i]] += np.float32(step) * scaled
                model.bias += step
    return model


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the likeliest logistic curve through labelled margins, by Newton's method."""
    rows, curve = np.stack([margins, np.ones(len(margins))], axis=1), np.zeros(2)
    # Targets a little inside 0 and 1 keep the slope finite if the classes are apart.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        found = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        bend = rows.T @ (rows * (found * (1 - found))[:, None]) + 1e-6 * np.eye(2)
        curve -= np.linalg.solve(bend, rows.T @ (found - target) + 1e-6 * curve)
    return float(curve[0]), float(curve[1])


def trained_model(texts: DataFrame, max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """A model fitted to ``texts`` (``doc_id``, ``text``, ``good`` 0 or 1), which are read twice."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS + 1), dtype=np.int64)
        for batch in batches:
            for good, text in zip(*batch.columns, strict=True):
                counts[good.as_py()][buckets(text.as_py())] += 1
                counts[good.as_py()][BUCKETS] += 1  # the texts themselves
        met = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (met, counts[0][met], counts[1][met])], ["bucket", "poor", "good"])

    @F.pandas_udf("binary")
    def packed(values: pd.Series) -> pd.Series:
        return pd.Series([buckets(text).tobytes() for text in values])

    rows = texts.filter("good IS NOT NULL").select("doc_id", "text", F.col("good").cast("int"))
    # One row per bucket at most.
    found = rows.select("good", "text").mapInArrow(counted, "bucket bigint, poor bigint, good bigint")
    totals = found.groupBy("bucket").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")).toArrow()
    counts = np.zeros((2, BUCKETS + 1))
    for row, name in zip(counts, ("poor", "good"), strict=True):
        row[totals["bucket"].to_numpy()] = totals[name].to_numpy()
    number, counts = counts[:, -1].sum(), counts[:, :-1] + 1
    ratios = np.log(counts[1] / counts[1].sum() / (counts[0] / counts[0].sum())).astype(np.float32)
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (1 << 20) * max_examples / max(number, 1)
    sample = rows.filter(drawn).select("doc_id", "good", packed("text").alias("present")).limit(2 * max_examples)
    sample = sample.toArrow().sort_by([("doc_id", "ascending"), ("good", "ascending")])
    good = sample["good"].to_numpy().astype(bool)
    present = [np.frombuffer(one.as_py(), dtype=np.int32) for one in sample["present"]]
    if good.all() or not good.any():
        offset = math.log((good.sum() + 1) / ((~good).sum() + 1))
        return QualityModel(ratios, np.zeros(BUCKETS, dtype=np.float32), offset=offset)
    # Each half is judged by a model of the other half.
    margins, odd = np.zeros(len(good)), np.arange(len(good)) % 2 == 1
    for half in (odd, ~odd):
        other = fitted(ratios, [present[i] for i in np.flatnonzero(~half)], good[~half])
        margins[half] = [other.margin(present[i]) for i in np.flatnonzero(half)]
    model = fitted(ratios, present, good)
    model.slope, model.offset = logistic_curve(margins, good)
    return model


@contextmanager
def filtered_joins(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop rows without a partner by a Bloom filter before a shuffle join, whatever the size of the table."""
    key = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "0")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` of every document: how likely its text is good."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in texts], dtype=float)

    return docs.select("doc_id", score("text").alias("score"))


def in_held_out_part(doc_id: str = "doc_id") -> Column:
    """Whether a document is set aside for measuring the model: one in four, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def run_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document scored by a model of the labelled ones outside the held-out part."""
    docs = documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")
    known = labels.filter(~in_held_out_part()).select("doc_id", F.col("quality").alias("good"))
    with filtered_joins(spark):  # most documents have no label, so their texts need not be shuffled
        model = trained_model(docs.select("doc_id", "text").join(known, "doc_id"))
    rows = scored(docs, model)
    predicted = (F.col("score") >= GOOD).cast("int")
    return rows.select("doc_id", in_held_out_part().alias("held_out"), "score", predicted.alias("predicted"))
