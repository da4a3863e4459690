"""Remove passages that already stand in another document.

Texts are cut into chunks where their content says so: a gear hash rolls over
the last 16 bytes, and a chunk ends where it meets a condition, or where it is
lowest if ``WINDOW`` bytes in a row do not meet it. An insertion
therefore changes the chunks around it only, and a copied passage has the same
chunks wherever it stands, but for at most ``WINDOW + 15`` bytes at its beginning
and ``WINDOW`` at its end. Chunks are deduplicated by digest: each belongs to
the smallest ``doc_id`` that holds it. Short chunks repeat by chance, so only
runs of neighbouring chunks of at least ``min_bytes`` bytes count as a passage.

Results by case: NULL and empty texts have no chunks; passages repeated within
one document, or among rows with the same ``doc_id``, are not removed; a text
that stands in an earlier document as a whole becomes empty, not NULL; an empty
table gives an empty result; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from shelfline.llm.tables import documents

# A passage of 20 words has about this many bytes.
MIN_BYTES = 120

# Five bits of the hash must be zero, so a chunk has about 32 bytes on average.
CUT_MASK = np.uint32(0b11111 << 11)

# No stretch of this many bytes is without a cut, save in runs of one character.
DOUBLINGS = (1, 2, 4, 8, 16, 32)
WINDOW = 1 + sum(DOUBLINGS)

# One random-looking number for each byte value.
GEAR = ((np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)

SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
PASSAGES = StructType([StructField("repeated", SPANS), StructField("removed", SPANS)])


def _lowest_in_a_window(ranks: np.ndarray) -> np.ndarray:
    """Which ranks are the lowest of some ``WINDOW`` neighbours."""
    if len(ranks) < WINDOW:
        return np.zeros(len(ranks), dtype=bool)
    lowest = ranks
    for width in DOUBLINGS:
        lowest = np.minimum(lowest[:-width], lowest[width:])
    highest = np.pad(lowest, WINDOW - 1)  # of the lowest ranks of all windows around a place
    for width in DOUBLINGS:
        highest = np.maximum(highest[:-width], highest[width:])
    return highest == ranks


def chunk_ends(data: bytes) -> np.ndarray:
    """Where the chunks of a UTF-8 text end; never inside a character."""
    codes = np.frombuffer(data, dtype=np.uint8)
    rolled = GEAR[codes]
    for width in (1, 2, 4, 8):  # each turn doubles the bytes that the hash covers
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
    ends = (rolled & CUT_MASK) == 0
    inside = np.r_[(codes[1:] & 0xC0) == 0x80, False]
    ends &= ~inside
    ranks = np.where(ends, np.uint32(0), np.where(inside, np.uint32(0xFFFFFFFF), rolled | np.uint32(1)))
    ends |= _lowest_in_a_window(ranks)
    ends[1:] &= ~ends[:-1]  # in a run of one character the condition may hold everywhere
    ends[-1:] = True
    return np.flatnonzero(ends) + 1


def text_chunks(docs: DataFrame) -> DataFrame:
    """``(doc_id, chunk, start, size, digest)`` of every chunk, in bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                data = (text.as_py() or "").encode("utf-8", "replace")
                if not data:
                    continue
                ends = chunk_ends(data)
                starts = np.r_[0, ends[:-1]]
                digests = [digest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([doc.as_py()] * len(ends), pa.int64()),
                        pa.array(np.arange(len(ends), dtype=np.int32)),
                        pa.array(starts.astype(np.int32)),
                        pa.array((ends - starts).astype(np.int32)),
                        pa.array(np.array(digests, dtype=np.uint64).view(np.int64)),
                    ],
                    ["doc_id", "chunk", "start", "size", "digest"],
                )

    schema = "doc_id long, chunk int, start int, size int, digest long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def long_runs(chunks: np.ndarray, starts: np.ndarray, sizes: np.ndarray, min_bytes: int) -> list[tuple[int, int]]:
    """``(start, end)`` of runs of neighbouring chunks with at least ``min_bytes`` bytes."""
    if not len(chunks):
        return []
    first = np.flatnonzero(np.r_[True, np.diff(chunks) > 1])
    last = np.r_[first[1:], len(chunks)] - 1
    spans = zip(starts[first].tolist(), (starts[last] + sizes[last]).tolist(), strict=True)
    return [(a, b) for a, b in spans if b - a >= min_bytes]


def repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``(doc_id, passages)`` of documents that share passages with others, as byte spans.

    ``passages.repeated`` stand in other documents too; ``passages.removed``
    stand in earlier ones. Only the holders of a chunk are aggregated, so one
    that stands in a third of all documents is one row per task.
    """

    @F.pandas_udf(PASSAGES)
    def passages(shared: pd.Series) -> pd.DataFrame:
        rows = []
        for found in shared:
            # A repeated doc_id brings its chunks more than once.
            table = np.unique(np.array([tuple(c.values()) for c in found], dtype=np.int64).reshape(-1, 4), axis=0)
            sides = (table, table[table[:, 3] == 1])
            rows.append([long_runs(side[:, 0], side[:, 1], side[:, 2], min_bytes) for side in sides])
        return pd.DataFrame(rows, columns=PASSAGES.names)

    chunks = text_chunks(docs)
    holders = chunks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = chunks.join(holders.filter("first < last").select("digest", "first"), "digest")
    one = F.struct("chunk", "start", "size", (F.col("first") < F.col("doc_id")).cast("int").alias("earlier"))
    found = shared.groupBy("doc_id").agg(F.collect_list(one).alias("shared"))
    return found.select("doc_id", passages("shared").alias("passages")).filter(F.size("passages.repeated") > 0)


@F.pandas_udf(StringType())
def _without(texts: pd.Series, removed: pd.Series) -> pd.Series:
    out = []
    for text, spans in zip(texts, removed, strict=True):
        if spans is not None and len(spans):
            data, parts, at = text.encode("utf-8", "replace"), [], 0
            for span in spans:
                parts.append(data[at : span["start"]])
                at = span["end"]
            text = b"".join([*parts, data[at:]]).decode()
        out.append(text)
    return pd.Series(out, dtype=object)


def drop_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """The same rows and columns, without the passages that earlier documents hold."""
    found = repeated_passages(docs, min_bytes).select(F.col("doc_id").alias("id"), "passages.removed")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("own"))
    joined = rows.join(found, F.col("own") == F.col("id"), "left").select("doc", _without("doc.text", "removed").alias("left"))
    return joined.select(*(F.col("left").alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns))


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that share passages: how much they share, and how much of it earlier documents hold."""
    found = repeated_passages(documents(spark, source_dir))

    def size(side: str):
        return F.aggregate(f"passages.{side}", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])

    return found.select(
        "doc_id",
        F.size("passages.repeated").alias("passages"),
        size("repeated").alias("repeated_bytes"),
        size("removed").alias("removed_bytes"),
    )
