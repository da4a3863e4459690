"""Drop lines that many documents share: menus, notices, signatures, licence lines.

Every text is exploded into lines, and each line's key (blanks stripped at both
ends, A-Z in lower case) is hashed to 128 bits. Keys of at least ``min_chars``
characters found in at least ``min_documents`` documents lose all their lines,
except in the document with the largest ``doc_id`` that holds them. The other
lines are put together again by their position.

Results by case: a NULL or empty text is one empty line; a line repeated within
one document counts as one document; rows that repeat a ``doc_id`` each count
as a document, and all of them keep the lines their ``doc_id`` may keep; an
empty table gives an empty result; all other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfline.llm.tables import documents

BLANKS = " \t\n\x0b\x0c\r"


def shared_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(doc_id, position, first, high, low)``: the hashed key of every line long enough to count.

    ``first`` is 1 for the first line with that key in its document, else 0.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, positions, firsts, digests = [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                seen = set()
                for position, line in enumerate((text.as_py() or "").split("\n")):
                    key = line.strip(BLANKS)
                    if len(key) < min_chars:
                        continue
                    digest = xxhash.xxh3_128_digest(key.encode("utf-8", "replace").lower())
                    ids.append(doc)
                    positions.append(position)
                    firsts.append(digest not in seen)
                    seen.add(digest)
                    digests.append(digest)
            halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(positions, pa.int32()),
                    pa.array(np.array(firsts, dtype=np.int32)),
                    pa.array(halves[:, 0].copy()),
                    pa.array(halves[:, 1].copy()),
                ],
                ["doc_id", "position", "first", "high", "low"],
            )

    schema = "doc_id long, position int, first int, high long, low long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(explode, schema)


def dropped_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """``(doc_id, dropped)``: the positions of the lines each document loses, if any.

    Counting sums per key before the shuffle, so a line held by a third of all
    documents arrives as one row per task.
    """
    lines = shared_line_hashes(docs, min_chars)
    shared = (
        lines.groupBy("high", "low")
        .agg(F.sum("first").alias("holders"), F.max("doc_id").alias("keeper"))
        .filter(F.col("holders") >= min_documents)
    )
    return (
        lines.select("doc_id", "position", "high", "low")
        .join(shared, ["high", "low"])
        .filter("doc_id < keeper")
        .groupBy("doc_id")
        .agg(F.collect_set("position").alias("dropped"))
    )


KEPT = StructType(
    [StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
)


@F.pandas_udf(KEPT)
def _reassemble(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for text, positions in zip(texts, dropped, strict=True):
        lines = (text or "").split("\n")
        out = set() if positions is None else set(positions.tolist())
        rows.append(("\n".join(x for i, x in enumerate(lines) if i not in out), len(lines), len(out)))
    return pd.DataFrame(rows, columns=KEPT.names)


def _with_kept_lines(docs: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """Each row as struct ``doc`` beside struct ``kept`` (text, n_lines, n_dropped)."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"))
    drops = dropped_lines(docs, min_chars, min_documents)
    joined = rows.join(drops, rows["id"] == drops["doc_id"], "left")
    return joined.select("doc", _reassemble("doc.text", "dropped").alias("kept"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """The same rows and columns, with shared lines gone from ``text``."""
    rows = _with_kept_lines(docs, min_chars, min_documents)
    return rows.select(*(F.col("kept.text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns))


def line_report(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Per document: its lines, how many were dropped, and the SHA-256 of the text that stays."""
    return _with_kept_lines(docs, min_chars, min_documents).select(
        "doc.doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256")
    )


def run_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document keeps when lines shared by three or more documents go."""
    return line_report(documents(spark, source_dir))
