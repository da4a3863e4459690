"""Token ids in Arrow files of equal-length sequences, open to random access.

Documents are ordered by ``doc_id``, and each Spark partition of that order
writes one file. A file is the running text of its documents' ids, cut into
sequences of ``length`` ids: record batches of two fixed-size lists, ``ids``
and ``mask``. Only the last sequence of a file is padded, where ``mask`` is
false. As all sequences have one length and nothing is compressed, a memory map
serves any sequence, or any document's ids, without copying or decoding the
rest. Ids take two bytes if the vocabulary allows it.

An index (``doc_id``, ``part``, ``first``, ``n_tokens``) tells where each
document lies. Files are written under a temporary name and then moved, so a
task that runs again after a lost executor replaces its own file.

Results by case: a NULL or empty text holds just the end id; repeated rows are
documents of their own, in any order among themselves; an empty table writes no
file; only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.tables import documents, kept
from shelfline.llm.tokens import encoder, tokenizer_file
from shelfline.session import work_area

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 64
END_ID = 2


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a URI or a path, and the path there."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def part_path(path: str, part: int) -> str:
    return f"{path}/part-{part:05d}.arrow"


class TokenWriter:
    """Writes a run of ids as one file of equal-length sequences."""

    def __init__(self, folder: str, part: int, length: int, width: int):
        self.files, path = opened(folder)
        self.files.create_dir(path)
        self.target = part_path(path, part)
        self.draft = f"{self.target}.{uuid.uuid4().hex}"
        self.length, self.kind = length, np.dtype(f"<u{width}")
        ids, mask = pa.from_numpy_dtype(self.kind), pa.bool_()
        self.schema = pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(mask, length))])
        self.stream = self.files.open_output_stream(self.draft)
        self.out = pa.ipc.new_file(self.stream, self.schema)
        self.held: list[np.ndarray] = []
        self.waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.kind))
        self.waiting += len(ids)
        if self.waiting >= self.length * BATCH_SEQUENCES:
            self._write(self.waiting - self.waiting % (self.length * BATCH_SEQUENCES))

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.held)
        self.held, self.waiting = [ids[count:]], self.waiting - count
        padded = np.zeros(-(-count // self.length) * self.length, dtype=self.kind)
        padded[:count] = ids[:count]
        mask = np.arange(len(padded)) < count
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(part), self.length) for part in (padded, mask)]
        table = pa.Table.from_batches([pa.RecordBatch.from_arrays(columns, schema=self.schema)])
        self.out.write_table(table, max_chunksize=BATCH_SEQUENCES)

    def close(self) -> None:
        if self.waiting:
            self._write(self.waiting)
        self.out.close()
        self.stream.close()
        self.files.move(self.draft, self.target)


class TokenFile:
    """Random access to the sequences of one file."""

    def __init__(self, folder: str, part: int):
        files, path = opened(folder)
        name = part_path(path, part)
        local = isinstance(files, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(name) if local else files.open_input_file(name))
        self.length = self.reader.schema.field("ids").type.list_size
        self.batch = lru_cache(maxsize=4)(self.reader.get_batch)

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """The ids and the mask of one sequence; the ids are a view of the file."""
        batch, row = self.batch(number // BATCH_SEQUENCES), number % BATCH_SEQUENCES
        return batch.column(0)[row].values.to_numpy(), batch.column(1)[row].values

    def tokens(self, first: int, count: int) -> np.ndarray:
        """``count`` ids from the ``first`` on, across sequences; a view if they lie in one batch."""
        size, found = self.length * BATCH_SEQUENCES, []
        while count:
            values = self.batch(first // size).column(0).values.to_numpy()
            found.append(values[first % size : first % size + count])
            first, count = first + len(found[-1]), count - len(found[-1])
        return found[0] if len(found) == 1 else np.concatenate([np.empty(0, np.uint16), *found])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID, length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Write every document's ids to ``folder`` and return the index of the files.

    ``folder`` must be reachable from all executors.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded, part, out, at = encoder(tokenizer_path), TaskContext.get().partitionId(), None, 0
        width = 2 if max(encoded.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        for batch in batches:
            firsts, counts = [], []
            for found in encoded.encode_all(text.as_py() for text in batch.column(1)):
                ids = np.append(np.frombuffer(found, dtype="<u4"), np.uint32(end_id))
                out = out or TokenWriter(folder, part, length, width)
                out.add(ids)
                firsts.append(at)
                counts.append(len(ids))
                at += len(ids)
            columns = [batch.column(0), pa.array([part] * len(firsts), pa.int32())]
            columns += [pa.array(firsts, pa.int64()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "first", "n_tokens"])
        if out:
            out.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return kept(ordered.mapInArrow(write, "doc_id long, part int, first long, n_tokens long"))


def token_checksums(index: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read from the files.

    ``start`` counts the ids of all documents before it; the checksum is taken
    over 4-byte ids whatever their width in the file.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_part, file = None, None
        for batch in batches:
            sums = []
            for part, first, count in zip(*(batch.column(i).to_pylist() for i in (1, 2, 4)), strict=True):
                if part != open_part:
                    open_part, file = part, TokenFile(folder, part)
                sums.append(zlib.crc32(file.tokens(first, count).astype("<u4").tobytes()))
            columns = [batch.column(0), batch.column(3), batch.column(4), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = index.join(parts.select("part", before.alias("before")), "part")
    rows = placed.select("doc_id", "part", "first", (F.col("before") + F.col("first")).alias("start"), "n_tokens")
    return rows.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def remove_files(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run made."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents written as token files and checked by reading them back."""
    folder = work_area(spark, "token-files")
    index = write_token_files(documents(spark, source_dir), folder, tokenizer_file("word_bpe_49k.json"))
    checked = kept(token_checksums(index, folder))
    remove_files(spark, folder)
    return checked
