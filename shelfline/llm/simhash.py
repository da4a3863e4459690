"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits: bit ``i`` is set if over half of the document's
word shingles have it set in their hash. Two documents are linked if their
fingerprints differ in at most ``max_bits`` bits, and near-duplicate groups
are the connected components of these links.

Close pairs are found by the pigeonhole principle. The 64 bits are cut into
blocks; at most ``max_bits`` blocks can differ in a close pair, so the pair
agrees in all the others. Every choice of agreeing blocks gives a bucket key,
fingerprints meet in the buckets they share, and the Hamming distance is then
checked. More distinct fingerprints call for more blocks, which keeps the
buckets small.

Results by case: a NULL or blank text has fingerprint 0 and is linked like any
other; equal fingerprints are one node of the graph, so a flood of copies
costs nothing after the first aggregation; a repeated ``doc_id`` counts once;
an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components
from shelfline.llm.tables import documents, kept

BITS = 64
HASH_SEED = 42

# Buckets up to this size are compared in one task; larger ones take the exact
# route of :func:`_crowded_links`.
BUCKET_LIMIT = 30_000


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit fingerprint of one text, as an unsigned integer."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: ASCII letters and blanks only
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    digest = xxhash.xxh64_intdigest
    ones, total = np.zeros(BITS, dtype=np.int64), 0
    hashes = (digest(shingle, HASH_SEED) for shingle in map(b" ".join, zip(*shifted, strict=False)))
    while len(part := np.fromiter(itertools.islice(hashes, 1 << 16), dtype="<u8")):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprint_bits(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of a text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return bits(text)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of every document."""
    return docs.select("doc_id", fingerprint_bits(F.col("text"), shingle_words).alias("bits"))


def block_count(distinct: int, max_bits: int) -> int:
    """The fewest blocks for which a bucket holds about one unrelated fingerprint."""
    blocks = max_bits + 1
    while blocks < BITS // 2 and distinct > 2 ** (BITS * (blocks - max_bits) / blocks):
        blocks += 1
    return blocks


def block_masks(blocks: int, max_bits: int) -> list[int]:
    """One mask per choice of the blocks in which a close pair agrees."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    parts = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in itertools.pairwise(edges)]
    return [sum(chosen) for chosen in itertools.combinations(parts, blocks - max_bits)]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def star_links(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of one bucket into its components.

    Searches outwards from a first fingerprint, comparing the newly reached
    ones with those not reached yet. A dense group of near copies is thus
    settled in about one pass, and each fingerprint gives one link at most.
    """
    nodes, roots, rest = [], [], bits
    while len(rest) > 1:
        root, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            now, front = front[:64], front[64:]
            near = (np.bitwise_count(rest[None, :] ^ now[:, None]) <= max_bits).any(axis=0)
            if near.any():
                reached, rest = rest[near], rest[~near]
                nodes.append(reached)
                roots.append(np.full(len(reached), root))
                front = np.concatenate([front, reached])
    none = np.empty(0, dtype=bits.dtype)
    return np.concatenate([none, *nodes]), np.concatenate([none, *roots])


def _bucket_links(batches: Iterator[pa.RecordBatch], max_bits: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of rows sorted by bucket; a crowded bucket's rows come back with no partner."""

    def out(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        a = pa.array(a.astype(np.uint64).view(np.int64))
        b = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.astype(np.uint64).view(np.int64))
        return pa.RecordBatch.from_arrays([a, b], ["a", "b"])

    def settle(bits: np.ndarray) -> Iterator[pa.RecordBatch]:
        a, b = star_links(bits, max_bits)
        if len(a):
            yield out(a, b)

    key, held, crowded = None, [], False
    for batch in batches:
        if not batch.num_rows:
            continue
        which, masked, bits = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        bits = bits.view(np.uint64)
        starts = np.flatnonzero(np.r_[True, (which[1:] != which[:-1]) | (masked[1:] != masked[:-1])])
        ends = np.r_[starts[1:], len(bits)]
        # Pairs alone in their bucket, the commonest case, are checked at once.
        inner = (starts > 0) & (ends < len(bits))
        pairs = starts[inner & (ends - starts == 2)]
        close = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= max_bits]
        if len(close):
            yield out(bits[close], bits[close + 1])
        for lo, hi in zip(*(x[~inner | (ends - starts > 2)] for x in (starts, ends)), strict=True):
            if (which[lo], masked[lo]) != key:
                if held and not crowded:
                    yield from settle(np.concatenate(held))
                key, held, crowded = (which[lo], masked[lo]), [], False
            if crowded:
                yield out(bits[lo:hi], None)
                continue
            held.append(bits[lo:hi])
            if sum(map(len, held)) > limit:
                yield out(np.concatenate(held), None)
                held, crowded = [], True
    if held and not crowded:
        yield from settle(np.concatenate(held))


def _crowded_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links among the fingerprints of crowded buckets, in work linear in their number.

    Two fingerprints are within ``max_bits`` bits exactly if some 64-bit point
    lies within half that distance of both. So every fingerprint lists the
    points around it, and those that list the same point are linked to the
    smallest of them.
    """
    if max_bits % 2:
        raise ValueError("crowded buckets can only be settled for an even number of bits")
    flips = [0] + [
        sum(1 << bit for bit in chosen)
        for size in range(1, max_bits // 2 + 1)
        for chosen in itertools.combinations(range(BITS), size)
    ]
    around = np.array(flips, dtype=np.uint64)

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(bits), 256):
                part = bits[at : at + 256]
                points = (part[:, None] ^ around[None, :]).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(points.view(np.int64)), pa.array(np.repeat(part, len(around)).view(np.int64))],
                    ["point", "a"],
                )

    near = crowded.select("a").distinct().mapInArrow(points, "point long, a long")
    lowest = F.min("a").over(Window.partitionBy("point"))
    return near.select("a", lowest.alias("b")).filter("a != b").distinct()


def close_links(bits: DataFrame, max_bits: int = 4, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """``(a, b)``: links whose components are those of all pairs within ``max_bits`` bits.

    ``bits`` has one column of distinct fingerprints.
    """
    masks = block_masks(block_count(bits.count(), max_bits), max_bits)
    keys = F.array(*(F.col("bits").bitwiseAND(F.lit(signed(mask))) for mask in masks))
    buckets = (
        bits.select("bits", F.posexplode(keys).alias("which", "masked"))
        .select("which", "masked", "bits")
        .repartition("which", "masked")
        .sortWithinPartitions("which", "masked", "bits")
    )
    found = kept(buckets.mapInArrow(lambda b: _bucket_links(b, max_bits, bucket_limit), "a long, b long"))
    links = found.filter("b IS NOT NULL")
    crowded = found.filter("b IS NULL")
    return links if crowded.isEmpty() else links.unionByName(_crowded_links(crowded, max_bits))


def fingerprint_groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """``(bits, first_doc, root)``: each fingerprint with its smallest ``doc_id`` and its component."""
    nodes = kept(marked.groupBy("bits").agg(F.min("doc_id").alias("first_doc")))
    roots = connected_components(close_links(nodes.select("bits"), max_bits))
    return nodes.join(roots, nodes["bits"] == roots["node"], "left").select(
        "bits", "first_doc", F.coalesce("root", "bits").alias("root")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``fingerprint`` is in 16 hexadecimal digits; ``component_id`` is the
    smallest ``doc_id`` reachable over links, the document's own included.
    """
    marked = kept(fingerprints(docs, shingle_words))
    grouped = fingerprint_groups(marked, max_bits)
    smallest = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    classes = grouped.join(smallest, "root").select("bits", "component_id")
    return marked.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents with one of each near-duplicate group: the one with the smallest ``doc_id``.

    A NULL ``doc_id`` comes last, so such a document stays if its group has no
    other. Different texts with the same ``doc_id`` are judged each by itself.
    Columns are unchanged.
    """
    grouped = fingerprint_groups(kept(fingerprints(docs, shingle_words)), max_bits)
    first = F.min(F.struct(F.col("first_doc").isNull().alias("unnamed"), "first_doc", "bits"))
    stays = grouped.groupBy("root").agg(first.alias("first")).select(
        F.col("first.first_doc").alias("first_doc"), F.col("first.bits").alias("first_bits")
    )
    # Fingerprints are made again here, as storing them beside the texts would take far more room.
    rows = docs.select(
        F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), fingerprint_bits(F.col("text"), shingle_words).alias("bits")
    )
    same = (F.col("bits") == F.col("first_bits")) & F.col("id").eqNullSafe(F.col("first_doc"))
    return rows.join(stays, same, "left_semi").dropDuplicates(["id", "bits"]).select("doc.*")


def run_simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, to keep one text of each."""
    return near_duplicates(documents(spark, source_dir))
