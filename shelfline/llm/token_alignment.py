"""Align the tokens of two tokenizers over the same texts, and count which tokens meet.

A text is encoded by both tokenizers as a space followed by the text. Byte
offsets at which tokens of both end cut it into groups; a link is a pair of
tokens, one of each, whose byte ranges overlap. From the number of links of each
pair of ids in the whole corpus follows how usual an alignment is.

Copies are aligned once: documents are grouped by their full text, and a text's
links count as often as it occurs. The measures are then joined back to the
documents. Neither tokenizer joins a character to a space behind it, so a text is
aligned from space to space, and the words met before come from a cache.

Pairs with at least one in :data:`USUAL_SHARE` of all links, of which there can
be no more than that number, are looked up inside the tasks; the links of other
pairs are joined with their counts. Texts with more than one in
:data:`COMMON_SHARE` of all documents, again no more than that, are joined back
by a broadcast, so that no task gets all copies of a text.

Results by case: a NULL or empty text, and one that a tokenizer does not keep
unchanged, has no tokens, only zeros and an empty digest; repeated rows give
equal rows; an empty table gives an empty result; only ``doc_id`` and ``text`` are
read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfline.llm.tables import documents, kept
from shelfline.llm.tokens import BYTE_SYMBOLS, TextEncoder, tokenizer_file

USUAL_SHARE = 1_000_000
COMMON_SHARE = 1000

# Cached words in a worker process, and the longest one that is cached; about 450 bytes each.
CACHE_WORDS, CACHED_CHARS = 120_000, 40

# Texts aligned at a time.
CHUNK_TEXTS = 200

# Links counted at a time, and pairs held before they are passed on.
COUNT_LINKS, HELD_PAIRS = 1_000_000, 2_000_000

SPACE = "▁"
# A word with the spaces before it; those at the end of a text belong to its last word.
WORD = re.compile(r" ++[^ ]++(?: ++\Z)?| ++")
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")

MEASURES = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
NOTHING = (0, 0, 0, 0, "", b"")


class Aligner:
    """Aligns texts between a ``tokenizers`` file (A) and a ``sentencepiece`` model (B)."""

    def __init__(self, path_a: str, path_b: str, cache_words: int = CACHE_WORDS):
        self.encoder = TextEncoder(path_a, cache_runs=50_000)
        self.pieces = SentencePieceProcessor(model_file=path_b)
        values = {symbol: value for value, symbol in enumerate(BYTE_SYMBOLS)}
        tokens = self.encoder.tokenizer.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.bytes_a[i] = bytes(values[symbol] for symbol in token)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        self.bytes_b = [
            bytes.fromhex(byte[1]) if (byte := BYTE_PIECE.fullmatch(name)) else name.replace(SPACE, " ").encode()
            for name in names
        ]
        self.sizes_a, self.sizes_b = (np.array([*map(len, known)]) for known in (self.bytes_a, self.bytes_b))
        # Every id with each of the signs that can follow it in the text of the groups.
        self.signed = [f"{i}{sign}" for i in range(max(len(self.bytes_a), len(names))) for sign in ",|;"]
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", name) for name in names)
        self.room = cache_words
        self.words: dict[str, tuple | None] = {}

    def _aligned(self, words: list[str]) -> list[tuple | None]:
        """``(tokens A, tokens B, groups, links, groups as text, packed links)`` of each word, or nothing if it is not kept.

        All words are encoded as one text, in which they do not influence each other.
        """
        if not words:
            return []
        text = "".join(words)
        a = np.frombuffer(self.encoder.encode(text), dtype="<u4").astype(np.int64)
        b = np.array(self.pieces.encode(text[1:]), dtype=np.int64)
        whole = text.encode()
        if any(b"".join(map(k.__getitem__, ids.tolist())) != whole for k, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            half = len(words) // 2
            return [*self._aligned(words[:half]), *self._aligned(words[half:])] if half else [None]
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        # Between two successive ends of either kind, exactly one token of A meets one of B.
        ends = np.union1d(ends_a, ends_b)
        links = a[np.searchsorted(ends_a, ends)] * len(self.bytes_b) + b[np.searchsorted(ends_b, ends)]
        size, links = np.dtype(link_type(len(self.bytes_b))).itemsize, packed(links, len(self.bytes_b))
        groups = np.intersect1d(ends_a, ends_b, assume_unique=True)
        in_a, in_b = np.searchsorted(groups, ends_a), np.searchsorted(groups, ends_b)
        signed = np.empty(len(a) + len(b), dtype=np.int64)
        signed[np.arange(len(a)) + np.searchsorted(in_b, in_a)] = 3 * a + (groups[in_a] == ends_a)
        signed[np.arange(len(b)) + np.searchsorted(in_a, in_b, "right")] = 3 * b + 2 * (groups[in_b] == ends_b)
        shown = list(map(self.signed.__getitem__, signed.tolist()))
        stops = np.cumsum([len(word.encode()) for word in words])
        until = np.stack([np.searchsorted(e, stops, "right") for e in (ends_a, ends_b, groups, ends)], axis=1)
        counts = np.diff(until, axis=0, prepend=0).tolist()
        found, at, link = [], 0, 0
        for n_a, n_b, n_groups, n_links in counts:
            to, link_to = at + n_a + n_b, link + size * n_links
            found.append((n_a, n_b, n_groups, n_links, "".join(shown[at:to])[:-1], links[link:link_to]))
            at, link = to, link_to
        return found

    def align_all(self, texts: list[str | None]) -> list[tuple[int, int, int, int, str, bytes]]:
        """For each text the numbers of tokens, groups and links, the groups as text, and the links packed."""
        cut = [(WORD.findall(f" {text}") if self.by_word else [f" {text}"]) if text else [] for text in texts]
        new = list(set().union(*cut).difference(self.words))
        # Spaces at the end of a word would run into the next one.
        joined, alone = ([w for w in new if (w[-1] == " ") == last] for last in (False, True))
        self.words.update(zip(joined, self._aligned(joined), strict=True))
        self.words.update((word, self._aligned([word])[0]) for word in alone)
        rows = []
        for words in cut:
            found = list(map(self.words.__getitem__, words))
            if not found or None in found:
                rows.append(NOTHING)
                continue
            n_a, n_b, n_groups, n_links, groups, links = zip(*found, strict=True)
            rows.append((sum(n_a), sum(n_b), sum(n_groups), sum(n_links), ";".join(groups), b"".join(links)))
        # The first words met are the most frequent, so a full cache forgets the newest.
        full = len(self.words) > self.room
        for word in new:
            if full or len(word) > CACHED_CHARS:
                del self.words[word]
        return rows


def link_type(pieces: int) -> str:
    """The number type of a link: 32 bits are enough for vocabularies of up to 65,536 ids."""
    return "<u4" if pieces <= 1 << 16 else "<u8"


def packed(links: np.ndarray, pieces: int) -> bytes:
    return links.astype(link_type(pieces)).tobytes()


@cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per pair of files and process."""
    return Aligner(path_a, path_b)


def aligned_texts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``(text_key, copies, measures..., links)`` of every distinct text."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = aligner(path_a, path_b)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_TEXTS):
                part = batch.slice(at, CHUNK_TEXTS)
                rows = found.align_all(part.column(2).to_pylist())
                *counts, groups, links = zip(*rows, strict=True)
                digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups]
                columns = [part.column(0), part.column(1), *(pa.array(c, pa.int64()) for c in counts)]
                columns += [pa.array(digests), pa.array(links, pa.binary())]
                names = ["text_key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"]
                yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.count("*").alias("copies"))
    rows = texts.select(text_key("text").alias("text_key"), "copies", "text")
    return rows.mapInArrow(align, f"text_key binary, copies bigint, {MEASURES}, links binary")


def text_key(text: str) -> F.Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def pair_counts(texts: DataFrame, pieces: int) -> DataFrame:
    """``(pair, links, best)``: the links of each pair of ids, and whether no pair with the same B id has more."""

    def merged(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found, place = np.unique(np.concatenate(pairs), return_inverse=True)
        return found, np.bincount(place, weights=np.concatenate(counts), minlength=len(found)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, waiting = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(counts[0])], ["pair", "links"])

        for batch in batches:
            for copies, links in zip(*batch.columns, strict=True):
                pairs.append(np.frombuffer(links.as_buffer(), dtype=link_type(pieces)).astype(np.int64))
                counts.append(np.full(len(pairs[-1]), copies.as_py()))
                waiting += len(pairs[-1])
                if waiting > COUNT_LINKS:
                    (*pairs,), (*counts,) = ([part] for part in merged(pairs, counts))
                    waiting = 0
                if len(pairs[0]) > HELD_PAIRS:
                    yield rows()
                    pairs, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        (*pairs,), (*counts,) = ([part] for part in merged(pairs, counts))
        yield rows()

    found = texts.select("copies", "links").mapInArrow(count, "pair bigint, links bigint")
    counted = kept(found.groupBy("pair").agg(F.sum("links").alias("links")))
    # One row per B id at most.
    most = counted.groupBy((F.col("pair") % pieces).alias("b")).agg(F.max("links").alias("most"))
    marked = counted.join(F.broadcast(most), F.col("pair") % pieces == F.col("b"))
    return marked.select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def link_sums(texts: DataFrame, counts: DataFrame, pieces: int, usual_share: int = USUAL_SHARE) -> DataFrame:
    """``(text_key, count_sum, n_best)``: the counts of a text's links added up, and how many are the best of their B id."""
    total = counts.agg(F.sum("links")).first()[0] or 0
    usual = counts.filter(F.col("links") * usual_share >= total).toArrow().sort_by("pair")
    pairs, links, best = (usual.column(name).to_numpy() for name in ("pair", "links", "best"))
    pairs, links, best = np.r_[pairs, -1], np.r_[links, 0], np.r_[best.astype(bool), False]

    def looked_up(text_links: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = np.frombuffer(text_links.as_buffer(), dtype=link_type(pieces)).astype(np.int64)
        place = np.searchsorted(pairs[:-1], own)
        return own, place, pairs[place] == own

    def usual_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for text_links in batch.column(1):
                _, place, known = looked_up(text_links)
                sums.append((int(links[place[known]].sum()), int(best[place[known]].sum())))
            columns = [pa.array(part, pa.int64()) for part in zip(*sums, strict=True)] or [pa.array([], pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["text_key", "count_sum", "n_best"])

    def unusual(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text_links in zip(*batch.columns, strict=True):
                own, _, known = looked_up(text_links)
                if not known.all():
                    left, times = np.unique(own[~known], return_counts=True)
                    columns = [pa.array([key.as_py()] * len(left), pa.binary()), pa.array(left), pa.array(times)]
                    yield pa.RecordBatch.from_arrays(columns, ["text_key", "pair", "times"])

    rows = texts.select("text_key", "links")
    left = rows.mapInArrow(unusual, "text_key binary, pair bigint, times bigint").join(counts, "pair")
    times = F.col("times")
    left = left.select("text_key", (times * F.col("links")).alias("count_sum"), (times * F.col("best").cast("int")).alias("n_best"))
    found = rows.mapInArrow(usual_sums, "text_key binary, count_sum bigint, n_best bigint").unionByName(left)
    return found.groupBy("text_key").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))


def token_alignment(docs: DataFrame, path_a: str, path_b: str, usual_share: int = USUAL_SHARE) -> DataFrame:
    """The measures of every document: numbers of tokens, groups and links, and how usual the links are."""
    pieces = SentencePieceProcessor(model_file=path_b).vocab_size()
    texts = kept(aligned_texts(docs, path_a, path_b))
    sums = link_sums(texts, pair_counts(texts, pieces), pieces, usual_share)
    measured = kept(texts.drop("links").join(sums, "text_key"))
    common = F.col("copies") * COMMON_SHARE > (measured.agg(F.sum("copies")).first()[0] or 0)
    keyed = docs.select(F.col("doc_id").cast("long"), text_key("text").alias("text_key"))
    few = F.broadcast(measured.filter(common))
    rest = keyed.join(few.select("text_key"), "text_key", "left_anti").join(measured.filter(~common), "text_key")
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return keyed.join(few, "text_key").select(names).union(rest.select(names))


def run_token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment(documents(spark, source_dir), *files)
