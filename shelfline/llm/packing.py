"""Pack documents into training sequences with as little padding as possible.

A document is tokenized and ends with an end id. One that is longer than a
sequence is cut into whole sequences, of which only the first may be shorter.
All pieces are then packed into sequences of at most ``size`` tokens.

Packing is a grouping genetic algorithm. An individual is a packing of one
group of pieces; it starts as a best fit in roughly decreasing order. Crossover
injects some of the other parent's best filled sequences whole, removes the
sequences that hold the same pieces, and puts the pieces this displaced back by
best fit. Groups are drawn at random and evolve on several islands each, as
tasks of their own; between epochs every island passes its best packing on to
the next one. A group stops as soon as no packing can have fewer sequences. At last
the pieces of loosely filled sequences are packed once more, across groups.

Results by case: a NULL or empty text is a document of just the end id; a
repeated row is packed as a document of its own; an empty table gives an empty
result; only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from shelfline.llm.tables import documents, kept
from shelfline.llm.tokens import encoder, tokenizer_file

SEQUENCE_TOKENS = 2048
END_ID = 0

GROUP_PIECES = 10_000
ISLANDS = 3
EPOCHS = 2
POPULATION = 4
GENERATIONS = 6

# A sequence with over a quarter of its tokens unused is packed again.
LOOSE_SHARE = 4

PIECES = ArrayType(
    StructType(
        [StructField("piece", IntegerType()), *(StructField(n, LongType()) for n in ("start", "length", "ids_crc32"))]
    ),
    containsNull=False,
)


PLACES = ArrayType(
    StructType([StructField(n, IntegerType()) for n in ("sequence", "offset", "room")]), containsNull=False
)


def cut(ids: bytes, size: int) -> list[tuple[int, int, int, int]]:
    """``(piece, start, length, crc32)`` of the pieces of one document's 4-byte ids."""
    total = len(ids) // 4
    ends = range((total - 1) % size + 1, total + 1, size)
    starts = [0, *ends][:-1] if total else []
    view = memoryview(ids)
    return [(i, a, b - a, zlib.crc32(view[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(starts, ends, strict=False))]


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` for every piece of every document."""
    end = end_id.to_bytes(4, "little")

    @F.pandas_udf(PIECES)
    def pieces(texts: pd.Series) -> pd.Series:
        return pd.Series([cut(ids + end, size) for ids in encoder(tokenizer_path).encode_all(texts)])

    return docs.select("doc_id", F.inline(pieces("text")))


class Packing:
    """Sequences being filled: the pieces of each and the room left in it."""

    def __init__(self, size: int):
        self.size = size
        self.members: list[list[int]] = []
        self.rooms: list[int] = []
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]
        self.open = 0  # bit r is set if some sequence has room r

    def add(self, members: list[int], room: int) -> None:
        self.members.append(members)
        self.rooms.append(room)
        self.by_room[room].append(len(self.members) - 1)
        self.open |= 1 << room

    def best_fit(self, piece: int, length: int) -> None:
        """Put a piece where the least room stays, or into a new sequence."""
        fitting = self.open >> length
        if not fitting:
            self.add([piece], self.size - length)
            return
        room = length + (fitting & -fitting).bit_length() - 1
        same = self.by_room[room]
        at = same.pop()
        if not same:
            self.open ^= 1 << room
        self.members[at].append(piece)
        self.rooms[at] = room - length
        self.by_room[room - length].append(at)
        self.open |= 1 << (room - length)

    def score(self) -> tuple[int, int]:
        """Lower is better: sequences, then how evenly their padding is spread."""
        return len(self.rooms), -sum(r * r for r in self.rooms)

    def assignment(self, pieces: int) -> np.ndarray:
        out = np.empty(pieces, dtype=np.int32)
        for i, members in enumerate(self.members):
            out[members] = i
        return out


def from_assignment(lengths: list[int], assignment: np.ndarray, size: int) -> Packing:
    members: list[list[int]] = [[] for _ in range(int(assignment.max()) + 1)]
    for piece, at in enumerate(assignment.tolist()):
        members[at].append(piece)
    packing = Packing(size)
    for one in members:
        packing.add(one, size - sum(lengths[p] for p in one))
    return packing


def decreasing(lengths: list[int], size: int, rnd: np.random.Generator, noise: float) -> Packing:
    """Best fit in decreasing order of length, blurred by ``noise``."""
    packing = Packing(size)
    for piece in np.argsort(-np.array(lengths) * (1 + noise * rnd.random(len(lengths))), kind="stable").tolist():
        packing.best_fit(piece, lengths[piece])
    return packing


def crossover(one: Packing, other: Packing, lengths: list[int], rnd: np.random.Generator) -> Packing:
    """``one`` with some of the best filled sequences of ``other`` injected whole."""
    rooms = np.array(other.rooms)
    full = np.flatnonzero(rooms <= np.quantile(rooms, 0.5))
    injected = full[rnd.random(len(full)) < 0.5].tolist()
    child, held = Packing(one.size), set()
    for at in injected:
        child.add(list(other.members[at]), other.rooms[at])
        held.update(other.members[at])
    displaced = []
    for members, room in zip(one.members, one.rooms, strict=True):
        if held.isdisjoint(members):
            child.add(list(members), room)
        else:
            displaced += [p for p in members if p not in held]
    for piece in sorted(displaced, key=lengths.__getitem__, reverse=True):
        child.best_fit(piece, lengths[piece])
    return child


def evolve(lengths: np.ndarray, size: int, seed: int, elites: list[np.ndarray], generations: int) -> np.ndarray:
    """The best packing of one island after an epoch, as the sequence number of each piece."""
    rnd, sizes = np.random.default_rng(seed), lengths.tolist()
    fewest = -(-sum(sizes) // size)
    people = [from_assignment(sizes, e, size) for e in elites]
    while len(people) < POPULATION and (not people or min(people, key=Packing.score).score()[0] > fewest):
        people.append(decreasing(sizes, size, rnd, 0.02 * len(people) + 0.01 * (seed % ISLANDS)))
    for _ in range(generations):
        people.sort(key=Packing.score)
        if len(people[0].rooms) == fewest:
            break
        a, b = rnd.choice(min(len(people), POPULATION), 2, replace=False)
        people = [*people[: POPULATION - 1], crossover(people[a], people[b], sizes, rnd)]
    return min(people, key=Packing.score).assignment(len(sizes))


def places(lengths: np.ndarray, assignment: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """``(sequence, offset, room left in the sequence)`` of every piece."""
    order = np.argsort(assignment, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.r_[True, assignment[order][1:] != assignment[order][:-1]]
    start = np.maximum.accumulate(np.where(first, before, 0))
    offsets = np.empty(len(lengths), dtype=np.int64)
    offsets[order] = before - start
    rooms = size - np.bincount(assignment, weights=lengths).astype(np.int64)
    return list(zip(assignment.tolist(), offsets.tolist(), rooms[assignment].tolist(), strict=True))


def _packed_groups(pieces: DataFrame, size: int, group_pieces: int, count: int) -> DataFrame:
    """The columns of ``pieces`` with ``group``, ``sequence``, ``offset`` and ``room``.

    ``pieces`` must be stored, so that its rows keep their group if a task runs again.
    """
    groups = -(-count // group_pieces)
    tasks = min(groups * ISLANDS, 10_000)

    @F.pandas_udf(ArrayType(IntegerType()))
    def epoch(seeds: pd.Series, lengths: pd.Series, elites: pd.Series) -> pd.Series:
        rows = zip(seeds, lengths, elites, strict=True)
        return pd.Series([evolve(n, size, int(s) % (1 << 32), list(e), GENERATIONS) for s, n, e in rows])

    @F.pandas_udf(PLACES)
    def placed(lengths: pd.Series, packings: pd.Series) -> pd.Series:
        return pd.Series([places(n, p, size) for n, p in zip(lengths, packings, strict=True)])

    drawn = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("group")
    members = kept(pieces.select(drawn, F.struct("*").alias("one")).groupBy("group").agg(F.collect_list("one").alias("all")))
    state = members.select("group", F.col("all.length").alias("lengths"), F.lit(None).cast("array<array<int>>").alias("best"))
    island = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    for number in range(EPOCHS):
        own, next_to = F.get("best", F.col("island")), F.get("best", F.pmod(F.col("island") + 1, F.lit(ISLANDS)))
        elites = F.when(F.col("best").isNull(), F.expr("array()")).otherwise(F.array(own, next_to))
        spread = state.select("*", island).repartition(tasks, "group", "island")
        evolved = spread.select(
            "group", "lengths", "island", epoch(F.xxhash64("group", "island", F.lit(number)), "lengths", elites).alias("packing")
        )
        by_island = F.sort_array(F.collect_list(F.struct("island", "packing")))["packing"]
        state = evolved.groupBy("group").agg(F.first("lengths").alias("lengths"), by_island.alias("best"))
    fewest = F.array_min(F.transform("best", lambda p: F.struct(F.array_max(p).alias("last"), p.alias("packing"))))
    final = state.select("group", placed("lengths", fewest["packing"]).alias("places"))
    return (
        members.join(final, "group")
        .select("group", F.inline(F.arrays_zip("all", "places")))
        .select("group", "all.*", "places.*")
    )


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (any columns, among them ``length``) with ``sequence_id`` and ``offset``."""
    columns = pieces.columns
    waiting, done, turn = kept(pieces), [], 0
    count = waiting.count()
    while True:
        packed = kept(_packed_groups(waiting, size, group_pieces, max(count, 1)))
        name = F.lit(turn << 56) + F.shiftleft("group", 24) + F.col("sequence")
        named = packed.select(*columns, name.alias("sequence_id"), F.col("offset").cast("long"), "room")
        loose = F.col("room") * LOOSE_SHARE > size
        left = named.filter(loose).count()
        if count <= group_pieces or left * 2 > count or not left:
            return reduce(DataFrame.unionByName, [*done, named.drop("room")])
        done.append(named.filter(~loose).drop("room"))
        waiting, count, turn = kept(named.filter(loose).select(*columns)), left, turn + 1


def packed_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every piece of every document goes: its sequence and its place there."""
    return pack(token_pieces(docs, tokenizer_path, end_id, size), size)


def run_best_fit_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(documents(spark, source_dir), tokenizer_file("byte_bpe_50k.json"))
