"""Packing tokenised documents into fixed-length sequences.

Pieces are dealt at random into shards of bounded size.  In each shard several
islands run a grouping genetic algorithm: a child takes over whole well-filled
sequences from one parent, the other parent's sequences that hold any of the
same pieces are dissolved, and the displaced pieces are swapped in for shorter
ones or put where they fit best.  Between epochs every island passes its elite to the next one.  Only
lengths travel with the islands, and a shard whose sequences are already as
few as its total length allows stops at once.

Defined results: a null or blank text is a document of only its end id;
repeated rows are packed once each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import small_batches, stored
from contrail.llm.word_tokens import encoded

PIECES_PER_SHARD = 32_768
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 4, 3
INJECTED, DISSOLVED = 0.1, 0.02  # shares of sequences that a child takes over and takes apart
MOST_SWAPPED = 12  # pieces of a sequence that are tried for a swap


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """(row_id, doc_id, piece, start, length, ids_crc32): documents cut only where they exceed a sequence."""

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in encoded(batches, tokenizer, end_id):
            sizes, sums = [], []
            for ids in texts:
                sizes.append(len(ids))
                sums.append([zlib.crc32(ids[a:a + capacity].tobytes()) for a in range(0, len(ids), capacity)])
            yield pd.DataFrame({"n_tokens": sizes, "sums": sums})

    small_batches(docs.sparkSession)
    tokens = docs.select("doc_id", F.pandas_udf(cut, "n_tokens long, sums array<long>")("text").alias("t"))
    pieces = tokens.select("doc_id", F.col("t.n_tokens"), F.posexplode("t.sums").alias("piece", "ids_crc32"))
    start = F.col("piece").cast("long") * capacity
    return pieces.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "piece", start.alias("start"),
                         F.least(F.lit(capacity), F.col("n_tokens") - start).alias("length"), "ids_crc32")


class Bins:
    """Sequences being filled; finds the fullest one with enough room."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths.tolist(), capacity
        self.members: list[list[int]] = []
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # a set bit for each amount of room that some sequence has

    def _offer(self, number: int, room: int) -> None:
        self.by_room[room].append(number)
        self.rooms |= 1 << room

    def add(self, members: list[int]) -> None:
        self.members.append(members)
        self._offer(len(self.members) - 1, self.capacity - sum(self.lengths[m] for m in members))

    def best_fit(self, piece: int) -> None:
        length = self.lengths[piece]
        roomy = self.rooms >> length
        if not roomy:
            self.add([piece])
            return
        room = length + (roomy & -roomy).bit_length() - 1
        number = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        self.members[number].append(piece)
        self._offer(number, room - length)


def owners(bins: list[list[int]], size: int) -> np.ndarray:
    """For each piece the number of its sequence."""
    found = np.empty(size, np.int32)
    for number, members in enumerate(bins):
        found[members] = number
    return found


def grouped(owner: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)


def first_solution(lengths: np.ndarray, capacity: int, noise: np.ndarray) -> np.ndarray:
    """Longest pieces first, each where it fits best; noise varies the order."""
    bins = Bins(lengths, capacity)
    for piece in np.argsort(-lengths * noise, kind="stable").tolist():
        bins.best_fit(piece)
    return owners(bins.members, len(lengths))


class Spare:
    """Displaced pieces by length; finds the longest one within a limit."""

    def __init__(self, lengths: list[int], pieces: list[int]):
        self.lengths = lengths
        self.of_length: dict[int, list[int]] = {}
        self.present = 0  # a set bit for each length that some piece has
        for piece in pieces:
            self.put(piece)

    def put(self, piece: int) -> None:
        length = self.lengths[piece]
        self.of_length.setdefault(length, []).append(piece)
        self.present |= 1 << length

    def longest(self, limit: int) -> int:
        return (self.present & ((2 << limit) - 1)).bit_length() - 1

    def take(self, length: int) -> int:
        pieces = self.of_length[length]
        piece = pieces.pop()
        if not pieces:
            self.present ^= 1 << length
        return piece


def refilled(members: list[int], lengths: list[int], capacity: int, spare: Spare) -> list[int]:
    """Swap one or two pieces for a longer spare one for as long as that fills the sequence better."""
    room = capacity - sum(lengths[m] for m in members)
    while room:
        best, leaving = 0, ()
        for i, one in enumerate(members[:MOST_SWAPPED]):
            for out in ((one,), *((one, two) for two in members[i + 1:MOST_SWAPPED])):
                held = sum(lengths[m] for m in out)
                gain = spare.longest(held + room) - held
                if gain > best:
                    best, leaving = gain, out
        if not leaving:
            break
        entering = spare.take(sum(lengths[m] for m in leaving) + best)
        members = [m for m in members if m not in leaving] + [entering]
        for piece in leaving:
            spare.put(piece)
        room -= best
    return members


def crossed(lengths: np.ndarray, capacity: int, giver: np.ndarray, taker: np.ndarray,
            rng: np.random.Generator) -> np.ndarray:
    """The taker's solution with whole well-filled sequences of the giver in it.

    The taker's emptiest sequences and some others are dissolved as well.
    Displaced pieces are first swapped for shorter ones that leave a sequence
    fuller; what is left then goes where it fits best.
    """
    fill, held = np.bincount(giver, lengths), np.bincount(taker, lengths)
    chosen = (fill >= np.median(fill)) & (rng.random(len(fill)) < INJECTED)
    injected = chosen[giver]
    dissolved = rng.random(len(held)) < DISSOLVED
    dissolved[np.argsort(held, kind="stable")[:1 + int(DISSOLVED * len(held))]] = True
    dissolved[taker[injected]] = True
    bins, sizes = Bins(lengths, capacity), lengths.tolist()
    kept = np.where(injected, giver, np.where(dissolved[taker], -1, taker + len(fill)))
    spare = Spare(sizes, np.flatnonzero(kept < 0).tolist())
    for members in grouped(kept):
        if kept[members[0]] >= 0:
            bins.add(refilled(members.tolist(), sizes, capacity, spare))
    displaced = np.array([p for pieces in spare.of_length.values() for p in pieces], np.int64)
    for piece in displaced[np.argsort(-lengths[displaced], kind="stable")].tolist():
        bins.best_fit(piece)
    return owners(bins.members, len(lengths))


def cost(lengths: np.ndarray, owner: np.ndarray) -> tuple[int, float]:
    """Fewer sequences first, then fuller ones."""
    fill = np.bincount(owner, lengths)
    return len(fill), -float(np.square(fill).sum())


def evolve(lengths: np.ndarray, capacity: int, elites: list[np.ndarray], seed: int) -> np.ndarray:
    """One epoch on one island, from the elites that reached it; returns the best."""
    rng = np.random.default_rng(seed)
    fewest = -(-int(lengths.sum()) // capacity)
    population = elites or [first_solution(lengths, capacity, np.ones(len(lengths)))]

    def rank(owner: np.ndarray) -> tuple[int, float]:
        return cost(lengths, owner)

    best = min(population, key=rank)
    if best.max() + 1 == fewest:
        return best
    while len(population) < POPULATION:
        population.append(first_solution(lengths, capacity, rng.uniform(0.9, 1.1, len(lengths))))
    for _ in range(GENERATIONS):
        giver, taker = rng.choice(len(population), 2, replace=False)
        population.append(crossed(lengths, capacity, population[giver], population[taker], rng))
        population = sorted(population, key=rank)[:POPULATION]
        if population[0].max() + 1 == fewest:
            break
    return population[0]


def packed(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (``row_id``, ``length``, any more)."""
    shards = -(-pieces.count() // PIECES_PER_SHARD) or 1
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("row_id"), F.lit(shards)))
    state = "shard long, island int, lengths binary, elite binary"

    def settle(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows.sort_values("row_id")["length"].to_numpy(np.int32).tobytes()
        return pd.DataFrame({"shard": key[0], "island": range(ISLANDS), "lengths": lengths, "elite": None})

    def epoch(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        lengths = np.frombuffer(rows["lengths"].iloc[0], np.int32)
        elites = [np.frombuffer(e, np.int32) for e in rows["elite"] if e is not None]
        best = evolve(lengths, capacity, elites, key[0] * 1009 + key[1] * 31 + len(elites))
        return pd.DataFrame({"shard": [key[0]], "island": [key[1]], "lengths": [lengths.tobytes()],
                             "elite": [best.astype(np.int32).tobytes()]})

    islands = dealt.select("shard", "row_id", "length").groupBy("shard").applyInPandas(settle, state)
    for _ in range(EPOCHS):
        arriving = islands.withColumn("island", F.explode(F.array(
            "island", ((F.col("island") + 1) % ISLANDS).cast("int"))))
        islands = stored(arriving.groupBy("shard", "island").applyInPandas(epoch, state), "islands")

    schema = dealt.drop("shard").schema.add("sequence_id", "long").add("offset", "long")

    def place(key: tuple[int], rows: pd.DataFrame, solutions: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="shard").sort_values("row_id").reset_index(drop=True)
        lengths = rows["length"].to_numpy()
        owner = min((np.frombuffer(e, np.int32) for e in solutions["elite"]), key=lambda o: cost(lengths, o))
        rows["sequence_id"] = (int(key[0]) << 32) + owner.astype(np.int64)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows

    return dealt.groupBy("shard").cogroup(islands.groupBy("shard")).applyInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise whole documents and place every piece in a sequence."""
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    return packed(pieces, capacity).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
