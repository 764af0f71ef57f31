"""Removing passages that occur earlier in the corpus, byte for byte.

A byte goes if a string of ``length`` bytes around it also starts earlier: in a
document with a smaller id, or before it in the same one.

Suffixes are sampled by content: every window of ``length`` bytes picks the
32-byte string in it with the smallest hash, so equal windows pick equal
strings and about three suffixes in a hundred bytes suffice.  Each batch of
text gets a suffix array: its sampled suffixes, ordered by hashes of what they
begin with, so that equal beginnings are neighbours.  The arrays are shuffled
by key range.  Every task keeps a family of levels; arriving arrays merge with
levels of their size, each merge scans for long matches, and only the earliest
of equal suffixes stays.

Where suffixes begin alike but their surroundings differ, a match ends inside
the sampled stretch.  Those stretches are fetched from the documents, brought
together by the string they share and compared window by window.  Around a string
that occurs very often, windows are shuffled by their own hashes instead, which
spreads them over all tasks.

Defined results: null texts are empty; documents without an id come last; rows
sharing an id are ordered by a hash of their text, and rows that also share the
text count as one document; input columns named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import small_batches, stored

GRAM = 32
BATCH = 1 << 20  # bytes of text in one suffix array
CROWDED = 10_000  # stretches around one string beyond which their windows are spread
SUFFIX = np.dtype([("start", "u8"), ("more", "u8"), ("doc", "i8"), ("text", "i8"), ("at", "i4"), ("span", "i4")])
MARKS = "doc long, text long, begin int, end int, start long, crowded boolean"
STRETCHES = "shard int, start long, doc long, text long, begin int, piece binary, rows binary"
RESULTS = ("n_bytes", "kept", "n_removed", "n_spans")
MIXER = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte value, and the powers of an odd base and of its inverse."""
    values = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
    base = 0xD1342543DE82EF95
    tables = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return values, tables[0], tables[1]


class Hashes:
    """Hashes of any stretch of a buffer, equal for equal bytes."""

    def __init__(self, data: np.ndarray):
        usual = BATCH + (1 << 16)  # all stretches around one string can come to more
        values, up, self.down = powers(usual if len(data) < usual else 2 << len(data).bit_length())
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[data] * up[:len(data)])))

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.down[begin])

    def windows(self, size: int) -> np.ndarray:
        count = max(0, len(self.sums) - size)
        return mixed((self.sums[size:] - self.sums[:count]) * self.down[:count])


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIXER
    return values ^ (values >> np.uint64(29))


def sampled(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(part, first window, last window, gram hash, stretch hash) of all sampled suffixes."""
    hashes = Hashes(data)
    grams = hashes.windows(GRAM)
    count = len(data) - length + 1
    if count <= 0:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    # the smallest gram of each window, found by doubling; places break ties from the left
    place = np.uint64((1 << 24) - 1)
    low, width, wanted = (grams & ~place) | np.arange(len(grams), dtype=np.uint64), 1, length - GRAM + 1
    while 2 * width <= wanted:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if width < wanted:
        low = np.minimum(low[:count], low[wanted - width:][:count])
    chosen = (low[:count] & place).astype(np.int64)
    inside = np.zeros(count + 1, np.int8)
    long_enough = ends - begins >= length
    inside[begins[long_enough]] += 1
    np.add.at(inside, ends[long_enough] - length + 1, -1)
    chosen[np.cumsum(inside[:-1]) == 0] = -1
    edges = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    first, last = edges, np.append(edges[1:], count) - 1
    # windows of neighbouring texts never pick the same gram, as grams lie inside windows
    real = chosen[first] >= 0
    first, last = first[real], last[real]
    parts = np.searchsorted(begins, first, "right") - 1
    place_in = (chosen[first] - first).astype(np.uint64)
    return parts, first, last, grams[chosen[first]], hashes.of(first, last + length) + mixed(place_in + np.uint64(1))


def by_place(rows: np.ndarray) -> tuple[np.ndarray, ...]:
    return rows["at"], rows["text"], rows["doc"]


def merged(arrays: list[np.ndarray], marks: list[np.ndarray]) -> np.ndarray:
    """One suffix array of several; suffixes equal to an earlier one become marks."""
    rows = np.concatenate(arrays)
    rows = rows[np.argsort(rows["start"], kind="stable")]
    same = rows["start"][1:] == rows["start"][:-1]
    shared = np.append(same, False) | np.insert(same, 0, False) if len(rows) else np.zeros(0, bool)
    if not shared.any():
        return rows
    at = np.flatnonzero(shared)
    group = rows[at]
    group = group[np.lexsort((*by_place(group), group["more"], group["start"]))]
    later = np.append(False, (group["start"][1:] == group["start"][:-1]) & (group["more"][1:] == group["more"][:-1]))
    marks.append(group[later])
    rows[at] = group
    keep = np.ones(len(rows), bool)
    keep[at[later]] = False
    return rows[keep]


class Levels:
    """A logarithmic family of suffix arrays."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []
        self.marks: list[np.ndarray] = []

    def add(self, rows: np.ndarray) -> None:
        while self.levels and len(self.levels[-1]) <= len(rows):
            rows = merged([self.levels.pop(), rows], self.marks)
        self.levels.append(rows)

    def all(self) -> np.ndarray:
        """Merge what is left, so that every pair of batches has met."""
        rows = np.empty(0, SUFFIX)
        while self.levels:
            rows = merged([self.levels.pop(), rows], self.marks)
        return rows

    def marked(self) -> pd.DataFrame:
        found, self.marks = np.concatenate([np.empty(0, SUFFIX), *self.marks]), []
        return spans(found)


def spans(found: np.ndarray) -> pd.DataFrame:
    """Marked stretches, those of a document that touch or overlap joined."""
    found = found[np.lexsort(by_place(found))]
    begin, end = found["at"].astype(np.int64), found["at"].astype(np.int64) + found["span"]
    new = np.ones(len(found), bool)
    new[1:] = (found["doc"][1:] != found["doc"][:-1]) | (found["text"][1:] != found["text"][:-1]) | (begin[1:] > end[:-1])
    first = np.flatnonzero(new)
    last = np.maximum.reduceat(end, first) if len(first) else end
    return pd.DataFrame({"doc": found["doc"][first], "text": found["text"][first], "begin": begin[first],
                         "end": last, "start": None, "crowded": None})


def planes(rows: np.ndarray) -> bytes:
    """Byte planes of the rows, which compress far better than the rows."""
    return np.ascontiguousarray(rows.view(np.uint8).reshape(-1, SUFFIX.itemsize).T).tobytes()


def from_planes(data: bytes) -> np.ndarray:
    flat = np.frombuffer(data, np.uint8).reshape(SUFFIX.itemsize, -1)
    return flat.T.copy().ravel().view(SUFFIX)


def text_parts(batches: Iterator[pd.DataFrame], length: int) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """Parts of texts (doc, text, offset, bytes), about a batch at a time; long texts overlap by a window."""
    held, size = [], 0
    for batch in batches:
        for doc, key, text in zip(batch["doc"], batch["key"], batch["body"], strict=True):
            for at in range(0, max(1, len(text) - length + 1), BATCH):
                part = text[at:at + BATCH + length - 1]
                if held and size + len(part) > BATCH:
                    yield held
                    held, size = [], 0
                held.append((doc, key, at, part))
                size += len(part)
    if held:
        yield held


def suffix_rows(parts: list[tuple[int, int, int, bytes]], length: int) -> np.ndarray:
    data = np.frombuffer(b"".join(p[3] for p in parts), np.uint8)
    ends = np.cumsum([len(p[3]) for p in parts])
    begins = ends - [len(p[3]) for p in parts]
    part, first, last, gram, stretch = sampled(data, begins, ends, length)
    rows = np.empty(len(part), SUFFIX)
    rows["start"], rows["more"] = gram, stretch
    rows["doc"], rows["text"] = np.array([p[0] for p in parts], np.int64)[part], np.array([p[1] for p in parts])[part]
    rows["at"] = first - begins[part] + np.array([p[2] for p in parts])[part]
    rows["span"] = last - first + length
    return rows


def keyed(docs: DataFrame) -> DataFrame:
    """(row, doc, key, body): whole rows with what orders, tells apart and fills documents."""
    no_id = F.col("doc_id").isNull()
    unclear = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where(no_id | (F.col("n") > 1))
    # where ids tell all documents apart, the key is constant and costs nothing in a shuffle
    key = F.lit(0).cast("long") if unclear.isEmpty() else F.xxhash64("text")
    return docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                       key.alias("key"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("body"))


def repeated_spans(bodies: DataFrame, length: int = 100) -> DataFrame:
    """(doc, text, begin, end): stretches of ``bodies(doc, key, body)`` that repeat earlier ones; they may overlap."""
    small_batches(bodies.sparkSession)
    packet = "shard int, rows binary"
    shards = 4 * int(bodies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = np.uint64(-(-(1 << 64) // shards))  # of a shard's key range

    def packets(unsorted: np.ndarray) -> pd.DataFrame:
        marks: list[np.ndarray] = []
        rows = merged([unsorted], marks)
        starts = np.searchsorted(rows["start"], np.arange(1, shards, dtype=np.uint64) * width)
        cuts = [(s, r) for s, r in enumerate(np.split(rows, starts)) if len(r)]
        # marks found already pass through any shard; a span below zero tells them apart
        for found in marks:
            found["span"] *= -1
            cuts += [(int(found["doc"].sum() % shards), found)] if len(found) else []
        return pd.DataFrame({"shard": [s for s, _ in cuts], "rows": [planes(r) for _, r in cuts]})

    def arrays(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for parts in text_parts(batches, length):
            yield packets(suffix_rows(parts, length))

    def add(index: Levels, packed: bytes) -> None:
        rows = from_planes(packed)
        if len(rows) and rows["span"][0] < 0:
            rows["span"] *= -1
            index.marks.append(rows)
        else:
            index.add(rows)

    def matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = Levels()
        for batch in batches:
            for packed in batch["rows"]:
                add(index, packed)
            yield index.marked()
        rows = index.all()
        yield index.marked()
        _, first, times = np.unique(rows["start"], return_index=True, return_counts=True)
        around = np.repeat(times, times)  # rows are in the order of their starts
        unclear, around = rows[around > 1], around[around > 1]
        yield pd.DataFrame({"doc": unclear["doc"], "text": unclear["text"], "begin": unclear["at"],
                            "end": unclear["at"] + unclear["span"], "start": unclear["start"].view(np.int64),
                            "crowded": around > CROWDED})

    suffixes = bodies.select("doc", "key", "body").mapInPandas(arrays, packet).repartition("shard")
    found = stored(suffixes.mapInPandas(matches, MARKS), "suffix-matches")

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            plain = []
            for doc, key, text, asked in zip(batch["doc"], batch["key"], batch["body"], batch["asked"], strict=True):
                for a in asked:
                    piece = doc, key, a["begin"], a["start"], text[a["begin"]:a["end"]]
                    if not a["crowded"]:
                        plain.append((a["start"] % shards, a["start"], doc, key, a["begin"], piece[-1], None))
                        continue
                    held.append(piece)
                    size += len(piece[-1])
                    if size >= BATCH:
                        yield packets(window_rows(held, length)).reindex(columns=columns)
                        held, size = [], 0
            yield pd.DataFrame(plain, columns=columns)
        if held:
            yield packets(window_rows(held, length)).reindex(columns=columns)

    def compared(pieces: list[tuple[int, int, int, int, bytes]]) -> pd.DataFrame:
        marks: list[np.ndarray] = [np.empty(0, SUFFIX)]
        merged([window_rows(pieces, length)], marks)
        return spans(np.concatenate(marks))

    def settled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, held, size = Levels(), [], 0
        for batch in batches:
            for _, start, doc, key, begin, piece, rows in batch.itertuples(index=False):
                if rows is not None:
                    add(index, rows)
                    continue
                if size >= BATCH and start != held[-1][3]:
                    yield compared(held)
                    held, size = [], 0
                held.append((int(doc), int(key), int(begin), int(start), piece))
                size += len(piece)
            yield index.marked()
        if held:
            yield compared(held)
        index.all()
        yield index.marked()

    columns = [part.split()[0] for part in STRETCHES.split(", ")]
    asked = found.where("start is not null").groupBy("doc", F.col("text").alias("key")).agg(
        F.collect_list(F.struct("begin", "end", "start", "crowded")).alias("asked"))
    fetched = bodies.select("doc", "key", "body").join(asked, ["doc", "key"]).dropDuplicates(["doc", "key"])
    unclear = fetched.mapInPandas(stretches, STRETCHES).repartition("shard").sortWithinPartitions("start")
    return found.unionByName(unclear.mapInPandas(settled, MARKS)).where("start is null").select("doc", "text", "begin", "end")


def window_rows(stretches: list[tuple[int, int, int, int, bytes]], length: int) -> np.ndarray:
    """Every window of the stretches (doc, text, begin, gram, bytes), keyed by its own hash and its gram's."""
    docs, texts, begins, grams, pieces = zip(*stretches, strict=True)
    sizes = np.array([len(p) for p in pieces])
    hashes = Hashes(np.frombuffer(b"".join(pieces), np.uint8)).windows(length)
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(pieces)), counts)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    rows = np.empty(len(owner), SUFFIX)
    rows["start"] = hashes[np.repeat(np.cumsum(sizes) - sizes, counts) + inside]
    rows["more"] = np.array(grams, np.int64).view(np.uint64)[owner]
    rows["doc"], rows["text"] = np.array(docs, np.int64)[owner], np.array(texts)[owner]
    rows["at"], rows["span"] = np.array(begins)[owner] + inside, length
    return rows


def cut(body: bytes, marks: list | None) -> tuple[bytes, int, int]:
    """What is left of a text, how many bytes went, and in how many runs."""
    if marks is None or not len(marks):
        return body, 0, 0
    kept, at, runs = [], 0, 0
    end = -1
    for mark in sorted((m["begin"], m["end"]) for m in marks):
        if mark[0] > end:
            runs += 1
            kept.append(body[at:mark[0]])
        end = max(end, mark[1])
        at = end
    kept.append(body[at:])
    rest = b"".join(kept)
    return rest, len(body) - len(rest), runs


def without_repeats(docs: DataFrame, length: int = 100, as_text: bool = False) -> DataFrame:
    """The documents with ``kept`` (remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    As text, ``kept`` lacks characters that a cut went through.
    """
    rows = keyed(docs)
    marks = repeated_spans(rows, length).groupBy("doc", F.col("text").alias("key")).agg(
        F.collect_list(F.struct("begin", "end")).alias("marks"))

    def removal(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for bodies, found in batches:
            left = pd.DataFrame([cut(b, m) for b, m in zip(bodies, found, strict=True)],
                                columns=["kept", "n_removed", "n_spans"])
            yield left.assign(kept=[k.decode("utf-8", "ignore") for k in left["kept"]]) if as_text else left

    cleaned: Column = F.pandas_udf(
        removal, f"kept {'string' if as_text else 'binary'}, n_removed long, n_spans long")("body", "marks")
    texts = rows.join(marks, ["doc", "key"], "left").withColumn("cut", cleaned)
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in RESULTS]
    return texts.select(*others, F.octet_length("body").cast("long").alias("n_bytes"), "cut.*")
