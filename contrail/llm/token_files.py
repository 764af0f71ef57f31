"""Binary token files: patched frame-of-reference blocks in document order.

Documents are range-partitioned and sorted by id, tokenised and written as
segments of about a million ids.  A segment is one Parquet row, so Spark's
writer commits it on any store.  Its ids are cut into blocks of 128:

* ``bases``: the smallest id of each block (unsigned 32 bit),
* ``widths``: bits kept of each id minus its base, chosen so that a tenth of
  the block at most does not fit (unsigned 8 bit),
* ``packed``: those bits, 2 x width 64-bit words a block,
* ``starts``: the first word of each block, to read any block alone,
* ``patch_places`` and ``patch_values``: where ids did not fit, and their
  distance from the base (unsigned 32 bit).

Defined results: null texts are empty; documents without an id come first;
rows that share an id are ordered by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import tee

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.storage import small_batches
from contrail.llm.word_tokens import encoded

BLOCK = 128
SEGMENT_IDS = 1 << 20
PARTS = ("bases", "widths", "packed", "starts", "patch_places", "patch_values")
SCHEMA = ("part int, part_start long, n_ids long, doc_ids array<long>, doc_sizes array<long>, "
          + ", ".join(f"{p} binary" for p in PARTS))


def pack_blocks(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of one segment, for any number of unsigned 32-bit ids."""
    count = -(-len(ids) // BLOCK)
    padded = np.full(count * BLOCK, ids[-1] if len(ids) else 0, np.uint64)
    padded[:len(ids)] = ids
    blocks = padded.reshape(count, BLOCK)
    bases = blocks.min(axis=1, initial=(1 << 32) - 1)
    rest = blocks - bases[:, None]
    usual = np.partition(rest, BLOCK * 9 // 10, axis=1)[:, BLOCK * 9 // 10]
    widths = np.frexp(usual.astype(np.float64))[1].astype(np.int64)  # bits needed
    starts = np.cumsum(2 * widths) - 2 * widths
    packed = np.zeros(int(2 * widths.sum()), np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        lanes = np.ascontiguousarray((rest[own] & np.uint64((1 << width) - 1)).T)
        words = np.zeros((2 * width, len(own)), np.uint64)
        for i in range(BLOCK):
            word, shift = divmod(i * width, 64)
            words[word] |= lanes[i] << np.uint64(shift)
            if shift + width > 64:
                words[word + 1] |= lanes[i] >> np.uint64(64 - shift)
        packed[starts[own][:, None] + np.arange(2 * width)] = words.T
    places = np.flatnonzero((rest >> widths.astype(np.uint64)[:, None]).ravel())
    return {"bases": bases.astype(np.uint32), "widths": widths.astype(np.uint8), "packed": packed,
            "starts": starts.astype(np.uint32), "patch_places": places.astype(np.uint32),
            "patch_values": rest.ravel()[places].astype(np.uint32)}


def unpack_blocks(parts: dict[str, np.ndarray], count: int) -> np.ndarray:
    """The first ``count`` ids of a segment's blocks."""
    widths, starts, packed = parts["widths"].astype(np.int64), parts["starts"].astype(np.int64), parts["packed"]
    rest = np.zeros((len(widths), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        words = np.ascontiguousarray(packed[starts[own][:, None] + np.arange(2 * width)].T)
        lanes = np.empty((BLOCK, len(own)), np.uint32)
        for i in range(BLOCK):
            word, shift = divmod(i * width, 64)
            value = words[word] >> np.uint64(shift)
            if shift + width > 64:
                value = value | words[word + 1] << np.uint64(64 - shift)
            lanes[i] = value & np.uint64((1 << width) - 1)
        rest[own] = lanes.T
    flat = rest.ravel()
    flat[parts["patch_places"]] = parts["patch_values"]
    return (flat.reshape(-1, BLOCK) + parts["bases"][:, None]).ravel()[:count]


DTYPES = {"bases": np.uint32, "widths": np.uint8, "packed": np.uint64, "starts": np.uint32,
          "patch_places": np.uint32, "patch_values": np.uint32}


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Tokenise whole documents in ascending id order and write them to a new folder."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        doc_ids, runs, held = [], [], 0

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(runs)
            row = {"part": part, "part_start": written, "n_ids": len(ids), "doc_ids": doc_ids,
                   "doc_sizes": [len(r) for r in runs]}
            return pa.RecordBatch.from_pylist([row | {k: v.tobytes() for k, v in pack_blocks(ids).items()}], schema)

        schema = pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64()))]
                           + [(p, pa.binary()) for p in PARTS])
        doc_batches, text_batches = tee(batches)
        texts = ((t.as_py() for t in batch.column("text")) for batch in text_batches)
        for batch, encoded_texts in zip(doc_batches, encoded(texts, tokenizer, end_id), strict=True):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded_texts, strict=True):
                doc_ids.append(doc_id)
                runs.append(ids)
                held += len(ids)
                if held >= SEGMENT_IDS:
                    yield segment()
                    written += held
                    doc_ids, runs, held = [], [], 0
        if runs:
            yield segment()

    small_batches(docs.sparkSession)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): ids as little-endian unsigned 32-bit numbers."""
    files = spark.read.schema(SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_blocks({p: np.frombuffer(row[p], DTYPES[p]) for p in PARTS}, row["n_ids"])
                ends = np.cumsum(row["doc_sizes"])
                starts = ends - row["doc_sizes"]
                texts = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(texts), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(starts + row["part_start"], pa.int64()), pa.array(row["doc_sizes"], pa.int64()),
                     pa.array(texts, pa.binary())], ["part", "doc_id", "start", "n_tokens", "ids"])

    # one row for each written partition: a running total over a few thousand rows at most
    totals = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = totals.select("part", F.expr("sum(n) over (order by part) - n").alias("before"))
    rows = files.mapInArrow(documents, "part int, doc_id long, start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
