"""Near-duplicate detection with SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most ``max_distance`` bits share a variant
that differs from each in at most half as many.  So every distinct fingerprint
emits all its variants within half the distance, the variants are shuffled,
and fingerprints meeting at a variant are linked.  A variant's leading bits
travel through the shuffle and its remaining bits are spelled out where they
arrive, which moves a few dozen rows for each fingerprint instead of thousands.
Large families of near copies share leading bits, so leads are lengthened where
too many variants would meet.

All fingerprints at one variant are within ``max_distance`` of each other, so
linking each to the first of them keeps every component without listing pairs.

Defined results: a text without words (or null) has fingerprint zero and links
like any other; repeated rows are each returned; a component in which no
document has an id gets a null id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from contrail.llm.components import components
from contrail.llm.storage import small_batches, stored

VARIANTS_PER_GROUP = 4_000_000  # what one group may spell out, about 100 MB
LONGEST_LEAD = 60  # few fingerprints can meet at so many bits
MIXER = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying by it loses nothing


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash: a bit is set if it is set in over half the shingles' hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:count].tolist()
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops, strict=True)), ">u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, text_key, bits): each document's fingerprint as a signed long."""

    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    small_batches(docs.sparkSession)
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                       F.pandas_udf(of_texts, LongType())("text").alias("bits"))


def ball(width: int, radius: int) -> np.ndarray:
    """Every mask of ``width`` bits with at most ``radius`` of them set."""
    return np.array([sum(1 << b for b in chosen) for r in range(radius + 1)
                     for chosen in combinations(range(width), r)], np.uint64)


def meeting(bits: np.ndarray, lead: int, lead_bits: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (positions in ``bits``) of fingerprints sharing a variant that starts with ``lead``."""
    width = 64 - lead_bits
    spent = np.bitwise_count((bits >> np.uint64(width)) ^ np.uint64(lead))
    tails = bits & np.uint64((1 << width) - 1)
    variants, owners = [], []
    for used in range(radius + 1):
        own = np.flatnonzero(spent == used)
        masks = ball(width, radius - used)
        variants.append((tails[own][:, None] ^ masks).ravel())
        owners.append(np.repeat(own, len(masks)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    # sort hashes that carry their position, then compare true variants where hashes meet
    place = np.uint64(max(1, int(len(variant)).bit_length()))
    keys = (variant * MIXER) >> place << place | np.arange(len(variant), dtype=np.uint64)
    keys.sort()
    same = (keys[1:] ^ keys[:-1]) >> place == 0
    at = np.flatnonzero(np.concatenate((same, [False])) | np.concatenate(([False], same)))
    met = (keys[at] & np.uint64((1 << int(place)) - 1)).astype(np.int64)
    variant, owner = variant[met], owner[met]
    order = np.lexsort((owner, variant))
    variant, owner = variant[order], owner[order]
    first = np.concatenate(([True], variant[1:] != variant[:-1]))[:len(variant)]
    heads = owner[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(owner) else owner
    close = (heads != owner) & (np.bitwise_count(bits[heads] ^ bits[owner]) <= 2 * radius)
    return heads[close], owner[close]


def attached(size: int, heads: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each position the smallest one that the links lead to."""
    roots = np.arange(size)
    while True:
        low = np.minimum(roots[heads], roots[others])
        new = roots.copy()
        np.minimum.at(new, heads, low)
        np.minimum.at(new, others, low)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def groups(distinct: DataFrame, radius: int, lead_bits: int) -> DataFrame:
    """(bits, lead_bits, lead): fingerprints by the leading bits of their variants.

    Leads have ``lead_bits`` bits, or more where a group would exceed its bound.
    """
    def leading(length: int) -> Column:
        return F.shiftrightunsigned("bits", 64 - length)

    def masks(width: int) -> Column:
        return F.array(*[F.lit(int(m)) for m in ball(width, radius)])

    rows = distinct.select("bits", F.explode(F.transform(
        masks(lead_bits), lambda m: leading(lead_bits).bitwiseXOR(m))).alias("lead"))
    fitting = []
    while lead_bits < LONGEST_LEAD:
        spent = F.bit_count(leading(lead_bits).bitwiseXOR(F.col("lead")))
        sizes = F.array(*[F.lit(len(ball(64 - lead_bits, radius - used))) for used in range(radius + 1)])
        crowded = stored(rows.groupBy("lead").agg(F.sum(F.get(sizes, spent)).alias("variants"))
                         .where(F.col("variants") > VARIANTS_PER_GROUP).select("lead"), "crowded-leads")
        if crowded.isEmpty():
            break
        # at most one lead for every VARIANTS_PER_GROUP variants, so the list is short
        fitting.append(rows.join(F.broadcast(crowded), "lead", "left_anti")
                       .select("bits", F.lit(lead_bits).alias("lead_bits"), "lead"))
        next_bits = leading(lead_bits + 4).bitwiseAND(F.lit(15))
        affordable = F.filter(masks(4), lambda m: F.bit_count(m) + spent <= radius)
        rows = rows.join(F.broadcast(crowded), "lead", "left_semi").select("bits", F.explode(F.transform(
            affordable, lambda m: F.shiftleft("lead", 4).bitwiseOR(next_bits.bitwiseXOR(m)))).alias("lead"))
        lead_bits += 4
    return reduce(DataFrame.unionByName, fitting, rows.select("bits", F.lit(lead_bits).alias("lead_bits"), "lead"))


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """(a, b): enough links between distinct ``bits`` to keep every component."""
    if max_distance % 2:
        raise ValueError("max_distance must be even: each fingerprint goes half the way")
    radius, lead_bits = max_distance // 2, 8
    total = distinct.count() * len(ball(64, radius))
    while total >> lead_bits > VARIANTS_PER_GROUP and lead_bits < 32:
        lead_bits += 4

    def links(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.sort(rows["bits"].to_numpy().view(np.uint64))
        roots = attached(len(bits), *meeting(bits, key[1], int(key[0]), radius))
        moved = np.flatnonzero(roots != np.arange(len(bits)))
        return pd.DataFrame({"a": bits[roots[moved]].view(np.int64), "b": bits[moved].view(np.int64)})

    return groups(distinct, radius, lead_bits).groupBy("lead_bits", "lead").applyInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, max_distance: int = 4, shingle: int = 4) -> DataFrame:
    """Every document with its fingerprint (hex) and the smallest doc_id it links to."""
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(fingerprint_links(distinct.select("bits"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left") \
        .withColumn("root", F.coalesce("root", "bits"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select("bits", "component_id")
    return marked.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "text_key")


def one_of_each(docs: DataFrame, max_distance: int = 4, shingle: int = 4) -> DataFrame:
    """The documents left when each group of near copies keeps its smallest doc_id.

    Rows that repeat an id and text count once.  Groups without any id keep the
    text with the smallest hash.
    """
    groups = near_duplicates(docs, max_distance, shingle).withColumn(
        "root", F.coalesce(F.col("component_id").cast("string"), "fingerprint"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = groups.groupBy("root").agg(F.min(order).alias("row")).select(
        F.col("row.doc_id").alias("kept_id"), F.col("row.text_key").alias("kept_key"))
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    return keyed.join(kept, keyed["doc_id"].eqNullSafe(kept["kept_id"])
                      & (keyed["text_key"] == kept["kept_key"]), "left_semi") \
        .dropDuplicates(["doc_id", "text_key"]).select(*docs.columns)
