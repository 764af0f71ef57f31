"""Approximate nearest neighbours by inner product with a permutation index.

Every vector is described by the order of its nearest pivots and posted in the
inverted files of the first few.  A query reads the files of its own first
pivots, ranks what it finds by footrule distance between the two orders, and
reranks the best by exact inner product.  The number of pivots follows the
number of vectors, so files keep their size, and a query reads more files the
more pivots there are, so that it still meets its neighbours; a file that
outgrows one task is split into blocks.  Equal vectors are indexed once with their smallest ids.

Defined results: vectors that are null, zero, or hold null or non-finite
components take no part, nor do rows without an id or with another dimension
than the pivots; rows that repeat an id and vector count as one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.storage import stored

FILE_SIZE = 1_000  # vectors in a pivot's file on average, until there are USUAL_PIVOTS
USUAL_PIVOTS, MOST_PIVOTS = 256, 4_096  # more than the usual once files would outgrow a block
BLOCK_SIZE = 20_000  # vectors of one file in a task at once
POSTS = 16  # files that a vector is posted in, and that a query reads up to the usual number of pivots
ORDER = 32  # nearest pivots that describe a vector
RERANKED = 0.6  # share of a file, nearest by footrule, that gets exact scores
KEY = ["key_a", "key_b"]


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector, key_a, key_b) of the rows that can take part."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return rows.withColumns({"key_a": F.xxhash64("vector"), "key_b": F.xxhash64(F.reverse("vector"), F.lit(1))})


def files_read(pivots: int) -> int:
    """How many files a query reads; at this power of the pivots recall stays level."""
    return math.ceil(POSTS * max(1.0, pivots / USUAL_PIVOTS) ** (2 / 3))


def pivot_orders(vectors: DataFrame, pivots: np.ndarray, length: int) -> DataFrame:
    """Add ``pivots``: the numbers of the ``length`` nearest pivots, nearest first."""
    unit = pivots / np.linalg.norm(pivots, axis=1, keepdims=True)

    def orders(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            near = np.stack(rows.to_list()) @ unit.T if len(rows) else np.empty((0, len(unit)))
            yield pd.Series(list(np.argsort(-near, axis=1, kind="stable")[:, :length].astype(np.int32)), dtype=object)

    return vectors.where(F.size("vector") == pivots.shape[1]).withColumn(
        "pivots", F.pandas_udf(orders, "array<int>")("vector"))


def footrule(queries: np.ndarray, members: np.ndarray, pivots: int) -> np.ndarray:
    """Summed differences between the places that pivots have in two orders."""
    length = members.shape[1]

    def places(orders: np.ndarray) -> np.ndarray:
        table = np.full((len(orders), pivots), length, np.int16)
        np.put_along_axis(table, orders, np.arange(length, dtype=np.int16)[None, :], axis=1)
        return table

    of_members = np.ascontiguousarray(places(members).T)
    total = np.empty((len(queries), len(members)), np.int32)
    for row, order in enumerate(queries):
        # pivots outside the query's order count by what members have before the end
        own = of_members[order]
        total[row] = np.abs(own - np.arange(length, dtype=np.int16)[:, None]).sum(axis=0) \
            + length * (length + 1) // 2 - (length - own).sum(axis=0)
    return total


def nearest(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows whose id ``every`` divides, against all others."""
    rows = stored(usable(vectors), "vectors")
    copies = rows.drop("vector").withColumn("copy", F.dense_rank().over(Window.partitionBy(KEY).orderBy("vec_id"))) \
        .where(F.col("copy") <= k + 1).groupBy(KEY).agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    distinct = rows.groupBy(KEY).agg(F.first("vector").alias("vector"))
    count = distinct.count()
    empty = "query_id long, rank int, vec_id long, score double"
    if not count:
        return vectors.sparkSession.createDataFrame([], empty)
    posts = count * POSTS
    wanted = min(MOST_PIVOTS, max(min(USUAL_PIVOTS, -(-posts // FILE_SIZE)), -(-posts // BLOCK_SIZE)))
    drawn = [r[0] for r in distinct.orderBy(*KEY).limit(wanted).select("vector").collect()]
    dimension = Counter(map(len, drawn)).most_common(1)[0][0]
    pivots = np.array([p for p in drawn if len(p) == dimension])

    asked = rows.where(F.col("vec_id") % every == 0).select(KEY).distinct()
    read = files_read(len(pivots))
    index = pivot_orders(distinct, pivots, max(ORDER, read)).join(copies, KEY) \
        .join(asked.withColumn("asked", F.lit(True)), KEY, "left") \
        .withColumns({"read": F.when(F.col("asked"), F.slice("pivots", 1, read)), "pivots": F.slice("pivots", 1, ORDER)})
    indexed = stored(index, "permutation-index")
    posted = indexed.withColumn("pivot", F.explode(F.slice("pivots", 1, POSTS)))
    blocks = posted.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_SIZE).alias("blocks"))
    members = posted.join(blocks, "pivot").withColumn("block", F.pmod("key_a", "blocks")) \
        .select("pivot", "block", "vector", "pivots", "ids")
    queries = indexed.where("asked").withColumn("pivot", F.explode("read")).join(blocks, "pivot") \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select(*[F.col(c).alias(c) for c in ("pivot", "block", "vector", "pivots", *KEY)])

    def search(asking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or found.empty:
            return pd.DataFrame({"key_a": [], "key_b": [], "ids": [], "score": []}, dtype=object)
        vectors_, orders = np.stack(found["vector"].to_list()), np.stack(found["pivots"].to_list())
        first_ids, ids = np.array([i[0] for i in found["ids"]]), found["ids"].to_numpy()
        taken, parts = max(50 * k, int(RERANKED * len(found))), []
        for at in range(0, len(asking), 64):
            part = asking.iloc[at:at + 64]
            far = footrule(np.stack(part["pivots"].to_list()), orders, len(pivots))
            scores = np.stack(part["vector"].to_list())
            for row, (distance, query) in enumerate(zip(far, scores, strict=True)):
                near = np.argpartition(distance, taken)[:taken] if taken < len(found) else np.arange(len(found))
                exact = vectors_[near] @ query
                best = near[order := np.lexsort((first_ids[near], -exact))[:k + 1]]
                parts.append(pd.DataFrame({"key_a": part["key_a"].iloc[row], "key_b": part["key_b"].iloc[row],
                                           "ids": ids[best], "score": exact[order]}))
        return pd.concat(parts)

    found = queries.groupBy("pivot", "block").cogroup(members.groupBy("pivot", "block")) \
        .applyInPandas(search, "key_a long, key_b long, ids array<long>, score double")
    # a candidate found in several files has the same ids each time
    single = found.groupBy(*KEY, "ids").agg(F.max("score").alias("score"))
    expanded = single.select(*KEY, "score", F.explode("ids").alias("vec_id"))
    top = expanded.withColumn("place", F.row_number().over(
        Window.partitionBy(KEY).orderBy(F.desc("score"), "vec_id"))).where(F.col("place") <= k + 1)
    lists = top.groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    answered = rows.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), *KEY).distinct() \
        .join(lists, KEY)
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return answered.select("query_id", F.posexplode(others).alias("rank", "n")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("n.vec_id"), F.col("n.score"))
