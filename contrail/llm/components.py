"""Connected components of a link table, computed with joins and aggregations.

Each round reattaches every node to the smallest node next to it, first for
the larger neighbours and then for the smaller ones.  The number of rounds
grows with the logarithm of a component's diameter, rows never gather per
component, and each round is written to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _attach_larger(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest of that neighbourhood."""
    near = _both_ways(links)
    smallest = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return near.where("b > a").join(smallest, "a").select(F.col("low").alias("a"), "b").where("a < b").distinct()


def _attach_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("b").agg(F.min("a").alias("low"))
    moved = links.join(smallest, "b").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return moved.where("a < b").unionByName(smallest.select(F.col("low").alias("a"), "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; the root is the smallest node.

    Self-links are ignored; an empty link table gives an empty result.
    """
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    current, before = stored(ordered, "links"), None
    while True:
        seen = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen[0] == 0 or seen == before:
            break
        before = seen
        current = stored(_attach_smaller(_attach_larger(current)), "links")
    roots = current.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    return current.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(roots)
