"""Collapsing logged conversation snapshots and rendering what remains.

Chat logs often store a conversation again after every turn.  Each turn gets a
hash of everything up to it; a conversation whose last hash occurs inside a
longer one is a snapshot of it and goes, and of equal conversations the one
with the smallest id stays.

Defined results: repeated rows count once; turns that share a number are
ordered by role and text; null roles and texts are empty; turns without a
conversation id are conversations of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.storage import stored

TURNS_PER_PART = 1_000
PREFIX = ["position", "hash_a", "hash_b"]


def numbered(conversations: DataFrame) -> DataFrame:
    """Distinct turns with their conversation's name and their position in it."""
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    name = F.coalesce(F.col("conv_id").cast("string"), F.concat(F.lit("turn "), F.xxhash64("turn", "role", "text")))
    return turns.distinct().withColumn("name", name).withColumn(
        "position", F.row_number().over(Window.partitionBy("name").orderBy("turn", "role", "text")))


def maximal(turns: DataFrame) -> DataFrame:
    """Names of the conversations that are no prefix of another."""
    so_far = Window.partitionBy("name").orderBy("turn", "role", "text")

    def rolling(seed: int) -> Column:
        own = F.xxhash64(F.lit(seed), "position", "role", "text")
        return F.bit_xor(own).over(so_far.rowsBetween(Window.unboundedPreceding, 0))

    hashed = stored(turns.select(
        "name", "conv_id", "position", rolling(1).alias("hash_a"), rolling(2).alias("hash_b"),
        F.lead("position").over(so_far).isNull().alias("last")), "turn-prefixes")
    inside = hashed.where("not last").select(PREFIX).distinct()
    whole = hashed.where("last").groupBy(PREFIX).agg(
        F.min(F.struct(F.col("conv_id").isNull(), "conv_id", "name")).alias("first"))
    return whole.join(inside, PREFIX, "left_anti").select("first.name")


def rendered(conversations: DataFrame) -> DataFrame:
    """(conv_id, part, n_turns, text): maximal conversations in chat markup.

    Parts hold up to a thousand turns; joining a conversation's parts in order
    gives its whole text.
    """
    turns = numbered(conversations)
    markup = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>\n"))
    kept = turns.join(maximal(turns), "name", "left_semi")
    parts = kept.groupBy("name", ((F.col("position") - 1) / TURNS_PER_PART).cast("int").alias("part")).agg(
        F.first("conv_id").alias("conv_id"), F.count("*").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("position", markup.alias("markup")))).alias("turns"))
    return parts.select("conv_id", "part", "n_turns",
                        F.array_join(F.transform("turns", lambda t: t["markup"]), "").alias("text"))
