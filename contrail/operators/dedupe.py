"""Keeping one row per key.

Both helpers aggregate instead of sorting a window: the aggregation keeps one
candidate row per key in each map task (partial aggregation), so a key holding
a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, version: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the largest ``version`` for each ``key``.

    Rows equal in key and version must be copies, so the choice is unique.
    Only ``columns`` (default: all) are carried, which keeps the scan narrow.
    """
    keep = [c for c in (columns or df.columns) if c != key]
    carried = [c for c in keep if c != version]
    picked = F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(version)) if carried else None
    aggs = [F.max(version).alias(version)] if version in keep else []
    if picked is not None:
        aggs.append(picked.alias("_row"))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(version) if c == version else F.col(f"_row.{c}").alias(c)
                           for c in keep]
    return out.select(*cols)


def once_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` where rows sharing the key are identical copies."""
    return df.dropDuplicates([key])


def current_tweets(tweets: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per tweet_id: its latest crawl."""
    return latest_per_key(tweets, "tweet_id", "crawled_at", columns)


def unique_judgments(judgments: DataFrame, columns: Sequence[str] | None = None,
                     where: Column | None = None, by_tweet: bool = False,
                     partitions: int | None = None) -> DataFrame:
    """Each judgment once; repeated deliveries are identical rows.

    Because copies agree in every column, a row filter gives the same result
    before or after de-duplication; ``where`` is applied first, so it reaches
    the Parquet scan and fewer rows are shuffled.  De-duplicating on the id
    alone (sort-based) measured faster than hashing every column.  Copies also
    share their tweet: with ``by_tweet`` the rows are shuffled by it, and what
    follows can join or group by tweet without shuffling them again (once they
    are checkpointed only if the number of ``partitions`` is given).
    """
    cols = list(columns or judgments.columns)
    if "judgment_id" not in cols:
        cols.insert(0, "judgment_id")
    rows = judgments if where is None else judgments.where(where)
    if by_tweet:
        target = ("tweet_id",) if partitions is None else (partitions, "tweet_id")
        return rows.select(*cols).repartition(*target).dropDuplicates(["tweet_id", "judgment_id"])
    return rows.select(*cols).dropDuplicates(["judgment_id"])
