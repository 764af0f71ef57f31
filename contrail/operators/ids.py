"""Consecutive row numbers in a global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned by the order (a large group is spread over
many partitions), each partition is counted, and a running sum of those
counts - one row per partition - gives every partition its offset.  The order
columns must identify rows uniquely, so a recomputed partition gets the same
numbers.  The numbered rows are checkpointed to shared storage before the
offsets are joined, which fixes the numbering once even if executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: Sequence[Column | str], start: Column | int = 1,
                name: str = "id") -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order`` (unique keys)."""
    ensure_checkpoint_dir(df.sparkSession)
    start_col = start if isinstance(start, Column) else F.lit(start)
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # one row per partition: a size bounded by the partition count
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        name, (start_col + F.col("_before") + F.col("_seq") - F.col("_first")).cast("long")
    ).drop("_part", "_seq", "_first", "_before")


def position_in_small(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """1-based position over a small, bounded result (one row per group)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
