"""Intermediate tables in the shared folder, so that lost executors cost no rework."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from contrail.session import run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    The result no longer depends on the plan that made it, nor on files of any
    one executor.  The folder stays for the cluster's own clean-up.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 1_000, size: int = 32 << 20) -> None:
    """Hand at most so many rows and about so many bytes at a time to Python, as whole texts are large.

    Both settings stay with the session, as they are read when a plan runs; smaller ones are kept.
    """
    for setting, most in (("spark.sql.execution.arrow.maxRecordsPerBatch", rows),
                          ("spark.sql.execution.arrow.maxBytesPerBatch", size)):
        if not 0 < int(re.match(r"-?\d+", spark.conf.get(setting)).group()) <= most:
            spark.conf.set(setting, most)
