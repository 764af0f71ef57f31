"""Streaming sources, sinks and the run loop.

Every job keeps its checkpoints and sinks under one work folder on shared
storage, so running it again with the same folder resumes where it stopped.
Sinks are exactly-once: the Parquet file sink for appends, and, for
``foreachBatch``, one folder per batch id holding one sub-folder per attempt.
A replayed batch writes a new attempt instead of deleting anything, and
readers take exactly one committed attempt of every batch; replays of a batch
hold the same rows, so which one does not matter.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_BATCH = re.compile(r"^batch_id=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def stream_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table (a folder of files, or one file) read as a stream."""
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, p = _fs(spark, path)
    if fs.isFile(p):
        # the file source lists folders; a one-file glob keeps the table to that file
        parent, name = path.rsplit("/", 1)
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def run_until_caught_up(writer) -> None:
    """Start the query, process everything available now, and stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one attempt of batch ``batch_id`` under ``path``."""
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{path}/batch_id={batch_id}/attempt-{uuid.uuid4().hex}")


def batch_folder_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: every attempt of batch N gets its own folder under ``path/batch_id=N``."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)
    return write


def committed_batches(spark: SparkSession, path: str) -> dict[int, str]:
    """Batch id -> folder of one committed attempt of that batch."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return {}
    found = {}
    for status in fs.listStatus(p):
        m = _BATCH.match(status.getPath().getName())
        if not m:
            continue
        attempts = sorted(a.getPath().toString() for a in fs.listStatus(status.getPath())
                          if fs.exists(a.getPath().suffix("/_SUCCESS")))
        if attempts:
            found[int(m.group(1))] = attempts[0]
    return found


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    return sorted(committed_batches(spark, path))


def all_batches(spark: SparkSession, path: str, schema: T.StructType | str, above: int = -1,
                part: str | None = None) -> DataFrame:
    """Rows of every committed batch (optionally only batches > ``above``, and only their folder ``part``)."""
    chosen = committed_batches(spark, path)
    folders = [f for b, f in sorted(chosen.items()) if b > above]
    if part:
        folders = [f"{f}/{part}" for f in folders if exists(spark, f"{f}/{part}")]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def latest_batch(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest committed batch (complete-mode results)."""
    chosen = committed_batches(spark, path)
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(chosen[max(chosen)])


def appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written by a Parquet file sink (only committed files are listed)."""
    if not exists(spark, f"{path}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
