"""Stored result tables as versioned Parquet folders on shared storage.

A table lives in ``<root>/<table>/v<NNNNNN>``; the newest version folder with a
``_SUCCESS`` marker is current.  Loads append files to the current version;
edits, deletions and renames write the whole table as a new version, so
readers of the old version are never disturbed.  The highest id ever issued
per table is kept beside it, so deleted ids are not handed out again.
A single writer per table is assumed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{6})$")


class ResultStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -----------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _versions(self, table: str) -> list[int]:
        fs, p = self._fs_path(f"{self.root}/{table}")
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            m = _VERSION.match(status.getPath().getName())
            if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(found)

    def _version_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v{version:06d}"

    # -- tables ----------------------------------------------------------
    def exists(self, table: str) -> bool:
        return bool(self._versions(table))

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        versions = self._versions(table)
        if not versions:
            if schema is None:
                raise FileNotFoundError(f"no stored table {table} under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self._version_path(table, versions[-1]))

    def append(self, table: str, df: DataFrame) -> None:
        versions = self._versions(table)
        version = versions[-1] if versions else 1
        df.write.mode("append").parquet(self._version_path(table, version))

    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version of ``table``; returns its number."""
        versions = self._versions(table)
        version = (versions[-1] + 1) if versions else 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._version_path(table, version))
        return version

    def read_partition(self, table: str, column: str, value: str) -> DataFrame:
        """One partition folder of the current version (empty if it has no rows)."""
        base = self.current_path(table)
        fs, p = self._fs_path(f"{base}/{column}={value}")
        if fs.exists(p):
            return self.spark.read.parquet(f"{base}/{column}={value}")
        schema = self.spark.read.parquet(base).drop(column).schema
        return self.spark.createDataFrame([], schema)

    def current_path(self, table: str) -> str:
        versions = self._versions(table)
        if not versions:
            raise FileNotFoundError(f"no stored table {table} under {self.root}")
        return self._version_path(table, versions[-1])

    # -- ids -------------------------------------------------------------
    def issued(self, table: str) -> int:
        """Highest id ever issued for ``table`` (0 when none).

        Rows count as well as recorded marks: a load that stopped after
        appending has not recorded its mark yet.
        """
        fs, p = self._fs_path(f"{self.root}/_ids/{table}")
        row = self.spark.read.parquet(f"{self.root}/_ids/{table}").agg(F.max("issued")).first() if fs.exists(p) else None
        return max(int(row[0] or 0) if row else 0, self.largest_id(table))

    def record_issued(self, table: str, value: int) -> None:
        """Add a high-water mark; the largest one recorded counts."""
        (self.spark.createDataFrame([(value,)], "issued long")
         .write.mode("append").parquet(f"{self.root}/_ids/{table}"))

    def largest_id(self, table: str) -> int:
        if not self.exists(table):
            return 0
        row = self.read(table).agg(F.max("id")).first()
        return int(row[0] or 0)
