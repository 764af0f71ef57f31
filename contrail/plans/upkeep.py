"""Upkeep jobs on stored predictions and owners; edits write a new table version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import upkeep as ops
from contrail.session import run_folder
from contrail.sources.store import ResultStore
from contrail.sources.tables import read_table


def _store(spark: SparkSession, store_root: str | None) -> ResultStore:
    return ResultStore(spark, store_root or run_folder(spark, "store"))


def _tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def apply_prediction_edits(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply the latest valid edit per row and field; write the edited version."""
    t = _tables(spark, data_dir, "predictions", "corrections")
    store = _store(spark, store_root)
    store.replace("predictions", ops.apply_edits(t["predictions"], t["corrections"]))
    return store.read("predictions")


def delete_requested_predictions(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Drop rows whose deletion was requested; write the remaining version."""
    t = _tables(spark, data_dir, "predictions", "corrections")
    store = _store(spark, store_root)
    store.replace("predictions", ops.delete_requested(t["predictions"], t["corrections"]))
    return store.read("predictions")


def cascade_delete_owners(spark: SparkSession, data_dir: str,
                          usernames: frozenset[str] = frozenset({"temp_import"}),
                          store_root: str | None = None) -> DataFrame:
    """Delete owners by exact username with all their rows; returns the remaining predictions."""
    t = _tables(spark, data_dir, "owners", "predictions", "uploads", "upload_lines", "corrections")
    store = _store(spark, store_root)
    for name, df in ops.cascade_delete(t, usernames).items():
        store.replace(name, df)
    return store.read("predictions")


def find_orphan_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "predictions", "owners")
    return ops.find_orphans(t["predictions"], t["owners"])


def validate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.validate_predictions(read_table(spark, data_dir, "predictions"))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.count_rows(_tables(spark, data_dir, "owners", "predictions", "uploads",
                                  "upload_lines", "corrections"))


def list_page(spark: SparkSession, data_dir: str, page: int = 0, size: int = 100) -> DataFrame:
    return ops.list_page(read_table(spark, data_dir, "predictions"), page, size)


def list_predictions_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "predictions", "owners")
    return ops.list_with_owner(t["predictions"], t["owners"])


def rename_prediction_columns(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The high-tier table under its renamed columns, written as a new version."""
    store = _store(spark, store_root)
    store.replace("predictions_high", ops.rename_high_columns(read_table(spark, data_dir, "predictions")))
    return store.read("predictions_high")
