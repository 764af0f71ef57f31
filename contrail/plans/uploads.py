"""Jobs over the uploaded result files: reading, cleaning, audits and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import uploads as ops
from contrail.operators.ids import number_rows
from contrail.operators.loading import filter_rows
from contrail.operators.owners import attach_owner as stamp_owner
from contrail.operators.owners import get_or_create, username_clashes
from contrail.operators.upkeep import delete_requested
from contrail.session import run_folder
from contrail.sources.store import ResultStore
from contrail.sources.tables import read_table
from contrail.sources.uploads import (
    data_lines, field_rows, file_layout, parse_lines, preview, unreadable_files,
)


def _lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    uploads = read_table(spark, data_dir, "uploads")
    lines = read_table(spark, data_dir, "upload_lines").join(
        uploads.select("upload_id"), "upload_id", "left_semi")
    return uploads, lines


def _parsed(spark: SparkSession, data_dir: str, dialect: str | None = None) -> DataFrame:
    _, lines = _lines(spark, data_dir)
    layout = file_layout(lines)
    if dialect:
        layout = layout.where(F.col("dialect") == dialect)
    return parse_lines(lines, layout)


def tsv_scan(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Fields of the plain-dialect files, one row per (data line, header field).

    Files that fail to read are reported in the stored table ``unreadable_uploads``.
    """
    store = ResultStore(spark, store_root or run_folder(spark, "store"))
    store.replace("unreadable_uploads", unreadable_uploads(spark, data_dir))
    return field_rows(_parsed(spark, data_dir, "plain"))


def tsv_scan_line_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the files in which every line sits inside one pair of quotes."""
    return field_rows(_parsed(spark, data_dir, "quoted"))


def unreadable_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded files that fail to read, with the reason."""
    _, lines = _lines(spark, data_dir)
    return unreadable_files(file_layout(lines))


def tsv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """A type for every column of every plain-dialect file."""
    return ops.infer_types(field_rows(_parsed(spark, data_dir, "plain")))


def normalize_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of every readable file with missing markers as nulls."""
    return ops.normalized(field_rows(_parsed(spark, data_dir)))


def clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of every readable file, cleaned: nulls, no quotes, stripped edges."""
    return ops.cleaned(field_rows(_parsed(spark, data_dir)))


def _filtered(spark: SparkSession, data_dir: str, column: str, value: str) -> tuple[DataFrame, DataFrame]:
    rows = _parsed(spark, data_dir).where("readable")
    return filter_rows(rows, column, value)


def filter_equals(spark: SparkSession, data_dir: str, column: str = "Airline",
                  value: str = "Kestrel Air", store_root: str | None = None) -> DataFrame:
    """(upload_id, line_no) of the data lines whose ``column`` equals ``value``.

    Files without the column are reported in the stored table ``uploads_lacking_column``.
    """
    kept, lacking = _filtered(spark, data_dir, column, value)
    store = ResultStore(spark, store_root or run_folder(spark, "store"))
    store.replace("uploads_lacking_column", lacking)
    return kept.select("upload_id", "line_no")


def _task4_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads, lines = _lines(spark, data_dir)
    task4 = lines.join(uploads.where(F.col("kind") == "task4").select("upload_id"), "upload_id", "left_semi")
    return parse_lines(task4)


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 4 fields converted to the stored types, with an ``ok`` flag."""
    return ops.conform_channel_trust(_task4_parsed(spark, data_dir)).drop("header")


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted Task 4 rows with absent numeric columns filled with 0."""
    return ops.fill_absent_numbers(ops.conform_channel_trust(_task4_parsed(spark, data_dir)))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five data lines of every upload."""
    _, lines = _lines(spark, data_dir)
    return preview(lines)


def upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line a load would reject, with the first problem found."""
    uploads, lines = _lines(spark, data_dir)
    layout = file_layout(lines)
    judged = ops.judged_lines(parse_lines(lines, layout), ops.needed_fields(layout, uploads))
    return judged.where(F.col("problem").isNotNull())


def upload_load_report(spark: SparkSession, data_dir: str, filter_column: str = "Airline") -> DataFrame:
    """How the load of every uploaded file ends, and how many rows it stores."""
    uploads, lines = _lines(spark, data_dir)
    return ops.load_outcomes(uploads, lines, filter_column)


def upload_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of every uploaded file of either dialect, as one table."""
    return ops.line_fields(_parsed(spark, data_dir), read_table(spark, data_dir, "uploads"))


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads, lines = _lines(spark, data_dir)
    return ops.duplicate_uploads(uploads, lines)


def attach_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded line with the id and username of its uploader."""
    return stamp_owner(read_table(spark, data_dir, "upload_lines"),
                       read_table(spark, data_dir, "uploads"),
                       read_table(spark, data_dir, "owners"))


def load_order_ids(lines: DataFrame, uploads: DataFrame, after: int) -> DataFrame:
    """Ids after ``after`` for the data lines, in order of upload time, upload and line."""
    rows = data_lines(lines).join(uploads.select("upload_id", "uploaded_at"), "upload_id")
    return number_rows(rows, ["uploaded_at", "upload_id", "line_no"], start=after + 1).select(
        "upload_id", "line_no", "id")


def assign_load_ids(spark: SparkSession, data_dir: str, after: int | None = None) -> DataFrame:
    """Consecutive ids for every data line, after the highest id ever issued."""
    uploads = read_table(spark, data_dir, "uploads")
    lines = read_table(spark, data_dir, "upload_lines")
    if after is None:
        after = int(read_table(spark, data_dir, "predictions").agg(F.max("id")).first()[0] or 0)
    return load_order_ids(lines, uploads, after)


def restart_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for newly loaded low-tier lines from the largest id left after deletions."""
    remaining = delete_requested(read_table(spark, data_dir, "predictions"),
                                 read_table(spark, data_dir, "corrections"))
    after = int(remaining.agg(F.max("id")).first()[0] or 0)
    uploads = read_table(spark, data_dir, "uploads").where(F.col("kind") == "task5_low")
    lines = read_table(spark, data_dir, "upload_lines").join(
        uploads.select("upload_id"), "upload_id", "left_semi")
    return load_order_ids(lines, uploads, after)


def get_or_create_owner(spark: SparkSession, data_dir: str, username: str = "default_user",
                        store_root: str | None = None) -> DataFrame:
    """All owners, with ``username`` added once if no owner has it exactly."""
    rows, _, created = get_or_create(read_table(spark, data_dir, "owners"), username)
    if created:
        store = ResultStore(spark, store_root or run_folder(spark, "store"))
        store.replace("owners", rows)
        return store.read("owners")
    return rows


def owner_username_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return username_clashes(read_table(spark, data_dir, "owners"))
