"""Loading uploaded result files into the stored result tables.

``import_results`` is the whole load for one kind of file: read, clean,
filter, convert, number, attach the owner and append.  Each upload is a
separate load, taken in order of upload time then upload id; ids continue
after the highest id ever issued, or, for prediction tables, after the
current largest stored id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.ids import number_rows
from contrail.operators.loading import stage
from contrail.operators.owners import get_or_create
from contrail.schemas import KINDS, OWNERS
from contrail.session import run_folder
from contrail.sources.store import ResultStore
from contrail.sources.tables import read_table
from contrail.sources.uploads import file_layout, parse_lines, preview

DEFAULT_OWNER = "default_user"


@dataclass
class LoadResult:
    stored: DataFrame     # every stored row of the table after the load
    loaded: DataFrame     # the rows this load added (or would add, for a dry run)
    rejected: DataFrame   # (upload_id, line_no, problem)
    skipped_files: DataFrame  # (upload_id, reason)
    preview: DataFrame    # first five data lines of each file
    ranges: DataFrame     # (upload_id, first_id, last_id): the ids each upload's rows got


def owner_id(store: ResultStore, owners: DataFrame, username: str = DEFAULT_OWNER,
             dry_run: bool = False) -> int:
    """The stored owner's id, creating the owner once if missing."""
    current = store.read("owners", OWNERS) if store.exists("owners") else owners.select("owner_id", "username")
    rows, found, created = get_or_create(current, username)
    if not store.exists("owners") or created:
        if not dry_run:
            store.replace("owners", rows)
    return found


def parsed_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines of all ``uploads``, parsed once for every load and stored by kind."""
    files = uploads.select("upload_id", "kind")
    own = lines.join(files.select("upload_id"), "upload_id", "left_semi")
    parsed = parse_lines(own, file_layout(own)).join(files, "upload_id")
    path = run_folder(uploads.sparkSession, "parsed-uploads")
    parsed.write.partitionBy("kind").parquet(path)
    return uploads.sparkSession.read.schema(parsed.schema).parquet(path)


def build_load(uploads: DataFrame, lines: DataFrame, kind: str, user_id: int, after: int,
               where: tuple[str, str] | None = None, parsed: DataFrame | None = None) -> LoadResult:
    """The rows a load of every ``kind`` upload would add, numbered after ``after``.

    Nothing is written; ``stored`` is left as the new rows.  ``parsed`` saves
    parsing when several kinds are loaded from the same uploads.
    """
    spec = KINDS[kind]
    files = uploads.where(F.col("kind") == kind).select("upload_id", "uploaded_at")
    kind_lines = lines.join(files.select("upload_id"), "upload_id", "left_semi")
    if parsed is None:
        parsed = parse_lines(kind_lines, file_layout(kind_lines))
    else:
        parsed = parsed.where(F.col("kind") == kind)
    staged = stage(parsed, spec, where)
    ordered = staged.rows.join(files, "upload_id")
    numbered = number_rows(ordered, ["uploaded_at", "upload_id", "line_no"], start=after + 1)
    loaded = numbered.select("id", F.lit(user_id).cast("long").alias("user_id"),
                             *[f.column for f in spec.fields])
    ranges = numbered.groupBy("upload_id").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    return LoadResult(stored=loaded, loaded=loaded, rejected=staged.rejected,
                      skipped_files=staged.skipped_files, preview=preview(kind_lines), ranges=ranges)


def import_results(uploads: DataFrame, lines: DataFrame, owners: DataFrame, kind: str,
                   store: ResultStore, where: tuple[str, str] | None = None,
                   username: str = DEFAULT_OWNER, dry_run: bool = False,
                   parsed: DataFrame | None = None) -> LoadResult:
    """Load every upload of ``kind`` into its stored table (or only plan it, for a dry run)."""
    spec = KINDS[kind]
    user = owner_id(store, owners, username, dry_run)
    after = store.largest_id(spec.table) if spec.ids == "restart" else store.issued(spec.table)
    result = build_load(uploads, lines, kind, user, after, where, parsed)
    if not dry_run:
        store.append(spec.table, result.loaded)
        added = store.read(spec.table).agg(F.max("id")).first()[0]
        store.record_issued(spec.table, max(after, int(added or 0)))
        result.stored = store.read(spec.table, spec.schema)
    return result


def write_load_report(store: ResultStore, kind: str, result: LoadResult) -> None:
    """Keep the load's preview, rejected lines and skipped files beside its table."""
    table = KINDS[kind].table
    store.replace(f"{table}_preview", result.preview)
    store.replace(f"{table}_rejects", result.rejected)
    store.replace(f"{table}_skipped_files", result.skipped_files)


def import_files(spark: SparkSession, path: str, kind: str, owners: DataFrame, store: ResultStore,
                 where: tuple[str, str] | None = None, username: str = DEFAULT_OWNER,
                 dry_run: bool = False) -> LoadResult:
    """Load tab-separated files under ``path`` (a file, folder or glob) as uploads of ``kind``.

    Each file is one load, taken in order of modification time then path.
    """
    from contrail.sources.uploads import read_text_files, uploads_from_files

    lines = read_text_files(spark, path)
    uploads = uploads_from_files(lines, kind, owner_id=0)
    return import_results(uploads, lines.select("upload_id", "line_no", "line"), owners, kind, store,
                          where, username, dry_run)


def _load(spark: SparkSession, data_dir: str, kind: str, store_root: str | None = None,
          where: tuple[str, str] | None = None, report: bool = True) -> LoadResult:
    store = ResultStore(spark, store_root or run_folder(spark, "store"))
    result = import_results(read_table(spark, data_dir, "uploads"),
                            read_table(spark, data_dir, "upload_lines"),
                            read_table(spark, data_dir, "owners"), kind, store, where)
    if report:
        write_load_report(store, kind, result)
    return result


def import_airline_counts(spark: SparkSession, data_dir: str, store_root: str | None = None,
                          where: tuple[str, str] | None = None, report: bool = True) -> DataFrame:
    """Task 1 files into ``airline_counts``; returns every stored row."""
    return _load(spark, data_dir, "task1", store_root, where, report).stored


def import_airline_reasons(spark: SparkSession, data_dir: str, store_root: str | None = None,
                           where: tuple[str, str] | None = None, report: bool = True) -> DataFrame:
    """Task 2 files into ``airline_reasons``; returns every stored row."""
    return _load(spark, data_dir, "task2", store_root, where, report).stored


def import_country_counts(spark: SparkSession, data_dir: str, store_root: str | None = None,
                          where: tuple[str, str] | None = None, report: bool = True) -> DataFrame:
    """Task 3 files into ``country_counts``; returns every stored row."""
    return _load(spark, data_dir, "task3", store_root, where, report).stored


def import_channel_trust(spark: SparkSession, data_dir: str, store_root: str | None = None,
                         report: bool = True) -> DataFrame:
    """Task 4 files into ``channel_trust``, skipping rows that do not convert."""
    return _load(spark, data_dir, "task4", store_root, report=report).stored


def import_predictions_low(spark: SparkSession, data_dir: str, store_root: str | None = None,
                           where: tuple[str, str] | None = None, report: bool = True) -> DataFrame:
    """Low-tier prediction files into ``predictions_low``."""
    return _load(spark, data_dir, "task5_low", store_root, where, report).stored


def import_predictions_high(spark: SparkSession, data_dir: str, store_root: str | None = None,
                            where: tuple[str, str] | None = None, report: bool = True) -> DataFrame:
    """High-tier prediction files into ``predictions_high``."""
    return _load(spark, data_dir, "task5_high", store_root, where, report).stored
