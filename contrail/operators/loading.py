"""Turning parsed upload lines into rows of the stored result tables.

The steps mirror a careful manual load: clean the cells, apply the optional
(column, value) filter, check that the needed headers exist, convert the
values, and decide per file which rows are stored.  Files are independent, so
every step is a per-line expression or a per-file aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import (
    clean_value, decimal_4, is_decimal_number, is_whole_number, null_if_missing, strip_once,
    whole_number,
)
from contrail.schemas import Field, ResultKind
from contrail.session import ensure_checkpoint_dir


def header_names(cleaned: bool = True) -> Column:
    """The file's header names, cleaned (quotes removed, edges stripped) or as read."""
    return F.col("clean_header") if cleaned else F.col("header")


def has_header(name: str, cleaned: bool = True) -> Column:
    return F.array_contains(header_names(cleaned), F.lit(name))


def cell(name: str, cleaned: bool = True) -> Column:
    """The value under header ``name`` (first such column) of a parsed line.

    Missing-value markers become null; cleaned files also lose every double
    quote and their edge white space.  Only the looked-up cell is cleaned.
    """
    pos = F.array_position(header_names(cleaned), F.lit(name)).cast("int")
    raw = F.when(pos > 0, F.try_element_at(F.col("fields"), F.greatest(pos, F.lit(1))))
    value = null_if_missing(raw)
    return clean_value(value) if cleaned else value


def filter_rows(rows: DataFrame, column: str | None, value: str | None) -> tuple[DataFrame, DataFrame]:
    """Keep lines whose cleaned cell under ``column`` equals ``value`` exactly.

    Both arguments are stripped; a blank column keeps everything.  Returns the
    kept rows and the files lacking the column (which keep nothing).
    """
    column = (column or "").strip()
    value = (value or "").strip()
    files = rows.select("upload_id", "clean_header").dropDuplicates(["upload_id"])
    if not column:
        return rows, files.limit(0).select("upload_id")
    lacking = files.where(~has_header(column)).select("upload_id")
    kept = rows.where(has_header(column) & (cell(column) == F.lit(value)))
    return kept, lacking


def _number_text(c: Column, cleaned: bool) -> Column:
    # uncleaned files keep the field as read; a number may still carry edge spaces
    return c if cleaned else strip_once(c)


def convert(field: Field, cleaned: bool) -> Column:
    raw = cell(field.header, cleaned)
    if field.kind == "string":
        return raw
    text = _number_text(raw, cleaned)
    if field.kind == "decimal":
        return decimal_4(text)
    return whole_number(text, field.kind)


def problem(field: Field, cleaned: bool) -> Column:
    """Why the cell of a numeric field would be rejected, or null."""
    raw = cell(field.header, cleaned)
    text = _number_text(raw, cleaned)
    ok = is_decimal_number(text) if field.kind == "decimal" else is_whole_number(text)
    return (F.when(raw.isNull(), "missing_value")
            .when(~ok | convert(field, cleaned).isNull(), "not_a_number"))


@dataclass
class Staged:
    rows: DataFrame          # rows to store, before ids and owner
    rejected: DataFrame      # (upload_id, line_no, problem)
    skipped_files: DataFrame  # (upload_id, reason)


def stage(parsed: DataFrame, kind: ResultKind, where: tuple[str, str] | None = None,
          materialise: bool = True) -> Staged:
    """Rows of one kind of file ready to store, with the lines and files left out.

    ``parsed`` holds the data lines of files of this kind (``parse_lines``).
    Every line is flagged once (readable file, needed headers present, filter
    passed, first problem) and that table is checkpointed, so the stored rows,
    the rejects and the skipped files all come from a single parse.
    """
    rows = parsed
    has_all = F.lit(True)
    for f in kind.fields:
        has_all = has_all & has_header(f.header, kind.cleaned)
    column = value = None
    if where and kind.cleaned:
        column, value = (where[0] or "").strip(), (where[1] or "").strip()
    if column:
        filter_known = has_header(column)
        passes = filter_known & (cell(column) == F.lit(value))
    else:
        filter_known = F.lit(True)
        passes = F.lit(True)
    issue = F.coalesce(*[problem(f, kind.cleaned) for f in kind.fields if f.numeric], F.lit(None))
    values = []
    for f in kind.fields:
        v = convert(f, kind.cleaned)
        if f.kind == "string":
            v = F.coalesce(v, F.lit("nan"))  # a missing text is stored as the text 'nan'
        values.append(v.cast(f.spark_type).alias(f.column))
    flagged = rows.select(
        "upload_id", "line_no", "readable", has_all.alias("has_all"),
        filter_known.alias("filter_known"), F.coalesce(passes, F.lit(False)).alias("passes"),
        issue.alias("problem"), *values)
    if materialise:
        ensure_checkpoint_dir(flagged.sparkSession)
        flagged = flagged.checkpoint(eager=True)

    candidates = flagged.where("readable AND has_all AND filter_known AND passes")
    if kind.bad_rows == "stop":
        first_bad = (candidates.where(F.col("problem").isNotNull())
                     .groupBy("upload_id").agg(F.min("line_no").alias("first_bad")))
        judged = candidates.join(first_bad, "upload_id", "left")
        keep = judged.where(F.col("first_bad").isNull() | (F.col("line_no") < F.col("first_bad")))
        rejected = judged.where(F.col("line_no") == F.col("first_bad"))
    else:
        keep = candidates.where(F.col("problem").isNull())
        rejected = candidates.where(F.col("problem").isNotNull())
    reason = (F.when(~F.col("readable"), "unreadable")
              .when(~F.col("has_all"), "missing_column")
              .when(~F.col("filter_known"), "filter column missing"))
    skipped = (flagged.where(reason.isNotNull()).select("upload_id", reason.alias("reason"))
               .distinct())
    return Staged(
        rows=keep.select("upload_id", "line_no", *[f.column for f in kind.fields]),
        rejected=rejected.select("upload_id", "line_no", "problem"),
        skipped_files=skipped,
    )
