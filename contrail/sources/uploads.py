"""Reading uploaded tab-separated result files.

Uploaded files arrive as rows of (upload_id, line_no, line), or as text files
(``read_text_files``).  The reader follows one dialect per file:

* a trailing carriage return is dropped and empty lines are skipped;
* fields are split on tabs and spaces at the start of a field are skipped;
* quotes are ordinary characters, except that a file whose first line starts
  with a double quote is *line-quoted*: one leading and one trailing quote are
  removed from every line before it is split;
* the first non-blank line is the header; a shorter line is padded with nulls
  and a line with more fields than the header makes the whole file unreadable.

Everything is expressed per line, plus one aggregation per file, so a file of
any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.text import clean_value
from contrail.operators.ids import number_rows


def _body(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r'\A"', ""), r'"\z', "")


def _split(text: Column) -> Column:
    return F.transform(F.split(text, "\t", -1), lambda f: F.regexp_replace(f, r"\A +", ""))


def file_layout(lines: DataFrame) -> DataFrame:
    """One row per uploaded file: dialect, header and whether it can be read."""
    body = _body(F.col("line"))
    filled = body != ""
    head = F.min(F.when(filled, F.struct(F.col("line_no"), body.alias("body"))))
    info = lines.groupBy("upload_id").agg(
        F.min_by("line", "line_no").alias("first_line"),
        head.alias("head"),
        F.max(F.when(filled, F.size(F.split(body, "\t", -1)))).alias("max_plain"),
        F.max(F.when(filled, F.size(F.split(_unquote(body), "\t", -1)))).alias("max_quoted"),
    )
    quoted = F.col("first_line").startswith('"')
    header_text = F.when(quoted, _unquote(F.col("head.body"))).otherwise(F.col("head.body"))
    return info.select(
        "upload_id",
        F.when(quoted, "quoted").otherwise("plain").alias("dialect"),
        F.col("head.line_no").alias("header_line_no"),
        _split(header_text).alias("header"),
        F.when(quoted, F.col("max_quoted")).otherwise(F.col("max_plain")).alias("max_fields"),
    ).withColumn(
        "readable",
        F.col("header").isNotNull() & (F.col("max_fields") <= F.size("header"))
    ).withColumn("clean_header", F.transform("header", clean_value))


def parse_lines(lines: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """Data lines with their file's header: one row per non-blank line after it.

    Columns: upload_id, line_no, dialect, readable, header, clean_header (the
    header names without quotes and edge white space, cleaned once per file),
    fields (padded with nulls to the header's length; longer lines keep all
    their fields), n_fields.
    """
    layout = layout if layout is not None else file_layout(lines)
    body = _body(F.col("line"))
    data = lines.select("upload_id", "line_no", body.alias("body")).where(F.col("body") != "")
    joined = data.join(layout, "upload_id").where(F.col("line_no") > F.col("header_line_no"))
    text = F.when(F.col("dialect") == "quoted", _unquote(F.col("body"))).otherwise(F.col("body"))
    split = joined.select("upload_id", "line_no", "dialect", "readable", "header", "clean_header",
                          _split(text).alias("raw"))
    padded = F.transform(F.sequence(F.lit(1), F.greatest(F.size("header"), F.size("raw"))),
                         lambda i: F.try_element_at(F.col("raw"), i))
    return split.select("upload_id", "line_no", "dialect", "readable", "header", "clean_header",
                        padded.alias("fields"), F.size("raw").alias("n_fields"))


def field_rows(parsed: DataFrame) -> DataFrame:
    """One row per (data line, header field) of the readable files."""
    return (parsed.where("readable")
            .select("upload_id", "line_no", "fields",
                    F.posexplode("header").alias("pos", "name"))
            .select("upload_id", "line_no",
                    (F.col("pos") + 1).cast("int").alias("field_no"), "name",
                    F.try_element_at(F.col("fields"), F.col("pos") + 1).alias("value")))


def unreadable_files(layout: DataFrame) -> DataFrame:
    """Files that cannot be read, with the reason."""
    return layout.where(~F.col("readable")).select(
        "upload_id",
        F.when(F.col("header").isNull(), "no header")
         .otherwise("a line has more fields than the header").alias("reason"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line after a file's first line that is not blank (after dropping a CR)."""
    first = lines.groupBy("upload_id").agg(F.min("line_no").alias("first_no"))
    return (lines.join(first, "upload_id")
            .where((F.col("line_no") > F.col("first_no")) & (_body(F.col("line")) != ""))
            .drop("first_no"))


def preview(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` data lines of each file, before any filter.

    The rank filter lets Spark keep at most ``n`` rows per file in every map
    task before the shuffle, so a very large file costs no more than a small one.
    """
    order = Window.partitionBy("upload_id").orderBy("line_no")
    return (data_lines(lines)
            .withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= n)
            .select("upload_id", F.col("position").cast("int"), "line_no", "line"))


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files as (upload_id, file_name, modified_at, line_no, line), numbered per file.

    Line order comes from the file, the split offset and the reading order
    within a split; files are numbered in path order.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_modification_time").alias("modified_at"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("seq")))
    numbered = number_rows(raw, ["file_name", "block", "seq"], name="row")
    files = numbered.groupBy("file_name").agg(F.min("row").alias("first_row"))
    # one row per file: a small table
    files = files.withColumn("upload_id", F.row_number().over(Window.orderBy("file_name")).cast("long"))
    return numbered.join(files, "file_name").select(
        "upload_id", "file_name", "modified_at",
        (F.col("row") - F.col("first_row") + 1).cast("int").alias("line_no"), "line")


def uploads_from_files(lines: DataFrame, kind: str, owner_id: int) -> DataFrame:
    """An uploads table for files read with ``read_text_files``: one upload of
    ``kind`` per file, uploaded when the file was last modified."""
    return (lines.groupBy("upload_id").agg(F.first("file_name").alias("file_name"),
                                         F.first("modified_at").alias("uploaded_at"))
            .select("upload_id", F.lit(owner_id).cast("long").alias("owner_id"),
                    F.lit(kind).alias("kind"), "file_name", "uploaded_at"))
