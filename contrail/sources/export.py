"""Writing result tables as headered tab-separated files.

Two dialects exist: *plain* (``Country<TAB>Count``) and *line-quoted*, in which
each whole line sits inside one pair of double quotes.  Neither dialect can hold
a tab or a line break inside a value, so such a value stops the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.text import has_line_break_or_tab
from contrail.operators.ids import number_rows


def _field(c: str) -> Column:
    text = F.coalesce(F.col(c).cast("string"), F.lit(""))
    return F.when(has_line_break_or_tab(text),
                  F.raise_error(F.concat(F.lit(f"tab or line break in column {c}: "), text))
                  ).otherwise(text)


def tsv_lines(df: DataFrame, columns: Sequence[str], header: Sequence[str],
              order: Sequence[Column | str], line_quoted: bool = False,
              small: bool = True) -> DataFrame:
    """The lines of the file: (line_no, line), the header as line 1.

    ``order`` must identify rows uniquely.  ``small`` results (one row per
    airline, country or channel) are numbered with a plain window; large ones
    through ``number_rows``.
    """
    def wrap(body: Column) -> Column:
        return F.concat(F.lit('"'), body, F.lit('"')) if line_quoted else body

    body = wrap(F.concat_ws("\t", *[_field(c) for c in columns])).alias("line")
    if small:
        rows = df.select(F.row_number().over(Window.orderBy(*order)).alias("pos"), body)
        rows = rows.select((F.col("pos") + 1).cast("int").alias("line_no"), "line")
    else:
        rows = number_rows(df, order, start=2, name="line_no").select(
            F.col("line_no").cast("int"), body)
    for name in header:
        if "\t" in name or "\n" in name or "\r" in name:
            raise ValueError(f"header name holds a tab or line break: {name!r}")
    header_line = "\t".join(header)
    if line_quoted:
        header_line = f'"{header_line}"'
    head = df.sparkSession.createDataFrame([(1, header_line)], "line_no int, line string")
    return head.unionByName(rows)


def write_lines(lines: DataFrame, path: str) -> str:
    """Write (line_no, line) rows as one text file in line order.

    Used for published summaries, whose size is bounded by their key count.
    An existing ``path`` is an error: published files are never replaced.
    """
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.mode("errorifexists").option("lineSep", "\n").text(path))
    return path
