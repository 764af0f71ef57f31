"""Stored result tables and the upload kinds that feed them.

Each kind of uploaded result file maps its header names onto the columns of
one stored table.  ``cleaned`` kinds have quotes and surrounding white space
removed from names and cells before loading; ``stop`` kinds store a file's
rows up to its first bad row, while the ``skip`` kind stores every row that
converts and reports the rest.  ``restart`` kinds number each load from the
current largest stored id instead of the highest id ever issued.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DEC4 = T.DecimalType(10, 4)

OWNERS = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("username", T.StringType()),
])


@dataclass(frozen=True)
class Field:
    header: str
    column: str
    kind: str  # "string", "bigint", "int" or "decimal"

    @property
    def numeric(self) -> bool:
        return self.kind != "string"

    @property
    def spark_type(self) -> T.DataType:
        return {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
                "decimal": DEC4}[self.kind]


@dataclass(frozen=True)
class ResultKind:
    kind: str
    table: str
    fields: tuple[Field, ...]
    cleaned: bool = True
    bad_rows: str = "stop"  # "stop" or "skip"
    ids: str = "continue"  # "continue" or "restart"

    @property
    def headers(self) -> tuple[str, ...]:
        return tuple(f.header for f in self.fields)

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField("id", T.LongType()), T.StructField("user_id", T.LongType())]
            + [T.StructField(f.column, f.spark_type) for f in self.fields])


KINDS: dict[str, ResultKind] = {k.kind: k for k in (
    ResultKind("task1", "airline_counts", (
        Field("airline", "airline", "string"), Field("count", "count", "bigint"))),
    ResultKind("task2", "airline_reasons", (
        Field("Airline", "airline", "string"), Field("Reason", "reason", "string"),
        Field("Count", "count", "bigint"))),
    ResultKind("task3", "country_counts", (
        Field("Country", "country", "string"), Field("Count", "count", "bigint"))),
    ResultKind("task4", "channel_trust", (
        Field("Channel", "channel", "string"),
        Field("Mean_Trust_Score", "mean_trust_score", "decimal"),
        Field("Median_Trust_Score", "median_trust_score", "decimal"),
        Field("Standard_Deviation", "standard_deviation", "decimal"),
        Field("Sample_Size", "sample_size", "bigint"),
        Field("Min_Score", "min_score", "decimal"),
        Field("Max_Score", "max_score", "decimal")),
        cleaned=False, bad_rows="skip"),
    ResultKind("task5_low", "predictions_low", (
        Field("text", "text", "string"),
        Field("airline_sentiment_gold", "actual_sentiment", "string"),
        Field("predicted_sentiment_str", "predicted_sentiment", "string"),
        Field("correct", "correct", "int")), ids="restart"),
    ResultKind("task5_high", "predictions_high", (
        Field("Text", "text", "string"),
        Field("Actual_Sentiment", "actual_sentiment", "string"),
        Field("Predicted_Sentiment", "predicted_sentiment", "string"),
        Field("Correct", "correct", "int")), ids="restart"),
)}

TABLE_KIND = {k.table: k for k in KINDS.values()}

# Stored column lengths declared by the result tables.
TEXT_MAX = 2000
LABEL_MAX = 50
