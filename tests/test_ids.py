"""Consecutive numbering does not depend on how the input is partitioned."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.operators.ids import number_rows


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=1, max_value=3000), st.integers(min_value=1, max_value=17),
       st.integers(min_value=0, max_value=50))
def test_numbering_is_consecutive_and_ordered(spark, n, parts, start):
    df = spark.range(n).select((F.col("id") % 7).alias("g"), (F.col("id") * 13 % 1009).alias("k"),
                               F.col("id").alias("u")).repartition(parts)
    got = number_rows(df, ["g", "k", "u"], start=start + 1, name="seq").orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(start + 1, start + n + 1))
    keys = [(r.g, r.k, r.u) for r in got]
    assert keys == sorted(keys)


def test_numbering_with_one_dominant_group(spark):
    n = 20000
    df = spark.range(n).select(F.when(F.col("id") % 10 == 0, F.col("id") % 3).otherwise(F.lit(99)).alias("g"),
                               F.col("id").alias("u")).repartition(13)
    got = number_rows(df, ["g", "u"], name="seq")
    stats = got.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq")).first()
    assert tuple(stats) == (1, n, n)
    hot = got.where("g = 99").agg(F.min("seq"), F.max("seq")).first()
    assert hot[1] - hot[0] + 1 == got.where("g = 99").count()
