"""Column expressions on small invented values."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions import text as T


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_value_removes_quotes_then_strips(spark):
    got = _one(spark, T.clean_value, ['" say "hi" "', "  a b　", "\x1cx\x1f", '""', None])
    assert got == ["say hi", "a b", "x", "", None]


def test_missing_tokens_are_exact(spark):
    got = _one(spark, T.null_if_missing, ["NA", "na", "", " NA", "None", "-NaN", "x"])
    assert got == [None, "na", None, " NA", None, None, "x"]


def test_whole_numbers(spark):
    got = _one(spark, lambda c: T.whole_number(c), ["12", "12.0", "-3.", "+7", "1,234", "x", "1.5", "99999999999999999999"])
    assert got == [12, 12, -3, 7, None, None, None, None]


def test_decimal_rounds_half_even(spark):
    got = _one(spark, T.decimal_4, ["0.12345", "0.12355", "1e-3", "0.92370", "abc", "1234567.1"])
    assert got == [Decimal("0.1234"), Decimal("0.1236"), Decimal("0.0010"), Decimal("0.9237"), None, None]


def test_decimals_round_on_all_their_digits(spark):
    draw = random.Random(4)
    texts = ["0.000050000000000000000001", "0.00005", "-0.00015000000000000000000", "5.0000000000000000000001e-5", "5e-5",
             "15e-5", "0e999999999999", "1e-999999999999", "1e99", "." + "0" * 99 + "1", "1" + "0" * 100 + "e-100", "12.e1", "+.5E+0",
             "0.12345" + "0" * 80 + "1"]
    for _ in range(300):
        digits = "".join(draw.choices("00005", k=draw.randint(1, 30)))
        at = draw.randint(0, len(digits))
        texts.append(f"{digits[:at]}.{digits[at:]}" + draw.choice(["", "", f"e{draw.randint(-30, 8)}"]))

    def rounded(text):
        value = Decimal(text)
        if not value or value.adjusted() < -10:
            return Decimal(0)
        if value.adjusted() > 10:
            return None
        value = value.quantize(Decimal("0.0001"), ROUND_HALF_EVEN, Context(prec=200))
        return value if abs(value) < 10**6 else None

    assert _one(spark, T.decimal_4, texts) == list(map(rounded, texts))


def test_percent_text_half_up_after_division(spark):
    df = spark.createDataFrame([(1, 32), (23, 160), (0, 0)], "c int, n int")
    acc = F.when(F.col("n") > 0, F.col("c") / F.col("n") * 100).otherwise(F.lit(0.0))
    got = [r[0] for r in df.select(T.percent_text(acc)).collect()]
    assert got == ["3.13%", "14.37%", "0.00%"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list('ab "\t\r\n \x1d')), max_size=12),
                min_size=1, max_size=40))
def test_cleaning_and_flattening_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(T.clean_value("v").alias("c"), T.flatten_text("v").alias("f"))
    twice = once.select(T.clean_value("c").alias("c2"), T.flatten_text("f").alias("f2"), "c", "f")
    for r in twice.collect():
        assert r.c == r.c2 and r.f == r.f2
        assert "\t" not in r.f and "\n" not in r.f and "\r" not in r.f
        assert r.c == r.c.strip() and '"' not in r.c
