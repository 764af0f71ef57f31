"""Accuracy and class metrics on small invented predictions."""

from __future__ import annotations

from contrail.operators import evaluation as E

PRED = "id long, tier string, actual_sentiment string, predicted_sentiment string, correct int"


def test_accuracy_trusts_only_zero_and_one(spark):
    rows = [(i, "low", "a", "a", c) for i, c in enumerate([1, 1, 1, 0, 2, None])]
    r = E.tier_accuracy(spark.createDataFrame(rows, PRED), "low").collect()
    assert [tuple(x) for x in r] == [(1, 3, 75.0, "75.00%")]


def test_accuracy_of_nothing_is_one_zero_row(spark):
    r = E.tier_accuracy(spark.createDataFrame([], PRED), "high").collect()
    assert [tuple(x) for x in r] == [(0, 0, 0.0, "0.00%")]


def test_class_metrics(spark):
    rows = [(1, "t", "pos", "pos", 1), (2, "t", "pos", "neg", 0), (3, "t", " NEG", "neg", 0),
            (4, "t", "neu", "pos", 0)]
    got = {r.label: r for r in E.class_metrics(spark.createDataFrame(rows, PRED)).collect()}
    assert (got["pos"].tp, got["pos"].precision, got["pos"].recall) == (1, 0.5, 0.5)
    assert got["neu"].precision is None and got["neu"].recall == 0.0 and got["neu"].f1 is None
    assert got["neg"].f1 == 2 * 0.5 * 1.0 / 1.5


def test_audit_flags_null_safe(spark):
    rows = [(1, "t", "a", "a", 1), (2, "t", "a", "b", 1), (3, "t", None, "b", None), (4, "t", None, "b", 0)]
    got = sorted(tuple(r) for r in E.audit_correct_flags(spark.createDataFrame(rows, PRED)).collect())
    assert got == [(2, "t", 1, 0), (4, "t", 0, None)]
