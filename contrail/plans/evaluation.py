"""Scoring jobs over the stored predictions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import evaluation as ops
from contrail.sources.tables import read_table


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def accuracy_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 5 low report: incorrect and correct counts, accuracy and its text."""
    return ops.tier_accuracy(_predictions(spark, data_dir), "low")


def accuracy_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 5 high report."""
    return ops.tier_accuracy(_predictions(spark, data_dir), "high")


def accuracy_by_owner_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.accuracy(_predictions(spark, data_dir), by=("owner_id", "tier"))


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.outcome_counts(_predictions(spark, data_dir))


def sentiment_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.confusion_matrix(_predictions(spark, data_dir))


def sentiment_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.class_metrics(_predictions(spark, data_dir))


def audit_correct_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.audit_correct_flags(_predictions(spark, data_dir))


def compare_prediction_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the high tier is right more often than the low one on the same tweets."""
    return ops.compare_tiers(read_table(spark, data_dir, "predictions"))
