"""Scoring stored sentiment predictions: counts, accuracy and per-class metrics.

Every result is one aggregation with partial (map-side) combining; grouping
keys are tiers, owners and labels, so the shuffled data is tiny.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.sql import label_sql, percent_sql
from contrail.functions.text import norm_label, percent_text


def _outcomes() -> list[Column]:
    return [F.count_if(F.col("correct") == 0).alias("incorrect_count"),
            F.count_if(F.col("correct") == 1).alias("correct_count")]


def accuracy_value(correct: Column, incorrect: Column) -> Column:
    """correct / (correct + incorrect) x 100, divided first; 0 when nothing counts."""
    total = correct + incorrect
    return F.when(total > 0, correct / total * 100).otherwise(F.lit(0.0)).cast("double")


def outcome_counts(predictions: DataFrame, by: Sequence[str] = ("tier",)) -> DataFrame:
    """Rows flagged exactly 0 and exactly 1 per group; other flags count in neither."""
    return predictions.groupBy(*by).agg(*_outcomes())


def accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts, accuracy and its text per group; with no grouping exactly one row."""
    counts = predictions.groupBy(*by).agg(*_outcomes()) if by else predictions.agg(*_outcomes())
    acc = accuracy_value(F.col("correct_count"), F.col("incorrect_count"))
    return counts.select(*by, "incorrect_count", "correct_count", acc.alias("accuracy"),
                         percent_text(acc).alias("accuracy_text"))


def tier_accuracy(predictions: DataFrame, tier: str) -> DataFrame:
    """The report for one tier (rows with tier exactly ``tier``)."""
    return accuracy(predictions.where(F.col("tier") == F.lit(tier)))


def compare_tiers(predictions: DataFrame) -> DataFrame:
    """One row: how the low and the high tier fare on the tweets that both predicted.

    ``statistic`` is McNemar's: large where one tier is right alone far more often.
    """
    right = F.coalesce(norm_label("actual_sentiment") == norm_label("predicted_sentiment"), F.lit(False))
    newest = [F.max(F.when(F.col("tier") == tier, F.struct("id", right.alias("right")))).alias(tier)
              for tier in ("low", "high")]
    both = (predictions.where(F.col("tweet_id").isNotNull() & F.col("tier").isin("low", "high"))
            .groupBy("tweet_id").agg(*newest).where("low IS NOT NULL AND high IS NOT NULL")
            .select(F.col("low.right").alias("low"), F.col("high.right").alias("high")))
    counts = both.agg(
        F.count("*").alias("tweets"), F.count_if(F.expr("low AND high")).alias("both_right"),
        F.count_if(F.expr("low AND NOT high")).alias("only_low_right"),
        F.count_if(F.expr("high AND NOT low")).alias("only_high_right"),
        F.count_if(F.expr("NOT low AND NOT high")).alias("both_wrong"))
    apart = F.col("only_high_right") - F.col("only_low_right")
    alone = F.col("only_high_right") + F.col("only_low_right")
    return counts.withColumn("statistic", F.when(alone > 0, apart.cast("double") * apart / alone))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Counts per (tier, actual, predicted), labels compared as stored."""
    return (predictions
            .where(F.col("tier").isNotNull() & F.col("actual_sentiment").isNotNull()
                   & F.col("predicted_sentiment").isNotNull())
            .groupBy("tier", F.col("actual_sentiment").alias("actual"),
                     F.col("predicted_sentiment").alias("predicted"))
            .agg(F.count("*").alias("rows")))


def class_metrics(predictions: DataFrame) -> DataFrame:
    """Precision, recall and F1 per (tier, label), labels trimmed and lower-cased."""
    base = (predictions
            .where(F.col("tier").isNotNull() & F.col("actual_sentiment").isNotNull()
                   & F.col("predicted_sentiment").isNotNull())
            .select("tier", norm_label("actual_sentiment").alias("a"),
                    norm_label("predicted_sentiment").alias("p")))
    as_actual = base.select("tier", F.col("a").alias("label"), F.lit(1).alias("is_actual"),
                            F.lit(0).alias("is_predicted"),
                            (F.col("a") == F.col("p")).cast("int").alias("hit"))
    as_predicted = base.select("tier", F.col("p").alias("label"), F.lit(0).alias("is_actual"),
                               F.lit(1).alias("is_predicted"), F.lit(0).alias("hit"))
    sums = (as_actual.unionByName(as_predicted).groupBy("tier", "label")
            .agg(F.sum("hit").cast("long").alias("tp"),
                 F.sum("is_actual").alias("n_actual"), F.sum("is_predicted").alias("n_predicted")))
    precision = F.when(F.col("n_predicted") > 0, F.col("tp") / F.col("n_predicted"))
    recall = F.when(F.col("n_actual") > 0, F.col("tp") / F.col("n_actual"))
    out = sums.select("tier", "label", "tp", precision.alias("precision"), recall.alias("recall"))
    p, r = F.col("precision"), F.col("recall")
    f1 = (F.when(p.isNull() | r.isNull(), F.lit(None))
          .when((p + r) == 0, F.lit(0.0))
          .otherwise(2 * p * r / (p + r)))
    return out.withColumn("f1", f1.cast("double"))


def recomputed_flag(actual: Column, predicted: Column) -> Column:
    """1 when the labels agree exactly, 0 when not, null when either is null."""
    return F.when(actual.isNull() | predicted.isNull(), F.lit(None)).otherwise(
        (actual == predicted).cast("int"))


def audit_correct_flags(predictions: DataFrame) -> DataFrame:
    """Rows whose stored flag differs from the flag recomputed from the labels."""
    redo = recomputed_flag(F.col("actual_sentiment"), F.col("predicted_sentiment"))
    return (predictions.select("id", "tier", F.col("correct").alias("stored"),
                               redo.alias("recomputed"))
            .where(~F.col("stored").eqNullSafe(F.col("recomputed"))))


def _accuracy_sql(where: str = "", group: str = "") -> str:
    keys = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    return f"""
WITH c AS (
  SELECT {keys}CAST(count_if(correct = 0) AS BIGINT) AS incorrect_count,
         CAST(count_if(correct = 1) AS BIGINT) AS correct_count
  FROM predictions {where} {by}),
a AS (
  SELECT *, CASE WHEN correct_count + incorrect_count > 0
            THEN CAST(correct_count AS DOUBLE) / (correct_count + incorrect_count) * 100
            ELSE 0.0 END AS accuracy FROM c)
SELECT {keys}incorrect_count, correct_count, accuracy, {percent_sql('accuracy')} AS accuracy_text FROM a
"""


ACCURACY_LOW_SQL = _accuracy_sql("WHERE tier = 'low'")
ACCURACY_HIGH_SQL = _accuracy_sql("WHERE tier = 'high'")
ACCURACY_BY_OWNER_TIER_SQL = _accuracy_sql(group="owner_id, tier")

OUTCOME_COUNTS_SQL = """
SELECT tier, CAST(count_if(correct = 0) AS BIGINT) AS incorrect_count,
       CAST(count_if(correct = 1) AS BIGINT) AS correct_count
FROM predictions GROUP BY tier
"""

CONFUSION_MATRIX_SQL = """
SELECT tier, actual_sentiment AS actual, predicted_sentiment AS predicted, CAST(count(*) AS BIGINT) AS rows
FROM predictions
WHERE tier IS NOT NULL AND actual_sentiment IS NOT NULL AND predicted_sentiment IS NOT NULL
GROUP BY ALL
"""

COMPARE_TIERS_SQL = f"""
WITH p AS (SELECT tweet_id, tier, arg_max({label_sql('actual_sentiment')} = {label_sql('predicted_sentiment')}, id) AS ok
           FROM predictions WHERE tweet_id IS NOT NULL AND tier IN ('low', 'high') GROUP BY ALL),
b AS (SELECT l.ok AS low, h.ok AS high FROM p l JOIN p h USING (tweet_id) WHERE l.tier = 'low' AND h.tier = 'high'),
c AS (SELECT count(*) AS tweets, count_if(low AND high) AS both_right, count_if(low AND NOT high) AS only_low,
        count_if(high AND NOT low) AS only_high, count_if(NOT low AND NOT high) AS both_wrong FROM b)
SELECT *, CASE WHEN only_high + only_low > 0
               THEN (only_high - only_low) * (only_high - only_low) / (only_high + only_low) END FROM c
"""

CLASS_METRICS_SQL = f"""
WITH b AS (
  SELECT tier, {label_sql('actual_sentiment')} AS a, {label_sql('predicted_sentiment')} AS p
  FROM predictions
  WHERE tier IS NOT NULL AND actual_sentiment IS NOT NULL AND predicted_sentiment IS NOT NULL),
labels AS (SELECT tier, a AS label FROM b UNION SELECT tier, p FROM b),
m AS (
  SELECT l.tier, l.label,
    (SELECT count(*) FROM b WHERE b.tier = l.tier AND b.a = l.label AND b.p = l.label) AS tp,
    (SELECT count(*) FROM b WHERE b.tier = l.tier AND b.p = l.label) AS np,
    (SELECT count(*) FROM b WHERE b.tier = l.tier AND b.a = l.label) AS na
  FROM labels l),
r AS (
  SELECT tier, label, CAST(tp AS BIGINT) AS tp,
    CASE WHEN np > 0 THEN tp / np END AS precision,
    CASE WHEN na > 0 THEN tp / na END AS recall FROM m)
SELECT *, CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
               WHEN precision + recall = 0 THEN 0.0
               ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

AUDIT_CORRECT_FLAGS_SQL = """
WITH r AS (
  SELECT id, tier, correct AS stored,
    CASE WHEN actual_sentiment IS NULL OR predicted_sentiment IS NULL THEN NULL
         WHEN actual_sentiment = predicted_sentiment THEN 1 ELSE 0 END AS recomputed
  FROM predictions)
SELECT id, tier, stored, CAST(recomputed AS INTEGER) AS recomputed FROM r
WHERE stored IS DISTINCT FROM recomputed
"""
