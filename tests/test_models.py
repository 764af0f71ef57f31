"""Classifier quality on held-out tweets."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.plans import models as M


def _share(df, actual, predicted):
    row = df.agg(F.avg((F.col(actual) == F.col(predicted)).cast("double")), F.count("*")).first()
    top = df.groupBy(actual).count().agg(F.max("count")).first()[0]
    return row[0], top / row[1]


def test_predict_sentiment_quality(spark, sf001):
    out = M.predict_sentiment(spark, sf001)
    acc, majority = _share(out, "actual_sentiment", "predicted_sentiment")
    assert acc >= 0.70 and acc > majority
    assert out.where(F.pmod("tweet_id", F.lit(5)) != 0).count() == 0
    flags = out.where(F.col("correct") != (F.col("actual_sentiment") == F.col("predicted_sentiment")).cast("int"))
    assert flags.count() == 0


def test_predict_negative_reason_quality(spark, sf001):
    out = M.predict_negative_reason(spark, sf001)
    acc, majority = _share(out, "actual_reason", "predicted_reason")
    assert acc >= 0.5 and acc > majority
