"""Task 5: learn sentiment (or complaint reason) from tweet text and score it.

Held-out tweets are those whose id is divisible by five; the rest train the
model on text alone.  Predictions are stored with ids and an owner like any
loaded predictions table, and accuracy is reported on the held-out rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.text import is_blank, norm_label, strip
from contrail.operators import models
from contrail.operators.dedupe import current_tweets
from contrail.operators.evaluation import accuracy
from contrail.operators.ids import number_rows
from contrail.plans.loading import DEFAULT_OWNER, owner_id
from contrail.session import ensure_checkpoint_dir, run_folder
from contrail.sources.store import ResultStore
from contrail.sources.tables import read_table

SENTIMENTS = ("negative", "neutral", "positive")


@dataclass
class PredictionRun:
    predictions: DataFrame  # tweet_id, text, actual_sentiment, predicted_sentiment, correct
    stored: DataFrame       # id, user_id, ... as stored
    accuracy: DataFrame     # one row


def _kept(df: DataFrame) -> DataFrame:
    """Computed once: fitting and numbering read their input several times."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def labelled_tweets(tweets: DataFrame) -> DataFrame:
    """Current tweets with a sentiment label and text."""
    current = current_tweets(tweets, ["tweet_id", "crawled_at", "text", "airline_sentiment"])
    return (current.select("tweet_id", "text", norm_label("airline_sentiment").alias("label"))
            .where(F.col("label").isin(*SENTIMENTS) & F.col("text").isNotNull()))


def sentiment_predictions(tweets: DataFrame, spec: models.TextModel = models.DEFAULT) -> DataFrame:
    rows = _kept(labelled_tweets(tweets))
    model = models.fit(rows.where(~models.held_out()), spec)
    scored = models.predict(model, rows.where(models.held_out()), out="predicted_sentiment")
    return scored.select(
        "tweet_id", "text", F.col("label").alias("actual_sentiment"), "predicted_sentiment",
        (F.col("label") == F.col("predicted_sentiment")).cast("int").alias("correct"))


def store_predictions(spark: SparkSession, predictions: DataFrame, owners: DataFrame,
                      store: ResultStore, table: str = "predictions_model") -> DataFrame:
    """Append predictions to ``table`` with ids after the largest stored id and the default owner."""
    user = owner_id(store, owners, DEFAULT_OWNER)
    after = store.largest_id(table)
    rows = number_rows(_kept(predictions), ["tweet_id"], start=after + 1).select(
        "id", F.lit(user).cast("long").alias("user_id"), "tweet_id", "text",
        "actual_sentiment", "predicted_sentiment", "correct")
    store.append(table, rows)
    return store.read(table)


def run_sentiment(spark: SparkSession, data_dir: str, spec: models.TextModel = models.DEFAULT,
                  store_root: str | None = None, table: str = "predictions_model") -> PredictionRun:
    store = ResultStore(spark, store_root or run_folder(spark, "store"))
    predictions = sentiment_predictions(read_table(spark, data_dir, "tweets"), spec)
    stored = store_predictions(spark, predictions, read_table(spark, data_dir, "owners"), store, table)
    held = stored.select("tweet_id", "text", "actual_sentiment", "predicted_sentiment", "correct")
    store.replace(f"{table}_accuracy", accuracy(stored).select(F.lit(spec.name).alias("model"), "*"))
    return PredictionRun(held, stored, store.read(f"{table}_accuracy"))


def predict_sentiment(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Held-out tweets with predicted sentiment and the correct flag; stored with ids."""
    return run_sentiment(spark, data_dir, store_root=store_root).predictions


def predict_sentiment_tiers(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Two prediction runs: 'low' (Naive Bayes on words) and 'high' (logistic
    regression on TF-IDF of words and word pairs), stored as predictions_low and
    predictions_high."""
    root = store_root or run_folder(spark, "store")
    out = None
    for spec, table in ((models.LOW, "predictions_low"), (models.HIGH, "predictions_high")):
        run = run_sentiment(spark, data_dir, spec, root, table)
        part = run.predictions.select(F.lit(spec.name).alias("tier"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def negative_reason_rows(tweets: DataFrame) -> DataFrame:
    current = current_tweets(
        tweets, ["tweet_id", "crawled_at", "text", "airline_sentiment", "negative_reason"])
    return (current
            .where((norm_label("airline_sentiment") == "negative") & ~is_blank("negative_reason")
                   & F.col("text").isNotNull())
            .select("tweet_id", "text", strip("negative_reason").alias("label")))


def predict_negative_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out negative tweets with the complaint reason predicted from text."""
    rows = _kept(negative_reason_rows(read_table(spark, data_dir, "tweets")))
    model = models.fit(rows.where(~models.held_out()), models.DEFAULT)
    scored = models.predict(model, rows.where(models.held_out()), out="predicted_reason")
    return scored.select("tweet_id", F.col("label").alias("actual_reason"), "predicted_reason")
