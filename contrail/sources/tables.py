"""Reading the raw and stored feedback tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDBACK_TABLES = (
    "tweets", "judgments", "owners", "predictions", "uploads", "upload_lines",
    "corrections",
)

PREDICTION_COLUMNS = (
    "id", "owner_id", "tier", "tweet_id", "text", "actual_sentiment",
    "predicted_sentiment", "correct", "loaded_at",
)

JUDGMENT_COLUMNS = (
    "judgment_id", "tweet_id", "worker_id", "channel", "trust", "country", "region",
    "city", "golden", "tainted", "sentiment", "negative_reason", "started_at",
    "created_at",
)

TWEET_COLUMNS = (
    "tweet_id", "airline", "airline_sentiment", "sentiment_confidence",
    "negative_reason", "reason_confidence", "sentiment_gold", "author",
    "retweet_count", "text", "coord", "created_at", "location", "timezone",
    "crawled_at",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
