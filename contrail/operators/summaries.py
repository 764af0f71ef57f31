"""Tasks 1-4: the published summaries of tweets and crowd judgments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.sql import CURRENT_TWEETS_SQL, label_sql, strip_sql
from contrail.functions.text import is_blank, norm_label, strip
from contrail.operators.dedupe import current_tweets, unique_judgments
from contrail.operators.exact import score_statistics


def airline_counts(tweets: DataFrame) -> DataFrame:
    """Task 1: distinct tweets per airline, each tweet with its latest airline."""
    current = current_tweets(tweets, ["tweet_id", "crawled_at", "airline"])
    return (current.where(F.col("airline").isNotNull())
            .groupBy("airline").agg(F.count("*").alias("count")))


def negative_reasons(tweets: DataFrame) -> DataFrame:
    """Current negative tweets with an airline and a non-blank reason."""
    current = current_tweets(
        tweets, ["tweet_id", "crawled_at", "airline", "airline_sentiment", "negative_reason"])
    return (current
            .where((norm_label("airline_sentiment") == "negative")
                   & F.col("airline").isNotNull() & ~is_blank("negative_reason"))
            .select("tweet_id", "airline", strip("negative_reason").alias("reason")))


def reason_counts(tweets: DataFrame) -> DataFrame:
    """Negative tweets per airline and trimmed reason, every reason kept."""
    return (negative_reasons(tweets)
            .groupBy("airline", "reason").agg(F.count("*").alias("count")))


def top_reasons(tweets: DataFrame, k: int = 5) -> DataFrame:
    """Task 2: the ``k`` most frequent reasons per airline.

    Ranked by count descending then reason in code-point order.  The window
    runs over the per-(airline, reason) counts, never over raw tweets, and
    Spark applies the rank limit inside each partition before the shuffle.
    """
    ranked = Window.partitionBy("airline").orderBy(F.desc("count"), F.asc("reason"))
    return (reason_counts(tweets)
            .withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k))


def country_code(c: Column | str) -> Column:
    """Stored country code trimmed and upper-cased; null when blank."""
    code = F.upper(strip(c))
    return F.when(code != "", code)


def country_counts(judgments: DataFrame) -> DataFrame:
    """Task 3: distinct judgments per country code, with a gap-free rank.

    The rank runs over one row per country, a small bounded table.
    """
    counts = (judgments
              .select("judgment_id", country_code("country").alias("country"))
              .where(F.col("country").isNotNull())
              .groupBy("country").agg(F.count_distinct("judgment_id").alias("count")))
    order = Window.orderBy(F.desc("count"), F.asc("country"))
    return counts.withColumn("position", F.row_number().over(order))


def trusted_scores(judgments: DataFrame) -> DataFrame:
    """Judgments counted once with a channel and a trust score in [0, 1]."""
    return unique_judgments(
        judgments, ["judgment_id", "channel", "trust"],
        where=F.col("channel").isNotNull() & F.col("trust").isNotNull()
        & (F.col("trust") >= 0) & (F.col("trust") <= 1))


def channel_trust(judgments: DataFrame) -> DataFrame:
    """Task 4: mean, median, population deviation, size, min and max of trust per channel.

    All are worked out exactly, whatever decimals the scores have, and then
    rounded half-even to four.
    """
    stats = score_statistics(trusted_scores(judgments), "channel", "trust")
    return stats.select("channel", F.col("mean").alias("mean_trust_score"), F.col("median").alias("median_trust_score"),
                        F.col("deviation").alias("standard_deviation"), F.col("n").alias("sample_size"),
                        F.col("low").alias("min_score"), F.col("high").alias("max_score"))


def approx_channel_median(judgments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median trust per channel with an exact sample size.

    ``percentile_approx`` keeps a bounded sketch per channel, so it suits
    continuous scores where even distinct values are too many for the exact path.
    """
    return (trusted_scores(judgments).groupBy("channel").agg(
        F.count("*").alias("sample_size"),
        F.percentile_approx("trust", 0.5, accuracy).alias("approx_median")))



def sentiment_share(tweets: DataFrame) -> DataFrame:
    """Per airline: current tweets by published sentiment and the negative share."""
    current = current_tweets(tweets, ["tweet_id", "crawled_at", "airline", "airline_sentiment"])
    label = norm_label("airline_sentiment")
    return (current.where(F.col("airline").isNotNull() & label.isin("negative", "neutral", "positive"))
            .groupBy("airline").agg(
                F.count("*").alias("tweets"),
                F.count_if(label == "negative").alias("negative"),
                F.count_if(label == "neutral").alias("neutral"),
                F.count_if(label == "positive").alias("positive"))
            .withColumn("negative_share", F.col("negative") / F.col("tweets")))


def daily_complaints(tweets: DataFrame) -> DataFrame:
    """Current negative tweets per airline and UTC day of posting."""
    current = current_tweets(tweets, ["tweet_id", "crawled_at", "airline", "airline_sentiment", "created_at"])
    return (current.where(F.col("airline").isNotNull() & (norm_label("airline_sentiment") == "negative")
                          & F.col("created_at").isNotNull())
            # the UTC day from epoch seconds, whatever the session time zone
            .groupBy("airline", F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
                     .alias("day"))
            .agg(F.count("*").alias("complaints")))


def gold_agreement(tweets: DataFrame) -> DataFrame:
    """Per airline: current tweets with an expert label and the share agreeing with the published one."""
    current = current_tweets(tweets, ["tweet_id", "crawled_at", "airline", "airline_sentiment", "sentiment_gold"])
    agree = norm_label("sentiment_gold") == norm_label("airline_sentiment")
    return (current.where(F.col("airline").isNotNull() & F.col("sentiment_gold").isNotNull())
            .groupBy("airline")
            .agg(F.count("*").alias("gold_tweets"), F.count_if(agree).alias("agreeing"))
            .withColumn("agreement", F.col("agreeing") / F.col("gold_tweets")))

AIRLINE_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_TWEETS_SQL})
SELECT t.airline AS airline, CAST(count(*) AS BIGINT) AS count
FROM cur WHERE t.airline IS NOT NULL GROUP BY t.airline
"""

REASON_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_TWEETS_SQL}),
neg AS (
  SELECT t.airline AS airline, {strip_sql('t.reason')} AS reason FROM cur
  WHERE {label_sql('t.sentiment')} = 'negative' AND t.airline IS NOT NULL
    AND t.reason IS NOT NULL AND {strip_sql('t.reason')} <> '')
SELECT airline, reason, CAST(count(*) AS BIGINT) AS count FROM neg GROUP BY airline, reason
"""

TOP_REASONS_SQL = f"""
WITH counts AS ({REASON_COUNTS_SQL})
SELECT airline, reason, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY airline ORDER BY count DESC, reason ASC) AS rank
  FROM counts) WHERE rank <= 5
"""

COUNTRY_COUNTS_SQL = f"""
WITH c AS (
  SELECT judgment_id, upper({strip_sql('country')}) AS country FROM judgments
  WHERE country IS NOT NULL),
k AS (SELECT country, CAST(count(DISTINCT judgment_id) AS BIGINT) AS count
      FROM c WHERE country <> '' GROUP BY country)
SELECT country, count,
       CAST(row_number() OVER (ORDER BY count DESC, country ASC) AS INTEGER) AS position
FROM k
"""

CHANNEL_TRUST_SQL = """
WITH j AS (
  SELECT DISTINCT judgment_id, channel, trust FROM judgments
  WHERE channel IS NOT NULL AND trust IS NOT NULL AND trust >= 0 AND trust <= 1),
x AS (SELECT channel, CAST(round(trust * 10000) AS BIGINT) AS x FROM j),
s AS (
  SELECT channel, count(*) AS n, sum(x) AS sx, quantile_cont(x, 0.5) AS med,
         stddev_pop(x) AS sd, min(x) AS lo, max(x) AS hi
  FROM x GROUP BY channel)
SELECT channel,
  CAST(round_even(CAST(sx AS DOUBLE) / n, 0) / 10000 AS DECIMAL(10,4)) AS mean_trust_score,
  CAST(round_even(med, 0) / 10000 AS DECIMAL(10,4)) AS median_trust_score,
  CAST(round_even(sd, 0) / 10000 AS DECIMAL(10,4)) AS standard_deviation,
  CAST(n AS BIGINT) AS sample_size,
  CAST(lo / 10000 AS DECIMAL(10,4)) AS min_score,
  CAST(hi / 10000 AS DECIMAL(10,4)) AS max_score
FROM s
"""


_CURRENT_FULL_SQL = """
SELECT tweet_id, arg_max({'airline': airline, 'sentiment': airline_sentiment, 'gold': sentiment_gold,
                         'created_at': created_at}, crawled_at) AS t
FROM tweets GROUP BY tweet_id
"""

SENTIMENT_SHARE_SQL = f"""
WITH cur AS ({_CURRENT_FULL_SQL}),
l AS (SELECT t.airline AS airline, {label_sql('t.sentiment')} AS label FROM cur
      WHERE t.airline IS NOT NULL AND {label_sql('t.sentiment')} IN ('negative', 'neutral', 'positive'))
SELECT airline, CAST(count(*) AS BIGINT) AS tweets,
  CAST(count_if(label = 'negative') AS BIGINT) AS negative,
  CAST(count_if(label = 'neutral') AS BIGINT) AS neutral,
  CAST(count_if(label = 'positive') AS BIGINT) AS positive,
  count_if(label = 'negative') / count(*) AS negative_share
FROM l GROUP BY airline
"""

DAILY_COMPLAINTS_SQL = f"""
WITH cur AS ({_CURRENT_FULL_SQL})
SELECT t.airline AS airline, CAST(timezone('UTC', t.created_at) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS complaints
FROM cur WHERE t.airline IS NOT NULL AND {label_sql('t.sentiment')} = 'negative' AND t.created_at IS NOT NULL
GROUP BY ALL
"""

GOLD_AGREEMENT_SQL = f"""
WITH cur AS ({_CURRENT_FULL_SQL})
SELECT t.airline AS airline, CAST(count(*) AS BIGINT) AS gold_tweets,
  CAST(count_if({label_sql('t.gold')} = {label_sql('t.sentiment')}) AS BIGINT) AS agreeing,
  count_if({label_sql('t.gold')} = {label_sql('t.sentiment')}) / count(*) AS agreement
FROM cur WHERE t.airline IS NOT NULL AND t.gold IS NOT NULL GROUP BY t.airline
"""
