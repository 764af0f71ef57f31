"""What customers complain about, and how often the same one does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.sql import CURRENT_TWEETS_SQL, label_sql, strip_sql
from contrail.functions.text import is_blank, norm_label, strip
from contrail.operators.crowd import AGGREGATE_LABELS_SQL
from contrail.operators.dedupe import current_tweets
from contrail.session import ensure_checkpoint_dir

DAY_MICROS = 24 * 3600 * 10**6
MENTION = r"@[\p{L}\p{Nd}_]*"


def complaints(tweets: DataFrame, columns: list[str]) -> DataFrame:
    """Current tweets whose published sentiment is negative."""
    current = current_tweets(tweets, ["tweet_id", "crawled_at", "airline_sentiment", "negative_reason", *columns])
    return current.where(norm_label("airline_sentiment") == "negative")


def episodes(tweets: DataFrame) -> DataFrame:
    """Runs of an author's complaints to one airline, each at most 24 hours after the one before.

    Complaints of one day always belong together, so they are combined into one
    row before the shuffle; only days are then put in order, however many
    tweets an author wrote.
    """
    reason = F.when(~is_blank("negative_reason"),
                    F.struct("created_at", "tweet_id", strip("negative_reason").alias("reason")))
    posted = F.unix_micros("created_at")
    day = posted - F.pmod(posted, F.lit(DAY_MICROS))
    days = complaints(tweets, ["author", "airline", "created_at"]).groupBy("author", "airline", day.alias("day")).agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
        F.count("*").alias("n"), F.min(reason).alias("why"))
    in_order = Window.partitionBy("author", "airline").orderBy("day")
    gap = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(in_order))
    numbered = days.withColumn("starts", F.coalesce((gap > DAY_MICROS).cast("int"), F.lit(1))) \
        .withColumn("episode", F.sum("starts").over(in_order))
    return numbered.groupBy("author", "airline", "episode").agg(
        F.min("first_at").alias("started_at"), F.max("last_at").alias("ended_at"),
        F.sum("n").alias("tweets"), F.min("why")["reason"].alias("reason")).drop("episode")


def keywords(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that best set each complaint reason apart (log-likelihood ratio).

    Each tweet also counts once for the empty word, which gives the number of
    tweets per reason from the same aggregation.
    """
    words = F.regexp_extract_all(F.regexp_replace(F.lower("text"), MENTION, ""), F.lit(r"\p{L}+"), F.lit(0))
    rows = complaints(tweets, ["text"]).where(~is_blank("negative_reason")).select(
        strip("negative_reason").alias("reason"),
        F.explode(F.array_union(F.array(F.lit("")), F.coalesce(words, F.array().cast("array<string>")))).alias("word"))
    ensure_checkpoint_dir(tweets.sparkSession)
    counts = rows.groupBy("reason", "word").agg(F.count("*").alias("a")).checkpoint()
    # one row per reason
    sizes = counts.where("word = ''").select("reason", F.col("a").alias("n"), F.sum("a").over(
        Window.partitionBy("word")).alias("all"))
    table = counts.where("word <> ''").withColumn("holding", F.sum("a").over(Window.partitionBy("word"))) \
        .join(sizes, "reason").withColumns({"b": F.col("holding") - F.col("a"), "m": F.col("all") - F.col("n")})

    def cell(observed: str, row: str, column: str) -> Column:
        o, expected = F.expr(observed), F.expr(f"double({row}) * ({column}) / `all`")
        return F.when(o > 0, o * F.log(o / expected)).otherwise(0.0)

    score = 2 * (cell("a", "n", "holding") + cell("b", "m", "holding")
                 + cell("n - a", "n", "`all` - holding") + cell("m - b", "m", "`all` - holding"))
    best = Window.partitionBy("reason").orderBy(F.desc("score"), "word")
    return table.where("a * m > b * n").withColumn("score", score) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("reason", "rank", "word", F.col("a").alias("tweets"), "score")


def surges(tweets: DataFrame) -> DataFrame:
    """Complaints per airline and UTC hour, beside the airline's usual number in the 24 hours before.

    An hour is a surge if it has at least five complaints and lies more than
    three times the square root of the usual number above it, as chance rarely
    does.  Without a full day before it an hour has no usual number.
    """
    hour = F.floor(F.unix_seconds("created_at") / 3600)
    reason = F.when(~is_blank("negative_reason"), strip("negative_reason"))
    counts = complaints(tweets, ["airline", "created_at"]).groupBy("airline", hour.alias("h"), reason.alias("why")) \
        .agg(F.count("*").alias("n"))
    hours = counts.groupBy("airline", "h").agg(
        F.sum("n").alias("complaints"),
        F.min(F.when(F.col("why").isNotNull(), F.struct((-F.col("n")).alias("n"), "why")))["why"].alias("reason"))
    by_hour = Window.partitionBy("airline").orderBy("h")
    first = F.min("h").over(by_hour.rangeBetween(Window.unboundedPreceding, 0))
    before = F.coalesce(F.sum("complaints").over(by_hour.rangeBetween(-24, -1)), F.lit(0))
    known = hours.withColumn("usual", F.when(F.col("h") - first >= 24, before / 24))
    surge = (F.col("complaints") >= 5) & (F.col("complaints") - F.col("usual") > 3 * F.sqrt("usual"))
    return known.select("airline", F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "complaints", "usual",
                        F.coalesce(surge, F.lit(False)).alias("surge"), "reason")


def top_reasons_relabelled(tweets: DataFrame, labels: DataFrame, k: int = 5) -> DataFrame:
    """The leading complaint reasons per airline as published and by other ``labels`` (tweet_id, sentiment, reason).

    A tweet without a label keeps its published one.  Each tweet is counted for
    both sides in one aggregation; a reason stays if it leads on either.
    """
    current = current_tweets(tweets, ["tweet_id", "crawled_at", "airline", "airline_sentiment", "negative_reason"])
    other = labels.select("tweet_id", F.struct("sentiment", "reason").alias("label"))
    published = F.struct(F.col("airline_sentiment").alias("sentiment"), F.col("negative_reason").alias("reason"))
    sides = current.where("airline is not null").join(other, "tweet_id", "left").select("airline", F.explode(F.array(
        F.struct(F.lit(True).alias("published"), published.alias("label")),
        F.struct(F.lit(False).alias("published"), F.coalesce("label", published).alias("label")))).alias("side"))
    counts = sides.select("airline", "side.published", "side.label.*") \
        .where((norm_label("sentiment") == "negative") & ~is_blank("reason")) \
        .groupBy("airline", strip("reason").alias("reason")).agg(
            F.count_if("published").alias("published_count"), F.count_if(~F.col("published")).alias("crowd_count"))

    def rank(count: str) -> Column:
        place = F.row_number().over(Window.partitionBy("airline").orderBy(F.desc(count), "reason"))
        return F.when((F.col(count) > 0) & (place <= k), place)

    ranked = counts.withColumns({"published_rank": rank("published_count"), "crowd_rank": rank("crowd_count")})
    return ranked.where("published_rank is not null or crowd_rank is not null").select(
        "airline", "reason", "published_rank", "published_count", "crowd_rank", "crowd_count")


_COMPLAINTS_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY crawled_at DESC) AS rn FROM tweets)
WHERE rn = 1 AND {label_sql('airline_sentiment')} = 'negative'
"""

EPISODES_SQL = f"""
WITH c AS (SELECT *, nullif({strip_sql('negative_reason')}, '') AS why FROM ({_COMPLAINTS_SQL})),
g AS (SELECT *, created_at - lag(created_at) OVER w AS gap FROM c
      WINDOW w AS (PARTITION BY author, airline ORDER BY created_at, tweet_id)),
e AS (SELECT *, count_if(gap IS NULL OR gap > INTERVAL 24 HOURS) OVER (
        PARTITION BY author, airline ORDER BY created_at, tweet_id) AS episode FROM g)
SELECT author, airline, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS tweets,
       first(why ORDER BY created_at, tweet_id) FILTER (why IS NOT NULL) AS reason
FROM e GROUP BY author, airline, episode
"""

KEYWORDS_SQL = f"""
WITH c AS (SELECT tweet_id, {strip_sql('negative_reason')} AS reason,
             regexp_replace(lower(text), '@[\\p{{L}}\\p{{Nd}}_]*', '', 'g') AS body
           FROM ({_COMPLAINTS_SQL}) WHERE {strip_sql('negative_reason')} <> ''),
n AS (SELECT reason, count(*) AS n, (SELECT count(*) FROM c) - count(*) AS m FROM c GROUP BY reason),
w AS (SELECT reason, unnest(list_distinct(regexp_extract_all(body, '\\p{{L}}+'))) AS word FROM c),
a AS (SELECT reason, word, count(*) AS a FROM w GROUP BY ALL),
t AS (SELECT *, sum(a) OVER (PARTITION BY word) - a AS b FROM a JOIN n USING (reason)),
o AS (SELECT reason, word, a, unnest([
        {{'o': a, 'e': n * (a + b) / (n + m)}}, {{'o': b, 'e': m * (a + b) / (n + m)}},
        {{'o': n - a, 'e': n * (n + m - a - b) / (n + m)}}, {{'o': m - b, 'e': m * (n + m - a - b) / (n + m)}}]) AS c
      FROM t WHERE a * m > b * n),
s AS (SELECT reason, word, a, 2 * sum(CASE WHEN c.o > 0 THEN c.o * ln(c.o / c.e) ELSE 0 END) AS score
      FROM o GROUP BY ALL)
SELECT reason, row_number() OVER (PARTITION BY reason ORDER BY round(score, 9) DESC, word) AS rank, word, a, score
FROM s QUALIFY rank <= 10
"""

SURGES_SQL = f"""
WITH c AS (SELECT *, date_trunc('hour', created_at) AS hour, nullif({strip_sql('negative_reason')}, '') AS why
           FROM ({_COMPLAINTS_SQL})),
h AS (SELECT airline, hour, count(*) AS complaints FROM c GROUP BY ALL),
r AS (SELECT airline, hour, why FROM c WHERE why IS NOT NULL GROUP BY airline, hour, why
      QUALIFY row_number() OVER (PARTITION BY airline, hour ORDER BY count(*) DESC, why) = 1),
u AS (SELECT h.airline, h.hour, h.complaints,
        CASE WHEN h.hour - INTERVAL 24 HOURS >= (SELECT min(hour) FROM h AS f WHERE f.airline = h.airline)
             THEN (SELECT coalesce(sum(complaints), 0) FROM h AS b WHERE b.airline = h.airline
                   AND b.hour < h.hour AND b.hour >= h.hour - INTERVAL 24 HOURS) / 24 END AS usual FROM h)
SELECT u.airline, u.hour, CAST(complaints AS BIGINT) AS complaints, CAST(usual AS DOUBLE) AS usual,
       coalesce(complaints >= 5 AND complaints - usual > 3 * sqrt(usual), false) AS surge, r.why AS reason
FROM u LEFT JOIN r ON r.airline = u.airline AND r.hour = u.hour
"""

TOP_REASONS_BY_CROWD_SQL = f"""
WITH cur AS ({CURRENT_TWEETS_SQL}), labels AS ({AGGREGATE_LABELS_SQL}),
t AS (SELECT cur.t.airline AS airline, {label_sql('cur.t.sentiment')} AS s1, {strip_sql('cur.t.reason')} AS r1,
        CASE WHEN l.tweet_id IS NULL THEN {label_sql('cur.t.sentiment')} ELSE l.sentiment END AS s2,
        CASE WHEN l.tweet_id IS NULL THEN {strip_sql('cur.t.reason')} ELSE {strip_sql('l.reason')} END AS r2
      FROM cur LEFT JOIN labels l ON l.tweet_id = cur.tweet_id WHERE cur.t.airline IS NOT NULL),
p AS (SELECT airline, r1 AS reason, count(*) AS n, row_number() OVER (PARTITION BY airline ORDER BY count(*) DESC, r1) AS k
      FROM t WHERE s1 = 'negative' AND r1 <> '' GROUP BY airline, r1),
c AS (SELECT airline, r2 AS reason, count(*) AS n, row_number() OVER (PARTITION BY airline ORDER BY count(*) DESC, r2) AS k
      FROM t WHERE s2 = 'negative' AND r2 <> '' GROUP BY airline, r2)
SELECT airline, reason, CAST(CASE WHEN p.k <= 5 THEN p.k END AS INTEGER) AS published_rank, coalesce(p.n, 0) AS published_count,
       CAST(CASE WHEN c.k <= 5 THEN c.k END AS INTEGER) AS crowd_rank, coalesce(c.n, 0) AS crowd_count
FROM p FULL JOIN c USING (airline, reason) WHERE p.k <= 5 OR c.k <= 5
"""
