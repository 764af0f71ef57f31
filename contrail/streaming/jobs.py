"""Incremental versions of the feedback jobs on Structured Streaming.

Each job reads its tables as streams, processes whatever has arrived, and
returns the current result.  Called again with the same ``work_dir`` it
resumes from its checkpoints, so no row is counted twice and none is skipped.

* Judgments and predictions are de-duplicated by id in streaming state (no
  watermark: a copy may arrive any time later) and then aggregated; results
  are small (one row per country, channel, hour or tier) and are written whole
  per batch.
* Tweets count with the values of their latest crawl.  A streaming
  aggregation keyed by tweet_id tells for every tweet that a batch touches which
  group it counted in before and which it counts in now; a refresh adds these
  changes to the stored counts and reads no earlier tweets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.sql import strip_sql
from contrail.functions.text import is_blank, norm_label, strip
from contrail.operators import crowd
from contrail.operators.evaluation import accuracy_value
from contrail.operators.summaries import country_code
from contrail.session import run_folder
from contrail.sources.tables import table_path
from contrail.sources.store import ResultStore
from contrail.streaming.io import (
    all_batches, appended, batch_folder_writer, batch_ids, latest_batch, run_until_caught_up, stream_table,
    write_batch,
)

CHANGES = "g1 string, g2 string, change long"
REFRESHES = 1_000_000  # numbers kept for refreshes between two batches of judgments

# Reference SQL (DuckDB) of the final results once every row has arrived.
STREAM_COUNTRY_COUNTS_SQL = f"""
SELECT upper({strip_sql('country')}) AS country, CAST(count(DISTINCT judgment_id) AS BIGINT) AS count
FROM judgments WHERE country IS NOT NULL GROUP BY 1 HAVING country <> ''
"""

STREAM_CHANNEL_TRUST_MOMENTS_SQL = """
WITH j AS (SELECT DISTINCT judgment_id, channel, trust FROM judgments
           WHERE channel IS NOT NULL AND trust IS NOT NULL AND trust >= 0 AND trust <= 1)
SELECT channel, CAST(count(*) AS BIGINT) AS sample_size, avg(trust) AS mean, stddev_pop(trust) AS stddev,
       min(trust) AS min, max(trust) AS max
FROM j GROUP BY channel
"""

STREAM_HOURLY_CHANNEL_SQL = """
WITH j AS (SELECT DISTINCT judgment_id, channel, created_at FROM judgments
           WHERE channel IS NOT NULL AND created_at IS NOT NULL)
SELECT date_trunc('hour', created_at) AS window_start, channel, CAST(count(*) AS BIGINT) AS judgments
FROM j GROUP BY ALL
"""

STREAM_PREDICTION_ACCURACY_SQL = """
WITH c AS (SELECT tier, CAST(count_if(correct = 0) AS BIGINT) AS incorrect_count,
                  CAST(count_if(correct = 1) AS BIGINT) AS correct_count FROM predictions GROUP BY tier)
SELECT *, CASE WHEN correct_count + incorrect_count > 0
               THEN CAST(correct_count AS DOUBLE) / (correct_count + incorrect_count) * 100
               ELSE 0.0 END AS accuracy FROM c
"""


def _work(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return (work_dir or run_folder(spark, name)).rstrip("/")


def group_changes(stream: DataFrame, key: str, version: str, g1: Column, g2: Column | None = None) -> DataFrame:
    """Streaming aggregation: (before, after) group of every key that a batch touches.

    A key belongs to the group of its newest version.  The state holds the few
    versions of a key with the time of the batch that brought each, so what
    counted before this batch is known and can be taken back.
    """
    group = F.struct(g1.cast("string").alias("g1"), (g2 if g2 is not None else F.lit(None)).cast("string").alias("g2"))
    seen = F.struct(F.col(version).alias("version"), F.current_timestamp().alias("arrived"), group.alias("group"))
    versions = stream.select(key, seen.alias("seen")).groupBy(key).agg(F.sort_array(F.collect_set("seen")).alias("seen"))
    now = F.array_max(F.transform("seen", lambda v: v["arrived"]))
    earlier = F.filter("seen", lambda v: v["arrived"] < now)
    return versions.select(F.try_element_at(earlier, F.lit(-1))["group"].alias("before"),
                           F.element_at("seen", -1)["group"].alias("after"))


def _run_changes(changes: DataFrame, work: str) -> None:
    """Write by how much each batch changes the count of each group."""
    sink = batch_folder_writer(f"{work}/changes")

    def write(df: DataFrame, batch_id: int) -> None:
        moves = df.where(~F.col("before").eqNullSafe(F.col("after"))).select(F.explode(F.array(
            F.struct(F.col("before.g1").alias("g1"), F.col("before.g2").alias("g2"), F.lit(-1).alias("change")),
            F.struct(F.col("after.g1").alias("g1"), F.col("after.g2").alias("g2"), F.lit(1).alias("change")))).alias("m"))
        sink(moves.select("m.*").where("g1 is not null").groupBy("g1", "g2")
             .agg(F.sum("change").cast("long").alias("change")), batch_id)

    run_until_caught_up(changes.writeStream.outputMode("update").foreachBatch(write)
                        .option("checkpointLocation", f"{work}/checkpoints/changes"))


def _group_counts(spark: SparkSession, work: str) -> DataFrame:
    """Stored counts with the changes of the batches since; both are kept for the next refresh."""
    store = ResultStore(spark, f"{work}/counts")
    newest = max(batch_ids(spark, f"{work}/changes"), default=-1)
    counted = -1
    changes = all_batches(spark, f"{work}/changes", CHANGES)
    if store.exists("totals"):
        totals = store.read("totals")
        counted = totals.agg(F.max("batch_id")).first()[0]
        since = all_batches(spark, f"{work}/changes", CHANGES, above=counted)
        changes = totals.where("g1 is not null").select("g1", "g2", F.col("count").alias("change")).unionByName(since)
    if newest > counted:
        # a row without a group keeps the batch number when nothing is counted
        mark = spark.createDataFrame([(None, None, 0)], CHANGES)
        store.replace("totals", changes.unionByName(mark).groupBy("g1", "g2").agg(F.sum("change").alias("count"))
                      .withColumn("batch_id", F.lit(newest).cast("long")))
    elif not store.exists("totals"):
        return spark.createDataFrame([], "g1 string, g2 string, count long")
    return store.read("totals").where("g1 is not null and count > 0").select("g1", "g2", "count")


def stream_airline_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Distinct tweets per airline of their latest crawl, kept current over a stream."""
    work = _work(spark, work_dir, "stream-airline-counts")
    tweets = stream_table(spark, table_path(data_dir, "tweets"), files_per_batch=files_per_batch)
    _run_changes(group_changes(tweets, "tweet_id", "crawled_at", F.col("airline")), work)
    return _group_counts(spark, work).select(F.col("g1").alias("airline"), F.col("count").cast("long"))


def stream_top_reasons(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       files_per_batch: int | None = None, k: int = 5) -> DataFrame:
    """The top ``k`` complaint reasons per airline, kept current over a stream of tweets."""
    work = _work(spark, work_dir, "stream-top-reasons")
    tweets = stream_table(spark, table_path(data_dir, "tweets"), files_per_batch=files_per_batch)
    counted = ((norm_label("airline_sentiment") == "negative") & F.col("airline").isNotNull()
               & ~is_blank("negative_reason"))
    changes = group_changes(tweets, "tweet_id", "crawled_at",
                            F.when(counted, F.col("airline")), F.when(counted, strip("negative_reason")))
    _run_changes(changes, work)
    counts = _group_counts(spark, work).select(
        F.col("g1").alias("airline"), F.col("g2").alias("reason"), F.col("count").cast("long"))
    ranked = Window.partitionBy("airline").orderBy(F.desc("count"), F.asc("reason"))
    return counts.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def _unique_judgments(spark: SparkSession, data_dir: str, files_per_batch: int | None,
                      where: Column | None = None) -> DataFrame:
    """Judgments once per id.  Copies are identical, so ``where`` is applied
    before the de-duplication and only ids that pass are kept in state."""
    stream = stream_table(spark, table_path(data_dir, "judgments"), files_per_batch=files_per_batch)
    if where is not None:
        stream = stream.where(where)
    return stream.dropDuplicates(["judgment_id"])


def _run_complete(agg: DataFrame, work: str, name: str) -> None:
    run_until_caught_up(agg.writeStream.outputMode("complete")
                        .foreachBatch(batch_folder_writer(f"{work}/{name}"))
                        .option("checkpointLocation", f"{work}/checkpoints/{name}"))


def stream_country_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Distinct judgments per country code over a stream; late rows still count."""
    work = _work(spark, work_dir, "stream-country-counts")
    agg = (_unique_judgments(spark, data_dir, files_per_batch, where=country_code("country").isNotNull())
           .groupBy(country_code("country").alias("country")).agg(F.count("*").alias("count")))
    _run_complete(agg, work, "counts")
    return latest_batch(spark, f"{work}/counts", "country string, count long")


def stream_channel_trust_moments(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Running size, mean, population deviation, min and max of trust per channel."""
    work = _work(spark, work_dir, "stream-channel-trust")
    usable = (F.col("channel").isNotNull() & F.col("trust").isNotNull()
              & (F.col("trust") >= 0) & (F.col("trust") <= 1))
    agg = (_unique_judgments(spark, data_dir, files_per_batch, where=usable)
           .groupBy("channel").agg(
               F.count("*").alias("sample_size"), F.avg("trust").alias("mean"),
               F.stddev_pop("trust").alias("stddev"), F.min("trust").alias("min"),
               F.max("trust").alias("max")))
    _run_complete(agg, work, "moments")
    return latest_batch(spark, f"{work}/moments",
                        "channel string, sample_size long, mean double, stddev double, min double, max double")


def stream_hourly_channel_judgments(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                    files_per_batch: int | None = None) -> DataFrame:
    """Judgments per channel per UTC hour of submission; rows arriving days late still count."""
    work = _work(spark, work_dir, "stream-hourly-channel")
    agg = (_unique_judgments(spark, data_dir, files_per_batch,
                             where=F.col("channel").isNotNull() & F.col("created_at").isNotNull())
           .groupBy(F.window("created_at", "1 hour").alias("w"), "channel")
           .agg(F.count("*").alias("judgments"))
           .select(F.col("w.start").alias("window_start"), "channel", "judgments"))
    _run_complete(agg, work, "hourly")
    return latest_batch(spark, f"{work}/hourly", "window_start timestamp, channel string, judgments long")


def stream_prediction_accuracy(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Incorrect and correct counts and accuracy per tier over a stream of stored predictions."""
    work = _work(spark, work_dir, "stream-prediction-accuracy")
    agg = (stream_table(spark, table_path(data_dir, "predictions"), files_per_batch=files_per_batch)
           .groupBy("tier").agg(F.count_if(F.col("correct") == 0).alias("incorrect_count"),
                                F.count_if(F.col("correct") == 1).alias("correct_count")))
    _run_complete(agg, work, "outcomes")
    counts = latest_batch(spark, f"{work}/outcomes", "tier string, incorrect_count long, correct_count long")
    return counts.withColumn("accuracy", accuracy_value(F.col("correct_count"), F.col("incorrect_count")))


def stream_dedupe_judgments(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Each judgment passed on once into an append-only sink table."""
    work = _work(spark, work_dir, "stream-dedupe-judgments")
    stream = _unique_judgments(spark, data_dir, files_per_batch)
    run_until_caught_up(stream.writeStream.format("parquet").outputMode("append")
                        .option("path", f"{work}/judgments")
                        .option("checkpointLocation", f"{work}/checkpoints/judgments"))
    return appended(spark, f"{work}/judgments", stream.schema)


def settled_judgments(spark: SparkSession, work_dir: str, schema: T.StructType, outcome: str) -> DataFrame:
    """Judgments with the problems of their own that are ``clean``, in ``quarantine``, or ``waiting`` for their tweet.

    The first two only grow.  One that waits is written again by each refresh, so the newest tells which still do.
    """
    path = f"{work_dir}/settled"
    above = max(batch_ids(spark, path), default=0) - 1 if outcome == "waiting" else -1
    return all_batches(spark, path, schema, above=above, part=f"outcome={outcome}")


def _settle(spark: SparkSession, work: str, schema: T.StructType) -> None:
    """Judge what arrived since the last refresh and what still waited for its tweet.

    A refresh has the number of the newest batch of judgments that it looked at,
    with room for refreshes that only tweets brought about.  It is written in
    one job, so one that stops half way leaves nothing behind.
    """
    refresh = max(batch_ids(spark, f"{work}/settled"), default=-1)
    newest = max(batch_ids(spark, f"{work}/checked"), default=-1)
    arrived = all_batches(spark, f"{work}/checked", schema, above=refresh // REFRESHES if refresh >= 0 else -1)
    pending = settled_judgments(spark, work, schema, "waiting").unionByName(arrived)
    if pending.isEmpty():
        return
    known = appended(spark, f"{work}/known_tweets", "tweet_id long").distinct().withColumn("_known", F.lit(True))
    outcome = F.when(F.col("_known").isNull(), "waiting").when(F.size("problems") > 0, "quarantine").otherwise("clean")
    judged = pending.join(known, "tweet_id", "left").select(*schema.names, outcome.alias("outcome"))
    write_batch(judged, f"{work}/settled", max(refresh + 1, newest * REFRESHES), partition_by=["outcome"])


def stream_quarantine_judgments(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Judgment problems over two streams; an unknown tweet is one that never arrived.

    A judgment whose tweet has arrived is judged once, for good, and appended to
    the clean or the quarantine rows.  The others are kept waiting and count as
    having an unknown tweet until it comes.
    """
    work = _work(spark, work_dir, "stream-quarantine")
    tweets = stream_table(spark, table_path(data_dir, "tweets"), files_per_batch=files_per_batch)
    known = tweets.select("tweet_id").dropDuplicates(["tweet_id"])
    run_until_caught_up(known.writeStream.format("parquet").outputMode("append")
                        .option("path", f"{work}/known_tweets")
                        .option("checkpointLocation", f"{work}/checkpoints/known_tweets"))
    judged = _unique_judgments(spark, data_dir, files_per_batch)
    checked = judged.withColumn("problems", F.filter(crowd.row_problems(), lambda p: p.isNotNull()))
    run_until_caught_up(checked.writeStream.outputMode("append")
                        .foreachBatch(batch_folder_writer(f"{work}/checked"))
                        .option("checkpointLocation", f"{work}/checkpoints/checked_batches"))
    _settle(spark, work, checked.schema)
    waiting = settled_judgments(spark, work, checked.schema, "waiting") \
        .withColumn("problems", F.concat("problems", F.array(F.lit("unknown_tweet"))))
    return crowd.quarantine_rows(settled_judgments(spark, work, checked.schema, "quarantine").unionByName(waiting))


def stream_upload_loads(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Load uploaded files as they arrive, each kind into its stored table.

    Uploads and their lines stream into staging sinks, in any order and split
    at will.  Then only uploads that the stored ledger lacks, or that have more
    lines than it says, are parsed and appended; see ``contrail.plans.ledger``.
    Returns stored rows per kind.
    """
    from contrail.plans.ledger import load_arrivals
    from contrail.schemas import KINDS
    from contrail.sources.tables import read_table

    work = _work(spark, work_dir, "stream-upload-loads")
    staged = {}
    for name in ("upload_lines", "uploads"):
        stream = stream_table(spark, table_path(data_dir, name), files_per_batch=files_per_batch)
        run_until_caught_up(stream.writeStream.format("parquet").outputMode("append")
                            .option("path", f"{work}/{name}")
                            .option("checkpointLocation", f"{work}/checkpoints/{name}"))
        staged[name] = appended(spark, f"{work}/{name}", stream.schema)
    store = ResultStore(spark, f"{work}/store")
    load_arrivals(store, staged["uploads"].dropDuplicates(["upload_id"]), staged["upload_lines"],
                  read_table(spark, data_dir, "owners"))
    return reduce(DataFrame.unionByName, [
        store.read(spec.table, spec.schema).agg(F.count("*").alias("rows"))
        .select(F.lit(spec.kind).alias("kind"), "rows") for spec in KINDS.values()])
