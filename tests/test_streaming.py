"""Streaming jobs resume from their checkpoints and end equal to the batch jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from contrail.operators import summaries
from contrail.session import shared_root
from contrail.streaming import jobs as S
from contrail.streaming.io import committed_batches

from .conftest import normalise


def _split_source(spark, data_dir, table, parts, key):
    """A data folder whose ``table`` is a folder of ``parts`` files, added one by one."""
    root = f"{shared_root(spark)}/test-stream-{uuid.uuid4().hex[:8]}"
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    # later crawls land in earlier files, so rows arrive out of order
    pieces = df.withColumn("_p", F.pmod(F.xxhash64(key), F.lit(parts)))
    return root, [pieces.where(F.col("_p") == i).drop("_p") for i in range(parts)]


def _add(piece, root, table, i):
    piece.write.mode("overwrite").parquet(f"{root}/{table}.parquet/part={i}")


def test_airline_counts_resume_without_double_counting(spark, sf001):
    root, pieces = _split_source(spark, sf001, "tweets", 3, "retweet_count")
    work = f"{root}/work"
    _add(pieces[0], root, "tweets", 0)
    first = S.stream_airline_counts(spark, root, work_dir=work)
    assert first.count() > 0
    _add(pieces[1], root, "tweets", 1)
    _add(pieces[0], root, "tweets", 9)  # the same rows delivered again
    S.stream_airline_counts(spark, root, work_dir=work, files_per_batch=1)
    _add(pieces[2], root, "tweets", 2)
    final = S.stream_airline_counts(spark, root, work_dir=work)
    batch = summaries.airline_counts(spark.read.parquet(f"{sf001}/tweets.parquet"))
    assert normalise(final.collect()) == normalise(batch.collect())


def test_top_reasons_and_country_counts_match_batch(spark, sf001):
    root, pieces = _split_source(spark, sf001, "tweets", 2, "retweet_count")
    for i, p in enumerate(pieces):
        _add(p, root, "tweets", i)
    got = S.stream_top_reasons(spark, root, files_per_batch=1)
    want = summaries.top_reasons(spark.read.parquet(f"{sf001}/tweets.parquet"))
    assert normalise(got.collect()) == normalise(want.collect())
    jroot, jpieces = _split_source(spark, sf001, "judgments", 2, "worker_id")
    for i, p in enumerate(jpieces + jpieces[:1]):
        _add(p, jroot, "judgments", i)
    got = S.stream_country_counts(spark, jroot, files_per_batch=1)
    want = summaries.country_counts(spark.read.parquet(f"{sf001}/judgments.parquet")).drop("position")
    assert normalise(got.collect()) == normalise(want.collect())


def test_dedupe_sink_writes_each_judgment_once_across_restarts(spark, sf001):
    root, pieces = _split_source(spark, sf001, "judgments", 2, "worker_id")
    work = f"{root}/work"
    _add(pieces[0], root, "judgments", 0)
    S.stream_dedupe_judgments(spark, root, work_dir=work)
    _add(pieces[1], root, "judgments", 1)
    _add(pieces[0], root, "judgments", 2)
    out = S.stream_dedupe_judgments(spark, root, work_dir=work)
    distinct = spark.read.parquet(f"{sf001}/judgments.parquet").select("judgment_id").distinct().count()
    assert out.count() == distinct == out.select("judgment_id").distinct().count()


def test_only_new_and_waiting_judgments_are_judged_again(spark, sf001):
    root, tweet_parts = _split_source(spark, sf001, "tweets", 2, "tweet_id")
    _, judgment_parts = _split_source(spark, sf001, "judgments", 2, "worker_id")
    work = f"{root}/work"
    _add(tweet_parts[0], root, "tweets", 0)
    _add(judgment_parts[0], root, "judgments", 0)
    waiting = S.stream_quarantine_judgments(spark, root, work_dir=work).where("problem = 'unknown_tweet'").count()
    assert waiting > 0
    _add(tweet_parts[1], root, "tweets", 1)
    _add(judgment_parts[1], root, "judgments", 1)
    _add(judgment_parts[0], root, "judgments", 2)  # delivered again
    S.stream_quarantine_judgments(spark, root, work_dir=work)
    new = judgment_parts[1].select("judgment_id").join(judgment_parts[0], "judgment_id", "left_anti").distinct().count()
    _, second = sorted(committed_batches(spark, f"{work}/settled").items())
    written = spark.read.parquet(second[1])
    assert written.count() == waiting + new
    S.stream_quarantine_judgments(spark, root, work_dir=work)
    everything = spark.read.parquet(f"{sf001}/judgments.parquet").select("judgment_id").distinct().count()
    clean, failed, unknown = (S.settled_judgments(spark, work, written.drop("outcome").schema, outcome)
                              for outcome in ("clean", "quarantine", "waiting"))
    settled = clean.unionByName(failed).unionByName(unknown)
    assert settled.count() == settled.select("judgment_id").distinct().count() == everything
