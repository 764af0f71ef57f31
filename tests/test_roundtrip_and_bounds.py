"""Round trips through written files and error bounds of the approximate jobs."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import functions as F

from contrail.operators import summaries
from contrail.plans import tasks
from contrail.session import shared_root
from contrail.sources.uploads import field_rows, parse_lines, read_text_files

from .conftest import normalise


def test_published_files_read_back_to_the_same_values(spark, sf001):
    out = f"{shared_root(spark)}/test-export-{uuid.uuid4().hex[:8]}"
    lines = tasks.tsv_export(spark, sf001, out_dir=out)
    assert lines.where("file = 'task3' AND line_no = 1").first().line == "Country\tCount"
    assert lines.where("file = 'task1' AND line_no = 1").first().line == '"airline\tcount"'
    for name, key, query in (("Task_3.tsv", "country", summaries.country_counts(spark.read.parquet(f"{sf001}/judgments.parquet"))),
                             ("Task_1.tsv", "airline", summaries.airline_counts(spark.read.parquet(f"{sf001}/tweets.parquet")))):
        fields = field_rows(parse_lines(read_text_files(spark, f"{out}/{name}")))
        back = (fields.groupBy("line_no").pivot("name").agg(F.first("value"))
                .select(F.col(key.capitalize() if name == "Task_3.tsv" else key).alias(key),
                        F.col("Count" if name == "Task_3.tsv" else "count").cast("long").alias("count")))
        assert normalise(back.collect()) == normalise(query.select(key, "count").collect())


def test_export_refuses_tabs(spark):
    from contrail.sources.export import tsv_lines
    df = spark.createDataFrame([("a\tb", 1)], "airline string, count long")
    try:
        tsv_lines(df, ["airline", "count"], ["airline", "count"], ["airline"]).collect()
    except Exception as err:  # the job fails inside Spark
        assert "tab or line break" in str(err)
    else:
        raise AssertionError("a value with a tab was written")


def test_streamed_uploads_load_like_the_batch_jobs(spark, sf001):
    from contrail.plans import loading
    from contrail.streaming.jobs import stream_upload_loads
    got = {r.kind: r.rows for r in stream_upload_loads(spark, sf001).collect()}
    jobs = {"task1": loading.import_airline_counts, "task2": loading.import_airline_reasons,
            "task3": loading.import_country_counts, "task4": loading.import_channel_trust,
            "task5_low": loading.import_predictions_low, "task5_high": loading.import_predictions_high}
    assert got == {k: job(spark, sf001).count() for k, job in jobs.items()}


def test_published_file_loads_back_through_the_file_loader(spark, sf001):
    from contrail.plans.loading import import_files
    from contrail.sources.store import ResultStore
    out = f"{shared_root(spark)}/test-files-{uuid.uuid4().hex[:8]}"
    published = tasks.task3_country_counts(spark, sf001, out_dir=out)
    owners = spark.createDataFrame([(4, "default_user")], "owner_id long, username string")
    store = ResultStore(spark, f"{out}/store")
    result = import_files(spark, f"{out}/Task_3.tsv", "task3", owners, store)
    stored = result.stored.orderBy("id").collect()
    want = published.orderBy("position").collect()
    assert [(r.id, r.user_id, r.country, r["count"]) for r in stored] == [
        (i + 1, 4, w.country, w["count"]) for i, w in enumerate(want)]
