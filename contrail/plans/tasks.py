"""Tasks 1-4 on the raw tables, each publishing its result file.

Every job computes its summary once (checkpointed to shared storage), writes
the published tab-separated file from it and returns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import complaints, crowd, summaries
from contrail.session import ensure_checkpoint_dir, run_folder
from contrail.sources.export import tsv_lines, write_lines
from contrail.sources.tables import read_table

CHANNEL_TRUST_HEADER = ("Channel", "Mean_Trust_Score", "Median_Trust_Score", "Standard_Deviation",
                        "Sample_Size", "Min_Score", "Max_Score")
CHANNEL_TRUST_COLUMNS = ("channel", "mean_trust_score", "median_trust_score", "standard_deviation",
                         "sample_size", "min_score", "max_score")


def _materialise(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def airline_counts_file(counts: DataFrame) -> DataFrame:
    """Task 1 file: line-quoted, header ``airline count``, airlines in code-point order."""
    return tsv_lines(counts, ["airline", "count"], ["airline", "count"], ["airline"], line_quoted=True)


def top_reasons_file(top: DataFrame) -> DataFrame:
    """Task 2 file: line-quoted, header ``Airline Reason Count``; each airline's
    lines in ascending count (airlines in code-point order)."""
    return tsv_lines(top, ["airline", "reason", "count"], ["Airline", "Reason", "Count"],
                     ["airline", F.desc("rank")], line_quoted=True)


def country_counts_file(counts: DataFrame) -> DataFrame:
    """Task 3 file: plain, header ``Country Count``, in position order."""
    return tsv_lines(counts, ["country", "count"], ["Country", "Count"], ["position"])


def channel_trust_file(stats: DataFrame) -> DataFrame:
    """Task 4 file: plain, seven columns, channels in code-point order."""
    return tsv_lines(stats, list(CHANNEL_TRUST_COLUMNS), list(CHANNEL_TRUST_HEADER), ["channel"])


def task1_airline_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count tweets per airline and publish ``Task_1.tsv``."""
    counts = _materialise(summaries.airline_counts(read_table(spark, data_dir, "tweets")))
    write_lines(airline_counts_file(counts), f"{out_dir or run_folder(spark, 'task1')}/Task_1.tsv")
    return counts


def task2_top_reasons(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five leading complaint reasons per airline; publishes ``Task_2.tsv``."""
    top = _materialise(summaries.top_reasons(read_table(spark, data_dir, "tweets")))
    write_lines(top_reasons_file(top), f"{out_dir or run_folder(spark, 'task2')}/Task_2.tsv")
    return top


def top_reasons_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship summary alone, without publishing a file."""
    return summaries.top_reasons(read_table(spark, data_dir, "tweets"))


def task3_country_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judgments per worker country, ranked; publishes ``Task_3.tsv``."""
    counts = _materialise(summaries.country_counts(read_table(spark, data_dir, "judgments")))
    write_lines(country_counts_file(counts), f"{out_dir or run_folder(spark, 'task3')}/Task_3.tsv")
    return counts


def task4_channel_trust(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trust statistics per crowd channel; publishes ``Task4.tsv``."""
    stats = _materialise(summaries.channel_trust(read_table(spark, data_dir, "judgments")))
    write_lines(channel_trust_file(stats), f"{out_dir or run_folder(spark, 'task4')}/Task4.tsv")
    return stats


def reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative tweets per airline and reason, no rank and no limit."""
    return summaries.reason_counts(read_table(spark, data_dir, "tweets"))


def airline_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published sentiment mix of each airline's current tweets."""
    return summaries.sentiment_share(read_table(spark, data_dir, "tweets"))


def daily_complaints_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative tweets per airline per day, the complaint trend."""
    return summaries.daily_complaints(read_table(spark, data_dir, "tweets"))


def gold_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the published sentiment agrees with the expert label, per airline."""
    return summaries.gold_agreement(read_table(spark, data_dir, "tweets"))


def complaint_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's complaints to an airline, grouped into incidents."""
    return complaints.episodes(read_table(spark, data_dir, "tweets"))


def complaint_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that tell each complaint reason from the others."""
    return complaints.keywords(read_table(spark, data_dir, "tweets"))


def complaint_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which complaints about an airline jump above its usual level, with the leading reason."""
    return complaints.surges(read_table(spark, data_dir, "tweets"))


def top_reasons_by_crowd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the top five complaint reasons would change if trusted crowd judgments decided each tweet's label."""
    return complaints.top_reasons_relabelled(
        read_table(spark, data_dir, "tweets"), crowd.aggregate_labels(read_table(spark, data_dir, "judgments")))


def approx_channel_median_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.approx_channel_median(read_table(spark, data_dir, "judgments"))


def tsv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lines of the Task 3 (plain) and Task 1 (line-quoted) files, also written."""
    out = out_dir or run_folder(spark, "export")
    t3 = country_counts_file(_materialise(
        summaries.country_counts(read_table(spark, data_dir, "judgments"))))
    t1 = airline_counts_file(_materialise(
        summaries.airline_counts(read_table(spark, data_dir, "tweets"))))
    write_lines(t3, f"{out}/Task_3.tsv")
    write_lines(t1, f"{out}/Task_1.tsv")
    return (t3.select(F.lit("task3").alias("file"), "line_no", "line")
            .unionByName(t1.select(F.lit("task1").alias("file"), "line_no", "line")))


def publish_task_results(spark: SparkSession, data_dir: str, store_root: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Run tasks 1-4, write their files and store each result as a new load.

    Stored rows get ids in the order of the written file, after the highest id
    ever issued for the table, and the default owner.  Returns one row per
    stored table with the number of rows stored.
    """
    from contrail.operators.ids import number_rows
    from contrail.plans.loading import DEFAULT_OWNER, owner_id
    from contrail.sources.store import ResultStore

    root = store_root or run_folder(spark, "store")
    out = out_dir or f"{root}/published"
    store = ResultStore(spark, root)
    user = owner_id(store, read_table(spark, data_dir, "owners"), DEFAULT_OWNER)
    tweets = read_table(spark, data_dir, "tweets")
    judgments = read_table(spark, data_dir, "judgments")
    jobs = [
        ("airline_counts", "Task_1.tsv", summaries.airline_counts(tweets), airline_counts_file,
         ["airline"], ["airline", "count"]),
        ("airline_reasons", "Task_2.tsv", summaries.top_reasons(tweets), top_reasons_file,
         ["airline", F.desc("rank")], ["airline", "reason", "count"]),
        ("country_counts", "Task_3.tsv", summaries.country_counts(judgments), country_counts_file,
         ["position"], ["country", "count"]),
        ("channel_trust", "Task4.tsv", summaries.channel_trust(judgments), channel_trust_file,
         ["channel"], list(CHANNEL_TRUST_COLUMNS)),
    ]
    counts = []
    for table, file_name, result, to_file, order, columns in jobs:
        result = _materialise(result)
        write_lines(to_file(result), f"{out}/{file_name}")
        after = store.issued(table)
        rows = number_rows(result, order, start=after + 1).select(
            "id", F.lit(user).cast("long").alias("user_id"), *columns)
        store.append(table, rows)
        stored = store.read(table).where(F.col("id") > after).count()
        store.record_issued(table, after + stored)
        counts.append((table, stored))
    return spark.createDataFrame(counts, "table_name string, rows long")
