"""How loads end, every file's fields, and the reports that reading and filtering leave."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.plans import loading, uploads
from contrail.sources.store import ResultStore


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_rows_match_the_loads(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report = uploads.upload_load_report(spark, data_dir)
    stored = {r["kind"]: r["n"] for r in report.groupBy("kind").agg(F.sum("stored_rows").alias("n")).collect()}
    for kind, load in (("task2", loading.import_airline_reasons), ("task4", loading.import_channel_trust),
                       ("task5_low", loading.import_predictions_low)):
        assert stored.get(kind, 0) == load(spark, data_dir, report=False).count()


def test_each_outcome(spark, tmp_path):
    # files made up for the test
    files = {1: "Country\tCount|SG\t3|MY\tx|TH\t4", 2: "Country\tCount|SG\t3\t4", 3: "Land\tCount|SG\t3",
             4: "||", 5: "Country\tCount|SG\t3", 6: "Country\tCount|SG\t99999999999999999999"}
    spark.createDataFrame([(k, "task3") for k in [*files, 7]], "upload_id long, kind string") \
        .write.parquet(f"{tmp_path}/uploads.parquet")
    spark.createDataFrame([(k, n, line) for k, text in files.items() for n, line in enumerate(text.split("|"), 1)],
                          "upload_id long, line_no int, line string").write.parquet(f"{tmp_path}/upload_lines.parquet")
    got = {r[0]: tuple(r)[2:] for r in uploads.upload_load_report(spark, str(tmp_path), "Country").collect()}
    assert got == {1: ("stopped", 1, 3, False), 2: ("unreadable", 0, 2, None), 3: ("missing_column", 0, None, True),
                   4: ("unreadable", 0, None, None), 5: ("loaded", 1, None, False), 6: ("stopped", 0, 2, False),
                   7: ("unreadable", 0, None, None)}
    rejects = {tuple(r) for r in uploads.upload_rejects(spark, str(tmp_path)).collect()}
    assert (6, 2, "task3", "not_a_number") in rejects

    root = f"{tmp_path}/store"
    uploads.tsv_scan(spark, str(tmp_path), store_root=root)
    uploads.filter_equals(spark, str(tmp_path), "Country", "SG", store_root=root)
    store = ResultStore(spark, root)
    assert {r[0] for r in store.read("unreadable_uploads").collect()} == {2, 4}
    assert {r[0] for r in store.read("uploads_lacking_column").collect()} == {3}


def test_fields_of_both_dialects(spark, sf001):
    fields = uploads.upload_line_fields(spark, sf001)
    readable = fields.join(fields.where("name IS NULL").select("upload_id"), "upload_id", "left_anti")
    scans = uploads.tsv_scan(spark, sf001).unionByName(uploads.tsv_scan_line_quoted(spark, sf001))
    columns = ["upload_id", "line_no", "field_no", "name", "value"]
    assert readable.select(columns).exceptAll(scans.select(columns)).isEmpty()
    assert readable.count() == scans.count()
