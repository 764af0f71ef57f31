"""Uploaded files whose lines arrive before, after and split around their row."""

from __future__ import annotations

import pytest

from contrail.plans import ledger
from contrail.sources.store import ResultStore
from contrail.streaming.jobs import stream_upload_loads

UPLOAD = "upload_id long, owner_id long, kind string, file_name string, uploaded_at timestamp"
LINE = "upload_id long, line_no int, line string"


def test_lines_that_arrive_late_are_loaded(spark, tmp_path, monkeypatch):
    data, work = str(tmp_path / "data"), str(tmp_path / "work")

    def arrive(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{data}/{name}.parquet")

    # made-up uploads for the test
    arrive("owners", [(1, "default_user", None)], "owner_id long, username string, created_at timestamp")
    arrive("uploads", [(1, 1, "task1", "a.tsv", None), (2, 1, "task1", "b.tsv", None)], UPLOAD)
    arrive("upload_lines", [(1, 1, "airline\tcount"), (1, 2, "Kestrel Air\t5")], LINE)

    def rows():
        return {r["kind"]: r["rows"] for r in stream_upload_loads(spark, data, work).collect()}

    def stored():
        return {r["airline"]: r["id"] for r in ResultStore(spark, f"{work}/store").read("airline_counts").collect()}

    assert rows()["task1"] == 1
    arrive("upload_lines", [(2, 1, "airline\tcount"), (2, 2, "Heron\t9")], LINE)
    assert rows()["task1"] == 2
    before = stored()
    arrive("upload_lines", [(1, 3, "Osprey\t7"), (1, 4, "Wren\tx"), (1, 5, "Swift\t2")], LINE)
    assert rows()["task1"] == 3
    after = stored()
    assert after.keys() == {"Kestrel Air", "Osprey", "Heron"} and len(set(after.values())) == 3
    assert after["Heron"] == before["Heron"]
    rejects = ResultStore(spark, f"{work}/store").read("airline_counts_rejects").collect()
    assert [(r["upload_id"], r["line_no"]) for r in rejects] == [(1, 4)]

    monkeypatch.setattr(ledger, "parsed_uploads", None)  # nothing new arrived, so nothing may be parsed
    assert rows()["task1"] == 3 and stored() == after


def test_a_load_that_stopped_before_the_ledger_is_done_again(spark, tmp_path, monkeypatch):
    store = ResultStore(spark, str(tmp_path))
    # made-up uploads for the test
    owners = spark.createDataFrame([(1, "default_user")], "owner_id long, username string")
    uploads = spark.createDataFrame([(1, 1, "task1", "a.tsv", None), (2, 1, "task3", "b.tsv", None)], UPLOAD)
    lines = spark.createDataFrame([(1, 1, "airline\tcount"), (1, 2, "Heron\t9"), (2, 1, "Country\tCount"),
                                   (2, 2, "CHE\t4")], LINE)
    append = ResultStore.append

    def stopping(self, table, df):
        if table == ledger.LEDGER:
            raise InterruptedError
        append(self, table, df)

    monkeypatch.setattr(ResultStore, "append", stopping)
    with pytest.raises(InterruptedError):
        ledger.load_arrivals(store, uploads, lines, owners)
    monkeypatch.setattr(ResultStore, "append", append)
    assert ledger.load_arrivals(store, uploads, lines, owners) == 2
    assert [r["airline"] for r in store.read("airline_counts").collect()] == ["Heron"]
    assert [r["country"] for r in store.read("country_counts").collect()] == ["CHE"]
    assert ledger.load_arrivals(store, uploads, lines, owners) == 0


def test_ids_do_not_repeat_after_a_load_that_recorded_no_mark(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    store.record_issued("t", 2)
    store.append("t", spark.range(1, 6))
    assert store.issued("t") == 5
