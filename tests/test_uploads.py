"""Reading and loading uploaded files built from small invented lines."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from contrail.plans.loading import build_load, import_results
from contrail.operators.owners import get_or_create
from contrail.session import shared_root
from contrail.sources.store import ResultStore
from contrail.sources.uploads import field_rows, file_layout, parse_lines, preview

T0 = dt.datetime(2026, 2, 26, 5, 0)


def _uploads(spark, files):
    """files: {upload_id: (kind, [lines])} -> (uploads, upload_lines).

    The file lines in these tests are made up for the test, including the
    deliberately broken ones.
    """
    up = [(uid, 1, kind, f"f{uid}.tsv", T0 + dt.timedelta(minutes=uid)) for uid, (kind, _) in files.items()]
    lines = [(uid, i + 1, line) for uid, (_, ls) in files.items() for i, line in enumerate(ls)]
    return (spark.createDataFrame(up, "upload_id long, owner_id long, kind string, file_name string, uploaded_at timestamp"),
            spark.createDataFrame(lines, "upload_id long, line_no int, line string"))


def _owners(spark, names=("default_user",)):
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "owner_id long, username string")


def _store(spark):
    return ResultStore(spark, f"{shared_root(spark)}/test-store-{uuid.uuid4().hex[:8]}")


def test_plain_reader_skips_blanks_pads_short_rows_and_keeps_quotes(spark):
    _, lines = _uploads(spark, {1: ("task3", ["Country\tCount\r", "", "  NZL\t 12 ", '"ARG"', "\r"])})
    rows = field_rows(parse_lines(lines)).orderBy("line_no", "field_no").collect()
    assert [(r.line_no, r.name, r.value) for r in rows] == [
        (3, "Country", "NZL"), (3, "Count", "12 "), (4, "Country", '"ARG"'), (4, "Count", None)]


def test_long_row_makes_the_file_unreadable(spark):
    _, lines = _uploads(spark, {1: ("task3", ["Country\tCount", "NZL\t1", "ARG\t2\textra"])})
    layout = file_layout(lines)
    assert layout.select("readable").first()[0] is False
    assert field_rows(parse_lines(lines, layout)).count() == 0


def test_line_quoted_dialect_keeps_inner_quotes(spark):
    _, lines = _uploads(spark, {1: ("task1", ['"airline\tcount"', '"Kestrel Air\t12"', '"Say "hi"\t3"'])})
    rows = field_rows(parse_lines(lines)).orderBy("line_no", "field_no").collect()
    assert [r.value for r in rows] == ["Kestrel Air", "12", 'Say "hi"', "3"]


def test_stop_at_first_bad_row_and_store_nan_for_missing_text(spark):
    uploads, lines = _uploads(spark, {
        1: ("task1", ['"airline\tcount"', '"A\t1"', '"NA\t12.0"', '"C\tx"', '"D\t4"']),
        2: ("task1", ["airline\tcount", "E\t5"]),
        3: ("task1", ["airline\tnumber", "F\t6"]),  # lacks the count header: loads nothing
    })
    res = build_load(uploads, lines, "task1", user_id=7, after=0)
    got = [tuple(r) for r in res.loaded.orderBy("id").collect()]
    assert got == [(1, 7, "A", 1), (2, 7, "nan", 12), (3, 7, "E", 5)]
    assert [tuple(r) for r in res.rejected.collect()] == [(1, 4, "not_a_number")]
    assert {r.upload_id for r in res.skipped_files.collect()} == {3}


def test_filter_applies_before_the_bad_row_cut(spark):
    uploads, lines = _uploads(spark, {1: ("task2", [
        '"Airline\tReason\tCount"', '"Kestrel Air\tlate\t3"', '"Wren\tfood\tbad"', '"Kestrel Air\tfood\t2"'])})
    res = build_load(uploads, lines, "task2", 1, 0, where=(" Airline ", " Kestrel Air "))
    assert [(r.reason, r["count"]) for r in res.loaded.orderBy("id").collect()] == [("late", 3), ("food", 2)]


def test_skip_kind_stores_good_rows_and_reports_bad_ones(spark):
    head = "Channel\tMean_Trust_Score\tMedian_Trust_Score\tStandard_Deviation\tSample_Size\tMin_Score\tMax_Score"
    uploads, lines = _uploads(spark, {1: ("task4", [
        head, "a  \t0.12345\t0.5\t0\t 12 \t0.1\t0.9", "b\tNA\t0.5\t0\t3\t0.1\t0.9", "c\t0.5\t0.5\t0\t1.5\t0.1\t0.9"])})
    res = build_load(uploads, lines, "task4", 1, 0)
    rows = res.loaded.collect()
    assert [(r.channel, str(r.mean_trust_score), r.sample_size) for r in rows] == [("a  ", "0.1234", 12)]
    assert sorted(tuple(r) for r in res.rejected.collect()) == [(1, 3, "missing_value"), (1, 4, "not_a_number")]


def test_loading_twice_appends_with_new_ids(spark):
    uploads, lines = _uploads(spark, {1: ("task3", ["Country\tCount", "NZL\t1", "ARG\t2", "BRA\t3"])})
    store = _store(spark)
    owners = _owners(spark)
    import_results(uploads, lines, owners, "task3", store)
    res = import_results(uploads, lines, owners, "task3", store)
    assert [r.id for r in res.stored.orderBy("id").collect()] == [1, 2, 3, 4, 5, 6]


def test_dry_run_writes_nothing(spark):
    uploads, lines = _uploads(spark, {1: ("task3", ["Country\tCount", "NZL\t1"])})
    store = _store(spark)
    res = import_results(uploads, lines, _owners(spark, ["someone"]), "task3", store, dry_run=True)
    assert res.loaded.count() == 1
    assert not store.exists("country_counts") and not store.exists("owners")


def test_get_or_create_owner(spark):
    rows, oid, created = get_or_create(_owners(spark, ["a", "Default_User"]), "default_user")
    assert (oid, created) == (3, True)
    again, oid2, created2 = get_or_create(rows, "default_user")
    assert (oid2, created2, again.count()) == (3, False, 3)
    with pytest.raises(ValueError):
        get_or_create(_owners(spark, ["x", "x"]), "x")


def test_preview_takes_five_data_lines(spark):
    _, lines = _uploads(spark, {1: ("task3", ["h"] + [""] + [f"l{i}" for i in range(9)])})
    got = preview(lines).orderBy("position").collect()
    assert [(r.position, r.line_no) for r in got] == [(1, 3), (2, 4), (3, 5), (4, 6), (5, 7)]


def test_restart_ids_follow_current_largest_id(spark):
    uploads, lines = _uploads(spark, {1: ("task5_low", [
        "text\tairline_sentiment_gold\tpredicted_sentiment_str\tcorrect", "t1\ta\ta\t1", "t2\ta\tb\t 0 "])})
    store = _store(spark)
    first = import_results(uploads, lines, _owners(spark), "task5_low", store)
    assert [r.id for r in first.stored.orderBy("id").collect()] == [1, 2]
    store.replace("predictions_low", first.stored.where(F.col("id") == 1))
    again = import_results(uploads, lines, _owners(spark), "task5_low", store)
    assert [r.id for r in again.stored.orderBy("id").collect()] == [1, 2, 3]
