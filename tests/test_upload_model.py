"""Upload jobs against the plain-Python model, on the test tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from contrail.plans import loading
from contrail.plans import uploads as jobs

from . import upload_model as M
from .conftest import normalise


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request, spark):
    data_dir = request.getfixturevalue(request.param)
    uploads = {r.upload_id: r.asDict() for r in spark.read.parquet(f"{data_dir}/uploads.parquet").collect()}
    files = defaultdict(list)
    for r in spark.read.parquet(f"{data_dir}/upload_lines.parquet").collect():
        if r.upload_id in uploads:
            files[r.upload_id].append((r.line_no, r.line))
    return data_dir, uploads, dict(files)


def test_scan_both_dialects(spark, data):
    data_dir, _, files = data
    parsed = M.parse(files)
    assert normalise(jobs.tsv_scan(spark, data_dir).collect()) == normalise(M.field_rows(parsed, "plain"))
    assert normalise(jobs.tsv_scan_line_quoted(spark, data_dir).collect()) == normalise(
        M.field_rows(parsed, "quoted"))


def test_normalize_and_clean(spark, data):
    data_dir, _, files = data
    rows = M.field_rows(M.parse(files))
    want_norm = [(u, n, f, name, M.missing(v)) for u, n, f, name, v in rows]
    want_clean = [(u, n, f, M.clean(name), M.clean(M.missing(v))) for u, n, f, name, v in rows]
    assert normalise(jobs.normalize_missing_tokens(spark, data_dir).collect()) == normalise(want_norm)
    assert normalise(jobs.clean_cells(spark, data_dir).collect()) == normalise(want_clean)


def test_infer_types(spark, data):
    data_dir, _, files = data
    assert normalise(jobs.tsv_infer_types(spark, data_dir).collect()) == normalise(M.infer_types(M.parse(files)))


def test_filter_equals(spark, data):
    data_dir, _, files = data
    want = []
    for uid, f in M.parse(files).items():
        if not f["readable"]:
            continue
        names = [M.clean(n) for n in f["header"]]
        if "Airline" not in names:
            continue
        i = names.index("Airline")
        for no, fields in f["data"]:
            v = M.clean(M.missing(fields[i] if i < len(fields) else None))
            if v == "Kestrel Air":
                want.append((uid, no))
    assert normalise(jobs.filter_equals(spark, data_dir).collect()) == normalise(want)


@pytest.mark.parametrize("kind, job", [
    ("task1", loading.import_airline_counts), ("task2", loading.import_airline_reasons),
    ("task3", loading.import_country_counts), ("task4", loading.import_channel_trust),
    ("task5_low", loading.import_predictions_low), ("task5_high", loading.import_predictions_high),
])
def test_imports(spark, data, kind, job):
    data_dir, uploads, files = data
    owners = spark.read.parquet(f"{data_dir}/owners.parquet").where("username = 'default_user'").collect()
    user = owners[0].owner_id
    want, _ = M.load(uploads, files, kind, user)
    assert normalise(job(spark, data_dir).collect()) == normalise(want)


def test_rejects_cover_every_bad_line(spark, data):
    data_dir, uploads, files = data
    got = jobs.upload_rejects(spark, data_dir).collect()
    problems = {(r.upload_id, r.line_no): r.problem for r in got}
    # every row the skip-kind load rejects is listed with a number problem
    _, rejected = M.load(uploads, files, "task4", 1)
    for key in rejected:
        assert problems[key] in ("missing_value", "not_a_number", "missing_column")
    assert all(r.problem in ("too_many_fields", "missing_column", "missing_value", "not_a_number") for r in got)


def test_conform_types_and_defaults(spark, data):
    from contrail.schemas import KINDS
    data_dir, uploads, files = data
    spec = KINDS["task4"]
    parsed = M.parse({u: ls for u, ls in files.items() if uploads[u]["kind"] == "task4"})
    conformed, defaulted = [], []
    for uid, f in parsed.items():
        if not f["readable"]:
            continue
        for no, fields in f["data"]:
            vals = {}
            for i, name in reversed(list(enumerate(f["header"]))):
                vals[name] = M.missing(fields[i] if i < len(fields) else None)
            row = [M._convert(fl, vals.get(fl.header), False) for fl in spec.fields]
            ok = all(v is not None for fl, v in zip(spec.fields, row) if fl.numeric)
            conformed.append((uid, no, *row, ok))
            defaulted.append((uid, no, *[
                v if (not fl.numeric or fl.header in f["header"]) else 0
                for fl, v in zip(spec.fields, row)]))
    assert normalise(jobs.conform_types(spark, data_dir).collect()) == normalise(conformed)
    assert normalise(jobs.apply_defaults(spark, data_dir).collect()) == normalise(defaulted)
