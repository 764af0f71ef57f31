"""Physical plans: built-in expressions only, pushed-down filters, narrow scans."""

from __future__ import annotations

import pytest

from contrail.operators import evaluation, summaries
from contrail.plans import uploads
from contrail.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInPandasWithState", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, d: summaries.top_reasons(read_table(s, d, "tweets")),
    lambda s, d: summaries.channel_trust(read_table(s, d, "judgments")),
    lambda s, d: summaries.country_counts(read_table(s, d, "judgments")),
    lambda s, d: evaluation.class_metrics(read_table(s, d, "predictions")),
    lambda s, d: uploads.upload_rejects(s, d),
])
def test_no_python_in_plans(spark, sf001, build):
    plan = _plan(build(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_accuracy_is_one_scan_with_pushed_filter(spark, sf001):
    plan = _plan(evaluation.tier_accuracy(read_table(spark, sf001, "predictions"), "low"))
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [IsNotNull(tier), EqualTo(tier,low)]" in plan


def test_trust_scan_is_narrow_and_filtered(spark, sf001):
    plan = _plan(summaries.channel_trust(read_table(spark, sf001, "judgments")))
    assert "ReadSchema: struct<judgment_id:bigint,channel:string,trust:double>" in plan
    assert "GreaterThanOrEqual(trust,0.0)" in plan and "IsNotNull(channel)" in plan


def test_top_reasons_limits_ranks_before_the_shuffle(spark, sf001):
    df = summaries.top_reasons(read_table(spark, sf001, "tweets"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
