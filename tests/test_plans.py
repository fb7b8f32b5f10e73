"""Physical plans: work stays in the JVM, top-N views keep a group limit, and
no join degenerates into a nested loop or cartesian product."""

from __future__ import annotations

import pytest

from marketlake import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["latest_prices_from_responses", "validate_prices", "validate_balance_sheets", "price_load_report",
     "apply_registry_requests", "gold_latest_prices", "peak_price_days", "constraint_violations"],
)
def test_no_python_and_no_loop_joins(spark, sf001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert not any(node in plan for node in LOOP_JOINS)


@pytest.mark.parametrize("name", ["recent_prices", "recent_balance_sheets"])
def test_top_n_uses_group_limit(spark, sf001, name):
    assert "WindowGroupLimit" in executed_plan(getattr(jobs, name)(spark, sf001))


def test_filters_reach_the_scan(spark, sf001):
    plan = executed_plan(jobs.recent_balance_sheets(spark, sf001))
    assert "EqualTo(period_type,Annual)" in plan and "EqualTo(should_fetch,true)" in plan


def test_latest_view_is_hash_aggregated(spark, sf001):
    plan = executed_plan(jobs.gold_latest_prices(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
