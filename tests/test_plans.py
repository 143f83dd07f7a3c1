"""Physical plans: no Python evaluation in reports, pruned scans, pushed filters, checked broadcasts."""

from __future__ import annotations

import re

import pytest

from roadlens.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
# The heavy-hitter summary is the one report that runs pandas inside tasks, by design.
PANDAS_BY_DESIGN = {"approx_top_departments"}
REPORT_NAMES = [n for n in dir(reports) if not n.startswith("_") and callable(getattr(reports, n))
                and n not in ("curated", "labels", "read_raw", "read_raw_clean", "read_table", "type_raw")
                and getattr(getattr(reports, n), "__module__", "") == reports.__name__]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(REPORT_NAMES) - PANDAS_BY_DESIGN))
def test_reports_stay_on_the_jvm(spark, sf_small, name):
    plan = _plan(getattr(reports, name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf_small):
    plan = _plan(reports.hour_histogram(spark, sf_small))
    assert re.search(r"ReadSchema: struct<hour:int>", plan)
    assert "PushedFilters: [IsNotNull(hour)]" in plan


def test_lookup_broadcast_is_checked(spark, sf_small):
    plan = _plan(reports.impute_coordinates(spark, sf_small))
    # The department lookup reaches the join as a broadcast of a cached, counted table.
    assert "BroadcastHashJoin" in plan and "InMemoryTableScan" in plan
    assert "CartesianProduct" not in plan
