"""Each report with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from roadlens.plans import reference_sql, reference_sql_names
from roadlens.plans import jobs, reports

from compare import assert_same_rows

# Approximate reports have no statement; they are checked against their error bounds elsewhere.
JOBS = {n: getattr(reports, n, None) or getattr(jobs, n, None) for n in reference_sql_names()}
JOBS = {n: f for n, f in JOBS.items() if f is not None}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf_medium, name):
    df = JOBS[name](spark, sf_medium)
    assert_same_rows(df, sf_medium, reference_sql(name))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    # The odd tables repeat rows and keys and hold extra nulls.
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same_rows(JOBS[name](spark, odd), odd, reference_sql(name))
