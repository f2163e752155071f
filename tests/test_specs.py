"""Test that every job with a SQL spec returns the same result as that spec."""

import pytest

from shelfwise import Rules
from shelfwise.jobs import discover_jobs
from shelfwise.specs import has_spec, build_spec_sql
from tests.support.runs import submit_selected_jobs
from tests.support.tables import assert_tables_equal, run_sql

JOBS = {name: job for name, job in discover_jobs().items() if has_spec(name)}


@pytest.fixture(scope="module")
def runs(request, spark, awkward_dir):
    yield from submit_selected_jobs(request, JOBS, spark, awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_spec_on_edge_case_data(runs, awkward_dir, name):
    expected = run_sql(awkward_dir, build_spec_sql(name))
    assert expected.num_rows > 0
    assert_tables_equal(runs[name].result(), expected)


def test_comparison_detects_mismatched_result(spark, awkward_dir):
    result = JOBS["stock_valuation"](spark, awkward_dir, Rules(bale_factor=0.76))
    with pytest.raises(AssertionError):
        assert_tables_equal(
            result, run_sql(awkward_dir, build_spec_sql("stock_valuation"))
        )
