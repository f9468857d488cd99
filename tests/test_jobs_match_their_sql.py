"""Verify that every job with a reference SQL query matches it on combined generated and edge-case data."""

import pytest

from stridelake.cli import available_jobs
from stridelake.queries.statements import has_statement
from tests.compare import assert_same_rows, run_reference_sql

JOBS = available_jobs()


@pytest.mark.parametrize("name", [name for name in JOBS if has_statement(name)])
def test_job_matches_reference_sql(spark, odd_tables, name):
    expected = run_reference_sql(name, odd_tables)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, odd_tables).toArrow(), expected)
