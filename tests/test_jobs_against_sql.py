"""Tests that every job with a reference SQL statement matches the DuckDB result."""

import pytest

from sweepframe.jobs import all_jobs, load_duckdb_statements
from tests.helpers import assert_same_rows, run_sql

STATEMENTS = load_duckdb_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(data_dir, STATEMENTS[name])
    actual = all_jobs()[name](spark, data_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
