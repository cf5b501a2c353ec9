"""Test that every job with an exact result matches its SQL specification."""

import pytest

from casetide.jobs import all_jobs
from casetide.specification import get_statement_names
from tests.support import assert_frames_equal, expected

JOBS_WITH_SQL_SPEC = sorted(all_jobs().keys() & get_statement_names())

# These jobs return a fixed set of rows, with null metrics when the input is empty.
FIXED_ROWS = {
    "baseline_holdout_metrics": (8, "rmse"),
    "feature_correlations": (253, "correlation"),
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
@pytest.mark.parametrize("tables", ["awkward_data", "sample_data"])
def test_job_matches_sql_spec(spark, request, name, tables):
    data = request.getfixturevalue(tables)
    expected_table = expected(name, data)
    assert expected_table.num_rows > 0
    assert_frames_equal(all_jobs()[name](spark, data), expected_table)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_handles_empty_tables(spark, empty_data, name):
    rows = all_jobs()[name](spark, empty_data).collect()
    expected_count, metric_column = FIXED_ROWS.get(name, (0, None))
    assert len(rows) == expected_count
    assert all(row[metric_column] is None for row in rows)
