"""Test that each job with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from starloom.catalog import get_all_jobs, get_sql_definition
from tests.compare import assert_matches_definition

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_definition(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(spark, source_dir, name):
    assert_matches_definition(JOBS[name](spark, source_dir), JOBS[name], source_dir)
