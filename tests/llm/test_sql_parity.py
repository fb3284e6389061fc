"""Check that corpus jobs with a reference SQL query return the same rows as that query."""

import pytest

from tests.support import assert_same_rows, query_duckdb
from yearmark.llm import jobs, jobs_sql

SQL_BY_JOB = {
    jobs.nearest_vectors: jobs_sql.NEAREST_VECTORS_SQL,
    jobs.near_duplicates: jobs_sql.NEAR_DUPLICATE_CLASSES_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, folders, job):
    assert_same_rows(
        job(spark, folders["sf0.01"]).toArrow().to_pylist(),
        query_duckdb(folders["sf0.01"], SQL_BY_JOB[job]),
    )
