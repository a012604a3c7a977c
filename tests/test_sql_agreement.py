"""Every job with a SQL statement of its result agrees with DuckDB on that SQL."""

import os

import pytest

from callscope import jobs
from callscope.sql import result_sql
from compare import diff, duckdb_result, spark_rows

NAMES = sorted(result_sql())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    expected = duckdb_result(folder, result_sql()[name])
    got = spark_rows(getattr(jobs, name)(spark, folder))
    problem = diff(got, expected)
    assert problem is None, problem
