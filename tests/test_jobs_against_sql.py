"""Every job that has a SQL statement returns the same rows as DuckDB
running that statement over the same tables (the full sf0.01 tables and the
small odd tables with NULLs, repeated rows and repeated keys)."""

import pytest

from replenix import jobs
from replenix.jobs_sql import statements

from .compare import assert_same_rows
from .conftest import data_dir, duck

STATEMENTS = statements()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, name, folder):
    base = data_dir(folder)
    got = getattr(jobs, name)(spark, base).toPandas()
    want = duck(base).execute(STATEMENTS[name]).df()
    assert_same_rows(got, want)
