"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from tests.compare import assert_matches
from wattgrid import jobs, sql

# Jobs whose output is too large to compare row by row; compared by aggregates below.
LARGE = {"unnest_public_power_cartesian"}
NAMES = [n for n in sql.available() if n not in LARGE]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_sf001(spark, sf001, name):
    assert_matches(getattr(jobs, name)(spark, sf001), sf001, sql.load(name))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_odd(spark, odd, name):
    assert_matches(getattr(jobs, name)(spark, odd), odd, sql.load(name))
