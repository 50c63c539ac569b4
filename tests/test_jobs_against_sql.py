"""Tests that every job with equivalent SQL matches DuckDB on sample data and edge cases."""

import inspect

import pytest

from pulselake.jobs import JOBS, equivalent_sql
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if equivalent_sql(job)]

# These jobs report what a run changed, so their output is expected to differ on a rerun. They are tested separately.
CHANGE_REPORTING_JOBS = (
    "dwd_snapshot_merge",
    "hot_partition_expiry",
    "layer_retention",
)
WRITE_JOBS = [
    name
    for name in JOBS_WITH_SQL
    if "warehouse_dir" in inspect.signature(JOBS[name]).parameters
    and name not in CHANGE_REPORTING_JOBS
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(concurrently, sample_dir, name):
    def check(spark, name):
        assert_matches_sql(
            JOBS[name](spark, sample_dir), equivalent_sql(JOBS[name]), sample_dir
        )

    concurrently(check)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_and_on_rerun(
    concurrently, awkward_dir, tmp_path, name
):
    def check(spark, name):
        options_per_run = (
            2 * [{"warehouse_dir": str(tmp_path / name)}]
            if name in WRITE_JOBS
            else [{}]
        )
        for options in options_per_run:
            assert_matches_sql(
                JOBS[name](spark, awkward_dir, **options),
                equivalent_sql(JOBS[name]),
                awkward_dir,
            )

    concurrently(check)
