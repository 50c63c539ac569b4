"""Tests for the physical plan properties that jobs need in order to scale."""

import inspect
import re

import pytest

from pulselake.jobs import JOBS
from pulselake.plans.models import hot, stars
from pulselake.session import default_settings
from pulselake.sources.inputs import OBSERVATIONS
from tests.building import get_physical_plan

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "warehouse_dir" not in inspect.signature(job).parameters
]


def details(plan: str, label: str) -> str:
    return " ".join(re.findall(rf"^{label}: (.*)$", plan, re.MULTILINE))


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_avoid_cartesian_joins_and_python_udfs(concurrently, awkward_dir, name):
    def check(spark, name):
        plan = get_physical_plan(JOBS[name](spark, awkward_dir))
        assert "Physical Plan" in plan
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
        )

    concurrently(check)


@pytest.mark.parametrize(
    ("name", "scans"),
    [("topic_daily_trend", 1), ("category_owner_rollup", 1), ("star_increments", 2)],
)
def test_reports_reuse_raw_table_scans(spark, sample_dir, name, scans):
    report_df = JOBS[name](spark, sample_dir)
    report_df.collect()
    executed_plan = (
        report_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    )
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*_insert_time", executed_plan)) == scans
    )


def test_star_increments_join_splits_skewed_partitions(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    readings_df = spark.range(20_000, numPartitions=8).selectExpr(
        "string(id) AS record_id",
        "IF(id % 10 = 0, id, 7) AS repo_id",
        "make_timestamp_ntz(2026, 6, IF(id % 10 = 0, 1, 2), 0, 0, 0) AS _insert_time",
        "id AS stars",
    )
    with default_settings(spark, skew_join_conf):
        increments_df = stars.with_increments(readings_df)
        assert len(increments_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(increments_df)


def test_repo_lookup_prunes_to_one_bucket(spark, sample_dir, warehouse):
    hot.hot_bucketed_layout(spark, sample_dir, warehouse.root)
    plan = get_physical_plan(
        hot.read_repo_hourly_rows(warehouse.table(hot.HOT_BUCKETED), 7)
    )
    assert re.search(r"bucket_no#\d+ = \d", details(plan, "PartitionFilters"))
