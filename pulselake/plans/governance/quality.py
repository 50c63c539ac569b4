"""Data quality jobs: staging and hot table checks, feed freshness, and a quality log summary."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, struct, when

from pulselake.functions.columns import total
from pulselake.functions.json_text import with_object
from pulselake.functions.times import millis_between, time_literal
from pulselake.operators.lookups import join_lookup
from pulselake.plans.governance.checks import (
    FAIL,
    FAIL_AFTER_SECONDS,
    PASS,
    WARN,
    WARN_AFTER_SECONDS,
    AcceptedRange,
    NotNull,
    Unique,
    check_and_log,
    get_declared_checks,
    log_results,
)
from pulselake.plans.models.hot import get_or_build_hot_table
from pulselake.plans.models.staging import STAGING, stage_daily
from pulselake.plans.parameters import DEFAULT_AS_OF
from pulselake.session import repartition_across_cores, materialize
from pulselake.sources.inputs import OBSERVATIONS, QUALITY_RESULTS
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.layers import HOT_HOURLY, RAW_OBSERVATIONS

# unique_repo_id fails as soon as a repository appears on two days; STAGING_KEY_CHECK tests the actual grain.
STAGING_CHECKS = (
    NotNull("not_null_repo_id", "repo_id"),
    NotNull("not_null_snapshot_date", "snapshot_date"),
    Unique("unique_repo_id", ("repo_id",)),
    AcceptedRange("accepted_range_stars", "stars", lowest=0),
)
STAGING_KEY_CHECK = Unique("unique_repo_day", STAGING.key)

# The hot table's counters should be non-null in at least 99% of rows.
HOT_CHECKS = (
    *get_declared_checks(HOT_HOURLY),
    NotNull("filled_current_stars", "current_stars", tolerance=0.01),
    NotNull("filled_stars_increment", "stars_increment", tolerance=0.01),
    NotNull("filled_forks_increment", "forks_increment", tolerance=0.01),
)


def compute_feed_freshness(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the age of each language's latest row at ``as_of`` and apply the warn and fail thresholds."""
    as_of_time = time_literal(as_of)
    insert_time = col("_insert_time")
    age_ms = millis_between("latest_time", as_of_time)
    status = when(age_ms <= WARN_AFTER_SECONDS * 1000, PASS).when(
        age_ms <= FAIL_AFTER_SECONDS * 1000, WARN
    )
    latest = observations.groupBy("language").agg(
        F.max(when(insert_time <= as_of_time, insert_time)).alias("latest_time")
    )
    return latest.withColumns({"age_ms": age_ms, "status": status.otherwise(FAIL)})


def summarise_quality_log(log_df: DataFrame) -> DataFrame:
    """Return each check's run counts by status, latest result and number of runs since it last passed."""
    run = struct("checked_at", "id", "status")
    status = col("status")
    last_passes = (
        log_df.filter(status == PASS)
        .groupBy("check_name")
        .agg(F.max(run).alias("last_pass"))
    )
    runs = join_lookup(
        repartition_across_cores(log_df), last_passes, ["check_name"], salt_by="id"
    )
    runs = with_object(runs, "counts", "detail", {"failed_rows": "bigint"})
    return runs.groupBy("check_name").agg(
        count("*").alias("runs"),
        count_if(status == WARN).alias("warn_runs"),
        count_if(status == FAIL).alias("fail_runs"),
        F.max(run)["status"].alias("last_status"),
        F.max("checked_at").alias("last_checked_at"),
        count_if(col("last_pass").isNull() | (run > col("last_pass"))).alias(
            "runs_since_pass"
        ),
        total("counts.failed_rows").alias("failed_rows"),
    )


def staging_quality_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the declared quality checks on the staging model and log each result.

    Returns one row per check with its failures. A failing check doesn't stop the others. ``unique_repo_id`` fails
    once a repository appears on two days; ``unique_repo_day`` tests the model's actual key.
    """
    staging_df = stage_daily(OBSERVATIONS.read(spark, data_dir))
    check_df = materialize(staging_df.select(*STAGING.key, "stars"))
    return check_and_log(
        Warehouse(spark, warehouse_dir),
        STAGING.name,
        check_df,
        [*STAGING_CHECKS, STAGING_KEY_CHECK],
    )


def hot_quality_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run key uniqueness and not-null checks on the stored hot table, and log each result.

    Counters with a null rate of up to 1% only produce a warning. Landed input is first merged into the table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    return check_and_log(
        warehouse,
        HOT_HOURLY.name,
        get_or_build_hot_table(warehouse, data_dir).rows(),
        HOT_CHECKS,
    )


def freshness_check(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Check the freshness of each language's feed, and log the results.

    Returns one row per language with the age of its latest row at ``as_of``. The check warns above 30 seconds, and
    fails above five minutes or if the language has no rows by then.
    """
    results = compute_feed_freshness(OBSERVATIONS.read(spark, data_dir), as_of)
    check_name = concat(lit(f"{RAW_OBSERVATIONS.name}:freshness:"), "language")
    return log_results(
        Warehouse(spark, warehouse_dir), results, check_name, ["latest_time", "age_ms"]
    )


def quality_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the quality log per check.

    Returns each check's run counts by status, its latest result and ``runs_since_pass``, which distinguishes
    transient failures from persistent ones.
    """
    return summarise_quality_log(QUALITY_RESULTS.read(spark, data_dir))
