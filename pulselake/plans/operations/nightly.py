"""Nightly batch job: build the models, run quality checks on staging, compact the tables and record lineage."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from pulselake.functions.times import time_literal, current_utc_datetime
from pulselake.plans.governance.checks import PASS, check_and_log
from pulselake.plans.governance.lineage import record_lineage
from pulselake.plans.governance.quality import STAGING_CHECKS
from pulselake.plans.models.facts import DAILY_FACT, ranked_days
from pulselake.plans.models.repositories import REPO_VERSIONS, build_attribute_versions
from pulselake.plans.models.staging import STAGING, stage_daily
from pulselake.session import run_concurrently
from pulselake.sources.inputs import OBSERVATIONS
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.layers import RAW_OBSERVATIONS
from pulselake.warehouse.table import Table
from pulselake.warehouse.upkeep import compact

DEPENDENCIES = (
    (RAW_OBSERVATIONS, STAGING),
    (STAGING, REPO_VERSIONS),
    (STAGING, DAILY_FACT),
)


def run_nightly(
    warehouse: Warehouse, observations: DataFrame, etl_time: datetime
) -> DataFrame:
    """Run the batch and return a report of its steps. Every model is fully overwritten, so reruns are safe.

    Failed checks are reported and logged; they don't stop the run.
    """
    spark = warehouse.spark
    staging_table, dim_table, fact_table = map(
        warehouse.table, (STAGING, REPO_VERSIONS, DAILY_FACT)
    )
    models = {
        "stg_repo_daily": staging_table,
        "dim_repo": dim_table,
        "fact_repo_hourly": fact_table,
    }

    staging_table.replace(stage_daily(observations))
    staging_df = staging_table.rows()
    loaded_at = time_literal(etl_time)
    run_concurrently(
        spark,
        lambda: dim_table.replace(
            build_attribute_versions(staging_df).withColumn("etl_time", loaded_at)
        ),
        lambda: fact_table.replace(
            ranked_days(staging_df).withColumn("etl_time", loaded_at)
        ),
    )
    model_report_df = _row_counts("model", models)

    check_results_df = check_and_log(
        warehouse, STAGING.name, staging_df, STAGING_CHECKS
    )
    check_report_df = check_results_df.selectExpr(
        "'check' AS stage", "check_name AS item", "failures AS amount", "status"
    )

    run_concurrently(spark, *(partial(compact, table) for table in models.values()))
    record_lineage(
        warehouse, DEPENDENCIES, f"nightly_{etl_time:%Y%m%d%H%M%S}", etl_time
    )
    return model_report_df.unionByName(check_report_df).unionByName(
        _row_counts("compact", models)
    )


def _row_counts(stage: str, tables: Mapping[str, Table]) -> DataFrame:
    """Return each table's row count, pinned to its current version even if evaluated after later writes."""
    count_dfs = [
        table.read().selectExpr(
            f"'{stage}' AS stage",
            f"'{name}' AS item",
            "count(*) AS amount",
            f"'{PASS}' AS status",
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def nightly_batch_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    etl_time: datetime | None = None,
) -> DataFrame:
    """Build the staging, dimension and fact tables, validate staging, compact, and record lineage.

    Returns one row per step, with a table's row count or a check's failure count. Failed checks don't stop the run,
    and a rerun produces the same tables.
    """
    return run_nightly(
        Warehouse(spark, warehouse_dir),
        OBSERVATIONS.read(spark, data_dir),
        etl_time or current_utc_datetime(),
    )
