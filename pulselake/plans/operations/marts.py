"""Load the marts (both dimensions and both application tables), run data quality checks and record lineage."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pulselake.functions.times import current_utc_datetime
from pulselake.plans.governance.checks import check_and_log, get_declared_checks
from pulselake.plans.governance.lineage import record_lineage
from pulselake.plans.models.daily import current_daily_table
from pulselake.plans.models.facts import HOURLY_ACTIVITY, current_activity_table
from pulselake.plans.models.languages import LANGUAGE_IDS, insert_new_languages
from pulselake.plans.models.repositories import load_repo_dimension
from pulselake.plans.models.trends import load_global_metrics, load_language_trend
from pulselake.session import run_concurrently
from pulselake.sources.inputs import LANGUAGE_CATEGORIES, read_observations_since
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.layers import (
    COLD_DAILY,
    GLOBAL_METRICS,
    LANGUAGE_TREND,
    RAW_OBSERVATIONS,
    REPO_DIMENSION,
)
from pulselake.warehouse.table import Table

DEPENDENCIES = (
    (RAW_OBSERVATIONS, REPO_DIMENSION),
    (RAW_OBSERVATIONS, LANGUAGE_IDS),
    (RAW_OBSERVATIONS, HOURLY_ACTIVITY),
    (COLD_DAILY, LANGUAGE_TREND),
    (HOURLY_ACTIVITY, GLOBAL_METRICS),
)


def _run_table_tests(warehouse: Warehouse, table: Table) -> DataFrame:
    table_name = table.definition.name
    results_df = check_and_log(
        warehouse, table_name, table.rows(), get_declared_checks(table.definition)
    )
    return results_df.select(lit(table_name).alias("table_name"), "*")


def marts_batch_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Load the dimensions and the application tables, validate each against its definition, and record lineage.

    Every load is a merge, so the marts keep their history when upstream layers are purged. A scheduled run sets
    ``since`` to a few days ago, and reads and replaces only the data from that date onward.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    marts = list(
        map(
            warehouse.table,
            (REPO_DIMENSION, LANGUAGE_IDS, LANGUAGE_TREND, GLOBAL_METRICS),
        )
    )
    repo_table, language_table, trend_table, metrics_table = marts
    loaded_at = current_utc_datetime()
    observations_df = read_observations_since(spark, data_dir, since)
    run_concurrently(
        spark,
        lambda: load_repo_dimension(repo_table, observations_df),
        lambda: insert_new_languages(
            language_table, observations_df, LANGUAGE_CATEGORIES.read(spark, data_dir)
        ),
        lambda: load_language_trend(
            trend_table, current_daily_table(warehouse, data_dir), since
        ),
        lambda: load_global_metrics(
            metrics_table, current_activity_table(warehouse, data_dir, since), since
        ),
    )
    record_lineage(
        warehouse, DEPENDENCIES, f"marts_{loaded_at:%Y%m%d%H%M%S}", loaded_at
    )
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(_run_table_tests, warehouse, table) for table in marts)
        ),
    )
