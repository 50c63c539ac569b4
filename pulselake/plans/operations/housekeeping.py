"""Table maintenance jobs and their reports: monthly partition expiry, retention, compaction and file cleanup."""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from pulselake.files import Folder
from pulselake.functions.columns import total
from pulselake.plans.models.daily import repo_days
from pulselake.plans.models.hot import seeded_hot_table
from pulselake.plans.models.snapshots import get_latest_versions, to_snapshot_versions
from pulselake.plans.operations.maintenance import (
    MaintenanceReport,
    log_version_alarms,
    maintain_table,
)
from pulselake.plans.parameters import DEFAULT_AS_OF
from pulselake.session import run_concurrently
from pulselake.sources.inputs import DETAILS, OBSERVATIONS
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition
from pulselake.warehouse.layers import (
    COLD_DAILY,
    RAW_DETAILS,
    RAW_OBSERVATIONS,
    SNAPSHOT,
)
from pulselake.warehouse.merges import load_history, load_once
from pulselake.warehouse.table import READER_GRACE_SECONDS, Table
from pulselake.warehouse.upkeep import (
    TARGET_FILE_BYTES,
    compact,
    expire_months,
    file_sizes,
    purge_expired_rows,
)


def expire_and_report(table: Table, as_of: date, dry_run: bool = False) -> DataFrame:
    """Expire monthly partitions outside the rolling window and return each month's row counts before and after."""
    before_df = (
        table.read()
        .groupBy("part_month")
        .agg(
            count("*").alias("rows_before"), count_distinct("repo_id").alias("repo_cnt")
        )
    )
    expired_months = expire_months(table, as_of, dry_run=dry_run)
    after_df = table.read().groupBy("part_month").agg(count("*").alias("rows_after"))
    outcome = when(col("part_month").isin(expired_months), "expired").otherwise("kept")
    return (
        before_df.withColumn("outcome", outcome)
        .join(after_df, "part_month", "left")
        .fillna({"rows_after": 0})
    )


def purge_and_report(table: Table, as_of: datetime) -> DataFrame:
    """Purge rows past the table's retention period and return one row with the row counts before and after."""
    retention_col, retention_days = table.definition.retention
    before_df = table.read().selectExpr("1 AS before")
    purge_expired_rows(table, as_of)
    after_df = table.read().selectExpr("1 AS after", retention_col)
    return before_df.unionByName(after_df, allowMissingColumns=True).selectExpr(
        f"{retention_days} AS retain_days",
        "count(before) AS rows_before",
        "count(before) - count(after) AS rows_purged",
        "count(after) AS rows_after",
        f"min({retention_col}) AS oldest_kept",
    )


def compact_and_report(
    raw_table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the raw observations and return each day's file counts and post-compaction control totals."""
    before_df = file_sizes(raw_table).selectExpr("partition", "files AS files_before")
    compact(raw_table, target_bytes)
    after_df = file_sizes(raw_table).selectExpr("partition", "files AS files_after")
    totals_df = (
        raw_table.read()
        .groupBy("part_day")
        .agg(
            count("*").alias("row_cnt"),
            count_distinct("record_id").alias("record_cnt"),
            total("stars").alias("stars_sum"),
        )
    )
    report_df = (
        totals_df.withColumn("partition", raw_table.partition_name())
        .join(before_df, "partition")
        .join(after_df, "partition")
    )
    return report_df.drop("partition").withColumnRenamed("part_day", "ingest_date")


def build_storage_report(
    table: Table, maintenance_report: MaintenanceReport
) -> DataFrame:
    """Return one row comparing a table's live row count with the count in all its data files, including unused ones."""
    time_col = (
        table.definition.retention.column
        if table.definition.retention
        else "update_time"
    )
    live_df = on_disk_df = table.read().select(time_col)
    if Folder(table.spark, table.path).exists("data"):
        on_disk_df = table.spark.read.schema(live_df.schema).parquet(
            f"{table.path}/data", recursiveFileLookup=True
        )
    combined_df = live_df.withColumn("is_kept", lit(True)).union(
        on_disk_df.withColumn("is_kept", lit(False))
    )
    return combined_df.selectExpr(
        "count_if(is_kept) AS rows_kept",
        f"min({time_col}) FILTER (WHERE is_kept) AS oldest_kept",
        "count_if(NOT is_kept) AS rows_on_disk",
        f"{maintenance_report.bytes_freed}L AS bytes_freed",
    )


def _tables_with_retention(
    warehouse: Warehouse, data_dir: str
) -> dict[str, Callable[[], Table]]:
    """Map each table name to a function that opens the table and seeds it from the input if it is new."""
    observations_df = OBSERVATIONS.read(warehouse.spark, data_dir)

    def open_and_seed(
        definition: TableDefinition, loader: Callable, seed_df: DataFrame
    ) -> Table:
        table = warehouse.table(definition)
        loader(table, seed_df)
        return table

    return {
        "raw_observations": partial(
            open_and_seed, RAW_OBSERVATIONS, load_history, observations_df
        ),
        "raw_details": partial(
            open_and_seed,
            RAW_DETAILS,
            load_history,
            DETAILS.read(warehouse.spark, data_dir),
        ),
        "snapshot": partial(
            open_and_seed,
            SNAPSHOT,
            load_once,
            get_latest_versions(to_snapshot_versions(observations_df)),
        ),
        "daily": partial(
            open_and_seed, COLD_DAILY, load_once, repo_days(observations_df)
        ),
    }


def hot_partition_expiry(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    dry_run: bool = False,
) -> DataFrame:
    """Expire hot table partitions over three months back or one ahead. A new table is first seeded from the input.

    Returns one row per month, with row counts before and after. Expired months remain available at daily grain in the
    cold table. A ``dry_run`` only reports which months would expire.
    """
    return expire_and_report(
        seeded_hot_table(Warehouse(spark, warehouse_dir), data_dir), as_of, dry_run
    )


def layer_retention(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply retention to the raw, snapshot and daily tables. New tables are first seeded from the input.

    Raw rows are retained for 7 days, the snapshot for 30 and the daily table for 90, counted back from ``as_of``.
    Returns one row per table with the purged and retained row counts.
    """
    table_factories = _tables_with_retention(Warehouse(spark, warehouse_dir), data_dir)

    def apply_retention(name: str) -> DataFrame:
        return purge_and_report(table_factories[name](), as_of).select(
            lit(name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(apply_retention, name) for name in table_factories)
        ),
    )


def storage_reclaim_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    grace_seconds: int = READER_GRACE_SECONDS,
) -> DataFrame:
    """Purge, expire, compact and clean up the raw, snapshot, daily and hot tables. New tables are seeded first.

    Returns one row per table, with its live and on-disk row counts. Files are deleted ``grace_seconds`` after they
    were replaced, unless a stream has yet to read them. Only files written by this process are deleted;
    ``maintain --list-unused`` lists the others.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table_factories = _tables_with_retention(warehouse, data_dir) | {
        "hot": partial(seeded_hot_table, warehouse, data_dir)
    }

    def reclaim_storage(name: str) -> tuple[MaintenanceReport, DataFrame]:
        table = table_factories[name]()
        report = maintain_table(table, as_of, grace_seconds)
        return report, build_storage_report(table, report).select(
            lit(name).alias("table_name"), "*"
        )

    reports, storage_dfs = zip(
        *run_concurrently(
            spark, *(partial(reclaim_storage, name) for name in table_factories)
        ),
        strict=True,
    )
    log_version_alarms(warehouse, reports)
    return reduce(DataFrame.unionByName, storage_dfs)


def ods_compaction(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the small files that streaming writes to the raw table. A new table is first seeded from the input.

    Returns one row per day, with file counts before and after, and control totals to verify the data is unchanged.
    """
    raw_table = Warehouse(spark, warehouse_dir).table(RAW_OBSERVATIONS)
    load_history(raw_table, OBSERVATIONS.read(spark, data_dir))
    return compact_and_report(raw_table, target_bytes)
