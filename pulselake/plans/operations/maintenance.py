"""Routine maintenance of every table in a warehouse: retention, compaction and file cleanup."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql.functions import lit

from pulselake.plans.governance.checks import WARN, log_results
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.layers import HOT_HOURLY
from pulselake.warehouse.reclaim import stored_versions, find_obsolete_files
from pulselake.warehouse.table import READER_GRACE_SECONDS, Table
from pulselake.warehouse.upkeep import compact, expire_months, purge_expired_rows

MAX_STORED_VERSIONS = 1000


class MaintenanceReport(NamedTuple):
    """Maintenance results. ``removable`` lists obsolete files from earlier runs, as a run deletes only its own."""

    table: str
    expired_months: list[str]
    compacted_partitions: list[str]
    bytes_freed: int
    removable: list[str]
    versions: int


def maintain_table(
    table: Table, retain_as_of: datetime | None, grace_seconds: float
) -> MaintenanceReport:
    """Compact and clean up a table. If ``retain_as_of`` is set, first apply retention or monthly partition expiry."""
    table_name = table.definition.name
    expired_months = []
    if retain_as_of and table_name == HOT_HOURLY.name:
        expired_months = expire_months(table, retain_as_of)
    if retain_as_of and table.definition.retention:
        purge_expired_rows(table, retain_as_of)
    compacted_partitions = compact(table)
    bytes_freed, skipped_paths = table.erase_own(
        find_obsolete_files(table, grace_seconds)
    )
    removable = [f"{table.path}/{path}" for path in skipped_paths]
    return MaintenanceReport(
        table_name,
        expired_months,
        compacted_partitions,
        bytes_freed,
        removable,
        stored_versions(table),
    )


def log_version_alarms(
    warehouse: Warehouse, reports: Sequence[MaintenanceReport]
) -> None:
    """Write a warning to the quality log for each table that exceeds ``MAX_STORED_VERSIONS``."""
    for report in reports:
        if report.versions > MAX_STORED_VERSIONS:
            warning_df = warehouse.spark.range(1).withColumns(
                {"status": lit(WARN), "versions": lit(report.versions)}
            )
            log_results(
                warehouse,
                warning_df,
                lit(f"{report.table}:stored_versions"),
                ["versions"],
            )


def maintain(
    warehouse: Warehouse,
    retain_as_of: datetime | None = None,
    grace_seconds: float = READER_GRACE_SECONDS,
) -> list[MaintenanceReport]:
    """Run maintenance on all tables. Replaced files are retained for ``grace_seconds`` to protect active readers."""
    reports = [
        maintain_table(table, retain_as_of, grace_seconds)
        for table in warehouse.tables()
    ]
    log_version_alarms(warehouse, reports)
    return reports
