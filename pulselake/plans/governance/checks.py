"""Declarative data quality checks and result logging."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from pulselake.functions.columns import total
from pulselake.functions.times import utc_now
from pulselake.session import materialize
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition
from pulselake.warehouse.layers import QUALITY_LOG

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

# Warning and failure thresholds for all latency checks.
WARN_AFTER_SECONDS = 30
FAIL_AFTER_SECONDS = 300


@dataclass(frozen=True)
class Check:
    """A named rule. A failure rate up to ``tolerance``, as a fraction of the rows, only produces a warning."""

    name: str
    tolerance: float = field(default=0.0, kw_only=True)


@dataclass(frozen=True)
class NotNull(Check):
    """Fails for every row in which the column is null."""

    column: str

    def broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange(Check):
    """Fails for every row with a value outside the inclusive bounds. Nulls pass."""

    column: str
    lowest: float | None = None
    highest: float | None = None

    def broken(self) -> Column:
        return (col(self.column) < lit(self.lowest)) | (
            col(self.column) > lit(self.highest)
        )


@dataclass(frozen=True)
class Unique(Check):
    """Fails once for each duplicated combination of non-null values."""

    columns: tuple[str, ...]


def get_declared_checks(definition: TableDefinition) -> list[Check]:
    """Derive uniqueness and not-null checks from a table's key and required columns."""
    unique_checks = [Unique("unique_key", definition.key)] if definition.key else []
    return [
        *unique_checks,
        *(NotNull(f"not_null_{name}", name) for name in definition.required),
    ]


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one result per check. Row-level checks share one scan; each uniqueness check needs its own group-by."""
    row_rules = {
        check: check.broken() for check in checks if not isinstance(check, Unique)
    }
    results = [_count_failures(df, row_rules, count("*"))] if row_rules else []
    for check in checks:
        if isinstance(check, Unique):
            key_counts = df.groupBy(*check.columns).agg(count("*").alias("_rows"))
            is_duplicate = expr(
                " AND ".join(
                    ["_rows > 1", *(f"`{name}` IS NOT NULL" for name in check.columns)]
                )
            )
            results.append(
                _count_failures(key_counts, {check: is_duplicate}, total("_rows"))
            )
    return reduce(DataFrame.unionByName, results)


def _count_failures(
    df: DataFrame, rules: dict[Check, Column], row_count: Column
) -> DataFrame:
    results = []
    for check, failure_condition in rules.items():
        failures = count_if(failure_condition)
        status = (
            when(failures == 0, PASS)
            .when(failures <= row_count * check.tolerance, WARN)
            .otherwise(FAIL)
        )
        name = lit(check.name).alias("check_name")
        results.append(struct(name, status.alias("status"), failures.alias("failures")))
    aggregated = df.agg(
        array(*results).alias("results"), row_count.alias("checked_rows")
    )
    return aggregated.select(inline("results"), "checked_rows")


def log_results(
    warehouse: Warehouse,
    results: DataFrame,
    check_name: Column,
    detail_cols: Sequence[str],
) -> DataFrame:
    """Append results with a ``status`` to the quality log, serializing ``detail_cols`` as JSON, and return them."""
    results = materialize(results)
    entries = results.select(
        check_name.alias("check_name"),
        "status",
        to_json(struct(*detail_cols), {"ignoreNullFields": "false"}).alias("detail"),
        utc_now().alias("checked_at"),
    )
    warehouse.table(QUALITY_LOG).append(
        entries.withColumn("id", xxhash64("check_name", "checked_at"))
    )
    return results


def check_and_log(
    warehouse: Warehouse, table_name: str, df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Run checks on a table's rows and log each result as ``table:check``."""
    results = run_checks(df, checks).withColumn("failed_rows", col("failures"))
    qualified_name = concat(lit(f"{table_name}:"), "check_name")
    return log_results(
        warehouse, results, qualified_name, ["checked_rows", "failed_rows"]
    ).drop("failed_rows")
