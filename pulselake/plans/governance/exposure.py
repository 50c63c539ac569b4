"""Use lineage to find the tables impacted by failing data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring_index

from pulselake.operators.graph import shortest_hops_from
from pulselake.operators.latest import earliest_by_key, latest_by_key
from pulselake.operators.lookups import join_lookup
from pulselake.plans.governance.checks import FAIL
from pulselake.plans.governance.lineage import to_edge_list
from pulselake.session import materialize
from pulselake.sources.inputs import LINEAGE_ENTRIES, QUALITY_RESULTS


def failing_tables(quality_log: DataFrame) -> DataFrame:
    """Count the checks whose latest run failed, per table. Check names have the form ``table:rule``."""
    runs = quality_log.select("check_name", "checked_at", "id", "status")
    return (
        latest_by_key(runs, ["check_name"], ["checked_at", "id"])
        .filter(col("status") == FAIL)
        .groupBy(substring_index("check_name", ":", 1).alias("failing_table"))
        .agg(count("*").alias("checks"))
    )


def find_impacted_tables(quality_log: DataFrame, lineage_log: DataFrame) -> DataFrame:
    """Return each table that fails a check or is downstream of one that does, with the nearest failing table."""
    failing = materialize(failing_tables(quality_log))
    paths = shortest_hops_from(
        failing.select("failing_table"), to_edge_list(lineage_log)
    )
    nearest = earliest_by_key(
        join_lookup(
            paths.toDF("failing_table", "table_name", "hops"),
            failing,
            ["failing_table"],
            salt_by="table_name",
        ),
        ["table_name"],
        ["hops", "failing_table"],
        failing_tables=count("*"),
        failing_checks=F.sum("checks"),
    )
    return nearest.selectExpr(
        "table_name",
        "failing_table AS nearest_failing_table",
        "hops",
        "failing_tables",
        "failing_checks",
    )


def failing_check_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables impacted by a currently failing check, either on the table itself or upstream.

    Returns one row per table, with counts of the failing tables and checks that affect it. The nearest failing table
    (ties broken by name) is the starting point for debugging; ``hops`` is 0 if that is the table itself.
    """
    return find_impacted_tables(
        QUALITY_RESULTS.read(spark, data_dir), LINEAGE_ENTRIES.read(spark, data_dir)
    )
