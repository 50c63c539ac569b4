"""Bootstrap a warehouse and build an inventory of its tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulselake.session import run_concurrently
from pulselake.sources.inputs import DETAILS, OBSERVATIONS
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.layers import CORE_TABLES, RAW_DETAILS, RAW_OBSERVATIONS
from pulselake.warehouse.merges import load_history
from pulselake.warehouse.table import Table


def build_table_inventory(tables: Sequence[Table]) -> DataFrame:
    """Return one row per table with its declared metadata and row count."""

    def describe_table(table: Table) -> DataFrame:
        definition = table.definition
        metadata = {
            "layer": definition.layer,
            "table_name": definition.name,
            "key_columns": ",".join(definition.key),
            "partitioned_by": ",".join(definition.partitions),
        }
        return table.read().selectExpr(
            *(f"'{value}' AS {name}" for name, value in metadata.items()),
            f"{len(definition.columns)} AS column_cnt",
            f"int({definition.retention.days if definition.retention else 'NULL'}) AS retain_days",
            "count(*) AS row_cnt",
        )

    return reduce(DataFrame.unionByName, map(describe_table, tables))


def warehouse_bootstrap(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the five layers and their ten tables if missing, and backfill new raw tables from the landed history.

    Returns one row per table, with its metadata, row count and whether this run ``created`` it. Existing tables are
    left unchanged, so it is safe to run on every deployment.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    created_tables = warehouse.bootstrap()
    run_concurrently(
        spark,
        lambda: load_history(
            warehouse.table(RAW_OBSERVATIONS), OBSERVATIONS.read(spark, data_dir)
        ),
        lambda: load_history(
            warehouse.table(RAW_DETAILS), DETAILS.read(spark, data_dir)
        ),
    )
    inventory_df = build_table_inventory(
        [warehouse.table(definition) for definition in CORE_TABLES]
    )
    return inventory_df.withColumn("created", col("table_name").isin(created_tables))
