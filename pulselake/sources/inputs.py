"""Input tables that jobs read from their ``data_dir``.

The directory contains landing tables, each a Parquet file or directory named ``<table>.parquet``. It may also be a
warehouse root. In that case its raw tables and logs are read in place of the landing tables, and reports read its
derived tables instead of recomputing them.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulselake.files import to_ddl, stream_files
from pulselake.functions.times import time_literal
from pulselake.sources import schemas
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition
from pulselake.warehouse.layers import (
    LINEAGE_LOG,
    QUALITY_LOG,
    RAW_DETAILS,
    RAW_OBSERVATIONS,
)
from pulselake.warehouse.table import Table


@dataclass(frozen=True)
class Input:
    """An input table with its schema and, optionally, a warehouse table that can be read in its place."""

    name: str
    columns: Mapping[str, str]
    stored_as: TableDefinition | None = None

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        if warehouse_table := self._stored(spark, data_dir):
            return warehouse_table.read().select(*self.columns)
        return spark.read.schema(to_ddl(self.columns)).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, checkpoint: str, **options: object
    ) -> DataFrame:
        """Read the table as a stream for the query that uses ``checkpoint``."""
        if warehouse_table := self._stored(spark, data_dir):
            return warehouse_table.stream(checkpoint, **options).select(*self.columns)
        return stream_files(spark, self.path(data_dir), self.columns, **options)

    def _stored(self, spark: SparkSession, data_dir: str) -> Table | None:
        return self.stored_as and Warehouse(spark, data_dir).find(self.stored_as)


OBSERVATIONS = Input("repo_observations", schemas.OBSERVATION_COLUMNS, RAW_OBSERVATIONS)
DETAILS = Input("repo_details", schemas.DETAIL_COLUMNS, RAW_DETAILS)
OBSERVATION_MESSAGES = Input("repo_messages", schemas.MESSAGE_COLUMNS)
DETAIL_MESSAGES = Input("detail_messages", schemas.MESSAGE_COLUMNS)
SEARCH_RESPONSES = Input("search_responses", schemas.SEARCH_RESPONSE_COLUMNS)
LANGUAGE_CATEGORIES = Input(
    "language_categories", {"language_name": "string", "category": "string"}
)
LINEAGE_ENTRIES = Input("lineage_log", schemas.LINEAGE_COLUMNS, LINEAGE_LOG)
QUALITY_RESULTS = Input("quality_check_log", schemas.QUALITY_COLUMNS, QUALITY_LOG)


def read_observation_stream(
    warehouse: Warehouse, target: TableDefinition, data_dir: str
) -> DataFrame:
    """Read observations as a stream for the query that writes to ``target``."""
    return OBSERVATIONS.stream(
        warehouse.spark, data_dir, warehouse.checkpoint(target.name)
    )


def read_observations_since(
    spark: SparkSession, data_dir: str, day: date | None
) -> DataFrame:
    """Read observations ingested on or after ``day``, or all observations if ``day`` is None."""
    if day is None:
        return OBSERVATIONS.read(spark, data_dir)
    if raw_table := get_populated_table(spark, data_dir, RAW_OBSERVATIONS):
        return raw_table.rows_since(day)
    return OBSERVATIONS.read(spark, data_dir).filter(
        col("_insert_time") >= time_literal(day)
    )


def get_populated_table(
    spark: SparkSession, data_dir: str, definition: TableDefinition
) -> Table | None:
    """Return the table if ``data_dir`` is a warehouse and the table has been written, otherwise None."""
    table = Warehouse(spark, data_dir).find(definition)
    return table if table and table.was_written() else None


def read_or_derive(
    spark: SparkSession,
    data_dir: str,
    definition: TableDefinition,
    derive: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read a derived table from ``data_dir``, or compute it from the observations if it hasn't been written."""
    table = get_populated_table(spark, data_dir, definition)
    return table.rows() if table else derive(OBSERVATIONS.read(spark, data_dir))
