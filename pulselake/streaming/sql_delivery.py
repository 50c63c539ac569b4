"""Upsert the hot hourly rows into a keyed table in an external SQL database."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulselake.files import Folder
from pulselake.plans.models.hot import (
    HOT_COLUMNS,
    HOT_FIELDS,
    HOT_ORDER,
    to_hot_versions,
)
from pulselake.session import repartition_across_cores
from pulselake.sources.inputs import OBSERVATION_MESSAGES
from pulselake.sources.messages import decoded_observations
from pulselake.sources.topics import subscribe
from pulselake.streaming.runner import start
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.layers import HOT_HOURLY
from pulselake.warehouse.sql_store import MAX_CONNECTIONS, SqlTable
from pulselake.warehouse.table import Batch


def hot_sql_table(
    spark: SparkSession,
    url: str,
    table_name: str = HOT_HOURLY.short_name,
    connections: int = MAX_CONNECTIONS,
) -> SqlTable:
    """Return the hot table in the database at ``url``, creating it if it doesn't exist."""
    columns = {column: HOT_HOURLY.columns[column] for column in HOT_COLUMNS}
    table = SqlTable(spark, url, table_name, columns, HOT_HOURLY.key, connections)
    table.create()
    return table


def embedded_database_url(warehouse: Warehouse) -> str:
    """Return the URL of a SQLite file in the warehouse folder, for trying the job without a database server."""
    folder = Folder(warehouse.spark, warehouse.root).mounted_at()
    if folder is None:
        raise ValueError(
            "this warehouse isn't on a mounted disk; pass the address of a database that executors reach"
        )
    folder.mkdir(parents=True, exist_ok=True)
    return f"sqlite://{quote(str(folder))}/sql_store.db"


def start_sql_delivery(
    messages: DataFrame, warehouse: Warehouse, table: SqlTable, once: bool = False
) -> StreamingQuery:
    """Upsert hot rows from observation messages every ten seconds, flushing up to 1000 rows at a time."""

    def write_batch(batch_df: DataFrame, _: Batch) -> None:
        table.upsert(
            to_hot_versions(
                decoded_observations(repartition_across_cores(batch_df), HOT_FIELDS)
            ),
            HOT_ORDER,
        )

    return start(messages, write_batch, warehouse.checkpoint(f"sql.{table.name}"), once)


def hot_sql_store_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    url: str | None = None,
    table_name: str = HOT_HOURLY.short_name,
    connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Stream the messages into the hot table of a SQL database and read it back.

    ``url`` is a ``postgresql://``, ``mysql://`` or ``sqlite://`` URL and defaults to a SQLite file in the warehouse.
    ``connections`` is the number of concurrent read or write tasks.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = hot_sql_table(
        spark, url or embedded_database_url(warehouse), table_name, connections
    )
    messages = subscribe(spark, OBSERVATION_MESSAGES.path(data_dir))
    start_sql_delivery(messages, warehouse, table, once=True).awaitTermination()
    return table.read()
