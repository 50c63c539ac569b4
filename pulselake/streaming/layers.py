"""Streaming upserts into the keyed layers, either individually from the raw stream or together from the messages.

The tables themselves hold the state, so late rows are never dropped and no per-key state store is needed. Spark
can't prune columns through ``foreachBatch``, so each stream selects the columns it needs beforehand.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.columns import format_topics, total
from pulselake.functions.times import format_day, current_utc_datetime
from pulselake.operators.filters import filter_not_null
from pulselake.plans.governance.lineage import record_lineage
from pulselake.plans.models.daily import DAILY_FIELDS, upsert_daily
from pulselake.plans.models.facts import (
    HOURLY_ACTIVITY,
    KEPT_BY_STREAM,
    upsert_activity,
)
from pulselake.plans.models.hot import (
    HOT_COLUMNS,
    HOT_FIELDS,
    group_hot_by_day,
    is_loadable,
    upsert_hot,
)
from pulselake.plans.models.snapshots import to_snapshot_versions, upsert_snapshot
from pulselake.session import run_concurrently
from pulselake.sources.inputs import (
    OBSERVATION_MESSAGES,
    OBSERVATIONS,
    read_observation_stream,
)
from pulselake.sources.topics import subscribe
from pulselake.streaming.ingest import OBSERVATION_FEED, RawWriter
from pulselake.streaming.runner import POLL_INTERVAL, start
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition, by_month
from pulselake.warehouse.layers import (
    COLD_DAILY,
    HOT_HOURLY,
    RAW_OBSERVATIONS,
    SNAPSHOT,
)
from pulselake.warehouse.table import Batch, Table

HOT_QUARANTINE = TableDefinition(
    f"{HOT_HOURLY.name}_quarantine",
    {name: OBSERVATIONS.columns[name] for name in (*HOT_FIELDS, "_insert_time")},
    partitions=by_month("_insert_time"),
)

DERIVED_TABLES = (SNAPSHOT, COLD_DAILY, HOT_HOURLY, HOURLY_ACTIVITY)
DEPENDENCIES = (
    OBSERVATION_FEED.dependency,
    *((RAW_OBSERVATIONS, table) for table in DERIVED_TABLES),
)


def _quarantine_unloadable(
    quarantine: Table, observations: DataFrame, batch: Batch
) -> None:
    quarantine.append(observations.filter(~is_loadable()), batch, shuffle=False)


def start_snapshot(
    observations: DataFrame, warehouse: Warehouse, once: bool = False
) -> StreamingQuery:
    """Start a query that upserts into the daily snapshot table."""
    table = warehouse.table(SNAPSHOT)
    versions = to_snapshot_versions(observations)
    checkpoint = warehouse.checkpoint(SNAPSHOT.name)
    return start(
        versions,
        lambda df, _: upsert_snapshot(table, df),
        checkpoint,
        once,
        interval=POLL_INTERVAL,
    )


def start_daily(
    observations: DataFrame, warehouse: Warehouse, once: bool = False
) -> StreamingQuery:
    """Start a query that upserts into the cold daily table."""
    table = warehouse.table(COLD_DAILY)
    projected_df = observations.select(*DAILY_FIELDS, "_insert_time")
    checkpoint = warehouse.checkpoint(COLD_DAILY.name)
    return start(
        projected_df,
        lambda df, _: upsert_daily(table, df),
        checkpoint,
        once,
        interval=POLL_INTERVAL,
    )


def start_hot(
    observations: DataFrame, warehouse: Warehouse, once: bool = False
) -> StreamingQuery:
    """Start a query that upserts into the hot hourly table and quarantines invalid rows."""
    hot = warehouse.table(HOT_HOURLY)
    quarantine = warehouse.table(HOT_QUARANTINE)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: upsert_hot(hot, batch_df),
            lambda: _quarantine_unloadable(quarantine, batch_df, batch),
        )

    return start(
        observations.select(*HOT_QUARANTINE.columns),
        write_batch,
        warehouse.checkpoint(HOT_HOURLY.name),
        once,
    )


def start_realtime_layers(
    messages: DataFrame, warehouse: Warehouse, once: bool = False
) -> StreamingQuery:
    """Load the raw, snapshot, daily and hot tables, and the charts' hourly activity, from one message stream.

    A new keyed table is first backfilled from the raw table. A batch is committed only after all five tables are
    written, so a restart after a partial write retries it and restores consistency. For rows with the same
    timestamp and record id, all layers break the tie by the higher star count.
    """
    warehouse.bootstrap()
    write_raw = RawWriter(warehouse, OBSERVATION_FEED)
    spark, raw = warehouse.spark, write_raw.raw
    snapshot, daily, hot, activity, quarantine = map(
        warehouse.table, (*DERIVED_TABLES, HOT_QUARANTINE)
    )
    upserts = {
        snapshot: lambda df: upsert_snapshot(
            snapshot, to_snapshot_versions(df), ["stars"]
        ),
        daily: lambda df: upsert_daily(daily, df),
        hot: lambda df: upsert_hot(hot, df, ["current_stars"]),
        activity: lambda df: upsert_activity(activity, df),
    }

    def is_backfilled(table: Table) -> bool:
        return (
            table.version().has(KEPT_BY_STREAM)
            if table is activity
            else table.was_written()
        )

    if raw.was_written():
        run_concurrently(
            spark,
            *(
                partial(upsert, raw.rows())
                for table, upsert in upserts.items()
                if not is_backfilled(table)
            ),
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        ingested_df = raw.rows(write_raw(batch_df, batch))
        run_concurrently(
            spark,
            *(partial(upsert, ingested_df) for upsert in upserts.values()),
            lambda: _quarantine_unloadable(quarantine, ingested_df, batch),
            lambda: record_lineage(
                warehouse,
                DEPENDENCIES,
                f"realtime_{batch.number}",
                current_utc_datetime(),
                batch,
            ),
        )
        if not is_backfilled(activity):
            activity.mark(dict([KEPT_BY_STREAM]))

    return start(messages, write_batch, warehouse.checkpoint("realtime_layers"), once)


def compare_realtime_layers(warehouse: Warehouse) -> DataFrame:
    """Return metrics from the four real-time tables, joined by repository and day."""
    join_keys = list(COLD_DAILY.key)
    definitions = (RAW_OBSERVATIONS, SNAPSHOT, COLD_DAILY, HOT_HOURLY)
    raw_df, snapshot_df, daily_df, hot_df = (
        warehouse.table(definition).rows() for definition in definitions
    )
    raw_by_day = filter_not_null(raw_df, "repo_id", "_insert_time").groupBy(
        "repo_id", format_day("_insert_time").alias("stat_date")
    )
    hot_metrics_df = group_hot_by_day(hot_df).agg(
        count("*").alias("hot_rows"), total("current_stars").alias("hot_stars")
    )
    return (
        raw_by_day.agg(count("*").alias("raw_rows"))
        .join(
            snapshot_df.selectExpr(
                "repo_id", "snapshot_date AS stat_date", "stars AS snapshot_stars"
            ),
            join_keys,
            "left",
        )
        .join(
            daily_df.select(*join_keys, "total_stars", "daily_stars_delta"),
            join_keys,
            "left",
        )
        .join(hot_metrics_df, join_keys, "left")
        .fillna(0, ["hot_rows", "hot_stars"])
    )


def dwd_snapshot_stream(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the raw table into the daily snapshot, keeping each repository's latest observation per day.

    Return one row per repository and ingestion date. A late-arriving older row never overwrites a newer one.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    start_snapshot(
        read_observation_stream(warehouse, SNAPSHOT, data_dir), warehouse, once=True
    ).awaitTermination()
    return (
        warehouse.table(SNAPSHOT)
        .rows()
        .drop("source_batch", "record_id")
        .withColumn("topics", format_topics())
    )


def dws_daily_agg_stream(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the raw table into the cold table of daily totals and deltas.

    Return one row per repository and ingestion date, with the maximum and range (max minus min) of each count
    across the day's observations.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    start_daily(
        read_observation_stream(warehouse, COLD_DAILY, data_dir), warehouse, once=True
    ).awaitTermination()
    return warehouse.table(COLD_DAILY).rows().drop("source_batch")


def hot_hourly_stream(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the raw table into the hot table: one row per repository and hour, partitioned by month.

    Each hour's latest observation is kept, with the increments reported by the collector. Rows missing an id, name
    or timestamp are quarantined.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    start_hot(
        read_observation_stream(warehouse, HOT_HOURLY, data_dir), warehouse, once=True
    ).awaitTermination()
    return warehouse.table(HOT_HOURLY).read().select(*HOT_COLUMNS)


def realtime_layers_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the full real-time pipeline on the messages and compare its four tables.

    Return one row per repository and day in the raw table, with the matching snapshot, daily and hot metrics.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    messages = subscribe(spark, OBSERVATION_MESSAGES.path(data_dir))
    start_realtime_layers(messages, warehouse, once=True).awaitTermination()
    return compare_realtime_layers(warehouse)
