"""Streaming deduplication by record ID: exact with unbounded state, or within the watermark with bounded state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    session_window,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.times import day_of
from pulselake.operators.filters import filter_not_null
from pulselake.operators.latest import earliest_by_key
from pulselake.operators.lookups import filter_by_keys
from pulselake.session import default_settings, materialize
from pulselake.sources.inputs import OBSERVATIONS, read_observation_stream
from pulselake.sources.schemas import WATERMARK_SECONDS
from pulselake.streaming.replay import Replay
from pulselake.streaming.runner import append_stateful, start, with_watermark
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition, by_day, by_month
from pulselake.warehouse.table import Table

_KEY = ["record_id"]
_COLUMNS = (
    *_KEY,
    "repo_id",
    "repo_name",
    "language",
    "stars",
    "forks",
    "crawl_batch",
    "event_time",
    "_insert_time",
)

UNIQUE_RECORDS = TableDefinition(
    "dwd.unique_records",
    {name: OBSERVATIONS.columns[name] for name in _COLUMNS},
    partitions=by_day("_insert_time"),
)
WATERMARK_DEDUPED_RECORDS = TableDefinition(
    "dwd.prompt_records", UNIQUE_RECORDS.columns, partitions=by_month("_insert_time")
)

# Merge sessions within each partition first, so that a heavily duplicated ID shuffles only one row per task.
_SESSION_WINDOW_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def select_valid_records(observations: DataFrame) -> DataFrame:
    return filter_not_null(observations, *_KEY, "_insert_time").select(*_COLUMNS)


def deduplicate_records(records_df: DataFrame) -> DataFrame:
    """Return the earliest row for each record ID, with all ``days`` on which that ID was ingested."""
    return earliest_by_key(
        records_df, _KEY, ["_insert_time"], days=collect_set(day_of("_insert_time"))
    )


def upsert_records(table: Table, deduped_df: DataFrame) -> None:
    """Upsert the cumulative result of :func:`deduplicate_records` for the IDs in the current micro-batch.

    An ID can only be stored in a partition listed in its ``days``, so the lookup reads just the ID and timestamp
    columns of those partitions. New IDs are appended; a partition is rewritten only in the rare case that an
    incoming duplicate sorts before the stored row.
    """
    if not table.folders():
        table.replace(deduped_df, [])
        return
    deduped_df = materialize(deduped_df)
    incoming_df = deduped_df.drop("days")
    candidate_partitions = table.folders_for(
        deduped_df.select(explode("days").alias("_insert_time"))
    )
    stored_times_df = filter_by_keys(
        table.rows(candidate_partitions).select(*_KEY, "_insert_time"),
        incoming_df,
        _KEY,
    )
    existing_df = materialize(
        stored_times_df.withColumnRenamed("_insert_time", "stored_time")
    )
    inserts_df = incoming_df.join(existing_df, _KEY, "left_anti")
    update_candidates_df = incoming_df.join(existing_df, _KEY).filter(
        "_insert_time <= stored_time"
    )

    matched_times_df = update_candidates_df.selectExpr("stored_time AS _insert_time")
    sort_key = struct("_insert_time", *_COLUMNS[:-1])
    stored_sort_keys_df = filter_by_keys(
        table.rows(table.folders_for(matched_times_df)), update_candidates_df, _KEY
    ).select(*_KEY, sort_key.alias("held"))
    updates_df = materialize(
        update_candidates_df.join(stored_sort_keys_df, _KEY).filter(
            sort_key < col("held")
        )
    )

    affected_partitions = table.folders_for(
        updates_df.selectExpr("stored_time AS _insert_time")
    )
    unchanged_df = table.rows(affected_partitions).join(updates_df, _KEY, "left_anti")
    table.replace(
        unchanged_df.unionByName(updates_df.select(*_COLUMNS)).unionByName(inserts_df),
        affected_partitions,
    )


def start_dedup(
    observations: DataFrame, warehouse: Warehouse, once: bool = False
) -> StreamingQuery:
    """Start the exact deduplication query. The state store keeps every ID; each micro-batch looks up only its own."""
    table = warehouse.table(UNIQUE_RECORDS)
    checkpoint = warehouse.checkpoint(UNIQUE_RECORDS.name)
    deduped_df = deduplicate_records(select_valid_records(observations))
    return start(
        deduped_df,
        lambda batch_df, _: upsert_records(table, batch_df),
        checkpoint,
        once,
        "update",
    )


def start_watermark_dedup(
    observations: DataFrame, warehouse: Warehouse, once: bool = False
) -> StreamingQuery:
    """Start a query that emits the earliest row per record ID and session window, using a ten-second gap.

    A session is emitted when the watermark closes it, so state holds only recent IDs. The trade-off is that
    duplicates beyond the gap are emitted again and late rows are dropped.
    """
    records_df = with_watermark(
        select_valid_records(observations), "_insert_time", "arrived"
    )
    sessions = records_df.groupBy(
        *_KEY, session_window("arrived", f"{WATERMARK_SECONDS} seconds")
    )
    deduped_df = sessions.agg(
        F.min(struct("_insert_time", *_COLUMNS[:-1])).alias("first")
    ).select("first.*")
    write_batch = append_stateful(warehouse.table(WATERMARK_DEDUPED_RECORDS))
    with default_settings(warehouse.spark, _SESSION_WINDOW_SETTINGS):
        return start(
            deduped_df,
            write_batch,
            warehouse.checkpoint(WATERMARK_DEDUPED_RECORDS.name),
            once,
        )


def stream_dedup_within_watermark(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    step_bytes: int | None = None,
) -> DataFrame:
    """Replay the raw table in time order, deduplicate within the watermark and count deliveries per record ID.

    Unlike :func:`stream_dedup_records`, state doesn't grow with the table. Multiple deliveries mean that a
    duplicate's timestamp is more than ten seconds after the previous one. Records from the last twenty seconds are
    not emitted until a later row advances the watermark.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    start_query = partial(start_watermark_dedup, warehouse=warehouse, once=True)
    replay = Replay(warehouse, WATERMARK_DEDUPED_RECORDS, data_dir, step_bytes)
    replay.run(
        select_valid_records(replay.source(OBSERVATIONS)), "_insert_time", start_query
    )
    return (
        warehouse.table(WATERMARK_DEDUPED_RECORDS)
        .rows()
        .groupBy(*_KEY)
        .agg(count("*").alias("deliveries"))
    )


def stream_dedup_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the raw table into a deduplicated table that keeps the earliest row for each record ID.

    Duplicates are detected however late they arrive, and a late row with an earlier timestamp replaces the stored one.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    start_dedup(
        read_observation_stream(warehouse, UNIQUE_RECORDS, data_dir),
        warehouse,
        once=True,
    ).awaitTermination()
    return warehouse.table(UNIQUE_RECORDS).rows()
