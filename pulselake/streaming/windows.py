"""Per-repository event-time window aggregates, emitted once the watermark passes the end of the window."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.columns import floor_div, spread
from pulselake.functions.times import MINUTE_US, epoch_micros, from_epoch_micros
from pulselake.operators.filters import filter_not_null
from pulselake.sources.inputs import OBSERVATIONS
from pulselake.streaming.replay import Replay
from pulselake.streaming.runner import append_stateful, start, with_watermark
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition, by_month
from pulselake.warehouse.layers import TRACE_COLUMNS

_REQUIRED_COLUMNS = ("repo_id", "_insert_time", "stars", "forks", "crawl_batch")


def window_table(minutes: int) -> TableDefinition:
    columns = {
        "repo_id": "bigint",
        "window_start": "timestamp_ntz",
        "observations": "bigint",
        "current_stars": "bigint",
        "stars_increment": "bigint",
        "forks_increment": "bigint",
        **TRACE_COLUMNS,
    }
    return TableDefinition(
        f"dws.repo_windows_{minutes}m", columns, partitions=by_month("window_start")
    )


def window_totals(observations: DataFrame, minutes: int) -> DataFrame:
    """Aggregate over tumbling windows of ``_insert_time``, with one state row per repository and open window."""
    # F.window controls when a group is finalized. window_start uses the original event time, which is never adjusted.
    window_us = minutes * MINUTE_US
    window_start = from_epoch_micros(
        floor_div(epoch_micros("_insert_time"), window_us) * window_us
    )
    return (
        with_watermark(
            filter_not_null(observations, "repo_id", "_insert_time"),
            "_insert_time",
            "arrived",
        )
        .groupBy(
            "repo_id",
            window_start.alias("window_start"),
            window("arrived", f"{minutes} minutes"),
        )
        .agg(
            count("*").alias("observations"),
            F.max("stars").alias("current_stars"),
            spread("stars").alias("stars_increment"),
            spread("forks").alias("forks_increment"),
            F.max("_insert_time").alias("etl_time"),
            F.max("crawl_batch").alias("source_batch"),
        )
    )


def start_windows(
    observations: DataFrame, warehouse: Warehouse, once: bool = False, minutes: int = 60
) -> StreamingQuery:
    """Start a query that appends each finalized window. Late rows for a finalized window are dropped."""
    table = warehouse.table(window_table(minutes))
    checkpoint = warehouse.checkpoint(table.definition.name)
    return start(
        window_totals(observations, minutes), append_stateful(table), checkpoint, once
    )


def replay_windows(
    warehouse: Warehouse, data_dir: str, minutes: int, step_bytes: int | None = None
) -> DataFrame:
    """Replay the raw table in event-time order and return the finalized windows."""
    target = window_table(minutes)
    start_query = partial(
        start_windows, warehouse=warehouse, once=True, minutes=minutes
    )
    replay = Replay(warehouse, target, data_dir, step_bytes)
    replay.run(
        filter_not_null(replay.source(OBSERVATIONS), "repo_id", "_insert_time").select(
            *_REQUIRED_COLUMNS
        ),
        "_insert_time",
        start_query,
    )
    return warehouse.table(target).rows().drop(*TRACE_COLUMNS)


def stream_hourly_windows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    step_bytes: int | None = None,
) -> DataFrame:
    """Stream the raw table and return per-repository aggregates for finalized hourly windows.

    Each window is appended once, after a row ten seconds past its end has been seen, and is never updated.
    """
    return replay_windows(Warehouse(spark, warehouse_dir), data_dir, 60, step_bytes)


def stream_five_minute_windows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    step_bytes: int | None = None,
) -> DataFrame:
    """Stream the raw table and return per-repository aggregates for finalized five-minute windows.

    A lower-latency variant of :func:`stream_hourly_windows`, with one window per poll interval.
    """
    return replay_windows(Warehouse(spark, warehouse_dir), data_dir, 5, step_bytes)
