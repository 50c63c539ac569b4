"""Hourly monitoring of the latency between poll time and ingestion time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, when
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.times import SECOND_US, day_of, delay_micros, format_hour_slot
from pulselake.operators.filters import filter_not_null
from pulselake.plans.governance.checks import (
    FAIL,
    FAIL_AFTER_SECONDS,
    PASS,
    WARN,
    WARN_AFTER_SECONDS,
)
from pulselake.sources.inputs import read_observation_stream
from pulselake.streaming.runner import start
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition
from pulselake.warehouse.merges import replace_matching

LATENCY_ALARMS = TableDefinition(
    "meta.latency_alarms",
    {
        "hour_slot": "string",
        "row_cnt": "bigint",
        "untimed_rows": "bigint",
        "over_30s": "bigint",
        "over_5min": "bigint",
        "max_delay_us": "bigint",
        "status": "string",
    },
    key=("hour_slot",),
)


def hourly_latency(observations: DataFrame) -> DataFrame:
    """Aggregate latency per hour and assign a status based on the warning and failure thresholds.

    When streaming, this keeps one small state row per hour and needs no watermark, so late rows are always counted.
    """
    delay = col("delay")
    hourly_df = (
        filter_not_null(observations, "_insert_time")
        .withColumn("delay", delay_micros("event_time", "_insert_time"))
        .groupBy(
            day_of("_insert_time").alias("day"), hour("_insert_time").alias("hour")
        )
        .agg(
            count("*").alias("row_cnt"),
            count_if(delay.isNull()).alias("untimed_rows"),
            count_if(delay > WARN_AFTER_SECONDS * SECOND_US).alias("over_30s"),
            count_if(delay > FAIL_AFTER_SECONDS * SECOND_US).alias("over_5min"),
            F.max(delay).alias("max_delay_us"),
        )
    )
    status = (
        when(col("over_5min") > 0, FAIL).when(col("over_30s") > 0, WARN).otherwise(PASS)
    )
    return hourly_df.withColumns(
        {"hour_slot": format_hour_slot("day", "hour"), "status": status}
    ).select(*LATENCY_ALARMS.columns)


def start_latency_alarms(
    observations: DataFrame, warehouse: Warehouse, once: bool = False
) -> StreamingQuery:
    """Start a query that upserts the alarm status for each hour."""
    table = warehouse.table(LATENCY_ALARMS)
    checkpoint = warehouse.checkpoint(LATENCY_ALARMS.name)
    hourly_df = hourly_latency(observations)
    return start(
        hourly_df,
        lambda batch_df, _: replace_matching(table, batch_df),
        checkpoint,
        once,
        "update",
    )


def stream_latency_alarms(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the raw table into hourly latency alarms with 30-second and 5-minute thresholds.

    Returns one row per ingestion hour, counting the rows whose poll-to-ingestion latency exceeds each threshold. A
    single such row triggers a warning or a failure.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    observations = read_observation_stream(warehouse, LATENCY_ALARMS, data_dir)
    start_latency_alarms(observations, warehouse, once=True).awaitTermination()
    return warehouse.table(LATENCY_ALARMS).rows()
