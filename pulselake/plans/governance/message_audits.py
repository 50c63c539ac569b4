"""Audit topics for errors hidden by permissive parsing, late messages a watermark would drop, and consumer lag."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    make_dt_interval,
    shiftright,
    when,
)

from pulselake.functions.json_text import with_object
from pulselake.functions.times import day_of, millis_between
from pulselake.operators.filters import filter_not_null
from pulselake.operators.sequences import preceding_max, with_preceding_measures
from pulselake.plans.governance.checks import FAIL, PASS, log_results
from pulselake.session import repartition_across_cores
from pulselake.sources.inputs import DETAIL_MESSAGES, OBSERVATION_MESSAGES
from pulselake.sources.schemas import WATERMARK_SECONDS
from pulselake.sources.topics import offset_mark
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.layers import RAW_DETAILS, RAW_OBSERVATIONS

INTEGER_FIELDS = ("repo_id", "stars", "forks", "open_issues")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add each message's ``outcome``: empty, malformed, wrong_type, incomplete or ok, whichever matches first."""
    fields = dict.fromkeys(INTEGER_FIELDS, "variant") | {
        "record_id": "string",
        "event_time": "string",
    }
    has_wrong_type = " OR ".join(
        f"schema_of_variant(message.{name}) NOT IN ('BIGINT', 'VOID')"
        for name in INTEGER_FIELDS
    )
    is_incomplete = (
        "message.record_id IS NULL OR message.event_time IS NULL "
        "OR message.repo_id IS NULL OR is_variant_null(message.repo_id)"
    )
    outcome = (
        when(
            col("msg_value").isNull() | (btrim("msg_value", lit(" \t\r\n")) == ""),
            "empty",
        )
        .when(col("message").isNull(), "malformed")
        .when(expr(has_wrong_type), "wrong_type")
        .when(expr(is_incomplete), "incomplete")
        .otherwise("ok")
    )
    return (
        with_object(messages, "message", "msg_value", fields)
        .withColumn("outcome", outcome)
        .drop("message")
    )


def count_outcomes(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count messages by topic, day and outcome, with the first offset of each group."""
    messages = reduce(
        DataFrame.unionByName,
        (df.withColumn("topic", lit(name)) for name, df in topics.items()),
    )
    return (
        classify_messages(messages)
        .groupBy("topic", day_of("msg_time").alias("msg_date"), "outcome")
        .agg(count("*").alias("messages"), F.min("msg_offset").alias("first_offset"))
    )


def find_late_messages(messages: DataFrame, allowed_seconds: int) -> DataFrame:
    """Return messages more than ``allowed_seconds`` older than the maximum timestamp at any lower offset."""
    timestamped = filter_not_null(messages, "msg_time").select("msg_offset", "msg_time")
    # Offsets are unique, so each block holds at most 2**16 messages, or 2**24 summaries at the coarser levels.
    blocks = [shiftright("msg_offset", 40), shiftright("msg_offset", 16)]
    with_max_time = with_preceding_measures(
        timestamped, [], blocks, ["msg_offset"], newest=preceding_max("msg_time")
    )
    watermark = col("newest") - make_dt_interval(secs=lit(allowed_seconds))
    return (
        with_max_time.select(*timestamped.columns, watermark.alias("watermark_time"))
        .filter("msg_time < watermark_time")
        .withColumn("late_ms", millis_between("msg_time", "watermark_time"))
    )


def count_pending_messages(
    messages: DataFrame, last_ingested_offset: int | None
) -> DataFrame:
    """Return one row with a topic's total message count and its backlog after the last ingested offset."""
    is_pending = (
        lit(True)
        if last_ingested_offset is None
        else col("msg_offset") > last_ingested_offset
    )
    return messages.agg(
        count("*").alias("messages"),
        count_if(is_pending).alias("pending"),
        F.min(when(is_pending, col("msg_offset"))).alias("first_pending_offset"),
        F.min(when(is_pending, col("msg_time"))).alias("oldest_pending_time"),
    )


def consumer_lag_check(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_pending: int = 10_000,
) -> DataFrame:
    """Check each topic's consumer lag and log the result under its raw table.

    Lag is measured from the raw table's last committed offset, so purged rows and unparseable messages count as
    consumed. The raw table is looked up in ``data_dir``, then in the warehouse. Lag above ``max_pending`` fails.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lags = []
    for topic, definition in (
        (OBSERVATION_MESSAGES, RAW_OBSERVATIONS),
        (DETAIL_MESSAGES, RAW_DETAILS),
    ):
        raw = Warehouse(spark, data_dir).find(definition) or warehouse.find(definition)
        lag = count_pending_messages(
            topic.read(spark, data_dir),
            raw and raw.version().batches.get(offset_mark()),
        )
        lags.append(
            lag.select(
                lit(topic.name).alias("topic"), "*", lit(definition.name).alias("table")
            )
        )
    status = when(col("pending") > max_pending, FAIL).otherwise(PASS)
    results = reduce(DataFrame.unionByName, lags).withColumn("status", status)
    check_name = concat("table", lit(":consumer_lag"))
    return log_results(warehouse, results, check_name, ["messages", "pending"]).drop(
        "table"
    )


def message_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count both topics' messages per day by outcome: empty, malformed, wrong_type, incomplete or ok.

    Ingestion silently converts invalid fields to null, so a broken collector shows up here first.
    ``first_offset`` points to an example.
    """
    topics = (OBSERVATION_MESSAGES, DETAIL_MESSAGES)
    return count_outcomes(
        {
            topic.name: repartition_across_cores(topic.read(spark, data_dir))
            for topic in topics
        }
    )


def late_message_audit(
    spark: SparkSession, data_dir: str, allowed_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """List the observation messages that arrive behind the watermark, which a windowed job could drop.

    Messages are evaluated in offset order, regardless of payload. ``late_ms`` is the amount by which a message
    exceeds the allowed lateness.
    """
    return find_late_messages(
        OBSERVATION_MESSAGES.read(spark, data_dir), allowed_seconds
    )
