"""Stream-stream join that matches each detail message to the observation that triggered it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, unix_micros
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.columns import floor_div
from pulselake.functions.times import HOUR_US, MINUTE_US, millis_between
from pulselake.operators.filters import filter_not_null
from pulselake.session import default_settings
from pulselake.sources.inputs import DETAIL_MESSAGES, OBSERVATION_MESSAGES
from pulselake.sources.messages import decoded_details, decoded_observations
from pulselake.streaming.replay import Replay
from pulselake.streaming.runner import append_stateful, start, with_watermark
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition

MAX_WAIT_MINUTES = 10
SPLITS = 8

_JOIN_KEYS = ["repo_id", "crawl_batch"]

# Use one state store per partition instead of four.
_JOIN_SETTINGS = {"spark.sql.streaming.join.stateFormatVersion": "3"}

DETAIL_MATCHES = TableDefinition(
    "dwd.detail_matches",
    {
        "observation_offset": "bigint",
        "detail_offset": "bigint",
        "repo_id": "bigint",
        "crawl_batch": "string",
        "stars": "bigint",
        "data_type": "string",
        "wait_ms": "bigint",
    },
)


def union_poll_events(
    observation_messages: DataFrame, detail_messages: DataFrame
) -> DataFrame:
    """Union both topics into one stream with only the columns needed for the join."""
    observations = decoded_observations(
        observation_messages, [*_JOIN_KEYS, "stars"]
    ).withColumn("is_detail", lit(False))
    details = decoded_details(detail_messages, [*_JOIN_KEYS, "data_type"]).withColumn(
        "is_detail", lit(True)
    )
    events = filter_not_null(
        observations.unionByName(details, allowMissingColumns=True),
        *_JOIN_KEYS,
        "msg_time",
    )
    return events.select(
        *_JOIN_KEYS, "msg_offset", "msg_time", "stars", "data_type", "is_detail"
    )


def _prepare_join_side(events: DataFrame, value_column: str) -> DataFrame:
    return with_watermark(events, "msg_time", "sent").select(
        *_JOIN_KEYS, "msg_offset", "msg_time", "sent", value_column
    )


def _sent_hour_bucket(lookback_minutes: int = 0) -> Column:
    return floor_div(unix_micros("sent") - lookback_minutes * MINUTE_US, HOUR_US)


def match_details(events: DataFrame, splits: int = SPLITS) -> DataFrame:
    """Join each observation to the details for the same repository and poll that follow within ten minutes.

    The time bound lets Spark evict a message from state once both topics have passed its last possible match. The
    observation's hour is part of the join key, and each detail is exploded to every hour in its lookback window. This
    limits skew even if a faulty collector reuses a batch id for days. To handle heavily duplicated observations,
    the key is also salted into ``splits`` buckets, at the cost of storing every detail once per bucket.
    """
    observations = _prepare_join_side(
        events.filter("NOT is_detail"), "stars"
    ).withColumns(
        {"hour": _sent_hour_bucket(), "split": pmod(F.hash("msg_offset"), lit(splits))}
    )
    details = (
        _prepare_join_side(events.filter("is_detail"), "data_type")
        .withColumn(
            "hour",
            explode(sequence(_sent_hour_bucket(MAX_WAIT_MINUTES), _sent_hour_bucket())),
        )
        .withColumn("split", explode(lit(list(range(splits)))))
    )
    key_conditions = [
        f"seen.{name} = detail.{name}" for name in (*_JOIN_KEYS, "hour", "split")
    ]
    # The event-time bound limits state size; the bound on the original message time determines the match.
    time_conditions = [
        f"detail.{name} >= seen.{name} AND detail.{name} <= seen.{name} + INTERVAL {MAX_WAIT_MINUTES} MINUTES"
        for name in ("sent", "msg_time")
    ]
    joined_df = observations.alias("seen").join(
        details.alias("detail"), expr(" AND ".join(key_conditions + time_conditions))
    )
    return joined_df.select(
        col("seen.msg_offset").alias("observation_offset"),
        col("detail.msg_offset").alias("detail_offset"),
        "seen.repo_id",
        "seen.crawl_batch",
        "stars",
        "data_type",
        millis_between("seen.msg_time", "detail.msg_time").alias("wait_ms"),
    )


def start_matching(
    events: DataFrame, warehouse: Warehouse, once: bool = False, splits: int = SPLITS
) -> StreamingQuery:
    """Start a query that appends each match exactly once. ``splits`` must not change for an existing checkpoint."""
    write_batch = append_stateful(warehouse.table(DETAIL_MATCHES))
    with default_settings(warehouse.spark, _JOIN_SETTINGS):
        return start(
            match_details(events, splits),
            write_batch,
            warehouse.checkpoint(DETAIL_MATCHES.name),
            once,
        )


def stream_detail_match(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    step_bytes: int | None = None,
    splits: int = SPLITS,
) -> DataFrame:
    """Replay both topics in event-time order and join each detail message to the observation from the same poll.

    Return one row per match, with the delay between the two as a measure of detail call latency. Duplicate messages
    match separately, and duplicates of an observation are spread across ``splits`` salt buckets.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    replay = Replay(warehouse, DETAIL_MATCHES, data_dir, step_bytes)
    events = union_poll_events(
        replay.source(OBSERVATION_MESSAGES), replay.source(DETAIL_MESSAGES)
    )
    replay.run(
        events,
        "msg_time",
        lambda sorted_df: start_matching(
            sorted_df, warehouse, once=True, splits=splits
        ),
    )
    return warehouse.table(DETAIL_MATCHES).rows()
