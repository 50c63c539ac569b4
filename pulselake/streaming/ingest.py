"""Ingest messages into the append-only raw tables exactly once, and quarantine malformed messages."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import json_array_length
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.columns import format_topics
from pulselake.functions.times import current_utc_datetime
from pulselake.plans.governance.lineage import record_lineage
from pulselake.session import (
    repartition_across_cores,
    default_settings,
    run_concurrently,
)
from pulselake.sources.inputs import DETAIL_MESSAGES, OBSERVATION_MESSAGES, Input
from pulselake.sources.messages import (
    OBSERVATION_DEFAULTS,
    decode,
    readable,
    unreadable,
)
from pulselake.sources.schemas import DETAIL_FIELDS, MESSAGE_COLUMNS, OBSERVATION_FIELDS
from pulselake.sources.topics import offset_mark, subscribe
from pulselake.streaming.runner import start
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition, by_month
from pulselake.warehouse.layers import RAW_DETAILS, RAW_OBSERVATIONS
from pulselake.warehouse.table import Batch


@dataclass(frozen=True)
class Feed:
    """Ingestion config for a message type: its topic, fields, default values and target raw table."""

    topic: Input
    raw: TableDefinition
    fields: Mapping[str, str]
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def dependency(self) -> tuple[Input, TableDefinition]:
        return self.topic, self.raw

    @property
    def quarantine(self) -> TableDefinition:
        columns = {"msg_partition": "int", **MESSAGE_COLUMNS}
        return TableDefinition(
            f"{self.raw.name}_quarantine", columns, partitions=by_month("msg_time")
        )


OBSERVATION_FEED = Feed(
    OBSERVATION_MESSAGES, RAW_OBSERVATIONS, OBSERVATION_FIELDS, OBSERVATION_DEFAULTS
)
DETAIL_FEED = Feed(DETAIL_MESSAGES, RAW_DETAILS, DETAIL_FIELDS)

# Compressing a cached batch that is only read twice costs about as much as decoding it again.
_UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


class RawWriter:
    """Decodes each message in a batch once and writes it to the raw table or the quarantine table."""

    def __init__(self, warehouse: Warehouse, feed: Feed, processing_time: bool = False):
        self.raw = warehouse.table(feed.raw)
        self._quarantine = warehouse.table(feed.quarantine)
        self._feed = feed
        self._processing_time = processing_time

    def __call__(self, messages: DataFrame, batch: Batch) -> list[str]:
        """Write a batch idempotently, record its last offsets, and return its folders in the raw table."""
        decoded_df = decode(
            repartition_across_cores(messages),
            self._feed.fields,
            self._feed.defaults,
            self._processing_time,
        )
        with default_settings(decoded_df.sparkSession, _UNCOMPRESSED_CACHE_SETTINGS):
            decoded_df.persist()
        try:
            folders, _, last_offsets = run_concurrently(
                self.raw.spark,
                lambda: self.raw.append(readable(decoded_df), batch, shuffle=False),
                lambda: self._quarantine.append(
                    unreadable(decoded_df), batch, shuffle=False
                ),
                decoded_df.groupBy("msg_partition").max("msg_offset").collect,
            )
        finally:
            decoded_df.unpersist()
        self.raw.mark(
            {offset_mark(partition): offset for partition, offset in last_offsets}
        )
        return folders


def start_ingest(
    messages: DataFrame,
    warehouse: Warehouse,
    once: bool = False,
    feed: Feed = OBSERVATION_FEED,
    processing_time: bool = False,
) -> StreamingQuery:
    """Start a query that loads a raw table and records lineage. ``processing_time`` populates ``proc_time``."""
    write_raw = RawWriter(warehouse, feed, processing_time)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if write_raw(batch_df, batch):
            record_lineage(
                warehouse,
                [feed.dependency],
                f"ingest_{batch.number}",
                current_utc_datetime(),
                batch,
            )

    return start(messages, write_batch, warehouse.checkpoint(feed.raw.name), once)


def ods_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    source: str | None = None,
    start_at: str | None = None,
    processing_time: bool = False,
) -> DataFrame:
    """Stream observation messages into the raw table exactly once, and quarantine malformed messages.

    Duplicate and late messages are kept. ``source`` overrides the topic or folder, and ``start_at`` sets the starting
    position. ``processing_time`` also stores when each row was decoded, as ``proc_time``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    messages = subscribe(spark, source or OBSERVATION_MESSAGES.path(data_dir), start_at)
    start_ingest(
        messages, warehouse, once=True, processing_time=processing_time
    ).awaitTermination()
    return (
        warehouse.table(RAW_OBSERVATIONS)
        .rows()
        .drop("proc_time")
        .withColumn("topics", format_topics())
    )


def ods_detail_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    source: str | None = None,
    start_at: str | None = None,
) -> DataFrame:
    """Stream detail messages into their raw table, storing each payload as an unparsed JSON string.

    Payloads are parsed downstream, so schema drift can't break ingestion. Malformed messages are
    quarantined. ``payload_entries`` is returned but not stored.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    messages = subscribe(spark, source or DETAIL_MESSAGES.path(data_dir), start_at)
    start_ingest(messages, warehouse, once=True, feed=DETAIL_FEED).awaitTermination()
    details_df = warehouse.table(RAW_DETAILS).rows().drop("proc_time")
    return details_df.withColumn("payload_entries", json_array_length("payload"))
