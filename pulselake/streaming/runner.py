"""Start streaming queries, run them to completion and restart them on failure.

Spark retries a micro-batch that was interrupted before its progress was checkpointed. Every sink in this package is
idempotent: appends are deduplicated by batch id, and applying a merge twice gives the same result.
"""

import logging
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.times import to_instant
from pulselake.session import default_settings, is_local_mode
from pulselake.sources.schemas import WATERMARK_SECONDS
from pulselake.warehouse.table import Batch, Table

INTERVAL_SETTING = "spark.pulselake.streamInterval"
DEFAULT_INTERVAL = "10 seconds"
# Merges that rewrite daily partitions run once per poll, however many micro-batches the poll's rows arrived in.
POLL_INTERVAL = "5 minutes"

# Keep state on disk rather than on the heap, and upload only the changelog on each commit.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[DataFrame, Batch], object]

log = logging.getLogger(__name__)


def start(
    stream: DataFrame,
    batch_writer: BatchWriter,
    checkpoint: str,
    once: bool,
    output_mode: str = "append",
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_writer``, triggering every ``interval``.

    With ``once``, process the backlog and stop. The session's ``INTERVAL_SETTING``, if set, overrides ``interval``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so it has the same lifetime as the batch ids.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "batches can only be told apart in PySpark's pinned thread mode"
            )
        batch_writer(batch_df, Batch(query_id, batch_id))

    interval = stream.sparkSession.conf.get(INTERVAL_SETTING, interval)
    trigger = {"availableNow": True} if once else {"processingTime": interval}
    stream_writer = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with default_settings(stream.sparkSession, _state_settings(stream.sparkSession)):
        return stream_writer.start(checkpointLocation=checkpoint)


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings. Local mode uses one store per core, not 200, since each commits every batch."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return _STATE_SETTINGS | (local_settings if is_local_mode(spark) else {})


def append_stateful(table: Table) -> BatchWriter:
    """Return a writer that appends a stateful operator's output exactly once, without a shuffle."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.has_received(batch):
            # State only advances when the batch is computed, even if its rows are no longer needed.
            batch_df.write.format("noop").mode("append").save()
        table.append(batch_df, batch, shuffle=False)

    return write_batch


def with_watermark(
    stream: DataFrame,
    time_column: str,
    output_column: str,
    delay_seconds: int = WATERMARK_SECONDS,
) -> DataFrame:
    """Add a watermarked event-time column. Rows more than ``delay_seconds`` behind the latest may be dropped.

    A new query's watermark starts at the Unix epoch, so earlier event times are clamped to just after it.
    """
    event_time = greatest(to_instant(time_column), timestamp_millis(lit(1)))
    return stream.withColumn(output_column, event_time).withWatermark(
        output_column, f"{delay_seconds} seconds"
    )


def supervise(
    start_query: Callable[[], StreamingQuery],
    restarts: int = 10,
    pause_seconds: float = 10,
    chore: Callable[[], object] = lambda: None,
    chore_seconds: float = 3600,
) -> None:
    """Run a query until it ends, restarting it from its checkpoint after up to ``restarts`` consecutive failures.

    Meanwhile, the periodic task ``chore`` runs every ``chore_seconds``. A failed run is logged and retried next time.
    """
    failures = 0
    while True:
        query = start_query()
        try:
            while not query.awaitTermination(chore_seconds):
                _run_periodic_task(chore)
            return
        except StreamingQueryException:
            failures = 1 if query.lastProgress else failures + 1
            if failures > restarts:
                raise
            log.exception("the stream failed; resuming in %s seconds", pause_seconds)
            time.sleep(pause_seconds)


def _run_periodic_task(task: Callable[[], object]) -> None:
    try:
        task()
    except Exception:
        log.exception("a chore failed; the stream goes on")
