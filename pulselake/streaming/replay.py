"""Replay historical data to a watermarked query in event-time order, so that no rows are dropped as late.

Two streams are chained, and Spark tracks the progress of both by file. The first sorts data added since the last run
into a narrow staging table. The second reads its files in order, in rate-limited micro-batches that bound state size.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from pulselake.files import UNLIMITED_TRIGGER_OPTIONS, Folder, get_max_bytes_per_trigger
from pulselake.session import default_settings
from pulselake.sources.inputs import Input
from pulselake.streaming.runner import start
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition
from pulselake.warehouse.table import Batch
from pulselake.warehouse.upkeep import TARGET_FILE_BYTES


class Replay:
    """Replays input to the query that writes ``target``. ``step_bytes`` affects micro-batch size, never the result."""

    def __init__(
        self,
        warehouse: Warehouse,
        target: TableDefinition,
        data_dir: str,
        step_bytes: int | None = None,
    ):
        self._warehouse = warehouse
        self._target = target
        self._data_dir = data_dir
        self._name = f"replay.{target.short_name}"
        self._step_bytes = step_bytes or get_max_bytes_per_trigger(warehouse.spark)

    def source(self, table: Input) -> DataFrame:
        """Read ``table`` as a stream from which to build the input for :meth:`run`."""
        checkpoint = self._warehouse.checkpoint(self._name)
        return table.stream(
            self._warehouse.spark,
            self._data_dir,
            checkpoint,
            **UNLIMITED_TRIGGER_OPTIONS,
        )

    def run(
        self,
        df: DataFrame,
        time_column: str,
        start_query: Callable[[DataFrame], StreamingQuery],
    ) -> None:
        """Sort ``df`` by ``time_column`` and stream it to the query created by ``start_query``."""
        staging = self._warehouse.table(TableDefinition(self._name, dict(df.dtypes)))
        checkpoint = self._warehouse.checkpoint(self._target.name)
        # Open the stream before writing any rows, so the query reads the sorted files and never a compacted one.
        rate_limited_df = staging.stream(
            checkpoint, maxBytesPerTrigger=self._step_bytes, maxFileAge="36500d"
        )

        def write_sorted(batch_df: DataFrame, batch: Batch) -> None:
            # Including the input partition id lets a heavily skewed timestamp be split across several ranges.
            partitioned_df = batch_df.withColumn(
                "_piece", spark_partition_id()
            ).repartitionByRange(time_column, "_piece")
            with default_settings(
                batch_df.sparkSession,
                _file_size_settings(min(self._step_bytes, TARGET_FILE_BYTES)),
            ):
                staging.append(
                    partitioned_df.sortWithinPartitions(time_column),
                    batch,
                    shuffle=False,
                )

        start(
            df, write_sorted, self._warehouse.checkpoint(self._name), once=True
        ).awaitTermination()
        data_folder = Folder(staging.spark, f"{staging.path}/data")
        pending_folders = sorted(staging.folders(), key=_numeric_sort_key)
        files = [
            name
            for folder in pending_folders
            for name in sorted(
                data_folder.matching(f"{folder}/part-*"), key=_numeric_sort_key
            )
        ]
        # Spark reads files oldest first. If modification times can't be set, use a single batch so no rows are late.
        start_query(
            rate_limited_df
            if data_folder.date_in_order(files)
            else staging.stream(checkpoint, **UNLIMITED_TRIGGER_OPTIONS)
        ).awaitTermination()
        staging.drop(staging.folders())


def _file_size_settings(size_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(size_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(
            min(size_bytes, 1 << 20)
        ),
    }


def _numeric_sort_key(name: str) -> tuple[int, str]:
    return len(name), name
