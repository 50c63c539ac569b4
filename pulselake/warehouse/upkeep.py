"""Partition expiry, retention and compaction. Each is one atomic commit, so a crash leaves the table unchanged."""

import json
from collections.abc import Container, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    count,
    explode,
    from_json,
    lit,
    split,
)

from pulselake.functions.times import time_literal
from pulselake.session import default_settings
from pulselake.warehouse.table import (
    Batch,
    Table,
    listing_settings,
    partition_of,
    partition_value,
)

TARGET_FILE_BYTES = 128 << 20

_COMPLETE_FROM = "complete_from"

# A task that writes several partitions sorts them in memory, where rows take several times their on-disk size.
_SHARED_TASK_FRACTION = 1 / 4


def month_window(as_of: date, back: int = 3, ahead: int = 1) -> set[str]:
    """Return the months, as ``yyyy-MM``, that a rolling table retains at ``as_of``."""
    current = 12 * as_of.year + as_of.month - 1
    return {
        f"{month // 12:04}-{month % 12 + 1:02}"
        for month in range(current - back, current + ahead + 1)
    }


def expire_months(
    table: Table, as_of: date, back: int = 3, ahead: int = 1, dry_run: bool = False
) -> list[str]:
    """Drop the months outside the window around ``as_of`` and return them. This is a metadata-only operation."""
    retained_months = month_window(as_of, back, ahead)
    expired_folders = table.folders_where(
        "part_month", lambda month: month not in retained_months
    )
    if not dry_run:
        table.drop(expired_folders)
    return sorted({partition_value(folder, "part_month") for folder in expired_folders})


def purge_expired_rows(table: Table, as_of: datetime) -> None:
    """Delete rows older than the table's retention period; rows with a null timestamp are kept.

    Fully expired days are dropped without a scan. Only the cutoff day is rewritten, and only if it has expired rows.
    """
    column, days = table.definition.retention
    cutoff = as_of - timedelta(days=days)
    cutoff_day = cutoff.date().isoformat()
    expired = table.folders_where("part_day", lambda day: day < cutoff_day)
    boundary = table.folders_where("part_day", lambda day: day == cutoff_day)
    df = table.rows(boundary)
    is_expired = col(column) < time_literal(cutoff)
    if df.filter(is_expired).isEmpty():
        table.drop(expired, Batch(_COMPLETE_FROM, cutoff.toordinal()))
    else:
        table.replace(
            df.filter(~is_expired),
            expired + boundary,
            batch=Batch(_COMPLETE_FROM, cutoff.toordinal() + 1),
        )


def complete_from(table: Table) -> date:
    """Return the first day from which no rows have been purged."""
    return date.fromordinal(table.version().batches.get(_COMPLETE_FROM, 1))


def file_sizes(table: Table, folders: Sequence[str] | None = None) -> DataFrame:
    """Return the number of data ``files`` and their ``bytes`` per ``partition``, using only the file listing."""
    spark = table.spark
    folders = table.folders() if folders is None else folders
    if folders:
        with default_settings(spark, listing_settings(spark)):
            files = spark.read.load(
                table.locations(folders), "binaryFile", recursiveFileLookup=True
            )
    else:
        files = spark.sql("SELECT '' AS path, 0L AS length WHERE false")
    depth = len(table.definition.levels)
    partition = array_join(F.slice(split("path", "/"), -depth - 1, depth), "/")
    return files.groupBy(partition.alias("partition")).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Compact the partitions that have more files than their size requires, and return their names.

    Large partitions are coalesced without a shuffle: each task reads several old files and writes one. Partitions
    that fit into a single file are repartitioned in one shuffle, in which no task gets more than ``target_bytes`` of
    on-disk data. Streams can keep writing concurrently.
    """
    folders = table.folders()
    sizes_df = file_sizes(table, folders).withColumn(
        "needed", ceil(col("bytes") / target_bytes)
    )
    # Safe to collect: one row per partition, and the date range bounds the partition count.
    fragmented = sizes_df.filter("files > needed").collect()
    target_counts = {row.partition: row.needed for row in fragmented}
    if not target_counts:
        return []

    def get_folders(partitions: Container[str]) -> list[str]:
        return [folder for folder in folders if partition_of(folder) in partitions]

    dfs = [
        table.read(get_folders([partition])).coalesce(n)
        for partition, n in target_counts.items()
        if n > 1
    ]
    if small_partitions := {
        row.partition: row.bytes for row in fragmented if row.needed == 1
    }:
        bytes_per_task = sum(small_partitions.values()) / (
            2 * table.spark.sparkContext.defaultParallelism
        )
        task_ids = _bin_pack_partitions(
            small_partitions, min(bytes_per_task, _SHARED_TASK_FRACTION * target_bytes)
        )
        dfs.append(_repartition_by_task(table, get_folders(small_partitions), task_ids))
    compacted = table.rearrange(
        reduce(DataFrame.unionByName, dfs), get_folders(target_counts)
    )
    return [partition_of(folder) for folder in compacted]


def _bin_pack_partitions(
    sizes: Mapping[str, int], max_task_bytes: float
) -> dict[str, int]:
    """Assign a task ID to each partition. Partitions share a task only if together they fit in ``max_task_bytes``."""
    task_ids, task_id, used_bytes = {}, 0, 0
    for partition in sorted(sizes, key=lambda name: (-sizes[name], name)):
        if used_bytes and used_bytes + sizes[partition] > max_task_bytes:
            task_id, used_bytes = task_id + 1, 0
        task_ids[partition] = task_id
        used_bytes += sizes[partition]
    return task_ids


def _repartition_by_task(
    table: Table, folders: Sequence[str], task_ids: Mapping[str, int]
) -> DataFrame:
    """Read ``folders`` and shuffle each row to the task assigned to its partition."""
    task_map = from_json(lit(json.dumps(task_ids)), "map<string, int>")
    lookup_df = table.spark.range(1).select(
        explode(task_map).alias("_partition", "_task")
    )
    joined_df = table.read(folders).join(
        broadcast(lookup_df), table.partition_name() == col("_partition"), "left"
    )
    return (
        joined_df.drop("_partition")
        .repartitionById(max(task_ids.values()) + 1, "_task")
        .drop("_task")
    )
