"""Idempotent initial loads and keyed merges that rewrite only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    expr,
    greatest,
    spark_partition_id,
    struct,
)

from pulselake.operators.latest import earliest_by_key
from pulselake.session import is_underpartitioned, materialize
from pulselake.warehouse.table import Batch, Table

# Even with time-ordered input, late rows make a task write to a few daily partitions instead of one.
_MAX_WRITE_FANOUT = 4

# Shuffling this many rows costs about as much as opening a file for them.
_MIN_ROWS_PER_FILE = 2000


def load_once(table: Table, rows: DataFrame) -> None:
    """Run the initial load. Does nothing if the table has ever been written to."""
    if not table.was_written():
        table.append(rows)


def load_history(table: Table, landed: DataFrame) -> None:
    """Like :func:`load_once`, for rows read directly from files. Time-ordered input avoids a shuffle."""
    if not table.was_written():
        append_landed(table, landed)


def append_landed(table: Table, landed: DataFrame) -> list[str]:
    """Append rows read directly from files, keeping the input partitioning unless a shuffle is needed."""
    return table.append(landed, shuffle=needs_shuffle(table, landed))


def needs_shuffle(table: Table, landed: DataFrame) -> bool:
    """Return whether writing without a shuffle would use too few tasks or produce too many small files.

    The check scans only the column that the table's partitions are derived from.
    """
    if is_underpartitioned(landed):
        return True
    tagged_df = table.definition.with_partitions(landed).withColumn(
        "task", spark_partition_id()
    )
    rows_per_file_df = tagged_df.groupBy("task", *table.definition.partitions).count()
    baseline_files = count_distinct("task") + count_distinct(table.partition_name())
    max_files = greatest(
        _MAX_WRITE_FANOUT * baseline_files, F.sum("count") / _MIN_ROWS_PER_FILE
    )
    return rows_per_file_df.agg(count("*") > max_files).first()[0]


def upsert(
    table: Table, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """Merge ``rows`` into a keyed table and return the folders that were rewritten.

    ``merge_fn`` reduces the union of existing and new rows to one row per key. If its result is unaffected
    by input order and duplicates, loads can be reordered or repeated without changing the final table.
    """
    return upsert_deduplicated(
        table, merge_fn(table.definition.conform(rows)), merge_fn
    )


def upsert_landed(
    table: Table, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """Like :func:`upsert`, for deterministic input that is cheap to scan twice, such as a file source.

    The first scan finds the affected partitions. New and existing rows then merge in one shuffle, with no checkpoint.
    """
    rows = table.definition.conform(rows)
    affected_folders = table.folders_for(rows)
    return table.replace(
        merge_fn(
            table.rows(affected_folders).unionByName(rows) if affected_folders else rows
        ),
        affected_folders,
    )


def upsert_deduplicated(
    table: Table,
    rows: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch: Batch | None = None,
) -> list[str]:
    """Like :func:`upsert`, for input already deduplicated by key. The input is evaluated once.

    A given ``batch`` is merged only once, so passing one also makes an additive ``merge_fn`` safe.
    """
    current_version = table.version()
    if batch and current_version.has(batch):
        return []
    if not current_version.folders:
        return table.replace(rows, [], batch=batch)
    rows = materialize(table.definition.conform(rows))
    affected_folders = table.folders_for(rows)
    return table.replace(
        (
            merge_fn(table.rows(affected_folders).unionByName(rows))
            if affected_folders
            else rows
        ),
        affected_folders,
        batch=batch,
    )


def replace_groups(table: Table, rows: DataFrame, groups_df: DataFrame) -> list[str]:
    """Delete existing rows that match a row of ``groups_df`` on all its columns, and insert ``rows``.

    ``groups_df`` must cover every group in ``rows`` and include the columns that partitions are derived from.
    """
    affected_folders = table.folders_for(groups_df)
    rows = table.definition.conform(rows)
    if affected_folders:
        existing_df, groups_df = table.rows(affected_folders).alias(
            "stored"
        ), groups_df.distinct().alias("groups")
        join_condition = [
            expr(f"stored.{name} <=> groups.{name}") for name in groups_df.columns
        ]
        rows = existing_df.join(groups_df, join_condition, "left_anti").unionByName(
            rows
        )
    return table.replace(rows, affected_folders)


def replace_matching(
    table: Table, rows: DataFrame, columns: Sequence[str] = ()
) -> list[str]:
    """Replace existing rows that match on ``columns`` (the key by default). ``rows`` must be unique by key."""
    rows = materialize(rows) if table.folders() else rows
    return replace_groups(table, rows, rows.select(*(columns or table.definition.key)))


def upsert_columns(
    table: Table, rows: DataFrame, order: Sequence[str], update_columns: Sequence[str]
) -> list[str]:
    """Upsert ``rows`` in ``order``: insert full rows for new keys, set only ``update_columns`` for existing keys."""
    key = list(table.definition.key)
    value_columns = [name for name in table.definition.columns if name not in key]
    if not set(update_columns) <= set(value_columns):
        raise ValueError(
            f"only {', '.join(value_columns)} can be updated in {table.definition.name}"
        )
    latest_values = F.max(
        struct(*order, *(name for name in update_columns if name not in order))
    )
    incoming_df = earliest_by_key(rows, key, order, _last=latest_values).select(
        *key, struct(*value_columns).alias("_first"), "_last"
    )
    affected_folders = table.folders_for(rows)
    existing_df = table.rows(affected_folders).select(
        *key, struct(*value_columns).alias("_stored")
    )
    merged_df = incoming_df.join(existing_df, key, "full").withColumn(
        "_row", coalesce("_stored", "_first")
    )
    value_exprs = [
        (
            f"IF(_last IS NULL, _row.{name}, _last.{name}) AS {name}"
            if name in update_columns
            else f"_row.{name}"
        )
        for name in value_columns
    ]
    return table.replace(merged_df.selectExpr(*key, *value_exprs), affected_folders)
