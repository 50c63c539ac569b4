"""The daily snapshot (the latest observation per repository and day) and its change feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    hour,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from pulselake.functions.columns import format_topics
from pulselake.functions.times import day_of, format_day
from pulselake.operators.changes import UPDATE_BEFORE, to_change_feed, diff
from pulselake.operators.filters import filter_not_null
from pulselake.operators.latest import latest_by_key
from pulselake.operators.sequences import (
    with_preceding_measures,
    previous_non_null,
    rows_before,
)
from pulselake.session import repartition_across_cores, materialize, run_concurrently
from pulselake.sources.inputs import OBSERVATION_MESSAGES, OBSERVATIONS
from pulselake.sources.messages import decoded_observations
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition, by_month
from pulselake.warehouse.layers import SNAPSHOT
from pulselake.warehouse.merges import load_once, upsert_landed
from pulselake.warehouse.table import Table

# Consumers apply each key's changes in sequence_no order.
SNAPSHOT_CHANGELOG = TableDefinition(
    "dwd.dwd_repo_snapshot_changelog",
    {
        "repo_id": "bigint",
        "snapshot_date": "string",
        "sequence_no": "bigint",
        "write_no": "bigint",
        "op": "string",
        "language": "string",
        "stars": "bigint",
        "forks": "bigint",
        "etl_time": "timestamp_ntz",
    },
    key=("repo_id", "snapshot_date", "sequence_no"),
    partitions=by_month("snapshot_date"),
)

# Columns that a merge reports and compares to distinguish updates from duplicates.
_MERGED_VALUES = ("repo_name", "primary_language", "stars", "forks")


def to_snapshot_versions(observations_df: DataFrame) -> DataFrame:
    """Convert each observation to a version of the snapshot row for its repository and ingestion date."""
    column_mapping = {
        "language": "primary_language",
        "_insert_time": "etl_time",
        "crawl_batch": "source_batch",
    }
    versions_df = filter_not_null(
        observations_df, "repo_id", "_insert_time"
    ).withColumnsRenamed(column_mapping)
    return SNAPSHOT.conform(
        versions_df.withColumn("snapshot_date", format_day("etl_time"))
    )


def get_latest_versions(
    versions_df: DataFrame, tie_break_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version per key, by time, record id, ``tie_break_cols``, then other columns as displayed."""
    column_names = dict.fromkeys(
        ["etl_time", "record_id", *tie_break_cols, *SNAPSHOT.columns]
    )
    order_cols = [
        format_topics() if name == "topics" else name
        for name in column_names
        if name not in SNAPSHOT.key
    ]
    return latest_by_key(versions_df, SNAPSHOT.key, order_cols)


def upsert_snapshot(
    table: Table, versions_df: DataFrame, tie_break_cols: Sequence[str] = ()
) -> list[str]:
    """Upsert versions into the snapshot and return the new folders. Late-arriving rows never overwrite newer ones."""
    return upsert_landed(
        table, versions_df, lambda df: get_latest_versions(df, tie_break_cols)
    )


def merge_backlog(table: Table, versions_df: DataFrame) -> DataFrame:
    """Merge versions into the snapshot and return all its rows with their ``outcome``. Existing rows win exact ties."""
    affected_folders = table.folders_for(versions_df)
    existing_df = table.rows(affected_folders).withColumn("is_stored", lit(True))
    candidates_df = existing_df.unionByName(
        versions_df.withColumn("is_stored", lit(False))
    )
    new_folders = table.replace(
        get_latest_versions(candidates_df, [*_MERGED_VALUES, "is_stored"]),
        affected_folders,
    )

    version = struct("etl_time", "record_id", *_MERGED_VALUES)
    previous_df = existing_df.select(*SNAPSHOT.key, version.alias("old"))
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(version != col("old"), "updated")
        .otherwise("kept")
    )
    merged_df = (
        table.rows(new_folders)
        .join(previous_df, list(SNAPSHOT.key), "left")
        .withColumn("outcome", outcome)
    )
    unaffected_df = table.rows(
        sorted(set(table.folders()) - set(new_folders))
    ).withColumn("outcome", lit("kept"))
    return unaffected_df.unionByName(merged_df.drop("old"))


def get_daily_snapshot_changes(observations_df: DataFrame) -> DataFrame:
    """Return the change feed between each daily snapshot and the next available one."""
    key_cols = ["snapshot_date", "repo_id"]
    dated_df = filter_not_null(observations_df, "repo_id", "_insert_time").withColumn(
        "snapshot_date", day_of("_insert_time")
    )
    versions_df = dated_df.select(
        *key_cols,
        "_insert_time",
        "record_id",
        "repo_name",
        "language",
        "stars",
        "forks"
    )
    snapshots_df = materialize(
        latest_by_key(versions_df, key_cols, ["_insert_time"]).drop(
            "_insert_time", "record_id"
        )
    )

    # One row per calendar day, so both the unpartitioned window and the broadcast are bounded.
    dates_df = snapshots_df.select("snapshot_date").distinct()
    dates_df = dates_df.withColumn(
        "next_date", lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    )
    with_next_date_df = snapshots_df.join(
        broadcast(filter_not_null(dates_df, "next_date")), "snapshot_date"
    )
    previous_df = with_next_date_df.withColumn("snapshot_date", col("next_date"))
    return diff(previous_df, snapshots_df, key_cols).withColumn(
        "snapshot_date", format_day("snapshot_date")
    )


def get_snapshot_changelog(observations_df: DataFrame) -> DataFrame:
    """Build the snapshot changelog: a key's first write is an insert, and each later one retracts the previous one."""
    writes_df = (
        filter_not_null(observations_df, "repo_id", "_insert_time")
        .select(
            "repo_id",
            col("_insert_time").alias("etl_time"),
            "record_id",
            "language",
            "stars",
            "forks",
        )
        .distinct()
        .withColumns(
            {
                "snapshot_date": day_of("etl_time"),
                "new": struct("language", "stars", "forks", "etl_time"),
            }
        )
    )
    with_previous_df = with_preceding_measures(
        writes_df,
        SNAPSHOT.key,
        [hour("etl_time")],
        ["etl_time", "record_id", "language", "stars", "forks"],
        old=previous_non_null("new"),
        earlier_writes=rows_before(),
    ).withColumn("write_no", zeroifnull("earlier_writes") + 1)
    changes_df = to_change_feed(
        with_previous_df, [*SNAPSHOT.key, "write_no"], "old", "new"
    )
    is_retraction = (col("op") == UPDATE_BEFORE).cast("int")
    return changes_df.withColumn("sequence_no", 2 * col("write_no") - 1 - is_retraction)


def dwd_snapshot_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the message backlog into the existing snapshot and report the outcome for every row.

    A new table is first seeded from the observations. ``outcome`` is ``inserted``, ``updated`` or ``kept``.
    """
    table = Warehouse(spark, warehouse_dir).table(SNAPSHOT)
    backlog_df = decoded_observations(
        repartition_across_cores(OBSERVATION_MESSAGES.read(spark, data_dir))
    )

    def build_snapshot(observations_df: DataFrame) -> DataFrame:
        return get_latest_versions(
            to_snapshot_versions(observations_df), _MERGED_VALUES
        )

    incoming_df, _ = run_concurrently(
        spark,
        lambda: materialize(build_snapshot(backlog_df)),
        lambda: load_once(table, build_snapshot(OBSERVATIONS.read(spark, data_dir))),
    )
    return merge_backlog(table, incoming_df).select(
        *SNAPSHOT.key, *_MERGED_VALUES, "etl_time", "outcome"
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive inserts, update pairs and deletes between consecutive daily snapshots.

    Rows are tagged ``+I``, ``-U``, ``+U`` or ``-D``; unchanged repositories emit no rows. Applying a day's changes to
    the previous snapshot reproduces that day's snapshot, so a replica can stay in sync without a full reload.
    """
    return get_daily_snapshot_changes(OBSERVATIONS.read(spark, data_dir))


def snapshot_write_changelog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every version of every snapshot row, with retractions, for downstream consumers.

    The first write per repository and day emits a ``+I`` row. Each later write emits a ``-U`` row with the old values
    and a ``+U`` row with the new ones, so that sums over the changelog remain correct.
    """
    table = Warehouse(spark, warehouse_dir).table(SNAPSHOT_CHANGELOG)
    table.replace(
        get_snapshot_changelog(OBSERVATIONS.read(spark, data_dir)), shuffle=False
    )
    return table.rows().drop("sequence_no")
