"""The daily snapshot's change feed, and a consumer that maintains a replica using only that feed.

The feed is append-only. It adds (``+``) every incoming version, and retracts (``-``) each one that is not, or is no
longer, its key's current version. The ``copies`` column is the number of identical versions an entry represents.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.columns import combined_range, max_aggregates
from pulselake.operators.latest import latest_by_key
from pulselake.operators.lookups import filter_by_keys
from pulselake.plans.models.snapshots import to_snapshot_versions, upsert_snapshot
from pulselake.session import materialize, run_concurrently
from pulselake.sources.inputs import read_observation_stream
from pulselake.streaming.runner import POLL_INTERVAL, start
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition
from pulselake.warehouse.layers import SNAPSHOT
from pulselake.warehouse.merges import upsert_deduplicated
from pulselake.warehouse.table import Batch

ADD, RETRACT = "+", "-"

_KEY = list(SNAPSHOT.key)
_ORDER = [
    "etl_time",
    "record_id",
    "repo_name",
    "description",
    "url",
    "primary_language",
    "stars",
    "forks",
]
_VALUES = [*_ORDER, "source_batch"]
_METRIC_COLUMNS = ["additions", "retractions", "total_stars", "daily_stars_delta"]
_COLUMNS = {name: SNAPSHOT.columns[name] for name in (*_KEY, *_VALUES)}

SNAPSHOT_FEED = TableDefinition(
    "dwd.snapshot_feed", _COLUMNS | {"op": "string", "copies": "bigint"}
)
# The feed's unretracted versions. Tracked separately because the snapshot is purged and has other writers.
SNAPSHOT_FEED_CURRENT = replace(
    SNAPSHOT,
    name="dwd.snapshot_feed_current",
    columns=_COLUMNS,
    defaults={},
    retention=None,
)
REPLICA = replace(
    SNAPSHOT_FEED_CURRENT,
    name="dws.snapshot_replica",
    columns=_COLUMNS | dict.fromkeys(_METRIC_COLUMNS, "bigint"),
)


def current_versions(versions: DataFrame) -> DataFrame:
    return latest_by_key(versions.select(*_COLUMNS), _KEY, _VALUES)


def build_change_feed(
    incoming_df: DataFrame, latest_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Build feed entries for ``incoming_df``, given each key's latest incoming version and its existing version.

    The versions are shuffled once, by a join that Spark splits for skewed keys. This co-locates each key's entries,
    so they compress well and a consumer can partially aggregate them before its own shuffle.
    """
    version = struct(*_COLUMNS)
    latest_version = col("leader")
    single_copy = lit(1).alias("copies")
    latest_structs_df = latest_df.select(*_KEY, version.alias("leader")).hint("merge")
    joined_df = incoming_df.select(*_COLUMNS).join(latest_structs_df, _KEY)
    ops = when(version < latest_version, lit([ADD, RETRACT])).otherwise(lit([ADD]))
    changes_df = joined_df.select(*_COLUMNS, explode(ops).alias("op"), single_copy)

    # The existing version and all copies of the latest incoming version are still active. Retract all but one.
    duplicates_df = (
        joined_df.filter(version >= latest_version)
        .groupBy("leader")
        .agg((count("*") - 1).alias("copies"))
    )
    superseded_df = existing_df.join(latest_structs_df, _KEY).select(
        least(version, latest_version).alias("leader"), single_copy
    )
    retractions_df = duplicates_df.filter("copies > 0").unionByName(superseded_df)
    return changes_df.unionByName(
        retractions_df.select("leader.*", lit(RETRACT).alias("op"), "copies")
    )


def build_replica_rows(entries: DataFrame) -> DataFrame:
    """Aggregate feed entries by key. The highest version is never retracted, so entry order doesn't matter."""
    metrics = {
        "additions": when(col("op") == ADD, col("copies")).otherwise(0),
        "retractions": when(col("op") == RETRACT, col("copies")).otherwise(0),
        "total_stars": col("stars"),
        "daily_stars_delta": lit(0),
    }
    return combine_replicas(entries.withColumns(metrics))


def combine_replicas(rows: DataFrame) -> DataFrame:
    aggregated_df = rows.groupBy(*_KEY).agg(
        F.max(struct(*_VALUES)).alias("version"),
        F.sum("additions").alias("additions"),
        F.sum("retractions").alias("retractions"),
        *max_aggregates("total_stars"),
        combined_range("total_stars", "daily_stars_delta"),
    )
    return aggregated_df.select(*_KEY, "version.*", *_METRIC_COLUMNS)


def start_feed(
    observations: DataFrame, warehouse: Warehouse, once: bool = False
) -> StreamingQuery:
    """Start a query that upserts into the daily snapshot and appends its changes to the feed."""
    snapshot, feed, feed_state = map(
        warehouse.table, (SNAPSHOT, SNAPSHOT_FEED, SNAPSHOT_FEED_CURRENT)
    )

    def publish_changes(versions: DataFrame, batch: Batch) -> None:
        latest_df = materialize(current_versions(versions))
        existing_df = filter_by_keys(
            feed_state.rows(feed_state.folders_for(latest_df)), latest_df, _KEY
        )
        # Write the feed first, so a retried batch finds either its entries committed or the prior state intact.
        feed.append(build_change_feed(versions, latest_df, existing_df), batch)
        upsert_deduplicated(feed_state, latest_df, current_versions)

    def write_batch(versions: DataFrame, batch: Batch) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: upsert_snapshot(snapshot, versions),
            lambda: publish_changes(versions, batch),
        )

    checkpoint = warehouse.checkpoint(SNAPSHOT_FEED.name)
    return start(
        to_snapshot_versions(observations),
        write_batch,
        checkpoint,
        once,
        interval=POLL_INTERVAL,
    )


def start_replica(
    entries: DataFrame, warehouse: Warehouse, once: bool = False
) -> StreamingQuery:
    """Start a query that applies the change feed to a replica, which also stores daily star metrics."""
    replica = warehouse.table(REPLICA)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert_deduplicated(
            replica, build_replica_rows(batch_df), combine_replicas, batch
        )

    return start(entries, write_batch, warehouse.checkpoint(REPLICA.name), once)


def snapshot_feed_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the raw table into the snapshot and its change feed, and the feed into a replica.

    Return one replica row per repository and day: its current version, its addition and retraction counts,
    and the maximum and range of stars across all versions. The two streams use separate checkpoints.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    start_feed(
        read_observation_stream(warehouse, SNAPSHOT_FEED, data_dir),
        warehouse,
        once=True,
    ).awaitTermination()
    entries = warehouse.table(SNAPSHOT_FEED).stream(warehouse.checkpoint(REPLICA.name))
    start_replica(entries, warehouse, once=True).awaitTermination()
    output_columns = [
        *_KEY,
        "primary_language AS language",
        "stars",
        "forks",
        "etl_time",
        *_METRIC_COLUMNS,
    ]
    return warehouse.table(REPLICA).rows().selectExpr(*output_columns)
