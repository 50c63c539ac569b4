"""Hot hourly table: the latest observation per repository and hour, as reported by the collector."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, substring

from pulselake.functions.times import hour_slot
from pulselake.operators.latest import latest_by_key
from pulselake.session import run_concurrently
from pulselake.sources.inputs import OBSERVATIONS, get_populated_table
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition, by_bucket, by_month
from pulselake.warehouse.layers import HOT_HOURLY
from pulselake.warehouse.merges import load_once, upsert_landed
from pulselake.warehouse.table import Table

HOT_BUCKETS = 8

# Observation columns needed to build the table, in addition to the timestamp.
HOT_FIELDS = (
    "record_id",
    "repo_id",
    "repo_name",
    "language",
    "stars",
    "stars_1d",
    "forks",
    "crawl_batch",
)

# Deduplication order: keep the latest observation per hour, breaking ties by record id.
HOT_ORDER = ("update_time", "record_id")

# Columns exposed to consumers; the others are used for lineage and tie-breaking.
HOT_COLUMNS = tuple(
    name
    for name in HOT_HOURLY.columns
    if name not in ("etl_time", "source_batch", "record_id")
)

HOT_BUCKETED = replace(
    HOT_HOURLY,
    name="dws.dws_repo_hourly_bucketed",
    partitions=by_month("hour_slot") | by_bucket("repo_id", HOT_BUCKETS),
    slices=None,
)

_VALIDATED_COLUMNS = {**HOT_HOURLY.columns, "accepted": "boolean", "missing": "string"}
HOT_LOAD_ACCEPTED = TableDefinition("dws.hot_load_accepted", _VALIDATED_COLUMNS)
HOT_LOAD_REJECTED = TableDefinition("dws.hot_load_rejected", _VALIDATED_COLUMNS)


def is_loadable() -> Column:
    """Return a predicate that is true when all columns required by the hot table are non-null."""
    return expr(
        "repo_id IS NOT NULL AND repo_name IS NOT NULL AND _insert_time IS NOT NULL"
    )


def to_hot_rows(observations: DataFrame) -> DataFrame:
    """Map observations to the hot table's column names. Increments are passed through, not computed as deltas."""
    column_mapping = {
        "stars": "current_stars",
        "stars_1d": "stars_increment",
        "forks": "forks_increment",
        "_insert_time": "update_time",
        "crawl_batch": "source_batch",
    }
    derived_cols = {
        "hour_slot": hour_slot("update_time"),
        "etl_time": col("update_time"),
    }
    return observations.withColumnsRenamed(column_mapping).withColumns(derived_cols)


def to_hot_versions(observations: DataFrame) -> DataFrame:
    """Conform loadable observations to the hot table schema. The real-time path doesn't rank, so ranks are 0."""
    default_ranks = dict.fromkeys(("rank_by_stars", "rank_by_language"), lit(0))
    return HOT_HOURLY.conform(
        to_hot_rows(observations.filter(is_loadable())).withColumns(default_ranks)
    )


def get_latest_hot_rows(
    versions: DataFrame, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key, ordered by time, record id, ``tie_breakers``, then the remaining columns."""
    return latest_by_key(versions, HOT_HOURLY.key, [*HOT_ORDER, *tie_breakers])


def upsert_hot(
    table: Table, observations: DataFrame, tie_breakers: Sequence[str] = ()
) -> None:
    """Upsert observations into a hot table. Late-arriving rows never overwrite newer ones."""
    upsert_landed(
        table,
        to_hot_versions(observations),
        lambda df: get_latest_hot_rows(df, tie_breakers),
    )


def seeded_hot_table(warehouse: Warehouse, data_dir: str) -> Table:
    """Return the hot table, seeding it from the landed observations if it has never been written."""
    table = warehouse.table(HOT_HOURLY)
    load_once(
        table,
        get_latest_hot_rows(
            to_hot_versions(OBSERVATIONS.read(warehouse.spark, data_dir))
        ),
    )
    return table


def get_or_build_hot_table(warehouse: Warehouse, data_dir: str) -> Table:
    """Return the hot table in ``data_dir`` if populated, or else the warehouse's after upserting the observations."""
    if existing_table := get_populated_table(warehouse.spark, data_dir, HOT_HOURLY):
        return existing_table
    table = warehouse.table(HOT_HOURLY)
    upsert_hot(table, OBSERVATIONS.read(warehouse.spark, data_dir))
    return table


def group_hot_by_day(hot: DataFrame) -> GroupedData:
    """Group hot rows by repository and day, matching the daily table's grain."""
    return hot.groupBy("repo_id", substring("hour_slot", 1, 10).alias("stat_date"))


def read_repo_hourly_rows(table: Table, repo_id: int) -> DataFrame:
    """Read one repository's rows from the bucketed table, pruning all other buckets."""
    repo_id_lit = lit(repo_id).cast("bigint")
    bucket_filter = col("bucket_no") == pmod(F.hash(repo_id_lit), lit(HOT_BUCKETS))
    return (
        table.read()
        .filter(bucket_filter & (col("repo_id") == repo_id_lit))
        .select(*HOT_COLUMNS)
    )


def hot_load_constraints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate a load against the hot table's definition, applying defaults and quarantining invalid rows.

    Returns one row per observation, with ``accepted`` and the required columns that are ``missing``. This shows which
    rows a store that enforces constraints would reject, before they are loaded.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    accepted_table = warehouse.table(HOT_LOAD_ACCEPTED)
    rejected_table = warehouse.table(HOT_LOAD_REJECTED)
    validated = HOT_HOURLY.validate(to_hot_rows(OBSERVATIONS.read(spark, data_dir)))
    run_concurrently(
        spark,
        lambda: accepted_table.replace(validated.filter("accepted")),
        lambda: rejected_table.replace(validated.filter("NOT accepted")),
    )
    combined = accepted_table.rows().unionByName(rejected_table.rows())
    return combined.select(*HOT_COLUMNS, "accepted", "missing").drop("update_time")


def hot_bucketed_layout(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the hot table bucketed by repository, and report each repository's bucket.

    A repository always hashes to the same one of eight buckets, so a lookup or merge for it reads an eighth of the
    files.
    """
    table = Warehouse(spark, warehouse_dir).table(HOT_BUCKETED)
    upsert_hot(table, OBSERVATIONS.read(spark, data_dir))
    return (
        table.read()
        .groupBy("repo_id", "bucket_no")
        .agg(
            count("*").alias("hot_rows"),
            F.min("hour_slot").alias("first_slot"),
            F.max("hour_slot").alias("last_slot"),
        )
    )
