"""Repository models: the attribute history, the current-state (SCD Type 1) dimension and the registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, when

from pulselake.functions.columns import format_topics
from pulselake.operators.filters import filter_not_null
from pulselake.plans.models.staging import stage_daily, with_event_day
from pulselake.sources.inputs import OBSERVATIONS
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition
from pulselake.warehouse.layers import LOAD_TIME_DEFAULT, REPO_DIMENSION
from pulselake.warehouse.merges import upsert, upsert_columns
from pulselake.warehouse.table import Table

ATTRIBUTES = (
    "repo_name",
    "owner",
    "description",
    "url",
    "topics",
    "license",
    "is_fork",
)

REPO_VERSIONS = TableDefinition(
    "dim.dim_repo_versions",
    {
        name: data_type
        for name, data_type in REPO_DIMENSION.columns.items()
        if name not in ("is_archived", "created_at", "last_seen_date")
    },
    defaults=LOAD_TIME_DEFAULT,
)

REPO_REGISTRY = TableDefinition(
    "dim.repo_registry",
    {
        "repo_id": "bigint",
        "repo_name": "string",
        "owner": "string",
        "language": "string",
        "stars": "bigint",
        "url": "string",
        "registered_at": "timestamp_ntz",
    },
    key=("repo_id",),
)


def build_attribute_versions(staging_df: DataFrame) -> DataFrame:
    """Return one row per repository and distinct attribute combination, with the date it first appeared.

    This model always prefixes ``full_name`` with the owner, although ``repo_name`` usually includes it already.
    """
    versions_df = staging_df.groupBy("repo_id", *ATTRIBUTES).agg(
        F.min("snapshot_date").alias("first_trending_date")
    )
    return versions_df.withColumn("full_name", concat("owner", lit("/"), "repo_name"))


def current_attributes(rows: DataFrame) -> DataFrame:
    """Aggregate dimension rows to one per repository, with its latest attributes and earliest trending date."""
    latest_aggs = [
        F.max(struct("last_seen_date", name))[name].alias(name)
        for name in (*ATTRIBUTES, "created_at")
    ]
    current_df = rows.groupBy("repo_id").agg(
        *latest_aggs,
        F.min("first_trending_date").alias("first_trending_date"),
        F.max("last_seen_date").alias("last_seen_date"),
        F.max("etl_time").alias("etl_time"),
    )
    name = col("repo_name")
    prefix = concat("owner", lit("/"))
    return current_df.withColumn(
        "full_name", when(name.startswith(prefix), name).otherwise(concat(prefix, name))
    )


def load_repo_dimension(table: Table, observations_df: DataFrame) -> None:
    """Upsert observations into the dimension. Loads may overlap and arrive in any order."""
    dated_df = with_event_day(
        filter_not_null(observations_df, "repo_id"), "last_seen_date"
    )
    upsert(
        table,
        dated_df.withColumn("first_trending_date", col("last_seen_date")),
        current_attributes,
    )


def upsert_repo_registry(
    table: Table, observations_df: DataFrame, update: Sequence[str]
) -> None:
    """Upsert the next batch into the registry: insert new repositories, then change only the ``update`` columns."""
    valid_df = filter_not_null(
        observations_df, "repo_id", "_insert_time"
    ).withColumnRenamed("_insert_time", "registered_at")
    order_cols = [
        "registered_at",
        "record_id",
        "repo_name",
        "owner",
        "language",
        "stars",
        "url",
    ]
    upsert_columns(table, valid_df.select("repo_id", *order_cols), order_cols, update)


def dim_repo(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the repository dimension with one row per version of a repository's attributes.

    A repository that was renamed or otherwise changed has several rows, each with the date that version first
    appeared. :func:`dim_repo_scd1` keeps only the current version.
    """
    table = Warehouse(spark, warehouse_dir).table(REPO_VERSIONS)
    table.replace(
        build_attribute_versions(stage_daily(OBSERVATIONS.read(spark, data_dir)))
    )
    return table.rows().drop("etl_time").withColumn("topics", format_topics())


def dim_repo_scd1(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the SCD Type 1 repository dimension: one row per repository, with newer attributes overwriting older ones.

    Attributes come from the latest date on which the repository was observed. Its first trending date is preserved
    across loads, even after the raw rows are purged.
    """
    table = Warehouse(spark, warehouse_dir).table(REPO_DIMENSION)
    load_repo_dimension(table, OBSERVATIONS.read(spark, data_dir))
    return table.rows().drop("etl_time").withColumn("topics", format_topics())


def upsert_url_only(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    update: Sequence[str] = ("url",),
) -> DataFrame:
    """Register each repository with its first observed values, by default updating only its URL afterwards.

    Each run merges its observations into the existing registry as the next batch.
    """
    table = Warehouse(spark, warehouse_dir).table(REPO_REGISTRY)
    upsert_repo_registry(table, OBSERVATIONS.read(spark, data_dir), update)
    return table.rows()
