"""The staging model: raw observations aggregated to one row per repository and event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pulselake.functions.columns import max_aggregates, format_topics
from pulselake.functions.times import parse_date_prefix
from pulselake.operators.filters import filter_not_null
from pulselake.operators.latest import latest_by_key
from pulselake.sources.inputs import OBSERVATIONS
from pulselake.sources.schemas import OBSERVATION_FIELDS
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition

_STAGING_COLUMNS = (
    "repo_name",
    "language",
    "stars",
    "forks",
    "topics",
    "description",
    "url",
    "owner",
    "license",
    "is_fork",
)

STAGING = TableDefinition(
    "dwd.stg_repo_daily",
    {
        "repo_id": "bigint",
        **{name: OBSERVATION_FIELDS[name] for name in _STAGING_COLUMNS},
        "source_batch": "string",
        "snapshot_date": "date",
    },
    key=("repo_id", "snapshot_date"),
)


def stage_daily(observations_df: DataFrame) -> DataFrame:
    """Aggregate by repository and event date, taking the maximum of each column independently.

    Null ids and unparseable dates form separate groups, so that the data quality checks can count them.
    """
    return (
        filter_not_null(observations_df, "event_time")
        .groupBy("repo_id", parse_date_prefix("event_time").alias("snapshot_date"))
        .agg(
            *max_aggregates(*_STAGING_COLUMNS),
            F.max("crawl_batch").alias("source_batch")
        )
        .select(*STAGING.columns)
    )


def with_event_day(observations_df: DataFrame, date_col: str) -> DataFrame:
    """Parse the date prefix of ``event_time`` into ``date_col``, dropping rows without a valid date."""
    return filter_not_null(
        observations_df.withColumn(date_col, parse_date_prefix("event_time")), date_col
    )


def get_daily_peak_observations(observations_df: DataFrame) -> DataFrame:
    """Return the observation with the most stars per repository and event date, with a count of the dropped rows."""
    key_cols = ["repo_id", "snapshot_date"]
    dated_df = with_event_day(
        filter_not_null(observations_df, "repo_id"), "snapshot_date"
    ).select(
        *key_cols,
        "record_id",
        "repo_name",
        "language",
        "stars",
        "forks",
        "crawl_batch",
        "_insert_time"
    )
    return latest_by_key(
        dated_df,
        key_cols,
        ["stars", "_insert_time", "record_id"],
        dropped_rows=count("*") - 1,
    )


def stg_repo_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the staging table: one row per repository and event date.

    The dimension and the fact table are built from it. Each column's maximum is taken independently, so a row may mix
    values from several observations; :func:`daily_peak_observation` keeps a single observation intact.
    """
    table = Warehouse(spark, warehouse_dir).table(STAGING)
    table.replace(stage_daily(OBSERVATIONS.read(spark, data_dir)))
    return table.rows().withColumn("topics", format_topics())


def daily_peak_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table to one observation per repository and event date.

    The row with the most stars is kept intact, with ties going to the latest. ``dropped_rows`` counts the others.
    """
    return get_daily_peak_observations(OBSERVATIONS.read(spark, data_dir))
