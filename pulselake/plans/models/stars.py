"""Star history per repository: the changelog, and one-day and seven-day increments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, zeroifnull

from pulselake.functions.times import DAY_US, format_day, epoch_hour
from pulselake.operators.filters import filter_not_null
from pulselake.operators.latest import latest_by_key
from pulselake.operators.sequences import (
    with_preceding_measures,
    previous_non_null,
    values_as_of,
)
from pulselake.session import materialize_measured
from pulselake.sources.inputs import OBSERVATIONS
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition
from pulselake.warehouse.layers import STARS_CHANGELOG, TRACE_COLUMNS
from pulselake.warehouse.merges import upsert_deduplicated

# Tie-breakers for readings with the same repository and timestamp.
READING_ORDER = ("record_id", "stars", "repo_name", "language", "source_batch")

_FIRST_FIELDS = "event_time: timestamp_ntz, record_id: string, stars: bigint"

# Each repository's all-time first and last reading, kept beyond the retention of the raw table and the changelog.
STAR_ENDPOINTS = TableDefinition(
    "dwd.star_ends",
    {
        "repo_id": "bigint",
        "first": f"struct<{_FIRST_FIELDS}>",
        "last": f"struct<{_FIRST_FIELDS}, repo_name: string, language: string, source_batch: string>",
    },
    key=("repo_id",),
)

INCREMENT_LAGS_US = {"stars_1d": DAY_US, "stars_7d": 7 * DAY_US}


def star_readings(observations_df: DataFrame) -> DataFrame:
    """Select observations with a repository id, star count and ingestion time, using the latter as ``event_time``."""
    readings = filter_not_null(
        observations_df, "repo_id", "stars", "_insert_time"
    ).withColumnRenamed("crawl_batch", "source_batch")
    return readings.select(
        "repo_id", col("_insert_time").alias("event_time"), *READING_ORDER
    )


def get_first_and_last_readings(readings: DataFrame) -> DataFrame:
    """Return each repository's ``first`` and ``last`` reading."""
    first = struct("event_time", "record_id", "stars")
    last = struct("event_time", *READING_ORDER)
    return combine_ends(readings.withColumns({"first": first, "last": last}))


def combine_ends(ends: DataFrame) -> DataFrame:
    return ends.groupBy("repo_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def one_per_instant(readings: DataFrame) -> DataFrame:
    return latest_by_key(readings, STARS_CHANGELOG.key, READING_ORDER)


def with_stars_before(readings: DataFrame) -> DataFrame:
    """Add the previous reading's star count. Readings must be unique per repository and timestamp."""
    hour = epoch_hour("event_time")
    return with_preceding_measures(
        readings.drop("record_id"),
        ["repo_id"],
        [hour],
        ["event_time"],
        stars_before=previous_non_null("stars"),
    )


def get_changelog_entries(with_previous_df: DataFrame) -> DataFrame:
    """Build changelog entries from readings with ``stars_before``: each repository's first reading and every change."""
    return with_previous_df.filter("NOT stars <=> stars_before").withColumns(
        {
            "stars_after": col("stars"),
            "stars_delta": col("stars") - col("stars_before"),
            "snapshot_date": format_day("event_time"),
            "etl_time": col("event_time"),
        }
    )


def upsert_changelog(warehouse: Warehouse, observations_df: DataFrame) -> None:
    """Upsert the changelog from a history whose older rows may have been purged.

    Existing entries and each repository's last stored reading serve as extra readings in place of the purged rows.
    A reading that has no remaining predecessor but isn't the repository's first keeps its stored change status.
    """
    changelog_table = warehouse.table(STARS_CHANGELOG)
    endpoints_table = warehouse.table(STAR_ENDPOINTS)
    readings = star_readings(observations_df)
    new_endpoints_df, metrics = materialize_measured(
        get_first_and_last_readings(readings), since="min(date(first.event_time))"
    )
    if not metrics.get("since"):
        return
    history_dfs = (
        changelog_table.rows().withColumnsRenamed(
            {"stars_after": "stars", "stars_before": "known_before"}
        ),
        endpoints_table.rows().select("repo_id", "last.*"),
    )
    timeline_df = readings.withColumn("is_read", lit(True))
    for history_df in history_dfs:
        timeline_df = timeline_df.unionByName(history_df, allowMissingColumns=True)
    deduplicated_df = latest_by_key(
        timeline_df.select(*readings.columns, "is_read", "known_before"),
        STARS_CHANGELOG.key,
        ["is_read", *READING_ORDER],
        stored_before=F.max("known_before"),
    )
    with_previous_df = with_stars_before(deduplicated_df).join(
        endpoints_table.rows().select("repo_id", "first"), "repo_id", "left"
    )
    stars_before = coalesce(
        "stars_before",
        "stored_before",
        expr("IF(first.event_time < event_time, stars, NULL)"),
    )
    since = metrics["since"].isoformat()
    entries_df = get_changelog_entries(
        with_previous_df.withColumn("stars_before", stars_before)
    ).filter(col("snapshot_date") >= since)
    changelog_table.replace(
        entries_df, changelog_table.folders_where("part_day", lambda day: day >= since)
    )
    upsert_deduplicated(endpoints_table, new_endpoints_df, combine_ends)


def with_increments(observations_df: DataFrame) -> DataFrame:
    """Return each reading's star increments over the latest readings at least 1 and 7 days older, or 0 if none."""
    key_cols = ["repo_id", "_insert_time"]
    readings = filter_not_null(observations_df, *key_cols, "stars").select(
        "record_id", *key_cols, "stars"
    )
    max_stars_df = readings.groupBy(*key_cols).agg(F.max("stars").alias("stars"))
    baselines_df = values_as_of(
        max_stars_df, ["repo_id"], "_insert_time", "stars", INCREMENT_LAGS_US
    )
    increment_cols = [
        zeroifnull(col("stars") - col(name)).alias(name) for name in INCREMENT_LAGS_US
    ]
    return readings.join(baselines_df, key_cols, "left").select(
        *readings.columns, *increment_cols
    )


def stars_changelog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build or incrementally update the star changelog. Entries are retained after their raw rows are purged.

    Returns one row for a repository's first reading and one for every later change, with the star counts before and
    after, and the delta. This captures the full star history while omitting polls with no change.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    upsert_changelog(warehouse, OBSERVATIONS.read(spark, data_dir))
    return warehouse.table(STARS_CHANGELOG).rows().drop(*TRACE_COLUMNS)


def star_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-day and seven-day star increments that collectors leave at zero.

    Returns one row per reading. The baseline is the repository's latest reading as of one or seven days earlier, with
    no lookback limit. The increment is 0 if there is no baseline.
    """
    return with_increments(OBSERVATIONS.read(spark, data_dir))
