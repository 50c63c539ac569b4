"""Incremental loads that continue after a retention purge has removed the source rows of earlier loads."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from pulselake.functions.columns import max_aggregates, total
from pulselake.functions.times import day_of, time_literal
from pulselake.plans.models.daily import repo_days, upsert_daily
from pulselake.plans.models.stars import upsert_changelog
from pulselake.plans.models.trends import load_language_trend
from pulselake.plans.parameters import DEFAULT_AS_OF
from pulselake.session import run_concurrently
from pulselake.sources.inputs import OBSERVATION_MESSAGES, OBSERVATIONS
from pulselake.sources.topics import subscribe
from pulselake.streaming.ingest import start_ingest
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition, by_month
from pulselake.warehouse.layers import (
    COLD_DAILY,
    LANGUAGE_TREND,
    RAW_OBSERVATIONS,
    STARS_CHANGELOG,
)
from pulselake.warehouse.merges import load_history, upsert_deduplicated
from pulselake.warehouse.upkeep import purge_expired_rows

# Maps each repository-day to its language in the trend table, which is retained longer than the daily table.
DAY_LANGUAGES = TableDefinition(
    "dws.repo_day_languages",
    {"repo_id": "bigint", "stat_date": "date", "language": "string"},
    key=("repo_id", "stat_date"),
    partitions=by_month("stat_date"),
)


def load_from_raw(warehouse: Warehouse) -> None:
    """Merge the raw table's current rows into the star changelog, the daily table and the language trend."""
    raw_df = warehouse.table(RAW_OBSERVATIONS).rows()
    daily_table = warehouse.table(COLD_DAILY)

    def get_max_language(daily_df: DataFrame) -> DataFrame:
        return daily_df.groupBy(*DAY_LANGUAGES.key).agg(*max_aggregates("language"))

    run_concurrently(
        warehouse.spark,
        lambda: upsert_changelog(warehouse, raw_df),
        lambda: upsert_daily(daily_table, raw_df),
        lambda: upsert_deduplicated(
            warehouse.table(DAY_LANGUAGES), repo_days(raw_df), get_max_language
        ),
    )
    load_language_trend(warehouse.table(LANGUAGE_TREND), daily_table)


def trend_with_net_stars(warehouse: Warehouse) -> DataFrame:
    """Return the stored trend joined with the changelog's net star change per day and language."""
    trend_df, changelog_df, languages_df = (
        warehouse.table(definition).rows()
        for definition in (LANGUAGE_TREND, STARS_CHANGELOG, DAY_LANGUAGES)
    )
    changes_df = changelog_df.groupBy(
        "repo_id", day_of("event_time").alias("stat_date")
    ).agg(total("stars_delta").alias("stars"))
    join_keys = list(LANGUAGE_TREND.key)
    net_stars_df = (
        changes_df.join(languages_df, list(DAY_LANGUAGES.key))
        .groupBy(*join_keys)
        .agg(total("stars").alias("net_stars"))
    )
    return (
        trend_df.select(*join_keys, "total_stars", "stars_growth_rate")
        .join(net_stars_df, join_keys, "left")
        .fillna({"net_stars": 0})
    )


def load_after_retention_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Purge expired raw and daily rows, then load new messages. A new warehouse is backfilled first.

    Returns one row per day and language, unaffected by the purge, with total stars, growth rate and the net change
    from the changelog. Messages older than the raw table's retention period are skipped.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw_table = warehouse.table(RAW_OBSERVATIONS)
    if (
        not warehouse.table(LANGUAGE_TREND).was_written()
        or not warehouse.table(DAY_LANGUAGES).was_written()
    ):
        load_history(raw_table, OBSERVATIONS.read(spark, data_dir))
        load_from_raw(warehouse)
    run_concurrently(
        spark,
        lambda: purge_expired_rows(raw_table, as_of),
        lambda: purge_expired_rows(warehouse.table(COLD_DAILY), as_of),
    )

    retention_cutoff = time_literal(
        as_of - timedelta(days=RAW_OBSERVATIONS.retention.days)
    )
    messages_df = subscribe(spark, OBSERVATION_MESSAGES.path(data_dir))
    start_ingest(
        messages_df.filter(coalesce("msg_time", retention_cutoff) >= retention_cutoff),
        warehouse,
        True,
    ).awaitTermination()
    load_from_raw(warehouse)
    return trend_with_net_stars(warehouse)
