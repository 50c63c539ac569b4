"""Definitions of the ten core tables across five layers, plus the quality and lineage logs.

ods: raw messages, append-only. dwd: keyed detail. dim: dimensions. dws: aggregates. ads: application tables.
``etl_time`` and ``source_batch`` trace a derived row to its load and poll. ``record_id`` is stored where it
breaks ties between rows with the same timestamp. Job-specific tables are defined alongside their jobs.
"""

from pulselake.functions.times import UTC_NOW_SQL
from pulselake.sources.schemas import (
    DETAIL_COLUMNS,
    LINEAGE_COLUMNS,
    OBSERVATION_COLUMNS,
    QUALITY_COLUMNS,
)
from pulselake.warehouse.definition import Retention, TableDefinition, by_day, by_month

TRACE_COLUMNS = {"etl_time": "timestamp_ntz", "source_batch": "string"}
LOAD_TIME_DEFAULT = {"etl_time": UTC_NOW_SQL}

REPO_SLICES = "pmod(hash(repo_id), 8)"
# Partition by month for retention and by day for bulk loads; slice by hour for streaming upserts.
HOURLY_LAYOUT = {
    "partitions": by_month("hour_slot") | by_day("left(hour_slot, 10)"),
    "slices": "right(hour_slot, 2)",
}

RAW_OBSERVATIONS = TableDefinition(
    "ods.ods_trending_raw",
    {**OBSERVATION_COLUMNS, "proc_time": "timestamp_ntz"},
    defaults={"raw_json": "NULL", "proc_time": "NULL"},
    partitions=by_day("_insert_time"),
    retention=Retention("_insert_time", 7),
)

RAW_DETAILS = TableDefinition(
    "ods.ods_detail_raw",
    {**DETAIL_COLUMNS, "proc_time": "timestamp_ntz"},
    defaults={"proc_time": "NULL"},
    partitions=by_day("_insert_time"),
    retention=Retention("_insert_time", 7),
)

SNAPSHOT = TableDefinition(
    "dwd.dwd_repo_snapshot_di",
    {
        "repo_id": "bigint",
        "repo_name": "string",
        "description": "string",
        "url": "string",
        "primary_language": "string",
        "stars": "bigint",
        "forks": "bigint",
        "daily_stars": "bigint",
        "stars_1d": "bigint",
        "stars_7d": "bigint",
        "topics": "array<string>",
        "open_issues": "bigint",
        "closed_issues": "bigint",
        "contributor_count": "bigint",
        "snapshot_date": "string",
        **TRACE_COLUMNS,
        "record_id": "string",
    },
    key=("repo_id", "snapshot_date"),
    defaults={"closed_issues": "0", "contributor_count": "0"},
    partitions=by_day("snapshot_date"),
    retention=Retention("etl_time", 30),
    slices=REPO_SLICES,
)

STARS_CHANGELOG = TableDefinition(
    "dwd.dwd_repo_stars_changelog_di",
    {
        "repo_id": "bigint",
        "repo_name": "string",
        "language": "string",
        "stars_before": "bigint",
        "stars_after": "bigint",
        "stars_delta": "bigint",
        "snapshot_date": "string",
        "event_time": "timestamp_ntz",
        **TRACE_COLUMNS,
    },
    key=("repo_id", "event_time"),
    partitions=by_day("snapshot_date"),
    retention=Retention("event_time", 30),
)

LANGUAGE_DIMENSION = TableDefinition(
    "dim.dim_language",
    {
        "language_id": "bigint",
        "language_name": "string",
        "category": "string",
        "is_mainstream": "boolean",
        "first_seen_date": "string",
        "repo_cnt": "bigint",
        "etl_time": "timestamp_ntz",
    },
    key=("language_id",),
    defaults=LOAD_TIME_DEFAULT,
)

REPO_DIMENSION = TableDefinition(
    "dim.dim_repo",
    {
        "repo_id": "bigint",
        "repo_name": "string",
        "owner": "string",
        "full_name": "string",
        "description": "string",
        "url": "string",
        "topics": "array<string>",
        "license": "string",
        "is_archived": "boolean",
        "is_fork": "boolean",
        "created_at": "string",
        "first_trending_date": "date",
        "last_seen_date": "date",
        "etl_time": "timestamp_ntz",
    },
    key=("repo_id",),
    defaults={"full_name": "NULL", "is_archived": "NULL", **LOAD_TIME_DEFAULT},
)

COLD_DAILY = TableDefinition(
    "dws.dws_repo_daily_agg",
    {
        "repo_id": "bigint",
        "repo_name": "string",
        "language": "string",
        "total_stars": "bigint",
        "daily_stars_delta": "bigint",
        "total_forks": "bigint",
        "daily_forks_delta": "bigint",
        "open_issues_cnt": "bigint",
        "avg_response_hours": "double",
        "contributor_cnt": "bigint",
        "stat_date": "string",
        **TRACE_COLUMNS,
    },
    key=("repo_id", "stat_date"),
    defaults={"avg_response_hours": "0.0", "contributor_cnt": "0"},
    partitions=by_day("stat_date"),
    retention=Retention("etl_time", 90),
    slices=REPO_SLICES,
)

HOT_HOURLY = TableDefinition(
    "dws.dws_repo_hourly_agg",
    {
        "repo_id": "bigint",
        "repo_name": "string",
        "language": "string",
        "hour_slot": "string",
        "current_stars": "bigint",
        "stars_increment": "bigint",
        "forks_increment": "bigint",
        "rank_by_stars": "int",
        "rank_by_language": "int",
        "update_time": "timestamp_ntz",
        **TRACE_COLUMNS,
        "record_id": "string",
    },
    key=("repo_id", "hour_slot"),
    required=("repo_id", "repo_name", "hour_slot"),
    defaults={
        "current_stars": "0",
        "stars_increment": "0",
        "forks_increment": "0",
        "rank_by_stars": "999999",
        "rank_by_language": "999999",
        "update_time": UTC_NOW_SQL,
    },
    **HOURLY_LAYOUT,
)

LANGUAGE_TREND = TableDefinition(
    "ads.ads_language_trend_1d",
    {
        "stat_date": "date",
        "language": "string",
        "repo_cnt": "int",
        "total_stars": "bigint",
        "avg_stars": "double",
        "top_repo": "string",
        "stars_growth_rate": "double",
        **TRACE_COLUMNS,
    },
    key=("stat_date", "language"),
    required=("stat_date", "language"),
    defaults={
        "repo_cnt": "0",
        "total_stars": "0",
        "avg_stars": "0.0",
        "top_repo": "''",
        "stars_growth_rate": "0.0",
        **LOAD_TIME_DEFAULT,
    },
)

GLOBAL_METRICS = TableDefinition(
    "ads.ads_global_metrics_1d",
    {
        "stat_date": "date",
        "total_trending_repos": "int",
        "total_stars_added": "bigint",
        "total_forks_added": "bigint",
        "avg_daily_stars": "double",
        "hottest_language": "string",
        "fastest_growing_repo": "string",
        **TRACE_COLUMNS,
    },
    key=("stat_date",),
    required=("stat_date",),
    defaults={
        "total_trending_repos": "0",
        "total_stars_added": "0",
        "total_forks_added": "0",
        "avg_daily_stars": "0.0",
        "hottest_language": "''",
        "fastest_growing_repo": "''",
        **LOAD_TIME_DEFAULT,
    },
)

CORE_TABLES = (
    RAW_OBSERVATIONS,
    RAW_DETAILS,
    SNAPSHOT,
    STARS_CHANGELOG,
    LANGUAGE_DIMENSION,
    REPO_DIMENSION,
    COLD_DAILY,
    HOT_HOURLY,
    LANGUAGE_TREND,
    GLOBAL_METRICS,
)

QUALITY_LOG = TableDefinition("meta.quality_check_log", QUALITY_COLUMNS)
LINEAGE_LOG = TableDefinition(
    "meta.lineage_log", LINEAGE_COLUMNS, partitions=by_month("etl_time")
)
