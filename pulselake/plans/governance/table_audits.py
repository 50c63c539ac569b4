"""Warehouse audits: raw key integrity, crawl batches, hot/cold reconciliation and source lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hour,
    max_by,
    when,
)

from pulselake.functions.columns import floor_div, total
from pulselake.functions.identifiers import (
    batch_epoch_millis,
    batch_run_id,
    is_batch_id,
    record_id,
)
from pulselake.functions.times import HOUR_US, day_of, format_day, from_epoch_micros
from pulselake.operators.filters import filter_not_null
from pulselake.operators.lookups import join_lookup
from pulselake.operators.sequences import with_preceding_measures, previous_non_null
from pulselake.plans.models.daily import repo_days
from pulselake.plans.models.hot import (
    group_hot_by_day,
    to_hot_versions,
    get_latest_hot_rows,
)
from pulselake.session import materialize
from pulselake.sources.inputs import DETAILS, OBSERVATIONS, read_or_derive
from pulselake.warehouse.layers import COLD_DAILY, HOT_HOURLY


def find_invalid_record_ids(observations: DataFrame) -> DataFrame:
    """Return record ids that are duplicated or don't match the hash of ``repo_id`` and ``event_time``."""
    versions = (
        filter_not_null(observations, "record_id")
        .groupBy("record_id", "repo_id", "stars", "forks", "open_issues")
        .agg(
            count("*").alias("copies"),
            count_if(col("record_id") != record_id("repo_id", "event_time")).alias(
                "mismatches"
            ),
            F.min("_insert_time").alias("first_time"),
            F.max("_insert_time").alias("last_time"),
        )
    )
    record_stats = versions.groupBy("record_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.sum("mismatches").alias("mismatches"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    return record_stats.filter("copies > 1 OR mismatches > 0")


def summarise_polls(observations: DataFrame, details: DataFrame) -> DataFrame:
    """Return the poll time, row counts and gap since the collector's previous poll per well-formed batch id."""
    combined = observations.selectExpr(
        "crawl_batch", "repo_id", "1 AS observation_rows"
    ).unionByName(
        details.selectExpr("crawl_batch", "1 AS detail_rows"), allowMissingColumns=True
    )
    polls = (
        combined.filter(is_batch_id("crawl_batch"))
        .groupBy("crawl_batch")
        .agg(
            total("observation_rows").alias("observation_rows"),
            count_distinct("repo_id").alias("repo_cnt"),
            total("detail_rows").alias("detail_rows"),
        )
        .withColumns(
            {
                "collector_run": batch_run_id("crawl_batch"),
                "millis": batch_epoch_millis("crawl_batch"),
            }
        )
    )
    hour_bucket = floor_div("millis", HOUR_US // 1000)
    lagged = with_preceding_measures(
        materialize(polls),
        ["collector_run"],
        [hour_bucket],
        ["millis"],
        before=previous_non_null("millis"),
    )
    return lagged.select(
        "crawl_batch",
        "collector_run",
        from_epoch_micros(col("millis") * 1000).alias("polled_at"),
        "observation_rows",
        "repo_cnt",
        "detail_rows",
        expr("millis - before AS gap_ms"),
    )


def _get_latest_hot_stars(observations: DataFrame) -> DataFrame:
    versions = to_hot_versions(observations).select(
        *HOT_HOURLY.key, "update_time", "record_id", "current_stars"
    )
    return get_latest_hot_rows(versions)


def find_hot_cold_mismatches(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """Return cold table repository-days that are missing from the hot table or differ from its closing stars."""
    last_stars = max_by("current_stars", "update_time")
    hot_daily = group_hot_by_day(hot).agg(
        last_stars.alias("hot_stars"), count("*").alias("hot_rows")
    )
    cold_daily = cold.select(
        "repo_id",
        format_day("stat_date").alias("stat_date"),
        col("total_stars").alias("cold_stars"),
    )
    stars_differ = expr("NOT hot_stars <=> cold_stars")
    mismatch_type = when(col("hot_rows") == 0, "missing_in_hot").when(
        stars_differ, "stars_differ"
    )
    joined = cold_daily.join(hot_daily, ["repo_id", "stat_date"], "left").fillna(
        {"hot_rows": 0}
    )
    return filter_not_null(joined.withColumn("problem", mismatch_type), "problem")


def find_trend_source_batches(observations: DataFrame) -> DataFrame:
    """Return the source batches of each language trend row, attributing a repository-day to its ``max(language)``.

    That is usually the row's own language, so only the few repository-days with multiple languages need a lookup.
    """
    join_keys = ["repo_id", "stat_date"]
    df = filter_not_null(observations, "repo_id", "_insert_time").withColumn(
        "stat_date", day_of("_insert_time")
    )
    languages = df.groupBy(*join_keys).agg(
        F.min("language").alias("least"), F.max("language").alias("greatest")
    )
    multi_language_days = languages.filter("least != greatest").drop("least")
    return (
        join_lookup(df, multi_language_days, join_keys, salt_by=hour("_insert_time"))
        .groupBy(
            "stat_date",
            coalesce("greatest", "language").alias("language"),
            "crawl_batch",
        )
        .agg(
            count("*").alias("raw_rows"),
            count_distinct("repo_id").alias("repo_cnt"),
            F.min("_insert_time").alias("first_time"),
            F.max("_insert_time").alias("last_time"),
        )
    )


def record_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw table's unenforced key for duplicates, conflicting values and hash mismatches.

    Returns one row per suspect record id. Multiple ``copies`` of one version are just redeliveries; multiple
    ``versions`` or any ``mismatches`` indicate a faulty producer.
    """
    return find_invalid_record_ids(OBSERVATIONS.read(spark, data_dir))


def crawl_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the crawl batches in both raw tables.

    Returns one row per well-formed batch id with its row counts. A large ``gap_ms`` since the same collector's
    previous poll indicates an outage.
    """
    return summarise_polls(
        OBSERVATIONS.read(spark, data_dir), DETAILS.read(spark, data_dir)
    )


def hot_cold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the hot and cold tables and return the mismatched repository-days.

    The hot table stores the latest star count and requires ``repo_name``, while the cold table stores the daily
    maximum. Star count decreases and null names therefore cause mismatches, as does streaming lag.
    """
    hot = read_or_derive(spark, data_dir, HOT_HOURLY, _get_latest_hot_stars)
    return find_hot_cold_mismatches(
        hot, read_or_derive(spark, data_dir, COLD_DAILY, repo_days)
    )


def trace_source_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every language trend row back to its source crawl batches and raw rows.

    Returns one row per day, language and batch. Each contributing raw row is counted once, so an anomalous metric
    can be traced to the batch that caused it.
    """
    return find_trend_source_batches(OBSERVATIONS.read(spark, data_dir))
