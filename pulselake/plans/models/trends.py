"""The daily application tables: trends by language and by topic, and global metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    isnull,
    lag,
    lit,
    struct,
    substring,
    try_divide,
    zeroifnull,
)

from pulselake.functions.columns import max_aggregates, total
from pulselake.functions.times import day_of
from pulselake.operators.filters import filter_not_null
from pulselake.plans.models.daily import current_daily_table
from pulselake.plans.models.facts import current_activity_table
from pulselake.sources.inputs import OBSERVATIONS
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.layers import GLOBAL_METRICS, LANGUAGE_TREND, TRACE_COLUMNS
from pulselake.warehouse.merges import replace_matching
from pulselake.warehouse.table import Table
from pulselake.warehouse.upkeep import complete_from


def _top_label(score_col: str, tie_break_col: str, label_col: str) -> Column:
    """Aggregate to the top row's label, by ``score_col`` descending (nulls last), then ``tie_break_col`` ascending."""
    sort_key = struct(
        isnull(score_col),
        bitwise_not(score_col),
        tie_break_col,
        col(label_col).alias("label"),
    )
    return coalesce(F.min(sort_key)["label"], lit(""))


def aggregate_daily_by_language(daily_df: DataFrame) -> DataFrame:
    """Aggregate daily repository rows into the repository count, stars and top repository per day and language."""
    return daily_df.groupBy(day_of("stat_date").alias("stat_date"), "language").agg(
        count("*").alias("repo_cnt"),
        total("total_stars").alias("total_stars"),
        zeroifnull(try_divide(F.sum("total_stars"), count("total_stars"))).alias(
            "avg_stars"
        ),
        _top_label("total_stars", "repo_id", "repo_name").alias("top_repo"),
        *max_aggregates(*TRACE_COLUMNS),
    )


def with_growth(trend_df: DataFrame) -> DataFrame:
    """Add the star growth rate since the language's previous available day; 0 if there is none or it had no stars."""
    previous_stars = lag("total_stars").over(
        Window.partitionBy("language").orderBy("stat_date")
    )
    growth_rate = try_divide(col("total_stars") - previous_stars, previous_stars)
    return trend_df.withColumn("stars_growth_rate", zeroifnull(growth_rate))


def global_metrics(hourly_df: DataFrame) -> DataFrame:
    """Aggregate hourly activity into daily totals, with the repository and language that gained the most stars."""
    by_language_df = _group_by_day(hourly_df, "language").agg(
        total("stars_increment").alias("stars")
    )
    top_language_df = by_language_df.groupBy("stat_date").agg(
        _top_label("stars", "language", "language").alias("hottest_language")
    )
    return daily_totals(hourly_df).join(top_language_df, "stat_date")


def daily_totals(hourly_df: DataFrame) -> DataFrame:
    """Compute the global metrics that derive from daily per-repository aggregates."""
    by_repo_df = _group_by_day(hourly_df, "repo_id").agg(
        total("stars_increment").alias("stars"),
        total("forks_increment").alias("forks"),
        *max_aggregates("repo_name", "source_batch"),
    )
    return by_repo_df.groupBy("stat_date").agg(
        count("*").alias("total_trending_repos"),
        F.sum("stars").alias("total_stars_added"),
        F.sum("forks").alias("total_forks_added"),
        (F.sum("stars") / count("*")).alias("avg_daily_stars"),
        _top_label("stars", "repo_id", "repo_name").alias("fastest_growing_repo"),
        *max_aggregates("source_batch"),
    )


def _group_by_day(hourly_df: DataFrame, group_col: str) -> GroupedData:
    return hourly_df.groupBy(
        day_of(substring("hour_slot", 1, 10)).alias("stat_date"), group_col
    )


def topic_trend(observations_df: DataFrame) -> DataFrame:
    """Compute repository count, stars and stars added per day and topic, counting each repository once per group."""
    # Keep rows without topics under a null topic until their stars have been included in the daily min and max.
    exploded_df = filter_not_null(observations_df, "repo_id", "_insert_time").select(
        "repo_id",
        day_of("_insert_time").alias("stat_date"),
        "stars",
        explode_outer("topics").alias("topic"),
    )
    repo_topics_df = exploded_df.groupBy("repo_id", "stat_date", "topic").agg(
        F.max("stars").alias("high"), F.min("stars").alias("low")
    )
    repo_day_window = Window.partitionBy("repo_id", "stat_date")
    ranges_df = repo_topics_df.withColumns(
        {
            "high": F.max("high").over(repo_day_window),
            "low": F.min("low").over(repo_day_window),
        }
    )
    return (
        filter_not_null(ranges_df, "topic")
        .groupBy("stat_date", "topic")
        .agg(
            count("*").alias("repo_cnt"),
            total("high").alias("total_stars"),
            total(col("high") - col("low")).alias("stars_added"),
        )
    )


def load_language_trend(
    table: Table, daily_table: Table, since: date | None = None
) -> None:
    """Load the trend from the cold daily table, starting at ``since``. Other days are kept as the growth baseline.

    Whole days are replaced, so a language's row is removed if all its repositories have moved to another language.
    An existing day is never reloaded once its source rows have been partially purged.
    """
    folders = table.folders()
    existing_df = table.rows(folders).withColumn(
        "standing", expr(f"IF(stat_date < DATE '{complete_from(daily_table)}', 2, 0)")
    )
    incoming_df = LANGUAGE_TREND.conform(
        aggregate_daily_by_language(daily_table.rows_since(since))
    ).withColumn("standing", lit(1))
    candidates_df = existing_df.unionByName(incoming_df).withColumn(
        "best", F.max("standing").over(Window.partitionBy("stat_date"))
    )
    table.replace(with_growth(candidates_df.filter("standing = best")), folders)


def load_global_metrics(
    table: Table, hourly_table: Table, since: date | None = None
) -> None:
    """Load the metrics from the hourly activity table. Days before ``since`` are left unchanged."""
    replace_matching(table, global_metrics(hourly_table.rows_since(since)))


def ads_language_trend(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Load the daily language trend from the cold daily table, in full or incrementally from ``since``.

    Returns one row per day and language, with the repository count, stars, top repository and growth rate since the
    language's previous available day.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(LANGUAGE_TREND)
    load_language_trend(table, current_daily_table(warehouse, data_dir), since)
    return table.rows().drop(*TRACE_COLUMNS)


def ads_global_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Update the hourly activity table and load the global metrics from it, in full or incrementally from ``since``.

    Returns one row per day, with the trending repository count, the sums of intra-hour star and fork increments, and
    the language and repository that gained the most stars.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(GLOBAL_METRICS)
    load_global_metrics(
        table, current_activity_table(warehouse, data_dir, since), since
    )
    return table.rows().drop(*TRACE_COLUMNS)


def topic_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily trend by topic.

    Returns one row per day and topic, with the repository count, total stars and stars added. A repository counts
    under every topic it had that day, so the metrics are not additive across topics.
    """
    return topic_trend(OBSERVATIONS.read(spark, data_dir))
