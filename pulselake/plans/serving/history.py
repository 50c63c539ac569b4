"""Reports over the full history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, max_by, when

from pulselake.functions.columns import spread, total
from pulselake.functions.times import day_of, format_month
from pulselake.operators.filters import filter_not_null
from pulselake.operators.latest import latest_by_key
from pulselake.plans.models.daily import current_daily_table
from pulselake.plans.models.hot import get_or_build_hot_table
from pulselake.plans.models.languages import with_category
from pulselake.plans.parameters import DEFAULT_AS_OF
from pulselake.session import run_concurrently
from pulselake.sources.inputs import LANGUAGE_CATEGORIES, OBSERVATIONS
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.table import Table
from pulselake.warehouse.upkeep import month_window


def monthly_series(daily_df: DataFrame) -> DataFrame:
    """Aggregate daily rows to one row per repository and month."""
    day_with_stars = when(col("total_stars").isNotNull(), day_of("stat_date"))
    return daily_df.groupBy(
        "repo_id", format_month("stat_date").alias("stat_month")
    ).agg(
        count("*").alias("days_seen"),
        F.max("total_stars").alias("peak_stars"),
        max_by("total_stars", day_with_stars).alias("closing_stars"),
        total("daily_stars_delta").alias("stars_added"),
        total("daily_forks_delta").alias("forks_added"),
    )


def combine_hot_and_cold_series(
    hot_table: Table, cold_table: Table, as_of: date
) -> DataFrame:
    """Return hourly star counts within the hot table's window, and daily counts for all other repository-days."""
    hot_months = month_window(as_of)
    hourly_df = hot_table.read(
        hot_table.folders_where("part_month", lambda month: month in hot_months)
    )
    recent_partitions = cold_table.folders_where(
        "part_day", lambda day: day[:7] in hot_months
    )
    hot_keys_df = hourly_df.select("repo_id", "part_day").distinct()
    fallback_df = cold_table.read(recent_partitions).join(
        hot_keys_df, hot_keys_df.columns, "left_anti"
    )
    daily_df = cold_table.read(
        sorted(set(cold_table.folders()) - set(recent_partitions))
    ).unionByName(fallback_df)
    return hourly_df.selectExpr(
        "repo_id", "hour_slot AS slot", "current_stars AS stars", "'hot' AS tier"
    ).union(daily_df.selectExpr("repo_id", "stat_date", "total_stars", "'cold'"))


def owner_rollup(observations: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Sum stars added by each repository's current category and owner, with subtotals and a grand total."""
    order_cols = ["_insert_time", "record_id", "owner", "language"]
    valid_df = filter_not_null(observations, "repo_id", "_insert_time").select(
        "repo_id", day_of("_insert_time").alias("day"), "stars", *order_cols
    )
    daily_df = latest_by_key(
        valid_df, ["repo_id", "day"], order_cols, added=spread("stars")
    ).drop("day", "stars")
    repos_df = latest_by_key(daily_df, ["repo_id"], order_cols, stars=total("added"))
    # A rollup over empty input has no grand total row, so add a zero-valued placeholder row.
    placeholder_df = observations.sparkSession.sql("SELECT 0L AS stars")
    grain = (
        when(grouping("category") == 1, "total")
        .when(grouping("owner") == 1, "category")
        .otherwise("owner")
    )
    return (
        with_category(repos_df, "language", categories_df)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("category", "owner")
        .agg(
            grain.alias("grain"),
            count("repo_id").alias("repo_cnt"),
            total("stars").alias("stars_added"),
        )
        .filter("repo_cnt > 0 OR grain = 'total'")
        .select("grain", "category", "owner", "repo_cnt", "stars_added")
    )


def cold_history_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate the cold daily table into a monthly star series per repository.

    Returns one row per repository and month: days observed, peak and closing stars, and the stars and forks added
    within those days.
    """
    return monthly_series(
        current_daily_table(Warehouse(spark, warehouse_dir), data_dir).rows()
    )


def tiered_star_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Serve every repository's star history from the hot table, falling back to the cold table.

    ``slot`` is an hour in the hot ``tier`` and a day in the cold one. Each repository-day comes from exactly one tier.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    hot_table, cold_table = run_concurrently(
        spark,
        lambda: get_or_build_hot_table(warehouse, data_dir),
        lambda: current_daily_table(warehouse, data_dir),
    )
    return combine_hot_and_cold_series(hot_table, cold_table, as_of)


def category_owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stars added by language category and owner, with subtotals.

    ``grain`` identifies the aggregation level: owner, category or total. A repository is attributed to its latest
    owner and language.
    """
    return owner_rollup(
        OBSERVATIONS.read(spark, data_dir), LANGUAGE_CATEGORIES.read(spark, data_dir)
    )
