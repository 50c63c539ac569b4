"""Incrementally maintain the star changelog from out-of-order observations.

A late reading can insert, update or delete the next entry, so a reading that had no entry may need one later.
All readings are therefore stored, along with each repository's daily and monthly closing star counts. A batch
recomputes only its own repositories, for the days it affects and the next days on which they have readings.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, size, split, trunc
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.times import day_of, format_day
from pulselake.operators.latest import latest_by_key
from pulselake.operators.lookups import filter_by_keys
from pulselake.plans.models.stars import (
    get_changelog_entries,
    one_per_instant,
    star_readings,
    with_stars_before,
)
from pulselake.session import run_concurrently
from pulselake.sources.inputs import read_observation_stream
from pulselake.streaming.runner import start
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition, by_day, by_month
from pulselake.warehouse.layers import STARS_CHANGELOG, TRACE_COLUMNS
from pulselake.warehouse.merges import upsert
from pulselake.warehouse.table import partition_value

_READING_COLUMNS = {
    "repo_id": "bigint",
    "event_time": "timestamp_ntz",
    "record_id": "string",
    "stars": "bigint",
}
_CLOSING_ORDER = ("event_time", "record_id", "stars")

STAR_READINGS = TableDefinition(
    "dwd.star_readings",
    _READING_COLUMNS
    | {"repo_name": "string", "language": "string", "source_batch": "string"},
    key=STARS_CHANGELOG.key,
    partitions=by_day("event_time"),
)
DAILY_STAR_CLOSES = TableDefinition(
    "dwd.star_closes",
    _READING_COLUMNS | {"day": "date"},
    key=("repo_id", "day"),
    partitions=by_day("day"),
)
MONTHLY_STAR_CLOSES = TableDefinition(
    "dwd.star_month_closes",
    _READING_COLUMNS | {"month": "date"},
    key=("repo_id", "month"),
    partitions=by_month("month"),
)


def _latest_per_day(readings: DataFrame) -> DataFrame:
    return latest_by_key(readings, DAILY_STAR_CLOSES.key, _CLOSING_ORDER)


def _latest_per_month(readings: DataFrame) -> DataFrame:
    return latest_by_key(readings, MONTHLY_STAR_CLOSES.key, _CLOSING_ORDER)


class StarChangelog:
    """Maintains the changelog and the three tables it is recomputed from."""

    def __init__(self, warehouse: Warehouse):
        self._entries = warehouse.table(STARS_CHANGELOG)
        self._readings = warehouse.table(STAR_READINGS)
        self._closes = warehouse.table(DAILY_STAR_CLOSES)
        self._month_closes = warehouse.table(MONTHLY_STAR_CLOSES)

    def add(self, new_readings: DataFrame) -> None:
        """Upsert readings, however late, and update the changelog. Each step is idempotent, so retries are safe."""
        incoming_df = new_readings.withColumn("day", day_of("event_time")).withColumn(
            "month", trunc("day", "month")
        )
        rewritten_folders, *_ = run_concurrently(
            self._entries.spark,
            lambda: upsert(self._readings, incoming_df, one_per_instant),
            lambda: upsert(self._closes, incoming_df, _latest_per_day),
            lambda: upsert(self._month_closes, incoming_df, _latest_per_month),
        )
        updated_days = {
            partition_value(folder, "part_day") for folder in rewritten_folders
        }
        if not updated_days:
            return
        affected_days = updated_days | self._next_days(incoming_df, updated_days)
        readings = self._readings.rows(
            self._readings.folders_where("part_day", lambda day: day in affected_days)
        )
        readings = readings.unionByName(
            self._closes_before(affected_days), allowMissingColumns=True
        )
        lagged_df = with_stars_before(
            filter_by_keys(readings, incoming_df, ["repo_id"])
        )
        entries = STARS_CHANGELOG.conform(
            get_changelog_entries(lagged_df.filter("later_days IS NULL"))
        )
        affected_folders = self._entries.folders_where(
            "part_day", lambda day: day in affected_days
        )
        unchanged_df = self._entries.rows(affected_folders).join(
            incoming_df.select("repo_id").distinct(), "repo_id", "left_anti"
        )
        self._entries.replace(entries.unionByName(unchanged_df), affected_folders)

    def _next_days(self, incoming_df: DataFrame, updated_days: set[str]) -> set[str]:
        """Return the additional days that contain a repository's next reading after an incoming one."""
        first_day = min(updated_days)
        later_folders = self._closes.folders_where(
            "part_day", lambda day: day > first_day and day not in updated_days
        )
        if not later_folders:
            return set()
        repo_days_df = self._closes.rows(later_folders).selectExpr(
            "repo_id", "day", "false AS is_new"
        )
        new_days_df = incoming_df.selectExpr(
            "repo_id", "day", "true AS is_new"
        ).distinct()
        repo_days_df = filter_by_keys(
            repo_days_df, incoming_df, ["repo_id"]
        ).unionByName(new_days_df)
        follows_new = lag("is_new").over(Window.partitionBy("repo_id").orderBy("day"))
        next_days_df = repo_days_df.withColumn("follows_new", follows_new).filter(
            "follows_new"
        )
        return {
            row[0]
            for row in next_days_df.select(format_day("day")).distinct().collect()
        }

    def _closes_before(self, days: set[str]) -> DataFrame:
        """Return each repository's latest reading in the date gap preceding each of ``days``.

        A month containing none of ``days`` falls within one gap, so its monthly close replaces its daily closes.
        """
        last_day = max(days)
        months = {day[:7] for day in days}
        daily_folders = self._closes.folders_where(
            "part_day",
            lambda day: day < last_day and day not in days and day[:7] in months,
        )
        monthly_folders = self._month_closes.folders_where(
            "part_month", lambda month: month < last_day and month not in months
        )
        monthly_closes_df = self._month_closes.rows(monthly_folders).withColumnRenamed(
            "month", "day"
        )
        closes_df = self._closes.rows(daily_folders).unionByName(monthly_closes_df)
        dates = split(lit(",".join(days)), ",").cast("array<date>")
        gap_closes_df = closes_df.withColumn(
            "later_days", size(F.filter(dates, lambda date: date > col("day")))
        )
        return latest_by_key(
            gap_closes_df.drop("day", "record_id"),
            ["repo_id", "later_days"],
            ["event_time"],
        )


def start_star_log(
    observations: DataFrame, warehouse: Warehouse, once: bool = False
) -> StreamingQuery:
    """Start a query that keeps the star changelog up to date."""
    changelog = StarChangelog(warehouse)
    readings = star_readings(observations)
    return start(
        readings,
        lambda df, _: changelog.add(df),
        warehouse.checkpoint(STARS_CHANGELOG.name),
        once,
    )


def stream_stars_changelog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the raw table into the star changelog, correcting entries affected by late-arriving rows.

    The result is identical to the output of the ``stars_changelog`` batch job.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    start_star_log(
        read_observation_stream(warehouse, STARS_CHANGELOG, data_dir),
        warehouse,
        once=True,
    ).awaitTermination()
    return warehouse.table(STARS_CHANGELOG).rows().drop(*TRACE_COLUMNS)
