"""Rankings and lookup records, published as small tables suitable for populating a cache."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lit,
    when,
)

from pulselake.functions.columns import floor_div, max_aggregates, format_topics
from pulselake.functions.times import (
    MINUTE_US,
    day_of,
    epoch_micros,
    from_epoch_micros,
    parse_date_prefix,
)
from pulselake.operators.filters import filter_not_null
from pulselake.operators.latest import latest_by_key
from pulselake.operators.ranking import with_row_numbers, top_n, top_n_per_group
from pulselake.plans.models.daily import repo_days
from pulselake.plans.models.stars import get_first_and_last_readings, star_readings
from pulselake.sources.inputs import OBSERVATIONS, read_or_derive
from pulselake.sources.schemas import OBSERVATION_FIELDS
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition
from pulselake.warehouse.layers import COLD_DAILY, TRACE_COLUMNS

GLOBAL_GAINERS = TableDefinition(
    "ads.top_gainers_global",
    {
        "place": "int",
        "repo_id": "bigint",
        "repo_name": "string",
        "language": "string",
        "stars": "bigint",
        "stars_delta": "bigint",
        **TRACE_COLUMNS,
    },
    key=("place",),
)

# Language is a key, not a partition column: names that differ only in case collide on case-insensitive file systems.
LANGUAGE_GAINERS = TableDefinition(
    "ads.top_gainers_per_language",
    {"language": "string", **GLOBAL_GAINERS.columns},
    key=("language", "place"),
)

_RECORD_FIELDS = (
    "repo_id",
    "repo_name",
    "description",
    "url",
    "language",
    "stars",
    "forks",
    "open_issues",
    "topics",
    "owner",
    "license",
    "is_fork",
    "crawl_batch",
)
REPO_RECORDS = TableDefinition(
    "ads.repo_detail",
    {name: OBSERVATION_FIELDS[name] for name in _RECORD_FIELDS}
    | {"updated_at": "timestamp_ntz", "record_id": "string", **TRACE_COLUMNS},
    key=("repo_id",),
    defaults={"etl_time": "updated_at", "source_batch": "crawl_batch"},
)


def gain_ranking_order() -> list[Column]:
    return [desc("stars_delta"), asc("repo_id")]


def gains_from_endpoints(endpoints_df: DataFrame) -> DataFrame:
    """Return each repository's last reading, with ``stars_delta`` relative to its first reading."""
    gains_df = endpoints_df.selectExpr(
        "repo_id", "last.*", "last.stars - first.stars AS stars_delta"
    )
    return gains_df.withColumnRenamed("event_time", "etl_time")


def star_gains(observations: DataFrame) -> DataFrame:
    return gains_from_endpoints(
        get_first_and_last_readings(star_readings(observations))
    )


def assign_readings_to_windows(observations: DataFrame, minutes: int) -> DataFrame:
    """Return the star readings with their tumbling window index in the ``window`` column."""
    window_index = floor_div(epoch_micros("event_time"), minutes * MINUTE_US)
    return (
        star_readings(observations)
        .withColumn("window", window_index)
        .withColumnRenamed("event_time", "etl_time")
    )


def window_peaks(readings_df: DataFrame) -> DataFrame:
    return readings_df.groupBy("repo_id", "window").agg(
        *max_aggregates("stars", *TRACE_COLUMNS)
    )


def window_start(minutes: int) -> Column:
    return from_epoch_micros(col("window") * (minutes * MINUTE_US))


def interval_gains(readings_df: DataFrame, minutes: int) -> DataFrame:
    """Compute the change in peak stars between consecutive windows, from windowed readings or their peaks."""
    # Explode each reading into its own window and, as the baseline, the next one to avoid a self-join.
    current_window_aggs = [
        expr(f"max(IF(step = 0, {name}, NULL)) AS {name}")
        for name in ("stars", *TRACE_COLUMNS)
    ]
    windows_df = (
        readings_df.withColumn("step", explode(lit([0, 1])))
        .groupBy("repo_id", expr("window + step").alias("window"))
        .agg(*current_window_aggs, expr("max(IF(step = 1, stars, NULL)) AS before"))
    )
    gain_cols = {
        "window_start": window_start(minutes),
        "stars_delta": expr("stars - before"),
    }
    return filter_not_null(windows_df, "stars", "before").withColumns(gain_cols)


def to_repo_records(observations: DataFrame) -> DataFrame:
    return filter_not_null(observations, "repo_id", "_insert_time").withColumnRenamed(
        "_insert_time", "updated_at"
    )


def get_latest_records(records_df: DataFrame) -> DataFrame:
    """Return the latest record for each repository, with all fields taken from the same row."""
    tiebreak_cols = [
        format_topics() if name == "topics" else name
        for name in _RECORD_FIELDS
        if name != "repo_id"
    ]
    order_cols = ["updated_at", "record_id"]
    return latest_by_key(
        records_df.select(*_RECORD_FIELDS, *order_cols),
        REPO_RECORDS.key,
        [*order_cols, *tiebreak_cols],
    )


def polling_candidates(
    observations: DataFrame, created_after: date, pages: int, page_size: int
) -> DataFrame:
    """Return the most-starred repositories created after ``created_after``, with their rank and page number."""
    order_cols = ["_insert_time", "record_id", "stars", "created_at", "repo_name"]
    readings_df = filter_not_null(
        observations, "repo_id", "stars", "_insert_time"
    ).select("repo_id", *order_cols)
    recent_repos_df = latest_by_key(readings_df, ["repo_id"], order_cols).filter(
        parse_date_prefix("created_at") > lit(created_after)
    )
    page_no = (floor_div(col("place") - 1, page_size) + 1).cast("int")
    return top_n(recent_repos_df, [desc("stars"), "repo_id"], pages * page_size).select(
        "place", page_no.alias("page_no"), "repo_id", "repo_name", "stars", "created_at"
    )


def compute_rank_changes(daily_df: DataFrame) -> DataFrame:
    """Rank all repositories by stars per day, with the day-over-day rank change and consecutive days ranked."""
    valid_df = filter_not_null(daily_df, "total_stars").select(
        day_of("stat_date").alias("stat_date"),
        "repo_id",
        col("total_stars").alias("stars"),
    )
    ranked_df = with_row_numbers(
        valid_df, [desc("stars"), "repo_id"], place=["stat_date"]
    )
    # There is one row per repository and day, so every window partition stays small.
    repo_window = Window.partitionBy("repo_id").orderBy("stat_date")
    is_consecutive_day = datediff("stat_date", lag("stat_date").over(repo_window)) == 1
    lagged_df = ranked_df.withColumn(
        "previous_place", when(is_consecutive_day, lag("place").over(repo_window))
    )
    streak_start = F.max(when(col("previous_place").isNull(), col("stat_date"))).over(
        repo_window
    )
    streak_days = datediff("stat_date", streak_start).cast("bigint") + 1
    return lagged_df.withColumns(
        {"places_gained": expr("previous_place - place"), "streak_days": streak_days}
    )


def get_language_ranking(warehouse: Warehouse, language: str) -> DataFrame:
    """Return the published ranking for ``language`` (exact match)."""
    return warehouse.table(LANGUAGE_GAINERS).rows().filter(col("language") == language)


def get_repo_record(warehouse: Warehouse, repo_id: int) -> DataFrame:
    """Return the published record for a repository. Files are sorted by ID, so most row groups are skipped."""
    return warehouse.table(REPO_RECORDS).rows().filter(col("repo_id") == repo_id)


def top_gainers_global(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, n: int = 100
) -> DataFrame:
    """Publish the repositories that gained the most stars.

    The gain is the difference between a repository's first and last readings. The top ``n`` replace the previous
    ranking atomically, so readers never see a partial update.
    """
    table = Warehouse(spark, warehouse_dir).table(GLOBAL_GAINERS)
    table.replace(
        top_n(star_gains(OBSERVATIONS.read(spark, data_dir)), gain_ranking_order(), n)
    )
    return table.rows().drop(*TRACE_COLUMNS)


def top_gainers_per_language(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, n: int = 100
) -> DataFrame:
    """Publish the repositories that gained the most stars in each language.

    A repository is ranked only under its latest language. Use :func:`get_language_ranking` to read one ranking.
    """
    table = Warehouse(spark, warehouse_dir).table(LANGUAGE_GAINERS)
    gains_df = star_gains(OBSERVATIONS.read(spark, data_dir))
    table.replace(top_n_per_group(gains_df, ["language"], gain_ranking_order(), n))
    return table.rows().drop(*TRACE_COLUMNS)


def top_gainers_five_minutes(
    spark: SparkSession, data_dir: str, n: int = 10, minutes: int = 5
) -> DataFrame:
    """Rank repositories by stars gained between consecutive poll intervals.

    Returns the top ``n`` for each interval of ``minutes``. A repository is ranked only if it was also observed in
    the immediately preceding interval.
    """
    gains_df = interval_gains(
        assign_readings_to_windows(OBSERVATIONS.read(spark, data_dir), minutes), minutes
    )
    ranked_df = top_n_per_group(gains_df, ["window_start"], gain_ranking_order(), n)
    return ranked_df.select("window_start", "place", "repo_id", "stars", "stars_delta")


def repo_detail_latest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the current record of every repository for lookup by ID.

    All fields come from the latest observation; nulls aren't forward-filled from older ones. Use
    :func:`get_repo_record` to read a single record.
    """
    table = Warehouse(spark, warehouse_dir).table(REPO_RECORDS)
    table.replace(
        get_latest_records(to_repo_records(OBSERVATIONS.read(spark, data_dir)))
    )
    return (
        table.rows()
        .drop("record_id", *TRACE_COLUMNS)
        .withColumn("topics", format_topics())
    )


def search_candidates(
    spark: SparkSession,
    data_dir: str,
    created_after: date = date(2026, 1, 1),
    pages: int = 3,
    page_size: int = 50,
) -> DataFrame:
    """Select recently created repositories to poll, ordered by stars descending.

    Reproduces the collectors' search from stored data, using each repository's latest reading. Returns up to
    ``pages`` pages of ``page_size`` rows.
    """
    return polling_candidates(
        OBSERVATIONS.read(spark, data_dir), created_after, pages, page_size
    )


def daily_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily star ranking with each repository's rank change and streak.

    Returns one row per repository and day. After a day missing from the ranking, a repository has no previous rank
    and its streak resets.
    """
    return compute_rank_changes(read_or_derive(spark, data_dir, COLD_DAILY, repo_days))
