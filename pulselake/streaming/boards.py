"""Streaming daily aggregates: the star gain leaderboard and per-language totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.columns import combined_range, max_aggregates, spread, total
from pulselake.functions.times import day_of, format_day
from pulselake.operators.filters import filter_not_null
from pulselake.operators.latest import latest_by_key
from pulselake.operators.ranking import top_n_per_group
from pulselake.plans.serving.rankings import gain_ranking_order
from pulselake.sources.inputs import OBSERVATIONS, read_observation_stream
from pulselake.streaming.runner import POLL_INTERVAL, start
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition, by_day, by_month
from pulselake.warehouse.layers import TRACE_COLUMNS
from pulselake.warehouse.merges import replace_matching, upsert, upsert_deduplicated
from pulselake.warehouse.table import Batch, partition_value

DAILY_GAINS = TableDefinition(
    "dws.repo_daily_gains",
    {
        "stat_date": "string",
        "repo_id": "bigint",
        "stars": "bigint",
        "stars_delta": "bigint",
        **TRACE_COLUMNS,
    },
    key=("stat_date", "repo_id"),
    partitions=by_day("stat_date"),
)
LEADERBOARD = TableDefinition(
    "ads.gain_leaderboard",
    {"stat_date": "string", "place": "int", **DAILY_GAINS.columns},
    key=("stat_date", "place"),
    partitions=by_day("stat_date"),
)

_LATEST_ORDER = ("_insert_time", "record_id", "language", "stars", "forks")

DAILY_CONTRIBUTIONS = TableDefinition(
    "dws.repo_daily_contributions",
    {"repo_id": "bigint", "stat_date": "date"}
    | {name: OBSERVATIONS.columns[name] for name in _LATEST_ORDER},
    key=("repo_id", "stat_date"),
    partitions=by_day("stat_date"),
)
LANGUAGE_TOTALS = TableDefinition(
    "ads.language_totals",
    {
        "stat_date": "string",
        "language": "string",
        "repo_cnt": "bigint",
        "total_stars": "bigint",
        "total_forks": "bigint",
    },
    key=("stat_date", "language"),
    partitions=by_month("stat_date"),
)


def daily_gains(readings_df: DataFrame) -> DataFrame:
    """Return the maximum star count and its range (max - min) per repository and day."""
    return readings_df.groupBy(day_of("etl_time").alias("stat_date"), "repo_id").agg(
        *max_aggregates("stars", *TRACE_COLUMNS), spread("stars").alias("stars_delta")
    )


def combine_gains(gains: DataFrame) -> DataFrame:
    agg_exprs = [
        *max_aggregates("stars", *TRACE_COLUMNS),
        combined_range("stars", "stars_delta"),
    ]
    return gains.groupBy(*DAILY_GAINS.key).agg(*agg_exprs)


def latest_contributions(rows: DataFrame) -> DataFrame:
    return latest_by_key(rows, DAILY_CONTRIBUTIONS.key, _LATEST_ORDER)


def language_totals(contributions_df: DataFrame) -> DataFrame:
    return contributions_df.groupBy(
        format_day("stat_date").alias("stat_date"), "language"
    ).agg(
        count("*").alias("repo_cnt"),
        total("stars").alias("total_stars"),
        total("forks").alias("total_forks"),
    )


def start_leaderboard(
    observations: DataFrame, warehouse: Warehouse, once: bool = False, n: int = 100
) -> StreamingQuery:
    """Start a query that maintains each day's top ``n`` star gains. Each micro-batch re-ranks only affected days."""
    gains_table = warehouse.table(DAILY_GAINS)
    leaderboard_table = warehouse.table(LEADERBOARD)

    def write_batch(batch_df: DataFrame, _: Batch) -> None:
        changed_partitions = upsert_deduplicated(
            gains_table, daily_gains(batch_df), combine_gains
        )
        changed_days = {
            partition_value(partition, "part_day") for partition in changed_partitions
        }
        ranked_df = top_n_per_group(
            gains_table.rows(changed_partitions), ["stat_date"], gain_ranking_order(), n
        )
        leaderboard_table.replace(
            ranked_df,
            leaderboard_table.folders_where(
                "part_day", lambda day: day in changed_days
            ),
        )

    valid_df = filter_not_null(observations, "repo_id", "stars", "_insert_time")
    input_df = valid_df.selectExpr(
        "repo_id", "stars", "_insert_time AS etl_time", "crawl_batch AS source_batch"
    )
    return start(
        input_df,
        write_batch,
        warehouse.checkpoint(LEADERBOARD.name),
        once,
        interval=POLL_INTERVAL,
    )


def start_language_totals(
    observations: DataFrame, warehouse: Warehouse, once: bool = False
) -> StreamingQuery:
    """Start a query that maintains totals per day and language from each repository's latest row of the day.

    Every day changed by a micro-batch is re-aggregated, which retracts old contributions and drops empty groups.
    """
    contributions_table = warehouse.table(DAILY_CONTRIBUTIONS)
    totals_table = warehouse.table(LANGUAGE_TOTALS)

    def write_batch(batch_df: DataFrame, _: Batch) -> None:
        changed_partitions = upsert(
            contributions_table,
            batch_df.withColumn("stat_date", day_of("_insert_time")),
            latest_contributions,
        )
        replace_matching(
            totals_table,
            language_totals(contributions_table.rows(changed_partitions)),
            ["stat_date"],
        )

    input_df = filter_not_null(observations, "repo_id", "_insert_time").select(
        "repo_id", *_LATEST_ORDER
    )
    return start(
        input_df,
        write_batch,
        warehouse.checkpoint(LANGUAGE_TOTALS.name),
        once,
        interval=POLL_INTERVAL,
    )


def stream_gain_leaderboard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, n: int = 100
) -> DataFrame:
    """Stream the raw table into a daily leaderboard of repositories ranked by star delta.

    The delta is the day's maximum star count minus its minimum. A repository that drops off the leaderboard and
    re-enters keeps its full gain for the day.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    start_leaderboard(
        read_observation_stream(warehouse, LEADERBOARD, data_dir),
        warehouse,
        once=True,
        n=n,
    ).awaitTermination()
    return warehouse.table(LEADERBOARD).rows().drop(*TRACE_COLUMNS)


def stream_language_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the raw table into per-language totals of the daily snapshot.

    Returns one row per day and language. Only a repository's latest row of the day is counted, so a language change
    moves its contribution to the new language.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    observations = read_observation_stream(warehouse, LANGUAGE_TOTALS, data_dir)
    start_language_totals(observations, warehouse, once=True).awaitTermination()
    return warehouse.table(LANGUAGE_TOTALS).rows()
