"""Approximate monitoring metrics from fixed-size, mergeable sketches, which avoid shuffling raw values."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
)

from pulselake.functions.times import day_of, format_day, delay_micros, format_month
from pulselake.operators.filters import filter_not_null
from pulselake.sources.inputs import OBSERVATIONS
from pulselake.streaming.runner import start
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition
from pulselake.warehouse.merges import upsert_deduplicated
from pulselake.warehouse.table import Batch

# 2**14 registers: about 8 kB per sketch, with a standard error under 1%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

LATENCY_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}

PROFILED_COLUMNS = (
    "record_id",
    "repo_id",
    "repo_name",
    "description",
    "language",
    "stars",
    "owner",
    "license",
    "crawl_batch",
    "event_time",
)

REPO_SKETCHES = TableDefinition(
    "dws.language_repo_sketches",
    {
        "language": "string",
        "stat_date": "date",
        "observations": "bigint",
        "repos": "binary",
    },
    key=("language", "stat_date"),
)


def build_daily_repo_sketches(observations: DataFrame) -> DataFrame:
    """Return the observation count and a HyperLogLog sketch of repository ids per language and day."""
    return (
        filter_not_null(observations, "repo_id", "_insert_time")
        .groupBy("language", day_of("_insert_time").alias("stat_date"))
        .agg(
            count("*").alias("observations"),
            hll_sketch_agg("repo_id", SKETCH_BITS).alias("repos"),
        )
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Merge partial counts and sketches, built from disjoint rows, per language and day."""
    return sketches.groupBy(*REPO_SKETCHES.key).agg(
        F.sum("observations").alias("observations"),
        hll_union_agg("repos").alias("repos"),
    )


def estimate_repos_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into distinct repository estimates per language by day, month and all time."""
    period_keys = array(format_day("stat_date"), format_month("stat_date"), lit("all"))
    return (
        sketches.withColumn("period_key", explode(period_keys))
        .groupBy("language", "period_key")
        .agg(
            F.sum("observations").alias("observations"),
            hll_sketch_estimate(hll_union_agg("repos")).alias("repo_estimate"),
        )
    )


def compute_latency_percentiles(observations: DataFrame) -> DataFrame:
    """Compute approximate daily percentiles of the latency from ``event_time`` to ``_insert_time``."""
    latency = delay_micros("event_time", "_insert_time")
    latencies = observations.select(
        day_of("_insert_time").alias("stat_date"), latency.alias("delay")
    )
    daily_stats = latencies.groupBy("stat_date").agg(
        count("delay").alias("timed_rows"),
        percentile_approx(
            "delay", list(LATENCY_QUANTILES.values()), PERCENTILE_ACCURACY
        ).alias("estimates"),
    )
    percentile_cols = [
        col("estimates")[index].alias(name)
        for index, name in enumerate(LATENCY_QUANTILES)
    ]
    return daily_stats.filter("timed_rows > 0").select(
        "stat_date", "timed_rows", *percentile_cols
    )


def compute_column_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null and approximate distinct counts per ingestion date and column in a single pass."""
    profiles = []
    for name in columns:
        # Hash the value first, because HLL sketches ignore empty strings and support only a few data types.
        hashed = expr(f"IF(`{name}` IS NULL, NULL, xxhash64(`{name}`))")
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_cnt"),
                count_if(isnull(name)).alias("null_cnt"),
                hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_BITS)).alias(
                    "distinct_estimate"
                ),
            )
        )
    daily = rows.groupBy(day_of("_insert_time").alias("ingest_date")).agg(
        array(*profiles).alias("profiles")
    )
    return daily.select("ingest_date", inline("profiles"))


def approx_distinct_repos(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a daily sketch per language, and estimate distinct repositories by day, month and all time.

    Distinct counts are not additive across days, but sketches are mergeable, so rollups need no raw rows. Returns
    one row per language and ``period_key``; estimates are typically within 1%. Each run is incremental and adds only
    the unprocessed rows of ``data_dir``. Purged rows remain in the counts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(REPO_SKETCHES)
    source_id = uuid.uuid5(uuid.NAMESPACE_URL, OBSERVATIONS.path(data_dir))
    checkpoint = warehouse.checkpoint(f"{REPO_SKETCHES.name}-{source_id}")

    def upsert_batch(rows: DataFrame, batch: Batch) -> None:
        upsert_deduplicated(
            table, build_daily_repo_sketches(rows), combine_sketches, batch
        )

    stream_df = OBSERVATIONS.stream(spark, data_dir, checkpoint).select(
        "language", "repo_id", "_insert_time"
    )
    start(stream_df, upsert_batch, checkpoint, once=True).awaitTermination()
    return estimate_repos_by_period(table.rows())


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p95 and p99 ingestion latency.

    Latency is measured in microseconds from the poll time to ``_insert_time``. Rows with a missing or unparseable
    poll time are excluded.
    """
    return compute_latency_percentiles(OBSERVATIONS.read(spark, data_dir))


def approx_column_profile(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile the raw table's completeness and uniqueness per day and column.

    Row and null counts are exact and distinct counts are approximate, so one scan is enough. Rows with a null
    ``_insert_time`` are grouped under a null date.
    """
    return compute_column_profile(OBSERVATIONS.read(spark, data_dir), columns)
