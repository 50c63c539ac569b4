"""Row-level lineage from derived tables back to their source crawl batches."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from pulselake.operators.filters import filter_not_null
from pulselake.plans.models.stars import stars_changelog
from pulselake.plans.serving.rankings import GLOBAL_GAINERS, top_gainers_global
from pulselake.session import materialize, run_concurrently
from pulselake.sources.inputs import OBSERVATIONS
from pulselake.streaming.windows import stream_hourly_windows, window_table
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.layers import STARS_CHANGELOG, TRACE_COLUMNS

# Table name -> (table definition, job that populates it, timestamp column).
_TRACED_TABLES = {
    "stars_changelog": (STARS_CHANGELOG, stars_changelog, "event_time"),
    "hourly_windows": (window_table(60), stream_hourly_windows, "window_start"),
    "top_gainers": (GLOBAL_GAINERS, top_gainers_global, "etl_time"),
}


def with_raw_row_count(derived_df: DataFrame, observations: DataFrame) -> DataFrame:
    """Add ``raw_rows``, the number of raw rows matching each row's ``repo_id`` and ``source_batch``."""
    batch_counts = (
        filter_not_null(observations, "repo_id", "_insert_time", "crawl_batch")
        .groupBy("repo_id", col("crawl_batch").alias("source_batch"))
        .agg(count("*").alias("raw_rows"))
    )
    return derived_df.join(
        materialize(batch_counts), ["repo_id", "source_batch"], "left"
    ).fillna({"raw_rows": 0})


def derived_row_provenance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the stars changelog, closed hourly windows and top gainers, and trace each row to its crawl batch.

    Returns one row per stored row, with its ``source_batch`` and ``etl_time``. ``raw_rows`` is 0 if the row
    references no batch or that batch's raw rows have been purged.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def load_lineage(name: str) -> DataFrame:
        definition, job, time_col = _TRACED_TABLES[name]
        job(spark, data_dir, warehouse.root)
        df = warehouse.table(definition).rows()
        return df.select(
            lit(name).alias("table_name"),
            "repo_id",
            col(time_col).alias("row_time"),
            *TRACE_COLUMNS
        )

    derived_df = reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(load_lineage, name) for name in _TRACED_TABLES)
        ),
    )
    lineage_df = with_raw_row_count(derived_df, OBSERVATIONS.read(spark, data_dir))
    return lineage_df.select(
        "table_name", "repo_id", "row_time", "source_batch", "raw_rows", "etl_time"
    )
