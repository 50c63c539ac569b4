"""Enrich streaming messages with dimension attributes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from pulselake.operators.filters import filter_not_null
from pulselake.operators.lookups import join_lookup, filter_by_keys
from pulselake.plans.models.languages import with_category
from pulselake.plans.models.staging import with_event_day
from pulselake.session import repartition_across_cores, materialize
from pulselake.sources.inputs import (
    LANGUAGE_CATEGORIES,
    OBSERVATION_MESSAGES,
    OBSERVATIONS,
)
from pulselake.sources.messages import decoded_observations
from pulselake.sources.topics import subscribe
from pulselake.streaming.runner import start
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition, by_day
from pulselake.warehouse.table import Batch

ENRICHED_MESSAGES = TableDefinition(
    "dwd.enriched_observations",
    {
        "msg_offset": "bigint",
        "msg_time": "timestamp_ntz",
        "repo_id": "bigint",
        "language": "string",
        "stars": "bigint",
        "category": "string",
        "first_trending_date": "date",
        "is_new": "boolean",
    },
    partitions=by_day("msg_time"),
)


def first_listings(observations: DataFrame) -> DataFrame:
    """Return each repository's first trending date, the only repository attribute that enrichment needs."""
    dated_df = with_event_day(filter_not_null(observations, "repo_id"), "day")
    return dated_df.groupBy("repo_id").agg(F.min("day").alias("first_trending_date"))


def enrich(
    observations: DataFrame, repos: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add the language category and first trending date. ``is_new`` is null when ``repo_id`` is null."""
    first_dates_df = filter_by_keys(
        repos.select("repo_id", "first_trending_date"), observations, ["repo_id"]
    )
    joined_df = with_category(
        join_lookup(observations, first_dates_df, ["repo_id"], salt_by="msg_offset"),
        "language",
        categories,
    )
    return joined_df.withColumn(
        "is_new", when(col("repo_id").isNotNull(), col("first_trending_date").isNull())
    )


def start_enrichment(
    messages: DataFrame,
    warehouse: Warehouse,
    load_repos: Callable[[], DataFrame],
    categories: DataFrame,
    once: bool = False,
) -> StreamingQuery:
    """Start a query that enriches each valid message and appends it to the output table.

    ``load_repos`` returns the repository dimension. It is called for every batch, so updates take effect immediately.
    The dimension grows with the data, so it is filtered to the batch's repositories before the join.
    """
    table = warehouse.table(ENRICHED_MESSAGES)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        observations = decoded_observations(
            repartition_across_cores(batch_df), ["repo_id", "language", "stars"]
        )
        table.append(
            enrich(materialize(observations), load_repos(), categories),
            batch,
            shuffle=False,
        )

    return start(
        messages, write_batch, warehouse.checkpoint(ENRICHED_MESSAGES.name), once
    )


def stream_enrich_dimensions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the message stream to the language categories and the repositories in the raw table.

    Return one row per valid message, with its language category and its repository's first trending date.
    ``is_new`` flags repositories that are not yet in the dimension.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    repos = materialize(first_listings(OBSERVATIONS.read(spark, data_dir)))
    messages = subscribe(spark, OBSERVATION_MESSAGES.path(data_dir))
    categories = LANGUAGE_CATEGORIES.read(spark, data_dir)
    start_enrichment(
        messages, warehouse, lambda: repos, categories, once=True
    ).awaitTermination()
    return warehouse.table(ENRICHED_MESSAGES).rows()
