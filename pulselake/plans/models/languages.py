"""Language dimension, built by full refresh or loaded incrementally with stable surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, zeroifnull

from pulselake.functions.times import format_day, format_month
from pulselake.operators.filters import filter_not_null
from pulselake.operators.ranking import with_row_numbers
from pulselake.plans.models.staging import with_event_day
from pulselake.session import materialize
from pulselake.sources.inputs import LANGUAGE_CATEGORIES, OBSERVATIONS
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition
from pulselake.warehouse.layers import LANGUAGE_DIMENSION, LOAD_TIME_DEFAULT
from pulselake.warehouse.table import Table

DEFAULT_CATEGORY = "Other"

LANGUAGE_IDS = TableDefinition(
    "dim.dim_language_stable",
    {
        "language_id": "bigint",
        "language_name": "string",
        "category": "string",
        "first_seen_date": "string",
        "added_month": "string",
        "etl_time": "timestamp_ntz",
    },
    key=("language_id",),
    defaults=LOAD_TIME_DEFAULT,
)


def with_category(df: DataFrame, language_col: str, categories: DataFrame) -> DataFrame:
    """Add ``category`` by joining on ``language_col``. Spark broadcasts the lookup table if it is small enough."""
    lookup = categories.select(col("language_name").alias(language_col), "category")
    return df.join(lookup, language_col, "left").fillna({"category": DEFAULT_CATEGORY})


def build_language_dimension(
    observations: DataFrame, categories: DataFrame, mainstream_repos: int
) -> DataFrame:
    """Build one row per observed language, assigning ids in order of first-seen date."""
    languages = (
        with_event_day(observations, "day")
        .groupBy(col("language").alias("language_name"))
        .agg(
            F.min("day").alias("first_seen_date"),
            count_distinct("repo_id").alias("repo_cnt"),
        )
        .withColumn("is_mainstream", col("repo_cnt") >= mainstream_repos)
    )
    numbered = with_row_numbers(
        languages, ["first_seen_date", "language_name"], language_id=[]
    )
    return with_category(numbered, "language_name", categories)


def find_new_languages(existing: DataFrame, observations: DataFrame) -> DataFrame:
    """Return observed languages missing from the dimension, assigning the next ids by month and then by name."""
    first_seen = F.min("_insert_time")
    new_languages = (
        filter_not_null(observations, "_insert_time")
        .groupBy(col("language").alias("language_name"))
        .agg(
            format_day(first_seen).alias("first_seen_date"),
            format_month(first_seen).alias("added_month"),
        )
        .join(existing, "language_name", "left_anti")
    )
    max_id = existing.agg(zeroifnull(F.max("language_id"))).scalar()
    numbered = with_row_numbers(
        new_languages, ["added_month", "language_name"], language_id=[]
    )
    return numbered.withColumn("language_id", max_id + col("language_id"))


def insert_new_languages(
    table: Table, observations: DataFrame, categories: DataFrame
) -> None:
    """Insert new languages into the dimension, one batch per calendar month. Existing rows are never updated.

    The observations are read once for all batches. Months with no new languages are skipped.
    """
    folders = table.folders()
    new_languages = find_new_languages(table.rows(folders), observations)
    new_languages = materialize(
        with_category(new_languages, "language_name", categories)
    )
    for (month,) in sorted(new_languages.select("added_month").distinct().collect()):
        batch_df = table.definition.conform(
            new_languages.filter(col("added_month") == month)
        )
        folders = table.replace(table.rows(folders).unionByName(batch_df), folders)


def dim_language(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    mainstream_repos: int = 10,
) -> DataFrame:
    """Rebuild the language dimension. A language with at least ``mainstream_repos`` repositories is mainstream.

    Ids are assigned by first-seen date, so a rebuild from different history may change them. Use
    :func:`dim_language_incremental` for stable ids.
    """
    table = Warehouse(spark, warehouse_dir).table(LANGUAGE_DIMENSION)
    observations = OBSERVATIONS.read(spark, data_dir)
    categories = LANGUAGE_CATEGORIES.read(spark, data_dir)
    table.replace(build_language_dimension(observations, categories, mainstream_repos))
    return table.rows().drop("etl_time")


def dim_language_incremental(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the language dimension incrementally in monthly batches, preserving existing ids.

    Returns one row per language. Each month's new languages get the next ids in name order, so other tables can
    safely use the ids as foreign keys.
    """
    table = Warehouse(spark, warehouse_dir).table(LANGUAGE_IDS)
    insert_new_languages(
        table,
        OBSERVATIONS.read(spark, data_dir),
        LANGUAGE_CATEGORIES.read(spark, data_dir),
    )
    return table.rows().drop("etl_time")
