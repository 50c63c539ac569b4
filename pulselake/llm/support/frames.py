"""DataFrame helpers for reading documents, checkpointing intermediate results and preserving input columns."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, xxhash64

from pulselake.files import Folder
from pulselake.session import default_settings, materialize_measured

_INPUT_COLUMN_PREFIX = "given_"
_ROW_GROUP_BYTES = 128 << 20
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. A single small file is repartitioned, as it would otherwise run in one task."""
    path = f"{data_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    if (
        Folder(spark, path).size_in_bytes() <= _ROW_GROUP_BYTES
        and len(docs.inputFiles()) == 1
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def stash_input_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Prefix the input columns to avoid name collisions, and add ``working_cols``."""
    stashed_cols = (
        _quoted_column(name).alias(_INPUT_COLUMN_PREFIX + name) for name in rows.columns
    )
    return rows.select(
        *stashed_cols, *(value.alias(name) for name, value in working_cols.items())
    )


def prepare_documents(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Stash the input columns and add ``doc_id`` as a long, a non-null ``text`` and ``extra_cols``."""
    return stash_input_columns(
        docs,
        doc_id=col("doc_id").cast("long"),
        text=coalesce("text", lit("")),
        **extra_cols,
    )


def restore_input_columns(rows: DataFrame, **results: Column | str) -> DataFrame:
    """Restore the stashed input columns and append ``results``, which replace input columns of the same name."""
    input_cols = [
        name.removeprefix(_INPUT_COLUMN_PREFIX)
        for name in rows.columns
        if name.startswith(_INPUT_COLUMN_PREFIX)
    ]
    retained_cols = [name for name in input_cols if name.lower() not in results]
    # Rename after the select, or a result expression could resolve to an input column instead of a working column.
    return rows.select(
        *(_quoted_column(_INPUT_COLUMN_PREFIX + name) for name in retained_cols),
        *results.values(),
    ).toDF(*retained_cols, *results)


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], greatest: str
) -> DataFrame:
    """Keep the row with the highest value in the ``greatest`` column for each key.

    Ties are broken deterministically. Rows are partially aggregated in each task before the shuffle.
    """
    row = struct(*map(_quoted_column, rows.columns))
    sort_key = struct(greatest, xxhash64(row.cast("string")))
    return rows.groupBy(*keys).agg(max_by(row, sort_key).alias("row")).select("row.*")


def checkpoint_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` to the shared directory and clean up the upstream shuffle files.

    Also returns the row ``count`` and the SQL aggregates in ``metric_exprs``. All metrics are 0 for empty input.
    """
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows, metrics = materialize_measured(rows, count="count(*)", **metric_exprs)
    return rows, defaultdict(int, {name: value or 0 for name, value in metrics.items()})


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a reused DataFrame, or an aggregate before a join, where Spark can't otherwise split skewed keys."""
    return checkpoint_with_metrics(rows)[0]


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
