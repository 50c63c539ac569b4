"""Top-k reports and complete rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, spark_partition_id

from pulselake.functions.columns import ColumnOrName
from pulselake.session import materialize, get_initial_shuffle_partitions


def top_n(df: DataFrame, order: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows with their rank as ``place``. Only each task's local top ``n`` rows are merged."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("place", row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their rank as ``place``.

    Up to the window group limit threshold, Spark limits each group to ``n`` rows per task before the shuffle, so a
    large group costs no more than a small one. Above it, the complete ranking is computed and then filtered.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "place", row_number().over(Window.partitionBy(*group).orderBy(*order))
        )
    else:
        ranked = with_row_numbers(df, order, place=group)
    return ranked.filter(col("place") <= n).withColumn(
        "place", col("place").cast("int")
    )


def with_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], /, **rankings: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number by ``order`` for each ``name=group columns``; no columns means a global ranking.

    A plain window would sort each group in one task and use 32-bit row numbers. Instead, rows are range-partitioned
    evenly, regardless of groups and ties. A group that continues from earlier partitions gets an offset row
    holding its cumulative count, so each partition can be numbered independently.
    """
    groups = list(rankings.values())
    grouping_columns = list(dict.fromkeys(name for group in groups for name in group))
    common_columns = [
        name for name in grouping_columns if all(name in group for group in groups)
    ]
    # Range boundaries are sampled, so materialize to ensure that counting and numbering see the same partitions.
    range_partitioned = df.repartitionByRange(*common_columns, *order)
    with_partition_id = materialize(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )

    counts = with_partition_id.groupBy("_slice", *grouping_columns).agg(
        count("*").alias("_rows")
    )
    weighted = with_partition_id.withColumns(
        {"_is_row": lit(True)} | dict.fromkeys(rankings, lit(1))
    )
    for name, group in rankings.items():
        offset_window = (
            Window.partitionBy(*group)
            .orderBy("_slice")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        offsets = counts.select(
            "_slice", *group, F.sum("_rows").over(offset_window).alias(name)
        )
        offset_rows = (
            offsets.dropna(subset=name).distinct().withColumn("_is_row", lit(False))
        )
        weighted = weighted.unionByName(offset_rows, allowMissingColumns=True)

    row_numbers = {}
    for name, group in rankings.items():
        local_window = Window.partitionBy("_slice", *group).orderBy("_is_row", *order)
        row_numbers[name] = F.sum(name).over(
            local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    repartitioned = weighted.repartitionById(
        get_initial_shuffle_partitions(df.sparkSession), "_slice"
    )
    return (
        repartitioned.withColumns(row_numbers)
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )
