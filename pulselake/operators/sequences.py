"""Aggregate over each key's preceding rows without sorting a whole key in one task.

A plain window sends all rows of a key to one task. Here the rows are partitioned into blocks, such as clock hours.
Each block is aggregated to one summary row, a small window over the summaries computes the aggregate of all
preceding blocks, and the result is prepended to the block as a seed row. Tasks then only ever sort one block.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    last,
    lit,
    max_by,
    struct,
    when,
)

from pulselake.functions.columns import ColumnOrName, as_column, floor_div
from pulselake.functions.times import HOUR_US, epoch_micros, from_epoch_micros


class WindowMeasure(NamedTuple):
    """A value and how to aggregate it: over sorted rows, and over an unsorted block given each row's position."""

    value: Column
    over_sorted: Callable[[Column], Column]
    over_block: Callable[[Column, Column], Column]


def previous_non_null(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the last non-null value in the preceding rows."""
    return WindowMeasure(
        as_column(value),
        lambda column: last(column, ignorenulls=True),
        lambda column, position: max_by(column, when(column.isNotNull(), position)),
    )


def preceding_max(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the maximum value in the preceding rows."""
    return WindowMeasure(as_column(value), F.max, lambda column, _: F.max(column))


def rows_before() -> WindowMeasure:
    """Return a measure for the number of preceding rows."""
    return WindowMeasure(lit(1), F.sum, lambda column, _: F.sum(column))


def with_preceding_measures(
    rows: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[Column],
    order: Sequence[str],
    /,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over the key's strictly preceding rows; null if there are none.

    ``order`` must be unique within a key. ``blocks`` go from coarse to fine and must be non-decreasing in
    ``order``; pass several levels when one key can have more blocks than a task should sort.
    """
    block_columns = {f"_block_{level}": block for level, block in enumerate(blocks)}
    return _aggregate_preceding(
        rows.withColumns(block_columns), keys, list(block_columns), order, measures
    ).drop(*block_columns)


def _aggregate_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window_input = rows.withColumn("_is_row", lit(True))
    values = {name: measure.value for name, measure in measures.items()}
    if blocks:
        position = struct(*order) if len(order) > 1 else col(order[0])
        summaries = rows.groupBy(*keys, *blocks).agg(
            *(
                measure.over_block(measure.value, position).alias(name)
                for name, measure in measures.items()
            )
        )
        summary_measures = {
            name: measure._replace(value=col(name))
            for name, measure in measures.items()
        }
        seed_rows = _aggregate_preceding(
            summaries, keys, blocks[:-1], blocks[-1:], summary_measures
        )
        window_input = window_input.unionByName(
            seed_rows.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
        values = {
            name: when(col("_is_row"), value).otherwise(col(name))
            for name, value in values.items()
        }
    block_window = Window.partitionBy(*keys, *blocks).orderBy("_is_row", *order)
    preceding = block_window.rowsBetween(Window.unboundedPreceding, -1)
    aggregates = {
        name: measure.over_sorted(values[name]).over(preceding)
        for name, measure in measures.items()
    }
    return window_input.withColumns(aggregates).filter("_is_row").drop("_is_row")


def values_as_of(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    lags_us: Mapping[str, int],
) -> DataFrame:
    """For each row and named lag, return the key's latest value at or before the row's time minus the lag.

    ``df`` must have one row per key and time. Each value is replicated at its time plus each lag, so a single
    pass over that timeline resolves all as-of lookups, with no limit on the lookback.
    """
    # Even positions hold values and odd positions hold lookups, so a row exactly one lag older is included.
    shifts = {name: 2 * lag for name, lag in lags_us.items()}
    timeline = df.select(
        *keys, value_col, epoch_micros(time_col).alias("_micros")
    ).select(
        "*", explode(array(*map(lit, sorted({1, *shifts.values()})))).alias("_shift")
    )
    timeline = timeline.select(
        *keys, value_col, "_shift", expr("2 * _micros + _shift AS _position")
    )
    forward_filled = with_preceding_measures(
        timeline,
        keys,
        [floor_div("_position", 2 * HOUR_US)],
        ["_position"],
        **{
            name: previous_non_null(when(col("_shift") == shift, col(value_col)))
            for name, shift in shifts.items()
        },
    )
    lookup_time = from_epoch_micros(floor_div("_position", 2))
    return forward_filled.filter("_position & 1 = 1").select(
        *keys, lookup_time.alias(time_col), *lags_us
    )
