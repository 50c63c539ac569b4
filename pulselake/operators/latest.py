"""Deduplicate to one complete row per key.

Rows are selected with an aggregate, so map-side partial aggregation applies and a hot key sends only one row
per task through the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from pulselake.functions.columns import ColumnOrName


def latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by ``order`` (nulls lowest), with ``aggregates`` over all of the key's rows.

    The remaining columns break ties from left to right, so the result never depends on input row order.
    """
    return _select_extreme_per_key(F.max, rows, keys, order, aggregates)


def earliest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Like :func:`latest_by_key`, but return the earliest row per key."""
    return _select_extreme_per_key(F.min, rows, keys, order, aggregates)


def _select_extreme_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregates: dict[str, Column],
) -> DataFrame:
    used_columns = {*keys, *(column for column in order if isinstance(column, str))}
    row_struct = struct(
        *order, *(name for name in rows.columns if name not in used_columns)
    )
    aggregated = rows.groupBy(*keys).agg(
        agg_func(row_struct).alias("_row"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    return aggregated.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns),
        *aggregates,
    )
