"""Small general-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, call_function, lit, zeroifnull

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(col: ColumnOrName, divisor: int) -> Column:
    """Perform integer floor division, exact over the full 64-bit range."""
    col = as_column(col)
    return call_function("div", col, lit(divisor)) - (col % divisor < 0).cast("bigint")


def spread(col: ColumnOrName) -> Column:
    """Return the group's range (max minus min), or null if all values are null."""
    return F.max(col) - F.min(col)


def combined_range(max_col: str, range_col: str) -> Column:
    """Return the overall range of pre-aggregated rows, deriving each row's minimum from its maximum and range."""
    return (F.max(max_col) - F.min(F.col(max_col) - F.col(range_col))).alias(range_col)


def total(col: ColumnOrName) -> Column:
    """Return the group's sum, or 0 if there are no non-null values."""
    return zeroifnull(F.sum(col))


def max_aggregates(*col_names: str) -> list[Column]:
    """Return a max aggregate for each column, aliased to the column's name."""
    return [F.max(name).alias(name) for name in col_names]


def format_topics() -> Column:
    """Format the ``topics`` array as a comma-separated string for reports, skipping null elements."""
    return array_join("topics", ",")
