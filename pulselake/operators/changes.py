"""Change data capture (CDC) feeds: the inserts, updates and deletes between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, when

INSERT = "+I"
UPDATE_BEFORE = "-U"
UPDATE_AFTER = "+U"
DELETE = "-D"


def to_change_feed(
    df: DataFrame, keys: Sequence[str], old_col: str, new_col: str
) -> DataFrame:
    """Convert the struct columns ``old_col`` and ``new_col`` into an insert, a delete or a before/after update pair.

    A null struct means that the row doesn't exist in that version.
    """

    def build_change(
        values_col: str, other_col: str, unmatched_op: str, matched_op: str
    ) -> Column:
        op = when(col(other_col).isNull(), unmatched_op).otherwise(matched_op)
        return struct(op.alias("op"), col(values_col).alias("_values"))

    changes = array(
        build_change(old_col, new_col, DELETE, UPDATE_BEFORE),
        build_change(new_col, old_col, INSERT, UPDATE_AFTER),
    )
    return (
        df.select(*keys, inline(changes))
        .filter("_values IS NOT NULL")
        .select(*keys, "op", "_values.*")
    )


def diff(before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the change feed from ``before_df`` to ``after_df``. Keys must be unique and non-null in both."""
    values = struct(*(name for name in after_df.columns if name not in keys))
    old_df = before_df.select(*keys, values.alias("_old"))
    new_df = after_df.select(*keys, values.alias("_new"))
    return to_change_feed(
        old_df.join(new_df, list(keys), "full").filter("NOT _old <=> _new"),
        keys,
        "_old",
        "_new",
    )
