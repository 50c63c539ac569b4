"""Column expressions for the identifiers that collectors assign to messages."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, substring, translate

from pulselake.functions.columns import ColumnOrName, as_column, floor_div
from pulselake.functions.times import epoch_micros

# Batch id format: <collector run start as yyyyMMddHHmmss>_<poll time in epoch milliseconds>.
_BATCH_ID_PATTERN = r"\A[0-9]{14}_[0-9]{13}\z"


def record_id(first_col: ColumnOrName, *other_cols: ColumnOrName) -> Column:
    """Return the lowercase hex MD5 of the columns concatenated with ``:``, or null if any of them is null."""
    parts = [as_column(first_col).cast("string")]
    for col in other_cols:
        parts += [lit(":"), as_column(col).cast("string")]
    return md5(concat(*parts))


def batch_id(run_start: ColumnOrName, polled_at: ColumnOrName) -> Column:
    """Build a batch id from the start times of the collector run and the poll."""
    run_id = translate(substring(as_column(run_start).cast("string"), 1, 19), "-: ", "")
    return concat(
        run_id, lit("_"), floor_div(epoch_micros(polled_at), 1000).cast("string")
    )


def is_batch_id(text: ColumnOrName) -> Column:
    return as_column(text).rlike(_BATCH_ID_PATTERN)


def batch_run_id(batch_id_col: ColumnOrName) -> Column:
    """Extract the collector run id from a batch id."""
    return substring(batch_id_col, 1, 14)


def batch_epoch_millis(batch_id_col: ColumnOrName) -> Column:
    """Extract the poll time in epoch milliseconds from a batch id."""
    return substring(batch_id_col, 16, 13).try_cast("bigint")
