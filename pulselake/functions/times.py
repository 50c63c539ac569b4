"""Date and timestamp helpers.

Timestamps are stored as ``timestamp_ntz`` in UTC. ``date_format``, ``date_trunc`` and ``timestampdiff`` convert
such values through the session time zone and shift those that fall into a daylight-saving gap. The expressions
here avoid those functions, so their results are independent of the session time zone.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    lpad,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from pulselake.functions.columns import ColumnOrName, as_column, floor_div

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

UTC_NOW_SQL = "convert_timezone('UTC', localtimestamp())"

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND_SQL = "INTERVAL '0.000001' SECOND"

_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"


def time_literal(value: datetime | date | str) -> Column:
    """Build a UTC ``timestamp_ntz`` literal from an ISO string, date or naive datetime."""
    return lit(str(value)).cast("timestamp_ntz")


def utc_now() -> Column:
    return expr(UTC_NOW_SQL)


def current_utc_datetime() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def format_day(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return day_of(timestamp).cast("string")


def format_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring(format_day(timestamp), 1, 7)


def format_hour_slot(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """Format a date and an hour as ``yyyy-MM-dd/HH``."""
    return concat(
        format_day(day), lit("/"), lpad(as_column(hour).cast("string"), 2, "0")
    )


def hour_slot(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd/HH``."""
    return format_hour_slot(timestamp, F.hour(timestamp))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return call_function(
        "div", as_column(timestamp) - expr(_EPOCH_SQL), expr(_MICROSECOND_SQL)
    )


def from_epoch_micros(micros: ColumnOrName) -> Column:
    return expr(_EPOCH_SQL) + expr(_MICROSECOND_SQL) * as_column(micros)


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return floor_div(epoch_micros(timestamp), HOUR_US)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of milliseconds from ``start`` to ``end``, rounded down."""
    return floor_div(epoch_micros(end) - epoch_micros(start), 1000)


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the timezone-aware timestamp that watermarks require."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(unix_micros(instant))


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date in ``text``, returning null if it is missing or invalid."""
    # The cast also accepts short forms such as 2026-6-1. Checking three characters rejects them faster than a regex.
    year_sep, month_sep, last_digit = (
        substring(text, position, 1) for position in (5, 8, 10)
    )
    is_full_date = (year_sep == "-") & (month_sep == "-") & last_digit.between("0", "9")
    return when(is_full_date, substring(text, 1, 10).try_cast("date"))


def parse_utc_time(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ssZ`` string as a UTC ``timestamp_ntz``, returning null if it is invalid."""
    is_well_formed = as_column(text).rlike(_TIME_PATTERN + r"Z\z")
    return when(is_well_formed, substring(text, 1, 19).try_cast("timestamp_ntz"))


def delay_micros(sent_at_iso: ColumnOrName, arrived_at: ColumnOrName) -> Column:
    """Return the latency in microseconds from ``sent_at_iso`` to the UTC ``timestamp_ntz`` ``arrived_at``.

    The result is null unless ``sent_at_iso`` is an ISO 8601 timestamp string with a UTC offset.
    """
    sent_at_iso = as_column(sent_at_iso)
    is_well_formed = sent_at_iso.rlike(
        _TIME_PATTERN + r"(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)\z"
    )
    return epoch_micros(arrived_at) - unix_micros(
        when(is_well_formed, sent_at_iso.try_cast("timestamp"))
    )
