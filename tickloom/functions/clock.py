"""Time arithmetic on exchange-local timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which
shifts bars that fall in a daylight saving gap. These functions are independent of that zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column

BAR_SECONDS = 300
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# The epoch is a midnight before every timestamp, so integer division always rounds down.
_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def to_clock_seconds(time: ColumnOrName) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01 00:00:00."""
    return (as_column(time) - F.expr(_EPOCH_SQL)).cast("bigint")


def from_clock_seconds(seconds: ColumnOrName) -> Column:
    """Convert the result of :func:`to_clock_seconds` back to a timestamp."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_SQL))


def period_number(time: ColumnOrName, length_seconds: int) -> Column:
    """Return the sequential index of the bar, hour or day that contains the timestamp."""
    return F.call_function("div", to_clock_seconds(time), F.lit(length_seconds))


def period_start(period_index: ColumnOrName, length_seconds: int) -> Column:
    """Return the start timestamp of the period with the given :func:`period_number`."""
    return from_clock_seconds(as_column(period_index) * length_seconds)


def round_to_second(time: ColumnOrName) -> Column:
    """Round half up to the nearest second. The result can roll over to the next hour or day."""
    return from_clock_seconds(
        to_clock_seconds(F.timestamp_add("MILLISECOND", F.lit(500), time))
    )


def to_local_time(instant: ColumnOrName, time_zone: str) -> Column:
    """Convert an instant to local time in the given time zone.

    The UTC offset is taken at the nearest second, so applying :func:`round_to_second` to the result
    matches rounding the instant first, even in the last half second before a DST transition.
    """
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(as_column(instant)), epoch)
    rounded_utc = round_to_second(utc)
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), rounded_utc) + (
        utc - rounded_utc
    )


def truncate_to_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour, e.g. 09:30 to 09:00."""
    return F.timestamp_add("HOUR", F.hour(time), F.to_date(time).cast("timestamp_ntz"))


def subtract_hours(time: ColumnOrName, hours: int) -> Column:
    """Subtract the given number of wall-clock hours from a timestamp."""
    return F.timestamp_add("HOUR", F.lit(-hours), time)


def format_timestamp(time: ColumnOrName, seconds: bool = False) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``, appending ``:ss`` if ``seconds`` is true."""
    text = as_column(time).cast("string")
    return (
        F.substring_index(text, ".", 1) if seconds else F.substring_index(text, ":", 2)
    )


def parse_hour(text: ColumnOrName) -> Column:
    """Parse a string produced by :func:`format_timestamp` into a timestamp."""
    return as_column(text).cast("timestamp_ntz")
