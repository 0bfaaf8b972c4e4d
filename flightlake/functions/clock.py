"""UTC date, time and window helpers based on epoch seconds."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from flightlake.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS = 1_000_000

# Reporting window duration and watermark delay for the streaming queries, in seconds.
WINDOW = 5 * MINUTE
ALLOWED_LATENESS = MINUTE

MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_epoch(epoch_seconds: ColumnOrName) -> Column:
    """Check whether the epoch time falls within the years 1970 to 9999."""
    return as_column(epoch_seconds).between(0, MAX_EPOCH_SECONDS)


def epoch_to_utc_date(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(as_column(epoch_seconds) / DAY).cast("int"))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return epoch_to_utc_date(unix_seconds(timestamp))


def start_of_utc_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time(), UTC)


def in_date_range(timestamp: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Check whether the timestamp is in the inclusive UTC date range, in a form that supports predicate pushdown."""
    ts = as_column(timestamp)
    return (ts >= lit(start_of_utc_day(start_date))) & (
        ts < lit(start_of_utc_day(end_date + timedelta(days=1)))
    )


def period_start(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its epoch-aligned period of `period_seconds`."""
    epoch = unix_seconds(timestamp)
    return timestamp_seconds(epoch - pmod(epoch, lit(period_seconds)))


def plus_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add `seconds`, which may be negative, to the timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds elapsed from `start` to `end`, rounded down."""
    return floor((unix_micros(end) - unix_micros(start)) / 1000)
