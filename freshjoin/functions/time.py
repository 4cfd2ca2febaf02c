"""Time expressions whose results do not depend on the session time zone.

`lit(datetime)` and `date_trunc` both apply a time zone conversion, which shifts wall-clock times
in a daylight-saving gap and moves hour boundaries in zones with a half-hour offset.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as jobs expect for their run timestamp."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def wall_clock(dt: datetime) -> Column:
    """Return `dt` as a `timestamp_ntz` literal."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def instant(dt: datetime) -> Column:
    """Return `dt` as a `timestamp` literal."""
    return lit(to_naive_utc(dt).isoformat() + "Z").cast("timestamp")


def floor_to_second(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` to the second."""
    origin = wall_clock(datetime.min)
    return origin + (timestamp - origin).cast("long").cast("interval second")


def floor_to_hour(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour."""
    origin = wall_clock(datetime.min)
    return origin + (timestamp - origin).cast("interval hour")


def to_epoch_hour(timestamp: Column) -> Column:
    """Convert a `timestamp` to whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert a `to_epoch_hour` value to the `timestamp` at the start of that hour."""
    return timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a `timestamp`."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two `timestamp` columns, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def format_timestamp_seconds(timestamp: Column) -> Column:
    """Format a `timestamp_ntz` without fractional seconds, e.g. `2025-06-27 09:05:00`."""
    return floor_to_second(timestamp).cast("string")
