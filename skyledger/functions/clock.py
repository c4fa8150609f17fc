"""Conversions for observation and ingest times, all independent of the session time zone.

``raw_time`` is a wall-clock string in the time zone that requests specify. Jobs convert it to a
*minute*: the number of minutes since 1970-01-01T00:00 in that zone, which is cheap to sort, shuffle
and subtract. Producer timestamps are in fractional epoch seconds.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The time zone of raw_time, and its fixed offset from UTC.
WALL_CLOCK_ZONE = "America/Argentina/Buenos_Aires"
WALL_CLOCK_OFFSET_MINUTES = -180

HOUR = 60
DAY = 24 * HOUR

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

_RAW_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"
_RAW_TIME_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]\z"
)


def parse_wall_clock_minute(raw_time: Column) -> Column:
    """Parse a strict ``yyyy-MM-ddTHH:mm`` string to a wall-clock minute, or null if invalid."""
    day = F.unix_date(raw_time.try_cast("date")).cast("long")
    hour = raw_time.substr(12, 2).cast("int")
    minute = raw_time.substr(15, 2).cast("int")
    return F.when(raw_time.rlike(_RAW_TIME_PATTERN), day * DAY + hour * HOUR + minute)


def datetime_to_minute(wall_time: datetime) -> int:
    """Convert a naive ``datetime`` to a wall-clock minute, for use as a literal."""
    return (wall_time - datetime(1970, 1, 1)) // timedelta(minutes=1)


def format_minute(minute: Column) -> Column:
    """Format a wall-clock minute as a ``raw_time`` string."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.date_format(F.timestamp_add("MINUTE", minute, epoch), _RAW_TIME_FORMAT)


def minute_to_date(minute: Column) -> Column:
    """Return the local date of a wall-clock minute."""
    return F.date_from_unix_date(floor_div(minute, DAY).cast("int"))


def minute_to_hour(minute: Column) -> Column:
    """Return the local hour of day (0 to 23) of a wall-clock minute."""
    return (F.pmod(minute, F.lit(DAY)) / HOUR).cast("int")


def minute_to_epoch_seconds(minute: Column) -> Column:
    """Convert a wall-clock minute to epoch seconds."""
    return (minute - WALL_CLOCK_OFFSET_MINUTES) * 60


def epoch_seconds_to_minute(seconds: Column) -> Column:
    """Convert epoch seconds to a wall-clock minute."""
    return floor_div(seconds, 60) + WALL_CLOCK_OFFSET_MINUTES


def minute_to_timestamp(minute: Column) -> Column:
    """Convert a wall-clock minute to a timestamp."""
    return F.timestamp_seconds(minute_to_epoch_seconds(minute))


def is_ingest_time_consistent(ingest_ts: Column, minute: Column) -> Column:
    """Return whether ``ingest_ts`` is within the hour after the reported wall-clock minute."""
    return (ingest_ts - minute_to_epoch_seconds(minute)).between(0, 3600)


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to fractional epoch seconds."""
    return F.unix_micros(timestamp) / MICROS_PER_SECOND


def seconds_to_micros(seconds: Column) -> Column:
    """Convert fractional epoch seconds to whole microseconds, or null on overflow."""
    return F.rint(seconds * MICROS_PER_SECOND).try_cast("long")


def to_epoch_minute(timestamp: Column) -> Column:
    """Convert a timestamp to whole minutes since the Unix epoch."""
    return floor_div(F.unix_seconds(timestamp), 60)


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(floor_div(F.unix_seconds(timestamp), 3600) * 3600)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), 86400).cast("int")
    )


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact for integers below 2**53."""
    return F.floor(value / divisor)
