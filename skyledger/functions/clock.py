"""Timestamp arithmetic that is independent of the session time zone.

TIMESTAMP represents an instant and TIMESTAMP_NTZ a local date and time. Spark's casts between them
and its truncations depend on the session time zone, so these helpers use epoch microseconds.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

from skyledger.functions.numbers import floor_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Time zone of the original collector, used for rows written before UTC timestamps were stored.
COLLECTOR_ZONE = "Asia/Kolkata"
COLLECTOR_OFFSET = timedelta(hours=5, minutes=30)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_lit(dt: datetime) -> Column:
    """Return ``dt`` as a TIMESTAMP literal."""
    return timestamp_micros(lit(to_micros(as_utc(dt) - EPOCH)))


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Return the UTC date and time of ``dt`` as a TIMESTAMP_NTZ literal."""
    return lit(as_utc(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def to_timestamp_ntz(
    timestamp: Column | str, offset: timedelta = timedelta()
) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ at the given UTC offset."""
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp) + to_micros(offset),
        timestamp_ntz_lit(EPOCH),
    )


def to_timestamp(local_time: Column, offset: timedelta = timedelta()) -> Column:
    """Convert a TIMESTAMP_NTZ at the given UTC offset to a TIMESTAMP."""
    return timestamp_seconds(
        (local_time - timestamp_ntz_lit(EPOCH + offset)).cast("decimal(19,6)")
    )


def add_interval(timestamp: Column | str, interval: timedelta) -> Column:
    """Add ``interval`` to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(interval))


def slot(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the ``interval``-sized slot containing ``timestamp`` (0 at the epoch)."""
    return floor_div(unix_micros(timestamp), to_micros(interval))


def ceil_slot_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the first time slot that starts at or after ``timestamp``."""
    return -floor_div(-unix_micros(timestamp), to_micros(interval))


def get_slot_index(dt: datetime, interval: timedelta) -> int:
    """Return the ``slot`` index for a Python datetime."""
    return (as_utc(dt) - EPOCH) // interval


def slot_start(slot_index: Column, interval: timedelta) -> Column:
    """Return the start timestamp of the given time slot."""
    return timestamp_micros(slot_index.cast("long") * to_micros(interval))


def truncate_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its UTC minute, hour or day."""
    return slot_start(slot(timestamp, interval), interval)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(slot(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), to_micros(SECOND))
