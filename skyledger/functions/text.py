"""Strict parsers for numeric and timestamp strings. Each returns null for invalid input.

Spark's casts are too lenient for ingestion: they accept '1d' and 'NaN' as numbers and '2024' as
a timestamp. These parsers validate the format with a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_replace,
    regexp_substr,
    right,
    when,
)

from skyledger.functions import clock

# Regex patterns for the components of an ISO 8601 timestamp.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
SECONDS_PATTERN = r":[0-5]\d"
MICROS_PATTERN = r"(?:\.\d{1,6})"
OFFSET_PATTERN = rf"(?:Z|[+-]{HOUR_MINUTE_PATTERN})"

_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_INTEGER_PATTERN = r"[+-]?\d++"
_DATETIME_PATTERN = (
    rf"{DATE_PATTERN}T{HOUR_MINUTE_PATTERN}{SECONDS_PATTERN}{MICROS_PATTERN}?"
)


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return ``text`` if it fully matches ``pattern``, otherwise null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def to_number(text: Column) -> Column:
    """Parse a decimal string with optional sign and exponent as a double; infinite on overflow."""
    return full_match_or_null(text, _DECIMAL_PATTERN).try_cast("double")


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return full_match_or_null(text, _INTEGER_PATTERN).try_cast("int")


def to_time_string(text: Column) -> Column:
    """Validate an HH:MM:SS time and return it as a string."""
    return full_match_or_null(text, HOUR_MINUTE_PATTERN + SECONDS_PATTERN)


def to_timestamp_ntz(text: Column) -> Column:
    """Parse YYYY-MM-DDTHH:MM:SS with up to six fractional digits as a TIMESTAMP_NTZ."""
    return full_match_or_null(text, _DATETIME_PATTERN).try_cast("timestamp_ntz")


def to_instant(text: Column) -> Column:
    """Parse a TIMESTAMP in the ``to_timestamp_ntz`` format followed by Z, +HH:MM or -HH:MM."""
    return parse_iso_timestamp(
        full_match_or_null(text, _DATETIME_PATTERN + OFFSET_PATTERN)
    )


def has_offset(iso_text: Column) -> Column:
    """Check whether an ISO timestamp string ends in Z or a UTC offset."""
    return iso_text.rlike(rf"{OFFSET_PATTERN}\z")


def parse_iso_timestamp_ntz(iso_text: Column) -> Column:
    """Parse a well-formed ISO string, ignoring its offset; null if the date is invalid."""
    return regexp_replace(iso_text, rf"{OFFSET_PATTERN}\z", "").try_cast(
        "timestamp_ntz"
    )


def parse_iso_timestamp(iso_text: Column) -> Column:
    """Parse a well-formed ISO string as a TIMESTAMP, assuming UTC if it has no offset."""
    nonzero_offset = regexp_substr(
        right(iso_text, lit(6)), lit(rf"[+-](?!00:00){HOUR_MINUTE_PATTERN}")
    )
    offset = coalesce(
        nonzero_offset.cast("interval hour to minute"), expr("INTERVAL 0 MINUTE")
    )
    return clock.to_timestamp(parse_iso_timestamp_ntz(iso_text) - offset)
