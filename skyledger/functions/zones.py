"""Conversions between UTC timestamps and local time in IANA time zones."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, convert_timezone, expr, lit, when

from skyledger.functions import clock

# IANA names missing from Java's zone IDs, mapped to equivalent zones.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def resolve_time_zone(spark: SparkSession, col_name: str) -> Column:
    """Return a Spark-compatible zone ID if the column holds an exact IANA name, otherwise null.

    Spark's conversions raise on unknown zones and accept offsets and abbreviations, so names
    are validated here first.
    """
    zone_ids = (
        spark._jvm.java.time.ZoneId.getAvailableZoneIds()
        .toString()
        .strip("[]")
        .split(", ")
    )
    zone_ids_sql = ", ".join(
        f"'{name}'" for name in sorted(zone_ids) if not name.startswith("SystemV/")
    )
    zone = when(expr(f"`{col_name}` IN ({zone_ids_sql})"), col(col_name))
    for name, equivalent_zone in _ZONE_ALIASES.items():
        zone = zone.when(col(col_name) == name, equivalent_zone)
    return zone


def local_to_utc(local_time: Column, zone: Column) -> Column:
    """Convert ``local_time`` in ``zone`` to a UTC timestamp.

    Nonexistent or ambiguous local times, e.g. at a DST transition, use the pre-transition offset.
    """
    return clock.to_timestamp(convert_timezone(zone, lit("UTC"), local_time))


def utc_to_local(timestamp: Column | str, zone: Column) -> Column:
    """Convert ``timestamp`` to local time in ``zone``."""
    return convert_timezone(lit("UTC"), zone, clock.to_timestamp_ntz(timestamp))
