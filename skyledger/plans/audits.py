"""Data quality checks for stored observations: completeness, freshness, timing and outliers."""

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from skyledger import schemas
from skyledger.functions import clock, zones
from skyledger.functions.numbers import floor_div, is_finite
from skyledger.functions.weather import city_key, is_plausible
from skyledger.operators import skew, statistics, timeline
from skyledger.operators.filters import filter_by_time_range
from skyledger.schemas import CITY_COLUMNS, READING_KEY

POLLING_INTERVAL = timedelta(hours=1)
# A longer gap between readings indicates a missed poll.
MAX_GAP = timedelta(minutes=90)


def _column_profile(field: StructField) -> Column:
    blank_predicates = {
        schemas.TEXT: f"trim({field.name}) = ''",
        schemas.DOUBLE: f"isnan({field.name})",
    }
    return expr(f"""struct(
            '{field.name}' AS column_name,
            {field.name in ("id", *schemas.REQUIRED_COLUMNS)} AS required,
            count(*) AS total_rows,
            count(*) - count({field.name}) AS null_count,
            count_if({blank_predicates.get(field.dataType, "false")}) AS blank_count
        )""")


def required_field_check(observations: DataFrame) -> DataFrame:
    """Report completeness per column. Only required columns fail on null or blank values."""
    filled_count = col("total_rows") - col("null_count") - col("blank_count")
    return (
        observations.agg(
            array(*map(_column_profile, schemas.WEATHER_DATA)).alias("profiles")
        )
        .select(inline("profiles"))
        .withColumn("filled_share", try_divide(filled_count, "total_rows"))
        .withColumn("passed", ~col("required") | (filled_count == col("total_rows")))
    )


def freshness_by_city(observations: DataFrame, now: datetime) -> DataFrame:
    """Report the age of each city's latest reading, which is 'fresh' for one polling interval."""
    age = col("age_seconds")
    status = (
        when(age.isNull(), "unknown")
        .when(age < 0, "future")
        .when(age <= POLLING_INTERVAL.total_seconds(), "fresh")
        .otherwise("stale")
    )
    return (
        observations.groupBy(*CITY_COLUMNS)
        .agg(F.max("timestamp_utc").alias("latest_utc"))
        .withColumn(
            "age_seconds", clock.seconds_between("latest_utc", clock.timestamp_lit(now))
        )
        .withColumn("status", status)
    )


def city_completeness(
    observations: DataFrame, cities: DataFrame, now: datetime
) -> DataFrame:
    """Check whether each active city has data in each of the last 24 complete clock hours.

    Hourly coverage is encoded as a bitmask, so a single aggregation is enough.
    """
    hours = 24
    first_slot = clock.get_slot_index(now, clock.HOUR) - hours
    start = clock.EPOCH + first_slot * clock.HOUR
    coverage = (
        filter_by_time_range(
            observations, start, start + hours * clock.HOUR - clock.MICROSECOND
        )
        .withColumn(
            "hour", (clock.slot("timestamp_utc", clock.HOUR) - first_slot).cast("int")
        )
        .groupBy(*CITY_COLUMNS)
        .agg(
            count("*").alias("record_count"),
            expr("bit_or(shiftleft(1, hour))").alias("bits"),
        )
    )
    hour_mask = zeroifnull("bits")
    is_complete = bit_count(hour_mask) == hours
    lowest_unset_bit = bit_count(hour_mask.bitwiseXOR(hour_mask + 1)) - 1
    first_missing = when(
        ~is_complete, clock.slot_start(first_slot + lowest_unset_bit, clock.HOUR)
    )
    active_cities = cities.filter("is_active").select(*CITY_COLUMNS).distinct()
    return active_cities.join(coverage, list(CITY_COLUMNS), "left").select(
        *CITY_COLUMNS,
        zeroifnull("record_count").alias("record_count"),
        bit_count(hour_mask).alias("hours_covered"),
        first_missing.alias("first_missing_hour"),
        is_complete.alias("complete"),
    )


def local_time_to_utc(
    observations: DataFrame, default_zone: str = clock.COLLECTOR_ZONE
) -> DataFrame:
    """Convert local time to UTC using each row's time zone and report the stored UTC's error."""
    zone = col("zone")
    converted_utc = zones.local_to_utc(
        col("timestamp"), coalesce(zone, lit(default_zone))
    )
    return (
        observations.withColumn(
            "zone", zones.resolve_time_zone(observations.sparkSession, "timezone")
        )
        .withColumn(
            "zone_used", when(zone.isNull(), default_zone).otherwise(col("timezone"))
        )
        .withColumn("converted_utc", converted_utc)
        .withColumn(
            "error_seconds", clock.seconds_between("converted_utc", "timestamp_utc")
        )
        .select("id", "zone_used", "converted_utc", "error_seconds")
    )


def timestamp_consistency(observations: DataFrame) -> DataFrame:
    """Count rows and cities by country and by consistency of their local and UTC timestamps."""
    local = col("timestamp")
    utc = col("timestamp_utc")
    status = (
        when(local.isNull() | utc.isNull(), "missing_time")
        .when(col("zone").isNull(), "unknown_zone")
        .when(local == zones.utc_to_local(utc, col("zone")), "consistent")
        .when(local == clock.to_timestamp_ntz(utc), "unconverted")
        .when(
            local == clock.to_timestamp_ntz(utc, clock.COLLECTOR_OFFSET),
            "collector_clock",
        )
        .otherwise("other")
    )
    return (
        observations.withColumn(
            "zone", zones.resolve_time_zone(observations.sparkSession, "timezone")
        )
        .groupBy("country", status.alias("verdict"))
        .agg(
            count("*").alias("record_count"),
            count_distinct("city_name").alias("cities"),
        )
    )


def observation_gaps(
    observations: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Find gaps longer than ``max_gap`` between each city's consecutive readings."""
    previous_end = lag("end").over(Window.partitionBy(*CITY_COLUMNS).orderBy("start"))
    return (
        timeline.aggregate_bursts(observations, CITY_COLUMNS, "timestamp_utc", max_gap)
        .select(
            *CITY_COLUMNS,
            previous_end.alias("gap_start"),
            col("start").alias("gap_end"),
        )
        .filter(clock.micros_between("gap_start", "gap_end") > clock.to_micros(max_gap))
        .withColumn("gap_seconds", clock.seconds_between("gap_start", "gap_end"))
    )


def conflicting_readings(observations: DataFrame) -> DataFrame:
    """Find duplicates with conflicting temperatures, which deduplication would resolve silently."""
    return (
        observations.filter("timestamp_utc IS NOT NULL")
        .groupBy(*READING_KEY)
        .agg(
            count("*").alias("copies"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.max("id").alias("kept_id"),
            max_by("temperature", "id").alias("kept_temperature"),
            count("temperature").alias("measured"),
        )
        .filter(
            "min_temperature < max_temperature OR measured BETWEEN 1 AND copies - 1"
        )
        .drop("measured")
    )


def unmonitored_cities(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """Find cities that have observations but no active entry matching their name and country.

    The ``reason`` is 'inactive', 'other_spelling' if an active city in that country differs only
    in case, underscores or surrounding spaces (``configured_as``), or else 'not_configured'.
    """
    normalized_name = btrim(city_key("city_name"), lit("_")).alias("spelling")
    configured_cities = cities.groupBy(*CITY_COLUMNS).agg(
        (count_if("is_active") > 0).alias("is_active")
    )
    name_lookup = (
        cities.filter("is_active")
        .groupBy("country", normalized_name)
        .agg(max_by("city_name", "id").alias("configured_as"))
    )
    reason = (
        when(~col("is_active"), "inactive")
        .when(col("configured_as").isNotNull(), "other_spelling")
        .otherwise("not_configured")
    )
    return (
        observations.groupBy(*CITY_COLUMNS)
        .agg(
            count("*").alias("record_count"), F.max("timestamp_utc").alias("latest_utc")
        )
        .join(configured_cities, list(CITY_COLUMNS), "left")
        .filter("is_active IS NOT TRUE")
        .select("*", normalized_name)
        .join(name_lookup, ["country", "spelling"], "left")
        .select(
            *CITY_COLUMNS,
            reason.alias("reason"),
            "configured_as",
            "record_count",
            "latest_utc",
        )
    )


def late_arrivals(observations: DataFrame) -> DataFrame:
    """Report each city's count and maximum lateness of rows stored out of event-time order."""
    timestamped = observations.filter("timestamp_utc IS NOT NULL").select(
        *CITY_COLUMNS, "id", "timestamp_utc"
    )
    bucketed = skew.with_range_buckets(timestamped, "id", "id_range")
    with_running_max = skew.with_running_aggregate(
        bucketed, CITY_COLUMNS, "id", "timestamp_utc", F.max, col("id_range")
    )
    lateness = greatest(clock.micros_between("timestamp_utc", "earlier"), lit(0))
    return with_running_max.groupBy(*CITY_COLUMNS).agg(
        count("*").alias("record_count"),
        count_if(lateness > 0).alias("late_records"),
        count_if(lateness > clock.to_micros(clock.DAY)).alias("late_over_day"),
        floor_div(F.max(lateness), clock.to_micros(clock.SECOND)).alias(
            "max_lateness_seconds"
        ),
    )


def temperature_outliers(
    observations: DataFrame, iqr_multiplier: int = 3, min_readings: int = 24
) -> DataFrame:
    """Find temperatures that are implausible or outside their city's interquartile range fences."""
    readings = observations.filter("temperature IS NOT NULL").select(
        "id", *CITY_COLUMNS, "temperature"
    )
    quartiles = statistics.exact_quantiles(
        readings.filter(is_plausible("temperature")),
        CITY_COLUMNS,
        "temperature",
        bin_width=0.01,
        q1=Fraction(1, 4),
        q3=Fraction(3, 4),
    )

    def is_within_fences(data_type: str, multiplier: float) -> Column:
        value, q1, q3 = (
            col(name).try_cast(data_type) for name in ("temperature", "q1", "q3")
        )
        return value.between(q1 - (q3 - q1) * multiplier, q3 + (q3 - q1) * multiplier)

    # Doubles are a fast path for most rows. The rest use decimals so boundary values are inliers.
    is_inlier = is_within_fences("double", 0.99 * iqr_multiplier) | is_within_fences(
        "decimal(23,20)", iqr_multiplier
    )
    reason = when(~is_plausible("temperature"), "out_of_range").when(
        (col("size") >= min_readings) & ~is_inlier, "unusual"
    )
    return (
        skew.salted_join(readings, quartiles, CITY_COLUMNS, ["id"], "left")
        .select("id", *CITY_COLUMNS, "temperature", "q1", "q3", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def clipped_temperature_baseline(
    observations: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Compute each city's temperature mean and standard deviation by iterative sigma clipping."""
    finite_readings = observations.filter(is_finite("temperature"))
    return statistics.sigma_clip(
        finite_readings, CITY_COLUMNS, "temperature", sigmas
    ).withColumnsRenamed(
        {"mean": "mean_temperature", "sd": "sd_temperature", "passes": "rounds"}
    )
