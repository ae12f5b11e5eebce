"""Rollups, trends, geography and estimates."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_seconds, width_bucket

from skyledger.operators.filters import filter_by_time_range
from skyledger.plans import estimates, geography, legacy, staging, trends, views
from skyledger.queries.support import (
    SNAPSHOT_TIME,
    read_observations,
    query,
    create_scratch_store,
)
from skyledger.sources.inputs import read_input
from skyledger.sources.scratch import materialize


@query
def daily_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pre- and post-migration history to one row per city and day."""
    store = create_scratch_store(spark, data_dir)
    historical = read_input(spark, data_dir, "weather_data_v1")
    trends.save_daily_rollup(
        store, trends.daily_rollup(read_observations(spark, data_dir), historical)
    )
    return store.read(trends.DAILY_ROLLUP)


@query
def refresh_analytics_incrementally(
    spark: SparkSession, data_dir: str, increments: int = 3
) -> DataFrame:
    """Return per-city statistics after merging the staged runs in time-based batches."""
    store = create_scratch_store(spark, data_dir)
    views.merge_into_totals(store, read_observations(spark, data_dir), increment=0)
    valid_records = materialize(
        staging.valid_records(read_input(spark, data_dir, "staged_records"))
    )
    run_seconds = unix_seconds("run_at")
    min_seconds, max_seconds = valid_records.agg(
        F.min(run_seconds), F.max(run_seconds)
    ).collect()[0]
    if min_seconds is not None:
        bucket = width_bucket(
            run_seconds, lit(min_seconds), lit(max_seconds + 1), increments
        )
        for increment in range(1, increments + 1):
            views.merge_into_totals(
                store, valid_records.filter(bucket == increment), increment
            )
    return views.analytics_from_totals(store.read(views.CITY_TOTALS))


@query
def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its city's trailing 24-hour temperature statistics."""
    return trends.rolling_temperature(read_observations(spark, data_dir))


@query
def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperatures to hourly means and interpolate short gaps."""
    return trends.hourly_series_filled(read_observations(spark, data_dir))


@query
def condition_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's continuous spells of dry, foggy and wet weather."""
    return trends.condition_spells(read_observations(spark, data_dir))


@query
def daily_country_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten warmest cities per country and day, with their previous-day rank."""
    return trends.daily_country_rankings(read_observations(spark, data_dir))


@query
def precipitation_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily precipitation, snowfall and gusts from the raw responses."""
    return trends.precipitation_by_day(
        read_input(spark, data_dir, "forecast_responses")
    )


@query
def compare_legacy_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each legacy reading with the hourly reading as of the same time and location."""
    legacy_readings = read_input(spark, data_dir, "legacy_weather")
    return legacy.compare_readings(legacy_readings, read_observations(spark, data_dir))


@query
def nearest_city_for_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest configured city within 25 km of each of the legacy job's points."""
    legacy_readings = read_input(spark, data_dir, "legacy_weather")
    return geography.nearest_city_for_points(
        legacy_readings, read_input(spark, data_dir, "cities_config")
    )


@query
def neighbour_temperature_check(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compare each site's mean temperature over the last day with that of sites within 25 km."""
    recent_observations = filter_by_time_range(
        read_observations(spark, data_dir), now - timedelta(days=1), now
    )
    return geography.neighbour_temperature_check(recent_observations)


@query
def nearby_location_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active cities into connected components, linking cities at most 3 km apart."""
    return geography.nearby_location_groups(
        read_input(spark, data_dir, "cities_config")
    )


@query
def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate temperature percentiles for each city."""
    return estimates.temperature_percentiles(read_observations(spark, data_dir))


@query
def approx_reporting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting cities per day and trailing week."""
    store = create_scratch_store(spark, data_dir)
    estimates.save_city_sketches(store, read_observations(spark, data_dir))
    return estimates.reporting_cities(store.read(estimates.CITY_SKETCHES))
