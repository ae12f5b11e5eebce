"""Data quality and API health queries."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import api_health, audits, estimates, locations, reports
from skyledger.plans.maintenance import DAYS_TO_KEEP
from skyledger.queries.support import SNAPSHOT_TIME, read_observations, query
from skyledger.sources.inputs import read_input


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "forecast_responses")


@query
def weather_summary(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Summarize the latest reading per city and count the rows from the last day."""
    return reports.weather_summary(read_observations(spark, data_dir), now)


@query
def quality_report(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the timestamp and temperature check results with their quality score."""
    return reports.quality_report(read_observations(spark, data_dir), now)


@query
def quality_history(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Evaluate both quality checks as of each hourly run in the retention period."""
    start = now - timedelta(days=DAYS_TO_KEEP)
    return reports.quality_history(read_observations(spark, data_dir), start, now)


@query
def summary_history(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Summarize the latest reading per city as of each hour of the last week."""
    return reports.summary_history(
        read_observations(spark, data_dir), now - timedelta(days=7), now
    )


@query
def required_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness per column and check that required columns are fully populated."""
    return audits.required_field_check(read_observations(spark, data_dir))


@query
def freshness_by_city(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the age of each city's latest reading."""
    return audits.freshness_by_city(read_observations(spark, data_dir), now)


@query
def city_completeness(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Check that every active city has data for each of the last 24 hours."""
    cities_df = read_input(spark, data_dir, "cities_config")
    return audits.city_completeness(read_observations(spark, data_dir), cities_df, now)


@query
def local_time_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each row's local time to UTC and report the difference from its stored UTC time."""
    return audits.local_time_to_utc(read_observations(spark, data_dir))


@query
def timestamp_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the consistency of local and UTC timestamps by country and error type."""
    return audits.timestamp_consistency(read_observations(spark, data_dir))


@query
def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures that are physically impossible or are outliers for their city."""
    return audits.temperature_outliers(read_observations(spark, data_dir))


@query
def clipped_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's baseline temperature and spread after iterative outlier removal."""
    return audits.clipped_temperature_baseline(read_observations(spark, data_dir))


@query
def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's hourly readings."""
    return audits.observation_gaps(read_observations(spark, data_dir))


@query
def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and lateness of out-of-order readings per city."""
    return audits.late_arrivals(read_observations(spark, data_dir))


@query
def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings with conflicting temperatures."""
    return audits.conflicting_readings(read_observations(spark, data_dir))


@query
def unmonitored_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that have observations but are inactive, misspelt or not configured."""
    cities_df = read_input(spark, data_dir, "cities_config")
    return audits.unmonitored_cities(read_observations(spark, data_dir), cities_df)


@query
def shadowed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active cities that are never polled because their key collides with another entry."""
    return locations.shadowed_locations(read_input(spark, data_dir, "cities_config"))


@query
def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the API error rate, latency and request rate per run."""
    return api_health.fetch_reliability(_read_responses(spark, data_dir))


@query
def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail API latency per run."""
    return estimates.latency_percentiles(_read_responses(spark, data_dir))


@query
def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the outcomes of all responses and locations for each hourly run."""
    locations_df = locations.read_locations(spark, data_dir)
    return api_health.run_reconciliation(_read_responses(spark, data_dir), locations_df)


@query
def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retry outcomes by failure type to show which failures are worth retrying."""
    return api_health.retry_outcomes(_read_responses(spark, data_dir))


@query
def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations whose API requests failed in consecutive runs."""
    return api_health.fetch_outages(_read_responses(spark, data_dir))


@query
def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the API payload fields with their JSON types and first-seen times."""
    return api_health.payload_field_census(_read_responses(spark, data_dir))
