"""Queries for the predefined views and dashboard panels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.filters import ALL_CITIES
from skyledger.plans import dashboard, saved_views, views
from skyledger.plans.dashboard import Selection
from skyledger.queries.support import (
    SNAPSHOT_TIME,
    read_observations,
    query,
    create_scratch_store,
)
from skyledger.sources.inputs import read_input

# Default city selection for the humidity panel.
HUMIDITY_CITIES = "Quenvarra|Port Ismerel|Tolvéssa"


@query
def latest_weather_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each city."""
    return views.latest_weather_by_city(read_observations(spark, data_dir))


@query
def weather_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time statistics by city and country."""
    return views.weather_analytics(read_observations(spark, data_dir))


@query
def city_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted city names for the dashboard selectors."""
    return dashboard.city_options(read_observations(spark, data_dir))


@query
def temperature_series(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    cities: str = ALL_CITIES,
) -> DataFrame:
    """Return the temperature panel's time series over the default time range."""
    selection = Selection.default(now, cities)
    return dashboard.temperature_series(read_observations(spark, data_dir), selection)


@query
def humidity_series(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    cities: str = HUMIDITY_CITIES,
) -> DataFrame:
    """Return the humidity time series for the selected cities over the default time range."""
    return dashboard.humidity_series(
        read_observations(spark, data_dir), Selection.default(now, cities)
    )


@query
def latest_conditions(
    spark: SparkSession, data_dir: str, cities: str = ALL_CITIES
) -> DataFrame:
    """Return each city's latest reading, rounded for the current conditions panel."""
    return dashboard.latest_conditions(read_observations(spark, data_dir), cities)


@query
def humidity_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the humidity gauge value and colour for each city."""
    return dashboard.humidity_gauge(read_observations(spark, data_dir))


@query
def top_temperatures(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    cities: str = ALL_CITIES,
) -> DataFrame:
    """Return the ten cities with the highest temperature in the default time range."""
    return dashboard.top_temperatures(
        read_observations(spark, data_dir), Selection.default(now, cities)
    )


@query
def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    cities: str = ALL_CITIES,
) -> DataFrame:
    """Refresh and return the selector and all five panels from a single table snapshot."""
    store = create_scratch_store(spark, data_dir)
    selection = Selection.default(now, cities)
    dashboard.refresh_dashboard(store, read_observations(spark, data_dir), selection)
    return dashboard.read_published_panels(store)


@query
def saved_view_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranking panel for each open dashboard using its own cities and time range."""
    open_views_df = read_input(spark, data_dir, "dashboard_views")
    return saved_views.saved_view_rankings(
        open_views_df, read_observations(spark, data_dir)
    )
