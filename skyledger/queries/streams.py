"""Queries that replay an input table through a streaming job and return its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.weather import city_key
from skyledger.plans.hourly import FORECASTS, RESPONSE_QUARANTINE
from skyledger.plans.loading import LOADED, loaded_ids, loaded_rows
from skyledger.plans.locations import read_locations
from skyledger.queries.support import query, create_scratch_store
from skyledger.schemas import LOCATION_FIELDS, READING_KEY, RECORD_FIELDS
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Store
from skyledger.sources.tables import OBSERVATIONS
from skyledger.streaming import ingest, monitors, serving
from skyledger.streaming.runner import replay_as_stream


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, table: str, job: Callable[..., StreamingQuery]
) -> Store:
    store = create_scratch_store(spark, data_dir)
    job(replay_as_stream(spark, data_dir, table), store).awaitTermination()
    return store


@query
def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations loaded by incremental ingestion."""
    job = partial(
        ingest.ingest_responses, locations=materialize(read_locations(spark, data_dir))
    )
    store = _run_stream_to_completion(spark, data_dir, "forecast_responses", job)
    return loaded_rows(store, FORECASTS).select("response_id", *RECORD_FIELDS)


@query
def stream_follow_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's outcome, using the city configuration as of its run time."""
    job = partial(ingest.follow_configuration, configuration=data_dir)
    store = _run_stream_to_completion(spark, data_dir, "forecast_responses", job)
    outcome_columns = ("response_id", "run_at", "city_key", "outcome")
    return (
        store.read(OBSERVATIONS)
        .join(loaded_ids(store, FORECASTS), "id")
        .withColumns({"city_key": city_key("city_name"), "outcome": lit(LOADED)})
        .select(*outcome_columns, *LOCATION_FIELDS, "temperature", "timestamp_utc")
        .unionByName(
            store.read(RESPONSE_QUARANTINE).select(*outcome_columns),
            allowMissingColumns=True,
        )
    )


@query
def stream_dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed readings, regardless of how late they arrive."""
    store = _run_stream_to_completion(
        spark, data_dir, "weather_data", ingest.dedupe_observations
    )
    return store.read(OBSERVATIONS).select(*READING_KEY, "id", "temperature")


@query
def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table of current conditions per city."""
    store = _run_stream_to_completion(
        spark, data_dir, "weather_data", serving.serve_latest_conditions
    )
    return serving.CURRENT_CONDITIONS.read(store)


@query
def stream_weather_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table of all-time statistics per city."""
    store = _run_stream_to_completion(
        spark, data_dir, "weather_data", serving.serve_weather_analytics
    )
    return serving.CITY_STATISTICS.read(store)


@query
def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature check results by country and hour."""
    store = _run_stream_to_completion(
        spark, data_dir, "weather_data", monitors.check_hourly_quality
    )
    return store.read(monitors.HOURLY_QUALITY)


@query
def stream_fetch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations and three-hour windows in which most API requests failed."""
    store = _run_stream_to_completion(
        spark, data_dir, "forecast_responses", monitors.alert_on_fetch_errors
    )
    return monitors.FETCH_ALERTS.read(store)


@query
def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's sessions of uninterrupted reporting."""
    store = _run_stream_to_completion(
        spark, data_dir, "weather_data", monitors.track_reporting_sessions
    )
    return monitors.SESSIONS.read(store)
