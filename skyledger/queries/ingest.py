"""Ingestion queries that turn configured cities and raw API responses into stored observations."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from skyledger.plans import (
    extraction,
    hourly,
    legacy,
    locations,
    responses,
    roster,
    staging,
)
from skyledger.queries.support import SNAPSHOT_TIME, query, create_scratch_store
from skyledger.schemas import READING_KEY, RECORD_FIELDS
from skyledger.sources.inputs import read_input
from skyledger.sources.tables import LEGACY_WEATHER, OBSERVATIONS

log = logging.getLogger(__name__)


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_responses(read_input(spark, data_dir, "forecast_responses"))


@query
def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations to poll: active cities deduplicated by key, or the defaults."""
    return locations.read_locations(spark, data_dir)


@query
def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the API request for each location."""
    return locations.forecast_requests(locations.read_locations(spark, data_dir))


@query
def fetch_forecasts_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the extract step on recorded responses and return the result per location and run."""
    raw_responses = read_input(spark, data_dir, "forecast_responses")
    polled_locations = locations.read_locations(spark, data_dir)
    return extraction.extract(
        create_scratch_store(spark, data_dir), raw_responses, polled_locations
    )


@query
def parse_forecast_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed measures and the invalid value count for each parseable response."""
    output_columns = (
        "response_id",
        "city_key",
        *responses.MEASURE_PATHS,
        "invalid_values",
    )
    return _read_parsed_responses(spark, data_dir).select(*output_columns)


@query
def describe_weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather code and its description for each parseable response."""
    return _read_parsed_responses(spark, data_dir).select(
        "response_id", "weathercode", "weather_description"
    )


@query
def extract_sun_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sunrise, sunset and whether both are valid for each parseable response."""
    return _read_parsed_responses(spark, data_dir).select(
        "response_id", "sunrise", "sunset", "sun_valid"
    )


@query
def resolve_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored and timezone-corrected reading times for each parseable response."""
    raw_responses = read_input(spark, data_dir, "forecast_responses")
    return responses.reading_times(
        raw_responses, locations.read_locations(spark, data_dir)
    )


@query
def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each response is loaded or quarantined, with the failure stage and reason."""
    raw_responses = read_input(spark, data_dir, "forecast_responses")
    polled_locations = locations.read_locations(spark, data_dir)
    return hourly.validate_responses(
        create_scratch_store(spark, data_dir), raw_responses, polled_locations
    )


@query
def hourly_etl_load(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the hourly job and return the appended observations."""
    load_result = hourly.run_hourly_job(
        create_scratch_store(spark, data_dir, OBSERVATIONS), data_dir, now
    )
    return load_result.appended.select("response_id", *RECORD_FIELDS)


@query
def hourly_etl_load_true_utc(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the rows the hourly job appends when it parses timestamps in each city's time zone."""
    store = create_scratch_store(spark, data_dir, OBSERVATIONS)
    load_result = hourly.run_hourly_job(store, data_dir, now, correct_zones=True)
    return load_result.appended.select("response_id", *RECORD_FIELDS)


@query
def hourly_etl_report(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the hourly job and return its report: load counts, weather summary and quality score."""
    store = create_scratch_store(spark, data_dir, OBSERVATIONS)
    hourly.run_hourly_job(store, data_dir, now)
    return hourly.last_run_report(store)


@query
def replay_quarantine(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """What becomes of the responses that a run on the default cities quarantined, once replayed."""
    store = create_scratch_store(spark, data_dir, OBSERVATIONS)
    default_locations = locations.resolve_locations(
        None, locations.read_default_cities(spark, data_dir)
    )
    hourly.load_responses(
        store, read_input(spark, data_dir, "forecast_responses"), default_locations, now
    )
    quarantined = store.read(hourly.RESPONSE_QUARANTINE)
    replay_result = hourly.replay_quarantine(
        store, locations.read_locations(spark, data_dir), now
    )
    log.info("%s", replay_result)
    still_quarantined = store.read(hourly.RESPONSE_QUARANTINE).select(
        "response_id", "outcome"
    )
    loaded = replay_result.load.appended.select(
        "response_id", lit("loaded").alias("outcome"), *RECORD_FIELDS
    )
    return quarantined.selectExpr(
        "response_id", "city_key", "outcome AS first_outcome"
    ).join(
        loaded.unionByName(still_quarantined, allowMissingColumns=True), "response_id"
    )


@query
def load_staged_records(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the staged records and return the appended observations."""
    store = create_scratch_store(spark, data_dir, OBSERVATIONS)
    return staging.load_records(
        store, read_input(spark, data_dir, "staged_records"), now
    ).appended


@query
def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected staged records, with the reason and the offending value."""
    staged = read_input(spark, data_dir, "staged_records")
    rejects = staging.quarantine_rejects(create_scratch_store(spark, data_dir), staged)
    return rejects.select("record_id", "run_at", "reason", "column_name", "raw_value")


@query
def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded and failed staged records per run."""
    return staging.load_metrics(read_input(spark, data_dir, "staged_records"))


@query
def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged records and return all rows, labelled 'kept', 'updated' or 'inserted'."""
    store = create_scratch_store(spark, data_dir, OBSERVATIONS)
    changes = staging.upsert_records(
        store, read_input(spark, data_dir, "staged_records")
    )
    origin_id = when(col("action") == "inserted", col("record_id")).otherwise(col("id"))
    measures = ("temperature", "humidity", "pressure", "weathercode")
    merged = (
        store.read(OBSERVATIONS).join(changes, "id", "left").fillna({"action": "kept"})
    )
    return merged.select(
        "action", origin_id.alias("origin_id"), *READING_KEY, *measures
    )


@query
def legacy_daily_etl(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the legacy daily job and return the appended rows."""
    raw_responses = read_input(spark, data_dir, "legacy_responses")
    store = create_scratch_store(spark, data_dir, LEGACY_WEATHER, optional=True)
    return legacy.run_daily_job(store, raw_responses, now).appended


@query
def legacy_failed_runs(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the failed runs of the legacy daily job, with the request to retry."""
    return legacy.failed_runs(read_input(spark, data_dir, "legacy_responses"), strict)


@query
def roster_daily_messages(
    spark: SparkSession, data_dir: str, greeting: str = roster.GREETING
) -> DataFrame:
    """Run the roster job and return one message per person in space for each run."""
    store = create_scratch_store(spark, data_dir)
    raw_responses = read_input(spark, data_dir, "roster_responses")
    roster.run_roster_job(
        store, raw_responses, read_input(spark, data_dir, "roster_fallback"), greeting
    )
    return store.read(roster.MESSAGES)


@query
def roster_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster run's reported headcount with its listed and skipped entry counts."""
    raw_responses = read_input(spark, data_dir, "roster_responses")
    fallback = read_input(spark, data_dir, "roster_fallback")
    return roster.headcounts(roster.read_rosters(raw_responses, fallback))
