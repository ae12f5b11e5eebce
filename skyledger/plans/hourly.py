"""The hourly job: load landed forecast API responses, then report on the observations table."""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from skyledger import schemas
from skyledger.functions import clock
from skyledger.operators.skew import salted_join
from skyledger.plans import loading, reports, views
from skyledger.plans.extraction import land_forecasts
from skyledger.plans.locations import read_locations
from skyledger.plans.responses import classify_responses
from skyledger.plans.writing import append_to_log
from skyledger.schemas import TIMESTAMP, TEXT, columns
from skyledger.sources.http import FetchPolicy, Transport
from skyledger.sources.inputs import read_input
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Store, Table
from skyledger.sources.tables import LANDED_FORECASTS, OBSERVATIONS

RESPONSE_QUARANTINE = Table(
    "response_quarantine",
    schemas.extend_schema(schemas.FORECAST_RESPONSES, stage=TEXT, outcome=TEXT),
    dated_by="run_at",
)
RUN_SUMMARIES = Table(
    "run_summaries",
    columns(
        run_at=TIMESTAMP,
        **loading.COUNTS,
        **reports.SUMMARY_FIELDS,
        etl_timestamp_local=TEXT,
    ),
)
QUALITY_REPORTS = Table(
    "quality_reports", columns(run_at=TIMESTAMP, **reports.QUALITY_FIELDS)
)
FORECASTS = loading.Feed("forecasts", "response_id", OBSERVATIONS, RESPONSE_QUARANTINE)

_LOADED_RESPONSES_MARK = "forecast_responses.loaded"


@dataclass(frozen=True)
class ReplayResult:
    """The load result of a quarantine replay and the number of responses still quarantined."""

    load: loading.Load
    remaining: int

    def __str__(self) -> str:
        return f"{self.load.counts.loaded_records} responses loaded, {self.remaining} in quarantine"


def run_hourly_job(
    store: Store, inputs: str, now: datetime, correct_zones: bool = False
) -> loading.Load:
    """Load an input directory's responses for its locations and save the run reports."""
    responses = read_input(store.spark, inputs, "forecast_responses")
    with store.transaction():
        locations = read_locations(store.spark, inputs)
        load_result = load_responses(
            store, responses, locations, now, correct_zones, retry=True
        )
        save_reports(store, load_result.counts, now)
    return load_result


def poll_and_load(
    store: Store,
    transport: Transport,
    policy: FetchPolicy,
    now: datetime,
    correct_zones: bool = False,
) -> loading.Load:
    """Poll the API for the store's configured cities, load the responses and save the reports.

    Responses are committed before loading, so a rerun in the same hour skips the API calls and
    a later run can load them if this one fails.
    """
    run_at = clock.as_utc(now).replace(minute=0, second=0, microsecond=0)
    locations = read_locations(store.spark, str(store.path))
    day_partition = store.read(LANDED_FORECASTS, [run_at.date().isoformat()])
    if day_partition.filter(col("run_at") == clock.timestamp_lit(run_at)).isEmpty():
        land_forecasts(store, locations, transport, run_at, policy)
    with store.transaction():
        responses = store.appended_since(
            LANDED_FORECASTS, store.marks.get(_LOADED_RESPONSES_MARK)
        )
        if responses is None:
            responses = store.read(LANDED_FORECASTS)
        load_result = load_responses(
            store, responses, locations, now, correct_zones, retry=True
        )
        store.marks[_LOADED_RESPONSES_MARK] = store.bookmark(LANDED_FORECASTS)
        save_reports(store, load_result.counts, now)
    return load_result


def load_responses(
    store: Store,
    responses: DataFrame,
    locations: DataFrame,
    now: datetime,
    correct_zones: bool = False,
    retry: bool = False,
) -> loading.Load:
    """Append an observation for each new valid response and quarantine the invalid ones.

    The API returns the city's local time, which by default is stored as if it were UTC to match
    historical data. ``correct_zones`` converts it to UTC where the time zone is known. With
    ``retry``, quarantined responses whose location is now configured are also reprocessed.
    """
    with store.transaction():
        pending = loading.unseen(store, FORECASTS, responses)
        if (
            retry
            and (released := _release_from_quarantine(store, locations)) is not None
        ):
            pending = pending.select(*released.columns).unionByName(released)
        return _load_responses(store, pending, locations, now, correct_zones)


def replay_quarantine(
    store: Store, locations: DataFrame, now: datetime, correct_zones: bool = False
) -> ReplayResult:
    """Reprocess quarantined responses whose previously unknown location is now configured.

    Loaded responses are removed from quarantine; the rest remain with their current outcome.
    """
    with store.transaction():
        released = _release_from_quarantine(store, locations)
        if released is None:
            empty_df = loading.loaded_rows(store, FORECASTS).limit(0)
            load_result = loading.Load(loading.LoadCounts(0, 0, 0, 0), empty_df)
        else:
            load_result = _load_responses(
                store, released, locations, now, correct_zones
            )
    return ReplayResult(load_result, store.read(RESPONSE_QUARANTINE).count())


def _release_from_quarantine(store: Store, locations: DataFrame) -> DataFrame | None:
    """Release responses whose location is now configured and return those not yet loaded."""
    if not store.has(RESPONSE_QUARANTINE):
        return None
    candidates = store.read(RESPONSE_QUARANTINE).filter("outcome = 'unknown_location'")
    candidate_keys = candidates.select("response_id", "run_at", "city_key")
    configured_keys = locations.select("city_key")
    matched_keys = materialize(
        salted_join(candidate_keys, configured_keys, ["city_key"], ["response_id"])
    )
    if not (days := RESPONSE_QUARANTINE.days_of(matched_keys)):
        return None
    quarantined = store.read(RESPONSE_QUARANTINE, days)
    store.replace(
        RESPONSE_QUARANTINE,
        quarantined.join(matched_keys, "response_id", "left_anti"),
        days,
    )
    pending_keys = matched_keys.join(
        loading.loaded_ids(store, FORECASTS, days), "response_id", "left_anti"
    )
    released = quarantined.join(pending_keys, "response_id", "left_semi")
    return materialize(released.select(*schemas.FORECAST_RESPONSES.names))


def _load_responses(
    store: Store,
    responses: DataFrame,
    locations: DataFrame,
    now: datetime,
    correct_zones: bool,
) -> loading.Load:
    added_columns = store.added_columns(OBSERVATIONS)
    field_exprs = {
        name: col(name) for name in (*schemas.RECORD_FIELDS, *added_columns)
    } | {
        "visibility": lit(None).cast(schemas.DOUBLE),
        "timestamp": clock.to_timestamp_ntz("timestamp_utc"),
        "created_at": clock.timestamp_ntz_lit(now),
    }
    if correct_zones:
        field_exprs["timestamp_utc"] = coalesce("corrected_utc", "timestamp_utc")
    record = struct(*(expr.alias(name) for name, expr in field_exprs.items()))
    load_status = (
        when(col("outcome") == "loaded", loading.LOADED)
        .when(col("stage") == "load", loading.FAILED)
        .otherwise(loading.DROPPED)
    )
    classified = FORECASTS.verdicts(
        classify_responses(responses, locations, added_columns), load_status, record
    )
    return loading.load(store, FORECASTS, classified, now)


def save_reports(
    store: Store,
    counts: loading.LoadCounts,
    now: datetime,
    local_offset: timedelta = clock.COLLECTOR_OFFSET,
) -> None:
    """Save the run summary and data quality report. Failed checks do not fail the job.

    The reports read the last day and each city's saved latest row, avoiding a full table scan.
    """
    observations = store.read(OBSERVATIONS)
    local_time = clock.as_utc(now).astimezone(timezone(local_offset))
    run_metadata = {
        "run_at": clock.timestamp_lit(now),
        "etl_timestamp_local": lit(local_time.isoformat()),
    }
    with store.transaction():
        summary = reports.weather_summary(
            observations, now, views.save_latest_rows(store)
        )
        append_to_log(
            store,
            RUN_SUMMARIES,
            summary.withColumns(run_metadata | counts.as_columns()),
        )
        quality = reports.quality_report(observations, now)
        append_to_log(store, QUALITY_REPORTS, quality.withColumns(run_metadata))


def last_run_report(store: Store) -> DataFrame:
    """Return the counts, summary and quality score of this store instance's last run as one row."""
    summary = store.last_written(RUN_SUMMARIES)
    quality = store.last_written(QUALITY_REPORTS)
    quality_columns = (
        "future_records",
        "extreme_temperatures",
        "overall_score",
        "all_passed",
    )
    return summary.join(quality.select("run_at", *quality_columns), "run_at").select(
        "loaded_records",
        "failed_records",
        "total_records",
        "total_cities",
        "min_temperature",
        "max_temperature",
        "avg_temperature",
        "avg_humidity",
        "avg_pressure",
        "total_records_24h",
        *quality_columns,
    )


def validate_responses(
    store: Store, responses: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return each response's outcome and quarantine invalid responses without loading any."""
    classified = classify_responses(responses, locations).select(
        *RESPONSE_QUARANTINE.schema.names
    )
    classified = materialize(classified)
    loading.quarantine_once(store, FORECASTS, classified.filter("outcome != 'loaded'"))
    return classified.select("response_id", "run_at", "city_key", "stage", "outcome")
