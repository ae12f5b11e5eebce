"""The legacy daily job, which polls by coordinates only, and the merge of its historical data."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from skyledger import schemas
from skyledger.functions import clock
from skyledger.functions import json_values as json
from skyledger.operators.expand import replicate_rows
from skyledger.operators.ranking import first_per_group
from skyledger.operators.skew import salted_join
from skyledger.operators.timeline import choose_block_duration, asof_join
from skyledger.plans import loading
from skyledger.plans.locations import forecast_endpoint
from skyledger.plans.responses import is_ok, with_parsed_body
from skyledger.plans.writing import with_new_ids
from skyledger.schemas import BIGINT, LEGACY_MEASURES, COORDINATE_COLUMNS, TEXT
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Store, Table
from skyledger.sources.tables import LEGACY_WEATHER, OBSERVATIONS

FAILED_RUNS = Table(
    "legacy_failed_runs",
    schemas.extend_schema(schemas.LEGACY_RESPONSES, cause=TEXT, endpoint=TEXT),
)
MERGED_ROWS = Table(
    "legacy_merged", schemas.extend_schema(schemas.LEGACY_WEATHER, id=BIGINT)
)
LEGACY_QUARANTINE = Table(
    "legacy_quarantine", schemas.extend_schema(schemas.LEGACY_WEATHER, copies=BIGINT)
)
DAILY_FEED = loading.Feed("legacy", "response_id", LEGACY_WEATHER, FAILED_RUNS)


class RunFailedError(RuntimeError):
    """Raised in strict mode when a run of the daily job has no valid response."""


def current_weather_endpoint() -> Column:
    """Build the current weather endpoint for a row's coordinates."""
    return forecast_endpoint(current_weather="true")


def classify_runs(responses: DataFrame) -> DataFrame:
    """Return each distinct run with its four measures, or its failure ``cause`` and ``endpoint``.

    Validation is stricter than in the hourly job: a value may be null, but its key is required.
    """
    paths = {name: f".current_weather.{name}" for name in LEGACY_MEASURES}
    cause = (
        when(~is_ok(), "http_error")
        .when(col("document").isNull(), "bad_json")
        .when(col("absent_values") > 0, "missing_field")
        .when(col("invalid_values") > 0, "bad_value")
    )
    has_failed = col("cause").isNotNull()
    return (
        json.with_measures(with_parsed_body(responses), paths, LEGACY_MEASURES)
        .withColumn("cause", cause)
        .withColumn("body", when(has_failed, col("body")))
        .drop("document")
        .dropDuplicates(["response_id"])
        .withColumn("endpoint", when(has_failed, current_weather_endpoint()))
    )


def failed_runs(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Return the failed runs with the endpoint to retry.

    With ``strict``, raise ``RunFailedError`` instead if any run failed.
    """
    failed = classify_runs(responses).filter("cause IS NOT NULL")
    if strict:
        first_failure = F.min(struct("response_id", "cause", "status"))
        count, run = failed.agg(F.count("*"), first_failure).collect()[0]
        if count:
            raise RunFailedError(
                f"{count} runs failed; the first is response {run.response_id} "
                f"with {run.cause} (status {run.status})"
            )
    return failed.select("response_id", "run_at", "status", "cause", "endpoint")


def run_daily_job(
    store: Store, responses: DataFrame, now: datetime, strict: bool = False
) -> loading.Load:
    """Append a row for each new successful run, timestamped in the collector's local time.

    Failed runs are stored with their cause; with ``strict`` they abort the job before any write.
    """
    responses = loading.unseen(store, DAILY_FEED, responses)
    if strict:
        failed_runs(responses, strict=True)
    loaded_at = clock.to_timestamp_ntz("run_at", clock.COLLECTOR_OFFSET)
    record = struct(*COORDINATE_COLUMNS, *LEGACY_MEASURES, loaded_at.alias("timestamp"))
    result = when(col("cause").isNull(), loading.LOADED).otherwise(loading.FAILED)
    classified = DAILY_FEED.verdicts(classify_runs(responses), result, record)
    return loading.load(store, DAILY_FEED, classified, now)


def _utc_time() -> Column:
    return clock.to_timestamp(col("timestamp"), clock.COLLECTOR_OFFSET)


def merge_history(
    store: Store, legacy: DataFrame, cities: DataFrame, now: datetime
) -> None:
    """Append legacy rows whose coordinates exactly match a configured city to the observations.

    Legacy rows have no primary key, so the pending rows are a multiset difference: each row's count
    in ``legacy`` minus the count already merged. Rows with no matching city are quarantined,
    and are merged by a later run once their city is configured.
    """
    legacy_columns = schemas.LEGACY_WEATHER.names
    merged = store.read(MERGED_ROWS).select(*legacy_columns, lit(-1).alias("copies"))
    pending = (
        legacy.select(*legacy_columns, lit(1).alias("copies"))
        .unionByName(merged)
        .groupBy(*legacy_columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    locations = first_per_group(cities, COORDINATE_COLUMNS, desc("id")).select(
        *schemas.LOCATION_FIELDS
    )
    joined = materialize(
        salted_join(
            pending,
            locations,
            COORDINATE_COLUMNS,
            legacy_columns,
            "left",
            census=legacy,
        )
    )
    missing_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in schemas.RECORD_FIELDS.items()
        if name not in joined.columns
    }
    timestamp_columns = {
        "timestamp_utc": _utc_time(),
        "created_at": clock.timestamp_ntz_lit(now),
    }
    with store.transaction():
        rows = replicate_rows(joined.filter("city_name IS NOT NULL"), "copies")
        sort_columns = ("timestamp", *COORDINATE_COLUMNS, *LEGACY_MEASURES, "copy")
        rows = with_new_ids(store, OBSERVATIONS, rows, sort_columns)
        store.append(
            OBSERVATIONS, rows.withColumns(missing_columns | timestamp_columns)
        )
        store.append(MERGED_ROWS, rows)
        store.replace(LEGACY_QUARANTINE, joined.filter("city_name IS NULL"))


def read_observations_with_source(store: Store) -> DataFrame:
    """Read the observations with a ``source`` column: 'legacy' for merged rows, else 'main'."""
    merged = store.read(MERGED_ROWS).select("id", lit("legacy").alias("source"))
    return (
        store.read(OBSERVATIONS).join(merged, "id", "left").fillna({"source": "main"})
    )


def compare_readings(
    legacy: DataFrame,
    observations: DataFrame,
    tolerance: timedelta = timedelta(hours=2),
) -> DataFrame:
    """As-of join each legacy reading to the latest hourly reading at the same coordinates."""
    readings = legacy.filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL AND timestamp IS NOT NULL"
    ).select(*COORDINATE_COLUMNS, _utc_time().alias("timestamp_utc"), "temperature")
    hourly = observations.select(
        *COORDINATE_COLUMNS,
        "timestamp_utc",
        struct("timestamp_utc", "id", "temperature").alias("match"),
    )
    timestamps = readings.select("timestamp_utc").unionByName(
        hourly.select("timestamp_utc")
    )
    block_duration = min(clock.HOUR, choose_block_duration(timestamps, "timestamp_utc"))
    joined = asof_join(
        readings,
        hourly,
        COORDINATE_COLUMNS,
        "timestamp_utc",
        tolerance,
        ["temperature"],
        block_duration,
    )
    return joined.selectExpr(
        *COORDINATE_COLUMNS,
        "timestamp_utc AS legacy_utc",
        "temperature AS legacy_temperature",
        "match.id AS hourly_id",
        "match.timestamp_utc AS hourly_utc",
        "match.temperature AS hourly_temperature",
    )
