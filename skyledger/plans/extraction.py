"""The extract step: call the APIs and land their responses, or replay previously landed ones."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, desc, lit, when, zeroifnull

from skyledger.functions import clock
from skyledger.functions.weather import is_plausible
from skyledger.operators.expand import cross_join_times
from skyledger.operators.ranking import first_per_group
from skyledger.plans.legacy import current_weather_endpoint
from skyledger.plans.locations import forecast_requests
from skyledger.plans.responses import with_parsed_body
from skyledger.plans.writing import upsert, with_new_ids
from skyledger.schemas import (
    BIGINT,
    TIMESTAMP,
    LOCATION_FIELDS,
    COORDINATE_COLUMNS,
    TEXT,
    columns,
)
from skyledger.sources.http import FetchPolicy, Transport, fetch
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Store, Table
from skyledger.sources.tables import LANDED_FORECASTS, LANDED_LEGACY, LANDED_ROSTERS

PAYLOADS = Table(
    "fetched_payloads",
    columns(
        run_at=TIMESTAMP,
        city_key=TEXT,
        response_id=BIGINT,
        **LOCATION_FIELDS,
        body=TEXT
    ),
    dated_by="run_at",
)

_POLL_KEY = ["run_at", "city_key"]


def land_responses(
    store: Store,
    table: Table,
    requests: DataFrame,
    transport: Transport,
    run_at: datetime,
    policy: FetchPolicy,
) -> DataFrame:
    """Send ``requests`` and append every attempt to ``table`` with a new ``response_id``.

    Responses are materialized first so that downstream steps and their retries never call the
    API again. Returns the landed rows.
    """
    responses = materialize(fetch(requests, transport, policy))
    with store.transaction():
        sort_columns = (*requests.columns, "attempt")
        landed = with_new_ids(store, table, responses, sort_columns, "response_id")
        landed = landed.withColumn("run_at", clock.timestamp_lit(run_at)).select(
            *table.schema.names
        )
        store.append(table, landed)
    return landed


def land_forecasts(
    store: Store,
    locations: DataFrame,
    transport: Transport,
    run_at: datetime,
    policy: FetchPolicy,
) -> DataFrame:
    """Fetch and land the forecast for every location for the hourly job."""
    return land_responses(
        store, LANDED_FORECASTS, forecast_requests(locations), transport, run_at, policy
    )


def land_current_weather(
    store: Store,
    points: DataFrame,
    transport: Transport,
    run_at: datetime,
    policy: FetchPolicy,
) -> DataFrame:
    """Fetch and land the current weather by coordinates for the legacy daily job."""
    coordinates = (
        points.filter(is_plausible(*COORDINATE_COLUMNS))
        .select(*COORDINATE_COLUMNS)
        .distinct()
    )
    requests = coordinates.withColumn("endpoint", current_weather_endpoint())
    return land_responses(store, LANDED_LEGACY, requests, transport, run_at, policy)


def land_roster(
    store: Store, transport: Transport, run_at: datetime, policy: FetchPolicy
) -> DataFrame:
    """Fetch and land the roster of people in space. ``transport`` must target the full URL."""
    request = store.spark.range(1, numPartitions=1).select(lit("").alias("endpoint"))
    return land_responses(store, LANDED_ROSTERS, request, transport, run_at, policy)


def extract(store: Store, responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the ``result`` for each location and run: 'fetched', 'skipped' or 'no_response'.

    ``responses`` may be recorded or come directly from ``land_forecasts``. The latest attempt
    determines the result. Fetched bodies are upserted unchanged with their location fields.
    """
    attempt_counts = responses.groupBy(*_POLL_KEY).agg(
        count_distinct("response_id").alias("attempts")
    )
    latest_attempts = first_per_group(
        responses, _POLL_KEY, desc("requested_at"), desc("response_id")
    )
    expected_polls = cross_join_times(
        locations, "city_key", responses.select("run_at").distinct()
    )
    result = (
        when(col("attempts").isNull(), "no_response")
        .when(col("document").isNotNull(), "fetched")
        .otherwise("skipped")
    )
    output_columns = (*_POLL_KEY, "attempts", "response_id", "status", "result")
    results = materialize(
        with_parsed_body(
            expected_polls.join(attempt_counts, _POLL_KEY, "left").join(
                latest_attempts, _POLL_KEY, "left"
            )
        )
        .withColumns({"result": result, "attempts": zeroifnull("attempts")})
        .select(*output_columns, *LOCATION_FIELDS, "body")
    )
    upsert(store, PAYLOADS, results.filter("result = 'fetched'"), _POLL_KEY)
    return results.select(*output_columns)
