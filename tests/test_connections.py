"""Tests for the HTTP and JDBC connections. Responses and URLs are mocked; no ports are opened."""

import io
import urllib.error
from collections import Counter
from functools import partial
from unittest.mock import patch

import pytest

from skyledger.plans import (
    cities,
    extraction,
    hourly,
    legacy,
    roster,
)
from skyledger.plans.locations import read_default_cities, resolve_locations
from skyledger.sources.http import FetchPolicy, HttpTransport, fetch
from skyledger.sources.tables import CITIES, LANDED_FORECASTS, OBSERVATIONS
from tests.support import (
    NOW,
    Stopped,
    ago,
    make_city,
    make_df,
    make_response,
    collect_sorted_values,
)

FAST_RETRY_POLICY = FetchPolicy(tasks=2, attempts=2, backoff_seconds=0)


def test_polling_retries_and_skips_only_failed_locations(spark, store):
    calls = Counter()

    def transport(endpoint: str) -> tuple[int, str]:
        calls[endpoint] += 1
        if "latitude=1.0&" in endpoint:
            raise TimeoutError("no answer")
        if "latitude=2.0&" in endpoint:
            return 404, "unknown"
        if "latitude=3.0&" in endpoint and calls[endpoint] == 1:
            return 429, "slow down"
        return 200, '{"current":{"temperature_2m":4.5}}'

    city_rows = [make_city(id, f"Town {id}", latitude=float(id)) for id in range(1, 5)]
    store.append(CITIES, make_df(spark, "cities_config", city_rows))
    for now in (ago(minutes=-5), ago(minutes=-10)):
        hourly.poll_and_load(store, transport, FAST_RETRY_POLICY, now)

    landed_df = store.read(LANDED_FORECASTS)
    assert collect_sorted_values(landed_df, "response_id", "run_at") == [
        (id, NOW) for id in range(1, 7)
    ]
    assert collect_sorted_values(landed_df, "city_key", "status", "error") == [
        *[("town_1", None, "TimeoutError: no answer")] * 2,
        ("town_2", 404, None),
        ("town_3", 200, None),
        ("town_3", 429, None),
        ("town_4", 200, None),
    ]
    assert collect_sorted_values(store.read(OBSERVATIONS), "city_name") == [
        "Town 3",
        "Town 4",
    ]


def test_next_poll_loads_responses_from_interrupted_run(spark, store):
    store.append(CITIES, make_df(spark, "cities_config", [make_city(1)]))
    poll = partial(
        hourly.poll_and_load, store, lambda endpoint: (200, "{}"), FAST_RETRY_POLICY
    )
    poll(ago(hours=26))
    with patch.object(hourly, "save_reports", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        poll(ago(hours=25))
    assert poll(NOW).counts.loaded_records == 2
    assert collect_sorted_values(store.read(OBSERVATIONS), "timestamp_utc") == [
        ago(hours=26),
        ago(hours=25),
        NOW,
    ]


def test_requests_are_rate_limited(spark):
    requests_df = spark.createDataFrame(
        [(str(i),) for i in range(5)], "endpoint string"
    )
    policy = FetchPolicy(tasks=1, threads=1, calls_per_second=10)
    request_times = collect_sorted_values(
        fetch(requests_df, lambda endpoint: (200, endpoint), policy), "requested_at"
    )
    assert (request_times[-1] - request_times[0]).total_seconds() >= 0.39


def test_daily_jobs_process_fetched_responses(spark, store):
    def transport(endpoint: str) -> tuple[int, str]:
        weather = '"temperature":1,"windspeed":2,"winddirection":3,"weathercode":4'
        if endpoint == "/v1/forecast?latitude=50.0&longitude=10.0&current_weather=true":
            return 200, f'{{"current_weather":{{{weather}}}}}'
        return 200, '{"number":0,"people":[]}'

    coordinates_df = make_df(spark, "legacy_weather", [make_city(1), make_city(2), {}])
    responses_df = extraction.land_current_weather(
        store, coordinates_df, transport, NOW, FAST_RETRY_POLICY
    )
    assert (
        legacy.run_daily_job(
            store, responses_df, NOW, strict=True
        ).counts.loaded_records
        == 1
    )
    responses_df = extraction.land_roster(store, transport, NOW, FAST_RETRY_POLICY)
    rosters_df = roster.read_rosters(
        responses_df, make_df(spark, "roster_fallback", [])
    )
    assert collect_sorted_values(rosters_df, "number_of_people", "used_fallback") == [
        (0, False)
    ]


def test_transport_returns_http_errors_and_url_encodes_timezones():
    http_error = urllib.error.HTTPError(
        "", 400, "Bad Request", {}, io.BytesIO("né".encode())
    )
    with patch("urllib.request.urlopen", side_effect=http_error) as urlopen:
        response = HttpTransport("https://weather.example/", 5)(
            "/v1?a=b,c&timezone=Etc/GMT+1 #"
        )
    assert response == (400, "né")
    url = "https://weather.example/v1?a=b,c&timezone=Etc/GMT%2B1%20%23"
    urlopen.assert_called_once_with(url, timeout=5)


def test_extract_saves_raw_payloads_idempotently(spark, store):
    locations_df = resolve_locations(
        make_df(spark, "cities_config", [make_city(1), make_city(2, "Farby")]), None
    )
    responses_df = make_df(
        spark,
        "forecast_responses",
        [make_response(1, status=500), make_response(2, " { } ")],
    )
    for _ in range(2):
        extraction.extract(store, responses_df, locations_df)
    payloads = collect_sorted_values(
        store.read(extraction.PAYLOADS), "city_name", "timezone", "body"
    )
    assert payloads == [("Aldby", "Europe/Berlin", " { } ")]
