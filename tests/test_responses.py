"""Test the JSON parsing jobs against a row-by-row Python reference implementation."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from skyledger.functions.numbers import format_decimal
from skyledger.plans import api_health, responses
from skyledger.queries.catalog import QUERIES
from tests import row_by_row
from tests.support import (
    assert_same_rows,
    make_df,
    select_columns,
    make_response,
    collect_sorted_values,
)


@pytest.mark.parametrize(
    "name, wanted",
    [
        ("parse_forecast_responses", lambda row: row["readable"]),
        ("describe_weather_codes", lambda row: row["readable"]),
        ("extract_sun_times", lambda row: row["readable"]),
        ("resolve_reading_times", lambda row: row["readable"]),
        ("response_outcomes", lambda row: True),
        ("hourly_etl_load", lambda row: row["outcome"] == "loaded"),
        ("stream_ingest_responses", lambda row: row["outcome"] == "loaded"),
    ],
)
def test_forecast_queries(spark, data_dir, name, wanted):
    result = QUERIES[name](spark, data_dir)
    expected = [
        row for row in row_by_row.get_expected_forecasts(data_dir) if wanted(row)
    ]
    assert expected
    assert_same_rows(result, select_columns(expected, *result.columns))


@pytest.mark.parametrize(
    "name, failed", [("legacy_daily_etl", False), ("legacy_failed_runs", True)]
)
def test_legacy_queries(spark, data_dir, name, failed):
    result = QUERIES[name](spark, data_dir)
    expected = [
        run
        for run in row_by_row.get_expected_legacy_runs(data_dir)
        if bool(run["cause"]) == failed
    ]
    assert expected
    assert_same_rows(result, select_columns(expected, *result.columns))


def test_roster_messages(spark, data_dir):
    result = QUERIES["roster_daily_messages"](spark, data_dir, greeting="100% hi")
    template = "{name} is currently in space flying on the {craft}! 100% hi"
    expected = [
        run | person | dict(position=position, message=template.format(**person))
        for run in row_by_row.get_expected_rosters(data_dir)
        for position, person in run["usable"].items()
    ]
    assert_same_rows(result, select_columns(expected, *result.columns))


def test_roster_headcounts(spark, data_dir):
    result = QUERIES["roster_headcounts"](spark, data_dir)
    assert_same_rows(
        result,
        select_columns(row_by_row.get_expected_rosters(data_dir), *result.columns),
    )


def test_hourly_load_can_store_corrected_utc_timestamps(spark, data_dir):
    result = QUERIES["hourly_etl_load_true_utc"](spark, data_dir)
    expected = [
        row | {"timestamp_utc": row["corrected_utc"] or row["timestamp_utc"]}
        for row in row_by_row.get_expected_forecasts(data_dir)
        if row["outcome"] == "loaded"
    ]
    assert_same_rows(result, select_columns(expected, *result.columns))


def test_reconciliation_accounts_for_every_response_and_location(spark, data_dir):
    rows_by_run = defaultdict(list)
    for row in row_by_row.get_expected_forecasts(data_dir):
        rows_by_run[row["run_at"]].append(row)
    location_count = len(row_by_row.locations(data_dir))
    expected = []
    for run_at, rows in rows_by_run.items():
        outcomes = Counter(row["outcome"] for row in rows)
        loaded_location_count = len(
            {row["city_key"] for row in rows if row["outcome"] == "loaded"}
        )
        expected.append(
            dict(
                run_at=run_at,
                responses=len(rows),
                unknown_location=outcomes["unknown_location"],
                extract_failed=outcomes["http_error"] + outcomes["bad_json"],
                transform_dropped=outcomes["bad_section"] + outcomes["bad_daily"],
                load_failed=outcomes["bad_value"],
                loaded=outcomes["loaded"],
                locations_loaded=loaded_location_count,
                locations_missed=location_count - loaded_location_count,
            )
        )
    assert_same_rows(QUERIES["run_reconciliation"](spark, data_dir), expected)


def test_missing_null_and_unknown_codes_have_distinct_descriptions(spark):
    codes = ["", '"weather_code":null', '"weather_code":4', '"weather_code":95.5']
    rows = [
        make_response(id, f'{{"current":{{{code}}}}}') for id, code in enumerate(codes)
    ]
    parsed_df = responses.parse_responses(make_df(spark, "forecast_responses", rows))
    assert collect_sorted_values(parsed_df, "response_id", "weather_description") == [
        (0, "Clear sky"),
        (1, "Unknown (None)"),
        (2, "Unknown (4)"),
        (3, "Thunderstorm with slight hail"),
    ]


def test_duplicate_json_keys_use_last_value(spark):
    body = '{"current":1,"current":{"temperature_2m":"x","temperature_2m":2}}'
    raw_df = make_df(spark, "forecast_responses", [make_response(1, body)])
    assert collect_sorted_values(
        responses.parse_responses(raw_df), "temperature", "defect"
    ) == [(2.0, None)]
    assert collect_sorted_values(
        api_health.payload_field_census(raw_df), "field", "json_type"
    ) == [
        ("current", "object"),
        ("temperature_2m", "number"),
    ]


def test_coordinates_are_formatted_as_shortest_plain_decimal(spark):
    rng = random.Random(1)
    numbers = [0.0, -0.0, 48.0, 100.0, 0.0005, 1e-7, 2e23, 1e7, 0.1 + 0.2, 2e-3]
    numbers += [round(rng.uniform(-180, 180), rng.randrange(16)) for _ in range(500)]
    df = spark.createDataFrame(enumerate(numbers), "place int, value double")
    formatted = collect_sorted_values(
        df.withColumn("text", format_decimal(col("value"))), "place", "text"
    )
    assert [text for _, text in formatted] == list(
        map(row_by_row.plain_decimal, numbers)
    )


def test_non_finite_coordinates_are_formatted_without_error(spark):
    df = spark.createDataFrame(
        [(float(x),) for x in ("nan", "inf", "-inf")], "value double"
    )
    formatted_df = df.select(format_decimal(col("value")).alias("text"))
    assert collect_sorted_values(formatted_df, "text") == ["-inf", "inf", "nan"]
