"""Tests for the load jobs: output, failure recovery and idempotency."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.plans import cities, hourly, legacy, locations, roster, views
from skyledger.queries import sql
from skyledger.queries.catalog import QUERIES
from skyledger.queries.support import create_scratch_store
from skyledger.sources.inputs import read_input
from skyledger.sources.tables import CITIES, LEGACY_WEATHER, OBSERVATIONS
from tests import row_by_row
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    make_city,
    make_df,
    make_observation,
    select_columns,
    read_table,
    make_response,
    collect_rows,
    run_sql,
    stopped_before_publishing,
    collect_sorted_values,
    write_tables,
)

# The response bodies in this file are synthetic test data.
API_RESPONSES = [
    make_response(10),
    make_response(10),
    make_response(11, '{"current":{"temperature_2m":"warm"}}'),
    make_response(12, "<html>"),
    make_response(13, city_key="nowhere"),
    make_response(14, '{"current":{"temperature_2m":61}}'),
]


@pytest.fixture
def inputs(tmp_path) -> str:
    tables = dict(
        cities_config=[make_city(1)], default_cities=[make_city(0, "Spare Town")]
    )
    return write_tables(tmp_path / "inputs", forecast_responses=API_RESPONSES, **tables)


def test_deleted_rows_are_not_reloaded(spark, store, inputs):
    hourly.run_hourly_job(store, inputs, NOW)
    store.replace(OBSERVATIONS, make_df(spark, "weather_data", []))
    hourly.run_hourly_job(store, inputs, NOW)
    assert store.read(OBSERVATIONS).isEmpty()


def test_etl_report_reflects_table_after_load(spark, data_dir, tmp_path):
    forecasts = row_by_row.get_expected_forecasts(data_dir)
    rows_with_ids = [row | {"id": 10**9 + row["response_id"]} for row in forecasts]
    loaded_rows = [row for row in rows_with_ids if row["outcome"] == "loaded"]
    failed_count = sum(row["outcome"] == "bad_value" for row in forecasts)
    post_load_dir = write_tables(
        tmp_path, weather_data=read_table(data_dir, "weather_data") + loaded_rows
    )
    [quality] = run_sql(post_load_dir, sql.load("quality_report"))
    [summary] = run_sql(post_load_dir, sql.load("weather_summary"))
    counts = dict(loaded_records=len(loaded_rows), failed_records=failed_count)
    expected = (
        quality | summary | counts | {"total_records": len(loaded_rows) + failed_count}
    )
    result_df = QUERIES["hourly_etl_report"](spark, data_dir)
    assert_same_rows(result_df, select_columns([expected], *result_df.columns))


def _corrupt_parquet_pages(path: Path) -> None:
    content = path.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    path.write_bytes(
        content[:4]
        + b"\xff" * (len(content) - footer_size - 4)
        + content[-footer_size:]
    )


# Simulated failure modes for the config file.
FILE_CORRUPTIONS = {
    "absent": Path.unlink,
    "no_parquet": lambda path: path.write_text("not a table"),
    "bad_pages": _corrupt_parquet_pages,
    "other_table": lambda path: pq.write_table(
        pq.read_table(path).drop(["timezone"]), path
    ),
    "none_active": lambda path: write_tables(
        path.parent, cities_config=[make_city(1, is_active=None)]
    ),
}


@pytest.mark.parametrize("damage", FILE_CORRUPTIONS)
def test_unusable_config_falls_back_to_defaults(spark, inputs, caplog, damage):
    FILE_CORRUPTIONS[damage](Path(inputs) / "cities_config.parquet")
    locations_df = locations.read_locations(spark, inputs)
    assert collect_sorted_values(locations_df, "city_key", "is_default") == [
        ("spare_town", True)
    ]
    assert "default cities" in caplog.text


def test_missing_config_falls_back_to_built_in_cities(spark, tmp_path):
    keys = collect_sorted_values(
        locations.read_locations(spark, str(tmp_path)), "city_key"
    )
    assert keys == ["london", "new_york", "paris", "sydney", "tokyo"]


def test_staged_records_are_cast_and_assigned_unique_ids(spark, data_dir):
    appended_rows = collect_rows(QUERIES["load_staged_records"](spark, data_dir))
    new_ids = {row.pop("id") for row in appended_rows}
    assert_same_rows(appended_rows, run_sql(data_dir, sql.load("valid_records")))
    existing_ids = {row["id"] for row in read_table(data_dir, "weather_data")}
    assert len(new_ids - existing_ids) == len(appended_rows)


def test_daily_job_creates_table_and_reports_failed_runs(spark, store):
    body = json.dumps({"current_weather": dict.fromkeys(row_by_row.LEGACY_FIELDS, 2)})
    coordinates = dict(latitude=1.0, longitude=2.0)
    responses = [
        make_response(1, body, **coordinates),
        make_response(2, body, 503, **coordinates),
    ]
    landed_df = make_df(spark, "legacy_responses", responses)
    with pytest.raises(
        legacy.RunFailedError, match=r"response 2 with http_error \(status 503\)"
    ):
        legacy.run_daily_job(store, landed_df, NOW, strict=True)
    assert not store.has(LEGACY_WEATHER)
    for _ in range(2):
        legacy.run_daily_job(store, landed_df, NOW)
    stored_df = store.read(LEGACY_WEATHER)
    assert collect_sorted_values(stored_df, "weathercode", "timestamp") == [
        (2, ago(hours=-5.5))
    ]
    assert collect_sorted_values(
        store.read(legacy.FAILED_RUNS), "response_id", "cause"
    ) == [(2, "http_error")]


def test_repeated_legacy_merge_inserts_only_new_rows(spark, store):
    matched_row = dict(latitude=50.0, longitude=10.0, timestamp=NOW)
    unmatched_row = dict(latitude=1.0, longitude=1.0)

    def merge(rows: list[dict], city_rows: list[dict]) -> list:
        history_df = make_df(spark, "legacy_weather", rows)
        legacy.merge_history(
            store, history_df, make_df(spark, "cities_config", city_rows), NOW
        )
        return collect_sorted_values(store.read(OBSERVATIONS), "id", "city_name")

    assert merge([matched_row, matched_row, unmatched_row], [make_city(1)]) == [
        (1, "Aldby"),
        (2, "Aldby"),
    ]
    assert merge([matched_row, matched_row, unmatched_row], [make_city(1)]) == [
        (1, "Aldby"),
        (2, "Aldby"),
    ]
    assert collect_sorted_values(
        store.read(legacy.LEGACY_QUARANTINE), "latitude", "copies"
    ) == [(1.0, 1)]
    merged_rows = merge(
        [matched_row] * 3 + [unmatched_row],
        [make_city(1), make_city(2, "Farby", **unmatched_row)],
    )
    assert merged_rows[2:] == [(3, "Farby"), (4, "Aldby")]
    assert store.read(legacy.LEGACY_QUARANTINE).isEmpty()


def test_roster_job_publishes_empty_runs_and_skipped_elements(spark, store):
    rosters = [[], [{"name": "Solo"}, {"name": "Ada", "craft": "Ring"}]]
    responses = [
        make_response(id, json.dumps({"number": 9, "people": people}))
        for id, people in enumerate(rosters)
    ]
    for _ in range(2):
        landed_df = make_df(spark, "roster_responses", responses)
        roster.run_roster_job(store, landed_df, make_df(spark, "roster_fallback", []))
    assert collect_sorted_values(
        store.read(roster.RUNS), "number_of_people", "listed"
    ) == [(9, 0), (9, 2)]
    assert collect_sorted_values(store.read(roster.SKIPPED), "position", "element") == [
        (1, '{"name":"Solo"}')
    ]
    assert collect_sorted_values(
        store.read(roster.MESSAGES), "position", "message"
    ) == [(2, "Ada is currently in space flying on the Ring! Hello! :)")]


def test_roster_job_handles_large_fallback_roster(spark, store):
    fallback_df = spark.range(20_000).selectExpr(
        "-3 * id AS seat", "'Ring' AS craft", "string(id) AS name"
    )
    roster.run_roster_job(
        store,
        make_df(spark, "roster_responses", [make_response(1, status=500)]),
        fallback_df,
    )
    assert collect_sorted_values(
        store.read(roster.RUNS), "number_of_people", "listed"
    ) == [(20_000, 20_000)]
    messages = collect_sorted_values(store.read(roster.MESSAGES), "position", "name")
    assert messages == [
        (position, str(20_000 - position)) for position in range(1, 20_001)
    ]


def test_initialize_store_is_idempotent(spark, store):
    defaults_df = locations.read_default_cities(spark)
    assert cities.initialize_store(store, defaults_df, NOW).count() == 5
    version = store.version
    assert cities.initialize_store(store, defaults_df, ago(days=-1)).isEmpty()
    assert store.version == version
    assert collect_sorted_values(store.read(CITIES), "id") == [1, 2, 3, 4, 5]
    assert spark.table("latest_weather_by_city").isEmpty()
    assert spark.table("weather_analytics").isEmpty()


def test_empty_store_is_seeded_with_default_cities(spark, tmp_path):
    input_dir = write_tables(tmp_path, default_cities=[make_city(0, "Spare Town")])
    cities_df = QUERIES["initialize_store"](spark, input_dir)
    assert collect_sorted_values(cities_df, "stored_id", "city_name", "is_active") == [
        (None, "Spare Town", True)
    ]


def test_add_cities_is_idempotent(spark, data_dir):
    store = create_scratch_store(spark, data_dir, CITIES)
    additions_df = read_input(spark, data_dir, "city_additions")
    outcomes = collect_rows(cities.add_cities(store, additions_df, NOW))
    new_ids = [id for row in outcomes if (id := row.pop("id")) is not None]
    assert_same_rows(outcomes, run_sql(data_dir, sql.load("addition_outcomes")))
    assert (
        len(set(new_ids)) == sum(row["outcome"] == "inserted" for row in outcomes) > 0
    )

    assert "inserted" not in collect_sorted_values(
        cities.add_cities(store, additions_df, NOW), "outcome"
    )
    existing_ids = [row["id"] for row in read_table(data_dir, "cities_config")]
    assert collect_sorted_values(store.read(CITIES), "id") == sorted(
        {*existing_ids, *new_ids}
    )


def test_cities_default_to_active_when_column_is_missing(spark, store):
    additions_df = make_df(
        spark, "city_additions", [make_city(0, addition_id=1, is_active=None)]
    )
    assert collect_sorted_values(
        cities.add_cities(store, additions_df.drop("is_active"), NOW), "is_active"
    ) == [True]


def test_each_batch_is_merged_into_totals_exactly_once(spark, store):
    rows = [
        make_observation(id, temperature=float(id), humidity=id % 2 or None)
        for id in range(6)
    ]
    first_df, second_df = (
        make_df(spark, "weather_data", batch_rows)
        for batch_rows in (rows[:1], rows[1:])
    )
    views.merge_into_totals(store, first_df, 1)
    with stopped_before_publishing():
        views.merge_into_totals(store, second_df, 2)
    for batch_df, batch_id in ((second_df, 2), (second_df, 2), (first_df, 1)):
        views.merge_into_totals(store, batch_df, batch_id)
    analytics_df = views.analytics_from_totals(store.read(views.CITY_TOTALS))
    assert_same_rows(analytics_df, views.weather_analytics(first_df.union(second_df)))
