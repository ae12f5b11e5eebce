"""Tests that incremental runs process only new data and recover records that failed to load."""

import json
from unittest.mock import patch

import pytest

from skyledger.plans import locations, measures
from skyledger.queries.catalog import QUERIES
from skyledger.schemas import DOUBLE, INT, RECORD_FIELDS
from tests import row_by_row
from tests.support import (
    assert_same_rows,
    select_columns,
    read_table,
    make_response,
)


def make_api_response(id: int, **current) -> dict:
    """Build a mock API response with the given fields in its `current` object."""
    return make_response(id, json.dumps({"current": current}))


def test_replay_reports_outcome_for_every_quarantined_response(spark, data_dir):
    default_locations = row_by_row.load_default_locations(data_dir)
    initial_rows = row_by_row.get_expected_forecasts(
        data_dir, lambda _: default_locations
    )
    replayed_rows = row_by_row.get_expected_forecasts(data_dir)
    expected = []
    for initial_row, replayed_row in zip(initial_rows, replayed_rows):
        final_row = (
            replayed_row
            if initial_row["outcome"] == "unknown_location"
            else initial_row
        )
        null_fields = (
            {} if final_row["outcome"] == "loaded" else dict.fromkeys(RECORD_FIELDS)
        )
        if initial_row["outcome"] != "loaded":
            expected.append(
                final_row | null_fields | {"first_outcome": initial_row["outcome"]}
            )
    result_df = QUERIES["replay_quarantine"](spark, data_dir)
    assert_same_rows(result_df, select_columns(expected, *result_df.columns))


def test_loaded_rows_get_optional_measures_from_source_response(spark, data_dir):
    expected = [
        row
        | dict.fromkeys(measures.OPTIONAL_MEASURES)
        | dict(source="stored", origin_id=row["id"])
        for row in read_table(data_dir, "weather_data")
    ]
    for row in row_by_row.get_expected_forecasts(data_dir):
        if row["outcome"] == "loaded":
            current = row_by_row.parse_json_object(row["body"]).get("current", {})
            for name in measures.OPTIONAL_MEASURES:
                value = row_by_row.cast_value(
                    current.get(name), int if name == "is_day" else float
                )
                row[name] = None if value is row_by_row.INVALID else value
            expected.append(row | dict(source="loaded", origin_id=row["response_id"]))
    result_df = QUERIES["extend_stored_measures"](spark, data_dir)
    assert_same_rows(result_df, select_columns(expected, *result_df.columns))
