"""Test that streaming results match batch results regardless of arrival order or failure point."""

import random
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from skyledger.plans.locations import read_locations
from skyledger.queries import sql
from skyledger.queries.catalog import QUERIES
from skyledger.schemas import INPUT_TABLES, READING_KEY, RECORD_FIELDS
from skyledger.sources.files import SharedPath
from skyledger.sources.inputs import read_input
from skyledger.sources.tables import OBSERVATIONS
from skyledger.streaming import ingest, monitors, revisions, runner, serving
from tests import row_by_row
from tests.support import (
    NOW,
    Stopped,
    ago,
    make_arrow_table,
    assert_same_rows,
    make_city,
    make_df,
    make_observation,
    select_columns,
    read_table,
    make_response,
    collect_rows,
    run_sql,
    collect_sorted_values,
)


class LandingZone:
    """A landing folder for one table's files and the streaming job that reads it."""

    def __init__(self, store, folder, table: str, job):
        self.store = store
        self.folder = folder / "landing"
        self.table = table
        self.job = job
        self.folder.mkdir()

    def deliver(self, rows: list[dict]) -> None:
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.table, rows), self.folder / filename)

    def drain(self) -> None:
        stream = runner.read_file_stream(
            self.store.spark, self.folder, INPUT_TABLES[self.table], 1
        )
        self.job(stream, self.store).awaitTermination()

    def deliver_with_stops(self, rows: list[dict]) -> None:
        """Stream shuffled rows in three files, failing once before and once just after a commit."""
        original_publish = SharedPath.publish_text

        def publish_then_fail(path, text):
            original_publish(path, text)
            raise Stopped

        random.Random(3).shuffle(rows)
        self.deliver(rows[0::3])
        self.drain()
        self.deliver(rows[1::3])
        for patch_kwargs in (dict(side_effect=Stopped), dict(new=publish_then_fail)):
            with patch.object(SharedPath, "publish_text", **patch_kwargs):
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    self.drain()
        self.deliver([])
        self.deliver(rows[2::3])
        self.drain()


@pytest.mark.parametrize(
    "job, output, name",
    [
        (
            serving.serve_latest_conditions,
            serving.CURRENT_CONDITIONS.read,
            "latest_conditions",
        ),
        (
            serving.serve_weather_analytics,
            serving.CITY_STATISTICS.read,
            "weather_analytics",
        ),
        (
            monitors.check_hourly_quality,
            lambda store: store.read(monitors.HOURLY_QUALITY),
            "hourly_quality",
        ),
        (
            monitors.track_reporting_sessions,
            monitors.SESSIONS.read,
            "reporting_sessions",
        ),
        (monitors.alert_on_fetch_errors, monitors.FETCH_ALERTS.read, "fetch_alerts"),
    ],
)
def test_stream_recovers_from_failures(store, tmp_path, awkward_dir, job, output, name):
    table = "forecast_responses" if name == "fetch_alerts" else "weather_data"
    LandingZone(store, tmp_path, table, job).deliver_with_stops(
        read_table(awkward_dir, table)
    )
    expected = run_sql(awkward_dir, sql.load(f"stream_{name}"))
    assert expected
    assert_same_rows(output(store), expected)


def _assert_one_input_row_per_reading(
    output_rows: list[dict], input_rows: list[dict]
) -> None:
    input_by_id = {row["id"]: row for row in input_rows}
    assert_same_rows(
        output_rows,
        select_columns(
            [input_by_id[row["id"]] for row in output_rows], *output_rows[0]
        ),
    )
    reading_keys = {
        tuple(row.values())
        for row in select_columns(input_rows, *READING_KEY)
        if row["timestamp_utc"]
    }
    assert sorted(
        tuple(row.values()) for row in select_columns(output_rows, *READING_KEY)
    ) == sorted(reading_keys)


def test_deduplication_recovers_from_failures(store, tmp_path, awkward_dir):
    input_rows = read_table(awkward_dir, "weather_data")
    LandingZone(
        store, tmp_path, "weather_data", ingest.dedupe_observations
    ).deliver_with_stops(input_rows)
    _assert_one_input_row_per_reading(
        collect_rows(store.read(OBSERVATIONS)), input_rows
    )
    assert_same_rows(
        store.read(ingest.UNTIMED_QUARANTINE),
        [r for r in input_rows if not r["timestamp_utc"]],
    )


def test_replay_is_deduplicated(spark, sample_dir):
    output_rows = collect_rows(QUERIES["stream_dedupe_observations"](spark, sample_dir))
    _assert_one_input_row_per_reading(
        output_rows, read_table(sample_dir, "weather_data")
    )


@pytest.mark.parametrize("files", [1, 8])
def test_replay_emits_all_rows_across_micro_batches(
    spark, store, awkward_dir, tmp_path, files
):
    df = read_input(spark, awkward_dir, "weather_data")
    df.repartition(files).write.parquet(str(tmp_path / "weather_data.parquet"))
    batch_sizes = []
    stream = runner.replay_as_stream(spark, str(tmp_path), "weather_data", batches=4)
    query = runner.start(
        stream, store, "sizes", lambda batch_df: batch_sizes.append(batch_df.count())
    )
    query.awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (4, df.count())


def test_later_successes_retract_alert_across_midnight(store, tmp_path):
    landing = LandingZone(
        store, tmp_path, "forecast_responses", monitors.alert_on_fetch_errors
    )
    landing.deliver(
        [make_response(id, status=None, requested_at=ago(hours=13)) for id in range(3)]
    )
    landing.drain()
    assert monitors.FETCH_ALERTS.read(store).count() == 3
    landing.deliver(
        [make_response(id, requested_at=ago(hours=12)) for id in range(3, 7)]
    )
    landing.drain()
    assert collect_sorted_values(monitors.FETCH_ALERTS.read(store), "window_start") == [
        ago(hours=15)
    ]


def test_late_row_merges_two_sessions(store, tmp_path):
    landing = LandingZone(
        store, tmp_path, "weather_data", monitors.track_reporting_sessions
    )
    landing.deliver(
        [
            make_observation(1, ago(hours=13)),
            make_observation(2, ago(hours=10)),
            make_observation(3),
        ]
    )
    landing.deliver([make_observation(4, ago(hours=11.5))])
    landing.drain()
    assert collect_sorted_values(
        monitors.SESSIONS.read(store), "session_start", "record_count"
    ) == [
        (ago(hours=13), 3),
        (NOW, 1),
    ]


def test_each_response_uses_city_config_as_of_its_run(spark, data_dir):
    forecasts = row_by_row.get_expected_forecasts(
        data_dir, partial(row_by_row.locations, data_dir)
    )
    expected = [
        row if row["outcome"] == "loaded" else row | dict.fromkeys(RECORD_FIELDS)
        for row in forecasts
    ]
    result = QUERIES["stream_follow_configuration"](spark, data_dir)
    assert_same_rows(result, select_columns(expected, *result.columns))


@pytest.mark.parametrize(
    "job, output, changes",
    [
        (serving.serve_latest_conditions, serving.CURRENT_CONDITIONS.log, 1),
        (serving.serve_weather_analytics, serving.CITY_STATISTICS.log, 1),
        (monitors.track_reporting_sessions, monitors.SESSIONS.log, 2),
        (monitors.alert_on_fetch_errors, monitors.FETCH_ALERTS.log, 3),
        (ingest.dedupe_observations, OBSERVATIONS, 1),
    ],
)
def test_late_row_writes_only_incremental_changes(
    store, tmp_path, job, output, changes
):
    table = (
        "forecast_responses"
        if job is monitors.alert_on_fetch_errors
        else "weather_data"
    )

    def make_row(id: int, hours_ago: int) -> dict:
        timestamp = ago(hours=hours_ago)
        city_name = f"town{id % 20}"
        failed_response = make_response(
            id, None, 500, city_key=city_name, requested_at=timestamp
        )
        return make_observation(id, timestamp, city_name) | failed_response

    landing = LandingZone(store, tmp_path, table, job)
    landing.deliver([make_row(id, 2 * (id // 60)) for id in range(2400)])
    landing.drain()
    files_before = set(store.read(output).inputFiles())
    landing.deliver([make_row(5000, 71)])
    landing.drain()
    assert store.last_written(output).count() == changes
    assert files_before < set(store.read(output).inputFiles())


def test_merge_on_read_compaction_preserves_rows(spark, store):
    table = revisions.MergeOnReadTable("cities", INPUT_TABLES["cities_config"], ["id"])
    with patch.object(revisions, "MAX_FOLDERS", 2):
        for step in range(5):
            df = make_df(
                spark,
                "cities_config",
                [make_city(step, "passing"), make_city(9, f"step {step}")],
            )
            table.exchange(store, table.read(store), df)
            assert_same_rows(table.read(store), df)
    assert store.read(table.log).count() == 2
