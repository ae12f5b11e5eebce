"""Tests that maintenance jobs are atomic, idempotent and rewrite only affected date partitions."""

from datetime import timedelta
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from skyledger.plans import maintenance, trends
from skyledger.queries import sql
from skyledger.queries.support import create_scratch_store
from skyledger.schemas import WEATHER_DATA
from skyledger.sources.inputs import read_input
from skyledger.sources.tables import OBSERVATIONS
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    make_df,
    make_observation,
    select_columns,
    get_query_plan,
    read_table,
    run_sql,
    stopped_before_publishing,
    collect_sorted_values,
)

# Each job is paired with a SQL query for the full expected table after it runs.
JOBS = {
    "backfill": (maintenance.backfill_utc, sql.load("maintained_rows")),
    "dedupe": (
        maintenance.deduplicate,
        f"FROM ({sql.load('observations')}) "
        f"SEMI JOIN ({sql.load('dedupe_observations')}) USING (id)",
    ),
    "retention": (
        lambda store: maintenance.apply_retention(store, NOW),
        sql.load("retention_cleanup"),
    ),
    "nightly": (
        lambda store: maintenance.nightly_maintenance(store, NOW),
        f"FROM ({sql.load('maintained_rows')}) WHERE fate = 'kept'",
    ),
    "cluster": (maintenance.cluster_observations, sql.load("observations")),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_is_atomic_and_idempotent(spark, store, awkward_dir, name):
    job, expected_sql = JOBS[name]
    store.append(OBSERVATIONS, read_input(spark, awkward_dir, "weather_data"))
    with stopped_before_publishing():
        job(store)
    assert_same_rows(store.read(OBSERVATIONS), read_table(awkward_dir, "weather_data"))
    expected = select_columns(run_sql(awkward_dir, expected_sql), *WEATHER_DATA.names)
    for _ in range(2):
        job(store)
        assert_same_rows(store.read(OBSERVATIONS), expected)


@pytest.mark.parametrize("name", ["backfill", "dedupe", "retention", "nightly"])
def test_unaffected_partition_is_not_rewritten(spark, store, name):
    rows = [
        make_observation(1, ago(days=5)),
        make_observation(2, ago(days=40)),
        make_observation(3),
    ]
    rows += [make_observation(4), make_observation(5, None, timestamp=NOW)]
    store.append(OBSERVATIONS, make_df(spark, "weather_data", rows))
    original_files = store.read(OBSERVATIONS, ["2024-04-03"]).inputFiles()
    JOBS[name][0](store)
    assert store.version == 2
    assert store.read(OBSERVATIONS, ["2024-04-03"]).inputFiles() == original_files


@pytest.mark.parametrize("name", ["dedupe", "nightly"])
def test_rewrite_shuffles_full_rows_once(spark, store, name):
    store.append(
        OBSERVATIONS,
        make_df(spark, "weather_data", [make_observation(1), make_observation(2)]),
    )
    original_write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as write_spy:
        JOBS[name][0](store)
    rewritten_df = write_spy.call_args.args[0]._df
    assert set(WEATHER_DATA.names) < set(rewritten_df.columns)
    assert get_query_plan(rewritten_df).count(") Exchange") == 1
    assert collect_sorted_values(store.read(OBSERVATIONS), "id") == [2]


@pytest.mark.parametrize("name", ["dedupe", "nightly"])
def test_large_skewed_rewrite_is_split_across_tasks(spark, store, monkeypatch, name):
    monkeypatch.setattr(maintenance, "_ROWS_PER_TASK", 10)
    rows = [make_observation(id, ago(minutes=min(id, 80))) for id in range(120)]
    store.append(OBSERVATIONS, make_df(spark, "weather_data", rows))
    JOBS[name][0](store)
    assert collect_sorted_values(store.read(OBSERVATIONS), "id") == [*range(80), 119]
    assert len(store.read(OBSERVATIONS).inputFiles()) == 12


def test_nightly_job_sizes_rewrite_without_count_scan(spark, store):
    retained = [
        make_observation(1, ago(days=5)),
        make_observation(2, None, timestamp=ago(days=5)),
    ]
    expired = [
        make_observation(3, ago(days=40)),
        make_observation(4, None, timestamp=ago(days=40)),
    ]
    duplicates = [
        make_observation(5),
        make_observation(5),
        make_observation(6, NOW, None),
        make_observation(7, NOW, None),
    ]
    observations_df = make_df(
        spark,
        "weather_data",
        [*retained, *expired, *duplicates, make_observation(8, None)],
    )
    store.append(OBSERVATIONS, observations_df)
    with (
        patch.object(
            type(observations_df),
            "count",
            side_effect=AssertionError("counted by a scan"),
        ),
        patch.object(
            maintenance, "_last_copies", wraps=maintenance._last_copies
        ) as dedupe_spy,
    ):
        maintenance.nightly_maintenance(store, NOW)
    input_df, row_count, max_rows_per_key = dedupe_spy.call_args.args
    assert (input_df.count(), row_count, max_rows_per_key) == (6, 6, 2)
    assert collect_sorted_values(store.read(OBSERVATIONS), "id") == [1, 2, 5, 7, 8]


def test_backfilled_duplicate_is_removed_when_superseding_row_expires(spark, store):
    rows = [
        make_observation(1, None, timestamp=ago(hours=-5.5)),
        make_observation(2, timestamp=ago(days=40)),
    ]
    store.append(OBSERVATIONS, make_df(spark, "weather_data", rows))
    report_df = maintenance.nightly_maintenance(store, NOW)
    assert collect_sorted_values(
        report_df, "duplicates_removed", "expired", "rows_after"
    ) == [(1, 1, 0)]
    assert store.read(OBSERVATIONS).isEmpty()


def test_retention_uses_local_timestamp_and_returns_deleted_count(spark, store):
    rows = [
        make_observation(1, ago(days=9)),
        make_observation(2, NOW, timestamp=ago(days=7, microseconds=1)),
        make_observation(3, ago(days=7)),
        make_observation(4, ago(days=20), timestamp=None),
    ]
    store.append(OBSERVATIONS, make_df(spark, "weather_data", rows))
    assert maintenance.apply_retention(store, NOW, days_to_keep=7) == 2
    assert maintenance.apply_retention(store, NOW, days_to_keep=7) == 0
    assert collect_sorted_values(store.read(OBSERVATIONS), "id") == [3, 4]
    with pytest.raises(ValueError):
        maintenance.apply_retention(store, NOW, days_to_keep=-1)


def test_backfill_offset_is_configurable(spark, store):
    store.append(
        OBSERVATIONS,
        make_df(spark, "weather_data", [make_observation(1, None, timestamp=NOW)]),
    )
    backfilled_df = maintenance.backfill_utc(store, timedelta(hours=-2))
    assert collect_sorted_values(backfilled_df, "timestamp_utc", "backfilled") == [
        (ago(hours=-2), True)
    ]


def test_migration_completes_on_rerun_and_redefines_view(spark, store):
    v1_df = make_df(
        spark,
        "weather_data_v1",
        [make_observation(1), make_observation(2, None, "Farby")],
    )
    with stopped_before_publishing():
        maintenance.migrate_to_utc(store, v1_df, NOW)
    for now in (NOW, ago(days=-1)):
        maintenance.migrate_to_utc(store, v1_df, now)
        view_df = spark.table("latest_weather_by_city")
        assert collect_sorted_values(view_df, "timestamp_utc") == [ago(hours=5.5), NOW]
    migrated_df = store.read(OBSERVATIONS)
    assert_same_rows(
        maintenance.with_utc_column(migrated_df, ago(days=-1)), migrated_df
    )


def test_migration_does_not_overwrite_existing_observations(spark, awkward_dir):
    store = create_scratch_store(spark, awkward_dir, OBSERVATIONS)
    with pytest.raises(ValueError, match="already holds"):
        maintenance.migrate_to_utc(
            store, read_input(spark, awkward_dir, "weather_data_v1"), NOW
        )


def test_clustered_files_are_ordered_and_do_not_overlap(spark, sample_dir):
    store = create_scratch_store(spark, sample_dir, OBSERVATIONS)
    maintenance.cluster_observations(store)
    keys_per_file = []
    for uri in store.read(OBSERVATIONS).inputFiles():
        rows = pq.ParquetFile(unquote(urlparse(uri).path)).read().to_pylist()
        keys = [
            (r["timestamp_utc"], r["city_name"]) for r in rows if r["timestamp_utc"]
        ]
        assert all(f"utc_day={time.date()}" in uri for time, _ in keys)
        keys_per_file.append([(time.date(), name, time) for time, name in keys])
    all_keys = [key for keys in sorted(keys_per_file) for key in keys]
    assert all_keys == sorted(all_keys)


def test_rollup_of_corrected_rows_overwrites_date_range(spark, store):
    rows = [
        make_observation(id, ago(hours=hours))
        for id, hours in enumerate([50, 49, 25, 1])
    ]
    corrected = [rows[0], rows[3]]
    for observations in (
        [*rows, make_observation(9, city="Farby")],
        corrected,
        corrected,
    ):
        rollup_df = trends.daily_rollup(make_df(spark, "weather_data", observations))
        trends.save_daily_rollup(store, rollup_df)
        assert_same_rows(store.read(trends.DAILY_ROLLUP), rollup_df)


def test_daily_rollup_is_preserved_after_retention(spark, store):
    rows = [
        make_observation(id, ago(hours=hours))
        for id, hours in enumerate([50, 26, 23, 1])
    ]

    def roll_up_and_get_counts(since=None) -> list[int]:
        trends.roll_up_store(store, since)
        return [
            n
            for _, n in collect_sorted_values(
                store.read(trends.DAILY_ROLLUP), "obs_date", "readings"
            )
        ]

    store.append(OBSERVATIONS, make_df(spark, "weather_data", rows))
    assert roll_up_and_get_counts() == [1, 2, 1]
    assert maintenance.apply_retention(store, NOW, days_to_keep=1) == 2
    store.append(OBSERVATIONS, make_df(spark, "weather_data", [make_observation(9)]))
    assert roll_up_and_get_counts(NOW.date()) == roll_up_and_get_counts() == [1, 2, 2]
