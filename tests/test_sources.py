"""Test the store, scratch folders and Parquet readers."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger import schemas
from skyledger.sources import scratch
from skyledger.sources.inputs import read_input
from skyledger.sources.manifest import ConcurrentWriteError
from skyledger.sources.parquet import SchemaMismatchError, read_history, read_parquet
from skyledger.sources.store import UNDATED_PARTITION, Store
from skyledger.sources.tables import CITIES, OBSERVATIONS
from tests.support import (
    NOW,
    ago,
    make_arrow_table,
    assert_same_rows,
    make_city,
    make_df,
    make_observation,
    read_table,
    stopped_before_publishing,
    collect_sorted_values,
    write_tables,
)

THREE_PARTITION_OBSERVATIONS = [
    make_observation(1, ago(days=1)),
    make_observation(2, NOW),
    make_observation(3, None),
]


def ids(store: Store, table=OBSERVATIONS) -> list[int]:
    return collect_sorted_values(store.read(table), "id")


def reopen_store(store: Store) -> Store:
    return Store(store.spark, str(store.path))


def test_rows_round_trip_through_store(spark, store, awkward_dir):
    store.append(OBSERVATIONS, read_input(spark, awkward_dir, "weather_data"))
    assert_same_rows(
        reopen_store(store).read(OBSERVATIONS), read_table(awkward_dir, "weather_data")
    )


def test_day_partitions_are_read_and_replaced_independently(spark, store):
    store.append(
        OBSERVATIONS, make_df(spark, "weather_data", THREE_PARTITION_OBSERVATIONS)
    )
    assert collect_sorted_values(
        store.read(OBSERVATIONS, ["2024-04-08", UNDATED_PARTITION]), "id"
    ) == [2, 3]
    store.replace(OBSERVATIONS, make_df(spark, "weather_data", []), ["2024-04-07"])
    assert ids(store) == [2, 3]


def test_linked_files_are_never_modified(spark, store, tmp_path):
    source = (
        Path(write_tables(tmp_path / "in", weather_data=THREE_PARTITION_OBSERVATIONS))
        / "weather_data.parquet"
    )
    original_bytes = source.read_bytes()
    store.link(OBSERVATIONS, str(source))
    store.replace(
        OBSERVATIONS,
        make_df(spark, "weather_data", [make_observation(9)]),
        ["2024-04-08"],
    )
    assert ids(reopen_store(store)) == [1, 3, 9]
    assert source.read_bytes() == original_bytes


def test_multi_table_transaction_is_atomic(spark, store):
    def run_job():
        with store.transaction():
            store.append(
                OBSERVATIONS,
                make_df(spark, "weather_data", THREE_PARTITION_OBSERVATIONS),
            )
            store.append(CITIES, make_df(spark, "cities_config", [make_city(7)]))
            store.marks["runs"] = store.marks.get("runs", 0) + 1
            assert ids(store) == [1, 2, 3] and ids(reopen_store(store)) == []

    with stopped_before_publishing():
        run_job()
    assert (ids(store), ids(store, CITIES), store.marks) == ([], [], {})
    run_job()
    reopened = reopen_store(store)
    assert (ids(reopened), ids(reopened, CITIES), reopened.marks) == (
        [1, 2, 3],
        [7],
        {"runs": 1},
    )


def test_reader_keeps_snapshot_and_conflicting_overwrite_is_rejected(spark, store):
    store.append(
        OBSERVATIONS, make_df(spark, "weather_data", THREE_PARTITION_OBSERVATIONS)
    )
    concurrent_store = reopen_store(store)
    store.replace(OBSERVATIONS, make_df(spark, "weather_data", [make_observation(9)]))
    assert ids(concurrent_store) == [1, 2, 3]
    with pytest.raises(ConcurrentWriteError):
        concurrent_store.replace(
            OBSERVATIONS, make_df(spark, "weather_data", [make_observation(10)])
        )
    assert ids(concurrent_store) == [9]


def test_reopened_store_loads_latest_version(store):
    for version in range(1, 20):
        with store.transaction():
            store.marks["number"] = version
        assert reopen_store(store).marks == {"number": version}


def test_opening_store_fails_when_first_manifest_is_missing(store):
    for table in (OBSERVATIONS, CITIES):
        store.create(table)
    Path(f"{store.path}/_manifests/0000000001.json").unlink()
    with pytest.raises(FileNotFoundError):
        reopen_store(store)


def test_retired_folders_are_listed_but_not_removed(spark, store):
    store.append(
        OBSERVATIONS, make_df(spark, "weather_data", THREE_PARTITION_OBSERVATIONS)
    )
    store.replace(
        OBSERVATIONS,
        make_df(spark, "weather_data", [make_observation(9)]),
        ["2024-04-08"],
    )
    [retired_folder] = store.retired_folders()
    assert collect_sorted_values(spark.read.parquet(retired_folder), "id") == [2]


def test_read_input_accepts_store_path(spark, store):
    store.append(
        OBSERVATIONS, make_df(spark, "weather_data", THREE_PARTITION_OBSERVATIONS)
    )
    assert collect_sorted_values(
        read_input(spark, str(store.path), "weather_data"), "id"
    ) == [1, 2, 3]


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer = Path(urlparse(scratch.create_scratch_folder(spark, "outer")).path)
    with scratch.scratch_scope():
        inner = Path(urlparse(scratch.create_scratch_folder(spark, "inner")).path)
        assert inner.exists()
    assert outer.exists() and not inner.exists()


def test_files_with_mismatched_schema_are_rejected(spark, tmp_path):
    table = make_arrow_table("weather_data", THREE_PARTITION_OBSERVATIONS)
    wrong_type_table = table.drop(["humidity"]).append_column(
        "humidity", pa.array(["damp"] * 3)
    )
    for column, invalid_table in {
        "country": table.drop(["country"]),
        "humidity": wrong_type_table,
    }.items():
        path = str(tmp_path / f"{column}.parquet")
        pq.write_table(invalid_table, path)
        with pytest.raises(SchemaMismatchError, match=column):
            read_parquet(spark, path, schemas.WEATHER_DATA)
        with pytest.raises(SchemaMismatchError, match=column):
            read_history(spark, {"current": path})


def test_read_history_allows_mixed_schemas_but_rejects_missing_required_column(
    spark, tmp_path
):
    write_tables(
        tmp_path,
        weather_data=[make_observation(1)],
        weather_data_v1=[make_observation(2)],
    )
    mixed_df = read_history(spark, {"mixed": str(tmp_path)})
    assert collect_sorted_values(mixed_df, "id", "timestamp_utc") == [
        (1, NOW),
        (2, None),
    ]

    without_country = make_arrow_table(
        "weather_data", THREE_PARTITION_OBSERVATIONS
    ).drop(["country"])
    pq.write_table(without_country, tmp_path / "cut.parquet")
    with pytest.raises(Exception, match="cut.parquet: country is missing"):
        read_history(spark, {"mixed": str(tmp_path)}).collect()
