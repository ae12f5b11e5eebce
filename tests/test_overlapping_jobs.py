"""Test long-running stores: concurrent jobs, live views, log compaction and storage cleanup."""

from datetime import timedelta
from unittest.mock import patch

import pytest

from skyledger.plans import cities, locations, maintenance, writing
from skyledger.sources.files import SharedPath
from skyledger.sources.store import Store
from skyledger.sources.tables import CITIES, OBSERVATIONS
from tests.support import (
    NOW,
    ago,
    make_city,
    make_df,
    make_observation,
    collect_sorted_values,
)

HISTORY = [
    make_observation(1, ago(days=40), "Goneby"),
    make_observation(2),
    make_observation(3),
]
ZERO_DURATION = timedelta()


def reopen_store(store: Store) -> Store:
    return Store(store.spark, str(store.path))


@pytest.fixture
def filled(spark, store) -> Store:
    store.append(OBSERVATIONS, make_df(spark, "weather_data", HISTORY))
    return store


def test_concurrent_writer_cannot_overwrite_manifest(spark, tmp_path):
    path = SharedPath(spark, tmp_path / "1.json")
    path.publish_text("first")
    with patch.object(SharedPath, "exists", return_value=False), pytest.raises(
        FileExistsError
    ):
        path.publish_text("second")
    assert (path.read_text(), SharedPath(spark, tmp_path).names()) == (
        "first",
        ["1.json"],
    )


def test_log_compaction_limits_file_count(spark, store):
    with patch.object(writing, "MAX_LOG_FOLDERS", 2):
        for id in range(7):
            writing.append_to_log(
                store, CITIES, make_df(spark, "cities_config", [make_city(id)])
            )
    assert collect_sorted_values(store.read(CITIES), "id") == list(range(7))
    assert collect_sorted_values(store.last_written(CITIES), "id") == [6]
    assert len(store.read(CITIES).inputFiles()) <= 3


def test_superseded_data_is_freed_once_no_job_needs_it(filled):
    with filled.transaction():
        maintenance.apply_retention(reopen_store(filled), NOW)
        assert filled.free_superseded(ZERO_DURATION).folders == 0
        assert filled.read(OBSERVATIONS).count() == 3
    assert filled.free_superseded(timedelta(hours=1)).folders == 0
    cleanup_stats = filled.free_superseded(ZERO_DURATION)
    assert cleanup_stats.folders == 1 and cleanup_stats.size_bytes > 0
    assert reopen_store(filled).retired_folders() == []
    assert collect_sorted_values(reopen_store(filled).read(OBSERVATIONS), "id") == [
        2,
        3,
    ]
