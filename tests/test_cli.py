"""End-to-end CLI tests covering the store lifecycle."""

import shutil

import pytest

from skyledger.cli import main
from skyledger.plans import dashboard, trends
from skyledger.sources.store import Store
from skyledger.sources.tables import OBSERVATIONS
from skyledger.streaming.serving import CURRENT_CONDITIONS
from tests.support import NOW, ago, assert_same_rows, read_table, collect_sorted_values

NOW_ARGS = ("--now", NOW.isoformat())


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def inputs(data_root) -> tuple:
    return "--inputs", data_root / "sf0.001"


def test_load_maintenance_and_query_commands(spark, run, inputs, tmp_path):
    store_args = ("--store", tmp_path / "store")
    for command in ("init", "add-cities", "load-staged", "load-legacy"):
        run(command, *store_args, *inputs, *NOW_ARGS)
    assert "overall_score" in run("load-responses", *store_args, *inputs, *NOW_ARGS)
    assert "in quarantine" in run("replay", *store_args, *NOW_ARGS)
    assert (
        run("extend", *store_args, *inputs, "--measures", "rain")
        == "columns added: ['rain']\n"
    )
    assert "updated" in run("load-staged", "--upsert", *store_args, *inputs)
    assert "is currently in space" in run("load-roster", *store_args, *inputs)
    run("merge-legacy", *store_args, *NOW_ARGS)
    run("rollup", *store_args)
    run("nightly", *store_args, *NOW_ARGS, "--days-to-keep", 10)
    run("cluster", *store_args)

    assert run("backfill", *store_args) == "0 rows backfilled\n"
    assert run("dedupe", *store_args) == "0 readings had copies\n"
    assert (
        run("retention", *store_args, *NOW_ARGS, "--days-to-keep", 10)
        == "0 rows deleted\n"
    )
    assert "weather_data/write=" in run("retired", *store_args)
    store = Store(spark, store_args[1])
    ids = collect_sorted_values(store.read(OBSERVATIONS), "id")
    assert len(ids) == len(set(ids))
    assert str(len(ids)) in run(
        "sql", "SELECT sum(record_count) FROM weather_analytics", *store_args
    )
    assert (
        collect_sorted_values(store.read(trends.DAILY_ROLLUP), "obs_date")[0]
        < ago(days=30).date()
    )

    run(
        "query",
        "latest_conditions",
        "--inputs",
        store_args[1],
        "--output",
        tmp_path / "latest",
    )
    output_df = spark.read.parquet(str(tmp_path / "latest"))
    assert_same_rows(output_df, dashboard.latest_conditions(store.read(OBSERVATIONS)))


def test_dashboard_treats_filter_arguments_as_literals(spark, run, inputs, tmp_path):
    # The SQL injection payload in the city name is synthetic test data.
    city_args = ("--cities", "Quenvarra|x' OR '1'='1", "--gauge-city", "Port Ismerel")
    time_range_args = ("--from", ago(days=1).isoformat(), "--to", NOW.isoformat())
    run("refresh-dashboard", "--store", tmp_path, *inputs, *city_args, *time_range_args)
    panels = {
        name: Store(spark, tmp_path).read(table)
        for name, table in dashboard.PANELS.items()
    }
    assert collect_sorted_values(panels["top"], "position", "city_name") == [
        (1, "Quenvarra")
    ]
    assert collect_sorted_values(panels["latest"], "city_name") == ["Quenvarra"]
    assert collect_sorted_values(panels["gauge"], "city_name") == ["Port Ismerel"]
    assert panels["cities"].count() > 2
    timestamps = collect_sorted_values(panels["temperature"], "time")
    assert ago(days=1) <= timestamps[0] and timestamps[-1] <= NOW


def test_migrate_stream_and_score_commands(spark, run, inputs, tmp_path):
    run("migrate", "--store", tmp_path / "migrated", *inputs)
    migrated_df = Store(spark, tmp_path / "migrated").read(OBSERVATIONS)
    assert migrated_df.count() == len(read_table(inputs[1], "weather_data_v1"))

    (tmp_path / "landing").mkdir()
    shutil.copy(inputs[1] / "weather_data.parquet", tmp_path / "landing")
    run(
        "stream",
        "latest",
        "--store",
        tmp_path / "serving",
        "--landing",
        tmp_path / "landing",
    )
    serving_cities = collect_sorted_values(
        CURRENT_CONDITIONS.read(Store(spark, tmp_path / "serving")), "city_name"
    )
    assert serving_cities == sorted(
        {row["city_name"] for row in read_table(inputs[1], "weather_data")}
    )

    model_args = ("feels-like", "--model", tmp_path / "model")
    run("train", *model_args, *inputs)
    assert "predicted" in run("score", *model_args, "--inputs", tmp_path / "migrated")
