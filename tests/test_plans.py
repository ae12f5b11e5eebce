"""Test the physical plan properties that the jobs need to scale on a large cluster."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from skyledger.operators import skew, timeline
from skyledger.plans import dashboard, reports, responses, trends, views
from skyledger.queries.catalog import QUERIES
from skyledger.sources.inputs import read_input
from skyledger.sources.store import UNDATED_PARTITION
from skyledger.sources.tables import OBSERVATIONS
from tests.support import NOW, get_query_plan, count_shuffled_rows, session_settings


@pytest.fixture
def hot_rows(spark, nothing_is_small):
    """Yield a DataFrame with a third of its rows on one key, with partition coalescing disabled."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    time = timestamp_seconds(col("id") * 20)
    with session_settings(spark, settings):
        yield spark.range(90_000).withColumns(
            {"key": key, "time": time, "value": lit(1.0)}
        )


def as_observations(df):
    city_exprs = ("string(key) AS city_name", "string(key % 7) AS country")
    return df.selectExpr(
        "id", *city_exprs, "time AS timestamp_utc", "value AS temperature"
    )


SKEW_OPERATIONS = {
    "join": lambda df: skew.salted_join(df, df.groupBy("key").count(), ["key"], ["id"]),
    "running": lambda df: skew.with_running_aggregate(
        skew.with_range_buckets(df, "id", "slice"),
        ["key"],
        "id",
        "time",
        F.max,
        col("slice"),
    ),
    "trailing": lambda df: timeline.with_rolling_stats(
        df, ["key"], "time", "value", timedelta(days=1), block=timedelta(hours=1)
    ),
    "rolling": lambda df: trends.rolling_temperature(as_observations(df)),
}


@pytest.mark.parametrize("name", SKEW_OPERATIONS)
def test_hot_key_is_spread_across_partitions(hot_rows, name):
    partition_ids = (
        SKEW_OPERATIONS[name](hot_rows)
        .withColumn("task", spark_partition_id())
        .toPandas()
        .task
    )
    assert len(partition_ids) == 90_000
    assert partition_ids.value_counts(normalize=True).max() < 0.1


def test_rolling_temperature_shuffles_unskewed_cities_once(hot_rows):
    df = as_observations(hot_rows.withColumn("key", col("id") % 200))
    assert count_shuffled_rows(trends.rolling_temperature(df)) < 1.2 * df.count()


def test_block_duration_shrinks_for_bursty_data(hot_rows):
    assert timeline.choose_block_duration(hot_rows, "time") == timedelta(days=1)
    burst_df = hot_rows.withColumn(
        "time", expr("if(key = -1, timestamp_millis(id * 40), time)")
    )
    assert timeline.choose_block_duration(burst_df, "time") == timedelta(minutes=10)


def test_panel_prunes_partitions_and_columns_and_pushes_down_filters(
    spark, store, awkward_dir
):
    store.append(OBSERVATIONS, read_input(spark, awkward_dir, "weather_data"))
    selection = dashboard.Selection.default(NOW, "Aldby|Quenvarra")
    plan = get_query_plan(
        dashboard.humidity_series(store.read(OBSERVATIONS), selection)
    )
    details = dict(re.findall(r"^(\w+): (.*)$", plan, re.MULTILINE))
    assert re.search(
        r"utc_day.*>= 2024-04-01.*utc_day.*<= 2024-04-08", details["PartitionFilters"]
    )
    assert "GreaterThanOrEqual(timestamp_utc" in details["PushedFilters"]
    assert "In(city_name" in details["PushedFilters"]
    scanned_columns = re.findall(r"(\w+):", details["ReadSchema"])
    assert scanned_columns == ["id", "city_name", "humidity", "timestamp_utc"]


def test_day_filter_on_linked_files_is_pushed_down_as_time_range(
    spark, store, awkward_dir
):
    store.link(OBSERVATIONS, f"{awkward_dir}/weather_data.parquet")
    plan = get_query_plan(
        store.read(OBSERVATIONS, ["2024-04-07", "2024-04-05", UNDATED_PARTITION])
    )
    [pushed_filters] = re.findall("PushedFilters: (.*)", plan)
    assert all(
        f"{predicate}(timestamp_utc" in pushed_filters
        for predicate in ("OrEqual", "LessThan", "IsNull")
    )


def test_latest_row_is_selected_before_shuffle(spark, sample_dir):
    plan = get_query_plan(
        views.latest_weather_by_city(read_input(spark, sample_dir, "weather_data"))
    )
    assert "row_number(), 1, Partial" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_both_quality_checks_share_one_scan(spark, sample_dir):
    plan = get_query_plan(
        reports.quality_report(read_input(spark, sample_dir, "weather_data"), NOW)
    )
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<temperature:double,timestamp_utc:timestamp>"
    ]


def test_response_body_is_parsed_once(spark, sample_dir):
    parsed_df = responses.parse_responses(
        read_input(spark, sample_dir, "forecast_responses")
    )
    assert get_query_plan(parsed_df.where("temperature > 0")).count("parseJson") == 1


def test_mixed_history_filter_is_pushed_down_to_both_scans(spark, sample_dir):
    history_df = QUERIES["scan_mixed_history"](spark, sample_dir).where(
        "city_name = 'Quenvarra'"
    )
    assert get_query_plan(history_df).count("EqualTo(city_name,Quenvarra)") == 2


def test_streaks_and_sessions_use_one_sort_per_shuffle_and_no_aggregate(hot_rows):
    gap = timedelta(minutes=90)
    block = timedelta(hours=1)
    intervals_df = hot_rows.selectExpr(
        "key", "time AS start", "time AS end", "1L AS size"
    )
    streaks_df = timeline.find_streaks(hot_rows, ["key"], "time", "value", gap, block)
    for result in (streaks_df, timeline.merge_sessions(intervals_df, ["key"], gap)):
        plan_nodes = re.findall(r"^\(\d+\) (\w+)", get_query_plan(result), re.MULTILINE)
        assert not any("Aggregate" in node for node in plan_nodes)
        assert plan_nodes.count("Sort") == plan_nodes.count("Exchange")
