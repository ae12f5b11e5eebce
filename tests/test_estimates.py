"""Tests that approximate aggregates are within their error bounds of the exact results."""

from collections import defaultdict
from datetime import timedelta

from pyspark.sql.functions import col, floor

from skyledger.functions import clock
from skyledger.plans import estimates
from skyledger.queries.catalog import QUERIES
from tests import row_by_row
from tests.support import NOW, ago, read_table, collect_rows, collect_sorted_values


def _assert_near_rank(
    estimate, values: list, quantile: float, relative_error: float
) -> None:
    ranks = [rank for rank, value in enumerate(sorted(values), 1) if value == estimate]
    assert any(
        abs(rank - quantile * len(values)) <= relative_error * len(values) + 1
        for rank in ranks
    )


def test_temperature_percentiles(spark, data_dir):
    temperatures_by_city = defaultdict(list)
    for row in read_table(data_dir, "weather_data"):
        if row["temperature"] is not None and -50 <= row["temperature"] <= 60:
            temperatures_by_city[row["city_name"], row["country"]].append(
                row["temperature"]
            )
    for row in collect_rows(QUERIES["approx_temperature_percentiles"](spark, data_dir)):
        values = temperatures_by_city.pop((row["city_name"], row["country"]))
        assert row["readings"] == len(values)
        for column, quantile in dict(p05=0.05, p50=0.5, p95=0.95).items():
            _assert_near_rank(row[column], values, quantile, 0.01)
    assert not temperatures_by_city


def test_latency_percentiles(spark, data_dir):
    latencies_by_run = defaultdict(list)
    for row in row_by_row.distinct(data_dir, "forecast_responses"):
        if row["elapsed_ms"] is not None:
            latencies_by_run[row["run_at"]].append(row["elapsed_ms"])
    for row in collect_rows(QUERIES["approx_latency_percentiles"](spark, data_dir)):
        values = latencies_by_run.pop(row["run_at"])
        assert row["timed_requests"] == len(values)
        for column, quantile in dict(p50_ms=0.5, p95_ms=0.95, p99_ms=0.99).items():
            _assert_near_rank(row[column], values, quantile, 0.002)
    assert not latencies_by_run


def test_reporting_cities(spark, data_dir):
    cities_by_date = defaultdict(list)
    for row in read_table(data_dir, "weather_data"):
        if row["timestamp_utc"]:
            cities_by_date[row["timestamp_utc"].date()].append(row["city_name"])
    result = collect_rows(QUERIES["approx_reporting_cities"](spark, data_dir))
    assert sorted(row["obs_date"] for row in result) == sorted(cities_by_date)
    for row in result:
        assert row["record_count"] == len(cities_by_date[row["obs_date"]])
        for column, window_days in dict(cities_day=1, cities_7d=7).items():
            dates = [
                row["obs_date"] - timedelta(days=offset)
                for offset in range(window_days)
            ]
            exact_count = len(
                {name for date in dates for name in cities_by_date.get(date, [])}
            )
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)


def test_stored_sketches_estimate_high_cardinality_over_date_range(spark, store):
    day_offset = floor(col("id") / 100_000)
    observations_df = spark.range(500_000).select(
        (col("id") - day_offset * 50_000).cast("string").alias("city_name"),
        clock.slot_start(
            clock.get_slot_index(NOW, clock.DAY) - day_offset, clock.DAY
        ).alias("timestamp_utc"),
    )
    for _ in range(2):
        estimates.save_city_sketches(store, observations_df)
    sketches_df = store.read(estimates.CITY_SKETCHES)
    assert collect_sorted_values(sketches_df, "record_count") == [100_000] * 5
    three_day_estimate_df = estimates.estimate_distinct_cities(
        sketches_df, ago(days=2).date(), NOW.date()
    )
    [city_count] = collect_sorted_values(three_day_estimate_df, "cities")
    assert abs(city_count - 200_000) <= 0.05 * 200_000
