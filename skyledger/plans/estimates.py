"""Approximate percentiles and distinct counts using compact sketches merged before the shuffle."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    xxhash64,
)

from skyledger.functions import clock
from skyledger.functions.weather import is_plausible
from skyledger.plans.api_health import deduplicate_responses
from skyledger.plans.writing import upsert
from skyledger.schemas import BIGINT, BINARY, CITY_COLUMNS, DATE, columns
from skyledger.sources.store import Store, Table

CITY_SKETCHES = Table(
    "city_sketches", columns(obs_date=DATE, record_count=BIGINT, cities=BINARY)
)

# 2**14 registers: 16 KB per day, with a standard error below one percent.
_HLL_LG_CONFIG_K = 14


def _approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    size: str,
    rank_error: float,
    **percentiles: float
) -> DataFrame:
    estimate = percentile_approx(value, list(percentiles.values()), int(1 / rank_error))
    aggregated = df.groupBy(*keys).agg(
        count("*").alias(size), estimate.alias("estimates")
    )
    percentile_columns = (
        col("estimates")[index].alias(name) for index, name in enumerate(percentiles)
    )
    return aggregated.select(*keys, size, *percentile_columns)


def temperature_percentiles(observations: DataFrame) -> DataFrame:
    """Estimate the p5, p50 and p95 temperatures for each city."""
    valid_readings = observations.filter(is_plausible("temperature"))
    return _approx_percentiles(
        valid_readings,
        CITY_COLUMNS,
        "temperature",
        "readings",
        0.002,
        p05=0.05,
        p50=0.5,
        p95=0.95,
    )


def latency_percentiles(responses: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 API latencies for each run."""
    latencies = deduplicate_responses(
        responses.filter("elapsed_ms IS NOT NULL"), "run_at", "elapsed_ms"
    )
    percentiles = dict(p50_ms=0.5, p95_ms=0.95, p99_ms=0.99)
    return _approx_percentiles(
        latencies, ["run_at"], "elapsed_ms", "timed_requests", 0.0004, **percentiles
    )


def save_city_sketches(store: Store, observations: DataFrame) -> None:
    """Upsert a row count and HyperLogLog sketch of cities for each UTC day in ``observations``."""
    # Hash the names first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("city_name"), _HLL_LG_CONFIG_K)
    daily_sketches = (
        observations.filter("timestamp_utc IS NOT NULL")
        .groupBy(clock.utc_date("timestamp_utc").alias("obs_date"))
        .agg(count("*").alias("record_count"), sketch.alias("cities"))
    )
    upsert(store, CITY_SKETCHES, daily_sketches, ["obs_date"])


def estimate_distinct_cities(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the approximate distinct city count for an inclusive date range."""
    in_range = sketches.filter(col("obs_date").between(start_date, end_date))
    return in_range.agg(hll_sketch_estimate(hll_union_agg("cities")).alias("cities"))


def reporting_cities(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct city count for each day and its trailing seven-day window."""
    rolling_counts = (
        sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("obs_date", "days_later").alias("obs_date"))
        .agg(hll_sketch_estimate(hll_union_agg("cities")).alias("cities_7d"))
    )
    daily_counts = sketches.withColumn(
        "cities_day", hll_sketch_estimate("cities")
    ).drop("cities")
    return daily_counts.join(rolling_counts, "obs_date")
