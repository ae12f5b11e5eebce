"""End-of-run summary and data quality reports, and their hourly point-in-time history."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from skyledger.functions import clock
from skyledger.functions.clock import HOUR
from skyledger.functions.numbers import decimal_mean
from skyledger.functions.weather import is_plausible
from skyledger.operators.filters import filter_by_time_range
from skyledger.operators.ranking import first_per_group
from skyledger.plans.views import get_latest_rows
from skyledger.schemas import BIGINT, DOUBLE, BOOLEAN, TIMESTAMP, TEXT

# Lookback windows have no upper bound: rows with future timestamps count as recent.
RECENT_WINDOW = timedelta(hours=24)
TEMPERATURE_LOOKBACK = timedelta(hours=1)
OLD_RECORD_AGE = timedelta(days=7)

SUMMARY_FIELDS = dict(
    etl_timestamp_utc=TEXT,
    total_cities=BIGINT,
    avg_temperature=DOUBLE,
    min_temperature=DOUBLE,
    max_temperature=DOUBLE,
    avg_humidity=DOUBLE,
    avg_pressure=DOUBLE,
    earliest_data_utc=TIMESTAMP,
    latest_data_utc=TIMESTAMP,
    total_records_24h=BIGINT,
)
QUALITY_FIELDS = dict(
    total_records=BIGINT,
    future_records=BIGINT,
    old_records=BIGINT,
    timestamp_passed=BOOLEAN,
    min_temperature=DOUBLE,
    max_temperature=DOUBLE,
    extreme_temperatures=BIGINT,
    temperature_passed=BOOLEAN,
    overall_score=TEXT,
    all_passed=BOOLEAN,
)


def weather_summary(
    observations: DataFrame, now: datetime, latest_readings: DataFrame | None = None
) -> DataFrame:
    """Return a one-row summary of the latest reading per city, plus the 24-hour row count.

    If ``latest_readings`` is provided, only the last 24 hours of observations are read.
    """
    if latest_readings is None:
        latest_readings = get_latest_rows(observations)
    recent_count = (
        filter_by_time_range(observations, now - RECENT_WINDOW, None)
        .agg(count("*"))
        .scalar()
    )
    avg_columns = ("temperature", "humidity", "pressure")
    return (
        latest_readings.agg(
            count("*").alias("total_cities"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.min("timestamp_utc").alias("earliest_data_utc"),
            F.max("timestamp_utc").alias("latest_data_utc"),
            *(decimal_mean(name, 2).alias(f"avg_{name}") for name in avg_columns),
        )
        .withColumn("etl_timestamp_utc", lit(clock.as_utc(now).isoformat()))
        .withColumn("total_records_24h", recent_count)
        .select(*SUMMARY_FIELDS)
    )


def temperature_check() -> list[Column]:
    """Return aggregates for the minimum and maximum temperature and the out-of-range count."""
    return [
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        count_if(~is_plausible("temperature")).alias("extreme_temperatures"),
    ]


def _with_quality_score(counts: DataFrame) -> DataFrame:
    checks = {
        "timestamp_passed": col("future_records") == 0,
        "temperature_passed": col("extreme_temperatures") == 0,
    }
    passed_count = sum(check.cast("int") for check in checks.values())
    score_columns = {
        "overall_score": concat(passed_count.cast("string"), lit(f"/{len(checks)}")),
        "all_passed": passed_count == len(checks),
    }
    return counts.withColumns(checks | score_columns)


def quality_report(observations: DataFrame, now: datetime) -> DataFrame:
    """Return a one-row report of future timestamps and out-of-range temperatures in recent rows."""
    timestamp = col("timestamp_utc")
    last_hour_temperature = when(
        timestamp >= clock.timestamp_lit(now - TEMPERATURE_LOOKBACK), col("temperature")
    )
    recent = filter_by_time_range(observations, now - RECENT_WINDOW, None).withColumn(
        "temperature", last_hour_temperature
    )
    counts = recent.agg(
        count("*").alias("total_records"),
        count_if(timestamp > clock.timestamp_lit(now)).alias("future_records"),
        count_if(timestamp < clock.timestamp_lit(now - OLD_RECORD_AGE)).alias(
            "old_records"
        ),
        *temperature_check(),
    )
    return _with_quality_score(counts).select(*QUALITY_FIELDS)


def _join_to_hour_spine(
    metrics: DataFrame, first_hour: int, last_hour: int
) -> DataFrame:
    hours = metrics.sparkSession.range(first_hour, last_hour + 1, numPartitions=1).toDF(
        "hour"
    )
    as_of = clock.slot_start(col("hour"), HOUR).alias("as_of")
    return hours.join(metrics, "hour", "left").select(
        as_of, *metrics.drop("hour").columns
    )


def quality_history(
    observations: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Recompute both quality checks as of each hourly run from ``start`` to ``end``.

    A row counts from its insertion hour until its reading leaves the lookback window. Rows are
    pre-aggregated by those two hours, so the time range bounds the size of the explode.
    """
    first_hour = clock.get_slot_index(start, HOUR)
    last_hour = clock.get_slot_index(end, HOUR)
    created_hour = clock.ceil_slot_index(clock.to_timestamp(col("created_at")), HOUR)
    cohorts = (
        filter_by_time_range(observations, start - RECENT_WINDOW - HOUR, None)
        .filter(col("created_at") <= clock.timestamp_ntz_lit(end))
        .groupBy(
            greatest(created_hour, lit(first_hour)).alias("visible_from"),
            least(clock.slot("timestamp_utc", HOUR), lit(last_hour)).alias("read_in"),
            least(
                clock.ceil_slot_index("timestamp_utc", HOUR), lit(last_hour + 1)
            ).alias("due_from"),
        )
        .agg(
            count("*").alias("size"),
            count_if(~is_plausible("temperature")).alias("extreme"),
        )
        .withColumn(
            "recent_until",
            least(col("read_in") + RECENT_WINDOW // HOUR, lit(last_hour)),
        )
        .filter("visible_from <= recent_until")
    )
    hour = col("hour")
    in_temperature_window = hour <= col("read_in") + TEMPERATURE_LOOKBACK // HOUR
    counts = (
        cohorts.withColumn("hour", explode(sequence("visible_from", "recent_until")))
        .groupBy("hour")
        .agg(
            F.sum("size").alias("total_records"),
            F.sum(when(hour < col("due_from"), col("size"))).alias("future_records"),
            F.sum(when(in_temperature_window, col("extreme"))).alias(
                "extreme_temperatures"
            ),
        )
    )
    history = _join_to_hour_spine(counts, first_hour, last_hour).fillna(0)
    return _with_quality_score(history).select(*history.columns, "overall_score")


def summary_history(
    observations: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Summarize the latest reading per city as of each hour from ``start`` to ``end``.

    One row is kept per city and hour, with older readings assigned to the first hour. Each row is
    forward-filled until the city's next one.
    """
    first_hour = clock.get_slot_index(start, HOUR)
    last_hour = clock.get_slot_index(end, HOUR)
    effective_from = greatest(
        clock.ceil_slot_index("timestamp_utc", HOUR), lit(first_hour)
    )
    readings = filter_by_time_range(observations, None, end).withColumn(
        "since", effective_from
    )
    latest_readings = first_per_group(
        readings.filter(col("since") <= last_hour),
        ["city_name", "since"],
        desc("timestamp_utc"),
        desc("id"),
    )
    city_window = Window.partitionBy("city_name").orderBy("since")
    summaries = (
        latest_readings.withColumn(
            "until", lead("since", 1, last_hour + 1).over(city_window) - 1
        )
        .withColumn("hour", explode(sequence("since", "until")))
        .groupBy("hour")
        .agg(
            count("*").alias("total_cities"),
            avg("temperature").alias("avg_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            avg("humidity").alias("avg_humidity"),
        )
    )
    return _join_to_hour_spine(summaries, first_hour, last_hour).fillna(
        {"total_cities": 0}
    )
