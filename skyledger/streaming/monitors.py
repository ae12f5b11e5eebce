"""Streams that monitor data quality, API failures and reporting gaps.

Late data updates the results however late it arrives. Spark's window state would grow without
bound, so each monitor instead merges a micro-batch into the affected rows of its own table.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, lit, window
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions import clock
from skyledger.operators import timeline
from skyledger.operators.skew import prefilter_by_batch_keys
from skyledger.plans.audits import MAX_GAP
from skyledger.plans.reports import temperature_check
from skyledger.plans.responses import is_ok
from skyledger.schemas import (
    BIGINT,
    CITY_COLUMNS,
    DOUBLE,
    BOOLEAN,
    TIMESTAMP,
    INT,
    TEXT,
    columns,
)
from skyledger.sources.scratch import materialize
from skyledger.sources.store import DAY_COLUMN, Store, Table
from skyledger.streaming.revisions import MergeOnReadTable
from skyledger.streaming.runner import start

HOURLY_QUALITY = Table(
    "hourly_quality",
    columns(
        country=TEXT,
        hour_start=TIMESTAMP,
        record_count=BIGINT,
        min_temperature=DOUBLE,
        max_temperature=DOUBLE,
        extreme_temperatures=BIGINT,
        passed=BOOLEAN,
    ),
    dated_by="hour_start",
)
SEEN_REQUESTS = Table(
    "seen_requests",
    columns(response_id=BIGINT, city_key=TEXT, requested_at=TIMESTAMP, status=INT),
    dated_by="requested_at",
)
FETCH_ALERTS = MergeOnReadTable(
    "fetch_alerts",
    columns(city_key=TEXT, window_start=TIMESTAMP, requests=BIGINT, errors=BIGINT),
    key=("city_key", "window_start"),
    dated_by="window_start",
)
SESSIONS = MergeOnReadTable(
    "reporting_sessions",
    columns(
        city_name=TEXT,
        country=TEXT,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        record_count=BIGINT,
    ),
    key=(*CITY_COLUMNS, "session_end"),
    dated_by="session_end",
)


def check_hourly_quality(
    observations: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain temperature check results for each country and event-time hour."""

    def merge_batch(batch_df: DataFrame) -> None:
        days = HOURLY_QUALITY.days_of(batch_df)
        batch_stats_df = batch_df.groupBy("country", "hour_start").agg(
            count("*").alias("record_count"), *temperature_check()
        )
        merged_df = (
            store.read(HOURLY_QUALITY, days)
            .select(*batch_stats_df.columns)
            .unionByName(batch_stats_df)
            .groupBy("country", "hour_start")
            .agg(
                F.sum("record_count").alias("record_count"),
                F.min("min_temperature").alias("min_temperature"),
                F.max("max_temperature").alias("max_temperature"),
                F.sum("extreme_temperatures").alias("extreme_temperatures"),
            )
            .withColumn("passed", F.col("extreme_temperatures") == 0)
        )
        store.replace(HOURLY_QUALITY, merged_df, days)

    hour_start = clock.truncate_timestamp("timestamp_utc", clock.HOUR).alias(
        "hour_start"
    )
    timestamped_df = observations.filter("timestamp_utc IS NOT NULL")
    readings_df = timestamped_df.select("country", hour_start, "temperature")
    return start(readings_df, store, "hourly_quality", merge_batch, every)


def alert_on_fetch_errors(
    responses: DataFrame,
    store: Store,
    every: str | None = None,
    min_errors: int = 3,
    min_share: float = 0.5,
) -> StreamingQuery:
    """Maintain alerts for high API error rates per location and three-hour sliding window.

    Windows affected by a micro-batch are recomputed, so late data can retract an alert.
    """
    window_keys = ["city_key", "window_start"]

    def assign_windows(df: DataFrame) -> DataFrame:
        sliding_window = window("requested_at", "3 hours", "1 hour").alias("window")
        return df.select("*", sliding_window).withColumn(
            "window_start", F.col("window.start")
        )

    def merge_batch(batch_df: DataFrame) -> None:
        days = FETCH_ALERTS.log.days_of(assign_windows(batch_df))
        # A day's last windows cross midnight, so also read the next day's partition.
        days_to_read = {
            *days,
            *(str(date.fromisoformat(day) + clock.DAY) for day in days),
        }
        seen_df = prefilter_by_batch_keys(
            store.read(SEEN_REQUESTS, days), batch_df, "response_id"
        )
        store.append(
            SEEN_REQUESTS, batch_df.distinct().join(seen_df, "response_id", "left_anti")
        )
        affected_df = materialize(
            assign_windows(batch_df).select(*window_keys).distinct()
        )

        def prefilter_windows(df: DataFrame) -> DataFrame:
            return prefilter_by_batch_keys(df, affected_df, *window_keys)

        alerts_df = (
            prefilter_windows(assign_windows(store.read(SEEN_REQUESTS, days_to_read)))
            .groupBy(*window_keys)
            .agg(count("*").alias("requests"), count_if(~is_ok()).alias("errors"))
            .filter(
                F.col("errors")
                >= greatest(lit(min_errors), F.col("requests") * min_share)
            )
        )
        existing_df = FETCH_ALERTS.read(store, days, prefilter_windows)
        old, new = (
            df.join(affected_df, window_keys, "left_semi")
            for df in (existing_df, alerts_df)
        )
        FETCH_ALERTS.exchange(store, old, new)

    requests_df = responses.select(*SEEN_REQUESTS.schema.names)
    return start(requests_df, store, "fetch_alerts", merge_batch, every)


def track_reporting_sessions(
    observations: DataFrame,
    store: Store,
    every: str | None = None,
    max_gap: timedelta = MAX_GAP,
) -> StreamingQuery:
    """Sessionize each city's readings, splitting sessions at gaps longer than ``max_gap``.

    A city's new rows can only affect its sessions within ``max_gap`` of them. Only those sessions
    are merged again, and only the ones that changed are written.
    """
    col_mapping = {
        "start": "session_start",
        "end": "session_end",
        "size": "record_count",
    }

    def merge_batch(batch_df: DataFrame) -> None:
        bursts_df = materialize(
            timeline.aggregate_bursts(batch_df, CITY_COLUMNS, "timestamp_utc", max_gap)
        )
        earliest = clock.add_interval(F.min("start"), -max_gap).alias("earliest")
        latest = clock.add_interval(F.max("end"), max_gap).alias("latest")
        first_day = bursts_df.agg(clock.utc_date(earliest)).first()[0]

        def prefilter_sessions(df: DataFrame) -> DataFrame:
            recent_df = df.filter(F.col(DAY_COLUMN).try_cast("date") >= lit(first_day))
            return prefilter_by_batch_keys(recent_df, bursts_df, *CITY_COLUMNS)

        affected_df = materialize(
            SESSIONS.read(store, narrowed=prefilter_sessions)
            .join(
                bursts_df.groupBy(*CITY_COLUMNS).agg(earliest, latest),
                list(CITY_COLUMNS),
            )
            .filter("session_end >= earliest AND session_start <= latest")
        )
        existing_df = affected_df.select(
            *CITY_COLUMNS,
            *(F.col(col).alias(name) for name, col in col_mapping.items())
        )
        merged_df = timeline.merge_sessions(
            existing_df.unionByName(bursts_df), CITY_COLUMNS, max_gap
        )
        SESSIONS.exchange(store, affected_df, merged_df.withColumnsRenamed(col_mapping))

    timestamps_df = observations.select(*CITY_COLUMNS, "timestamp_utc")
    return start(timestamps_df, store, "reporting_sessions", merge_batch, every)
