"""Streams that maintain per-city serving tables. Their state is one row per city."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import StreamingQuery

from skyledger.plans import dashboard, views
from skyledger.schemas import CITY_COLUMNS
from skyledger.sources.store import Store
from skyledger.streaming.revisions import MergeOnReadTable
from skyledger.streaming.runner import start

CURRENT_CONDITIONS = MergeOnReadTable(
    "current_conditions", dashboard.CONDITIONS, ["city_name"]
)
CITY_STATISTICS = MergeOnReadTable("city_statistics", views.ANALYTICS, CITY_COLUMNS)


def serve_latest_conditions(
    observations: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each city's latest reading for display. Late-arriving older rows never replace it."""
    display_cols = struct(
        "temperature", "humidity", "windspeed", "weather_description", "timestamp_utc"
    )
    latest_df = observations.groupBy("city_name").agg(
        max_by(display_cols, views.recency_key()).alias("row")
    )
    updates_df = dashboard.format_conditions(latest_df.select("city_name", "row.*"))
    upsert_batch = partial(CURRENT_CONDITIONS.upsert, store)
    return start(updates_df, store, "latest_conditions", upsert_batch, every, "update")


def serve_weather_analytics(
    observations: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each city's all-time statistics."""
    updates_df = views.weather_analytics(observations)
    upsert_batch = partial(CITY_STATISTICS.upsert, store)
    return start(updates_df, store, "weather_analytics", upsert_batch, every, "update")
