"""Two views over the observations: the latest reading and all-time statistics per city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_first, struct, try_divide

from skyledger.operators.ranking import first_per_group
from skyledger.schemas import (
    BIGINT,
    CITY_COLUMNS,
    DOUBLE,
    RECORD_FIELDS,
    TEXT,
    TIMESTAMP_NTZ,
    WEATHER_DATA,
    columns,
)
from skyledger.sources.store import Store, Table
from skyledger.sources.tables import OBSERVATIONS

ANALYTICS = columns(
    city_name=TEXT,
    country=TEXT,
    avg_temperature=DOUBLE,
    min_temperature=DOUBLE,
    max_temperature=DOUBLE,
    avg_humidity=DOUBLE,
    avg_pressure=DOUBLE,
    avg_windspeed=DOUBLE,
    record_count=BIGINT,
    first_record=TIMESTAMP_NTZ,
    last_record=TIMESTAMP_NTZ,
)

_LATEST_COLUMNS = [
    name
    for name in RECORD_FIELDS
    if name not in ("weathercode", "sunrise", "sunset", "timezone")
]
_AVERAGED_MEASURES = ("temperature", "humidity", "pressure", "windspeed")

LATEST_OBSERVATIONS = Table("newest_observations", WEATHER_DATA)
CITY_TOTALS = Table(
    "city_totals",
    columns(
        **{
            field.name: field.dataType
            for field in ANALYTICS
            if not field.name.startswith("avg_")
        },
        **{f"sum_{name}": DOUBLE for name in _AVERAGED_MEASURES},
        **{f"count_{name}": BIGINT for name in _AVERAGED_MEASURES},
    ),
)


def recency_key() -> Column:
    """Return a sort key that is highest for a city's latest row.

    Null timestamps rank highest, matching the SQL that the dashboards were built on.
    Ties are broken by the highest id.
    """
    return struct(col("timestamp_utc").isNull().alias("undated"), "timestamp_utc", "id")


def get_latest_rows(observations: DataFrame) -> DataFrame:
    """Return the row with the highest ``recency_key`` per city name, regardless of country."""
    return first_per_group(
        observations, ["city_name"], desc_nulls_first("timestamp_utc"), desc("id")
    )


def latest_weather_by_city(observations: DataFrame) -> DataFrame:
    """Return the latest observation for each city."""
    return get_latest_rows(observations).select(*_LATEST_COLUMNS)


def weather_analytics(observations: DataFrame) -> DataFrame:
    """Compute all-time statistics per city and country from a batch or streaming DataFrame."""
    return analytics_from_totals(_totals(observations))


def read_latest_rows(store: Store) -> DataFrame:
    """Compute ``get_latest_rows`` incrementally from the saved result and the rows appended since.

    Falls back to a full scan if no result was saved or maintenance has since modified the observations.
    """
    appended = store.appended_since(
        OBSERVATIONS, store.marks.get(LATEST_OBSERVATIONS.name)
    )
    if appended is None:
        return get_latest_rows(store.read(OBSERVATIONS).select(*WEATHER_DATA.names))
    return get_latest_rows(
        store.read(LATEST_OBSERVATIONS).unionByName(
            appended.select(*WEATHER_DATA.names)
        )
    )


def save_latest_rows(store: Store) -> DataFrame:
    """Refresh and return the table of latest rows per city."""
    with store.transaction():
        if store.marks.get(LATEST_OBSERVATIONS.name) != store.bookmark(OBSERVATIONS):
            store.replace(LATEST_OBSERVATIONS, read_latest_rows(store))
            store.marks[LATEST_OBSERVATIONS.name] = store.bookmark(OBSERVATIONS)
    return store.read(LATEST_OBSERVATIONS)


def define_views(store: Store) -> None:
    """Register both views as temp views for ``spark.sql`` and refresh them on every committed change."""

    def register_views(committed_store: Store) -> None:
        observations = committed_store.read(OBSERVATIONS)
        latest_weather_by_city(observations).createOrReplaceTempView(
            "latest_weather_by_city"
        )
        weather_analytics(observations).createOrReplaceTempView("weather_analytics")

    store.follow(OBSERVATIONS, register_views)


def _totals(observations: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates, with sums and counts instead of means."""
    return observations.groupBy(*CITY_COLUMNS).agg(
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        count("*").alias("record_count"),
        F.min("timestamp").alias("first_record"),
        F.max("timestamp").alias("last_record"),
        *(
            F.sum(col(name).cast(DOUBLE)).alias(f"sum_{name}")
            for name in _AVERAGED_MEASURES
        ),
        *(count(name).alias(f"count_{name}") for name in _AVERAGED_MEASURES),
    )


def analytics_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the final statistics from ``CITY_TOTALS`` partial aggregates."""
    means = {
        f"avg_{name}": try_divide(f"sum_{name}", f"count_{name}")
        for name in _AVERAGED_MEASURES
    }
    return totals.withColumns(means).select(*ANALYTICS.names)


def merge_into_totals(store: Store, new_rows: DataFrame, increment: int) -> None:
    """Merge new observations into the stored totals, without reading the history.

    ``increment`` is a monotonically increasing batch id. It is committed with the totals, so
    replaying a batch after a restart is idempotent.
    """
    if CITY_TOTALS.name in store.marks and increment <= store.marks[CITY_TOTALS.name]:
        return
    agg_funcs = {
        name: F.sum for name in CITY_TOTALS.schema.names if name not in CITY_COLUMNS
    }
    agg_funcs |= dict.fromkeys(("min_temperature", "first_record"), F.min)
    agg_funcs |= dict.fromkeys(("max_temperature", "last_record"), F.max)
    combined = store.read(CITY_TOTALS).unionByName(_totals(new_rows))
    merged = combined.groupBy(*CITY_COLUMNS).agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )
    with store.transaction():
        store.replace(CITY_TOTALS, merged)
        store.marks[CITY_TOTALS.name] = increment
