"""The dashboard's city selector and five panels. Filter values are never interpolated into SQL."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_first, row_number

from skyledger.functions.weather import humidity_band
from skyledger.operators.filters import (
    ALL_CITIES,
    filter_by_time_range,
    filter_by_cities,
)
from skyledger.plans.views import get_latest_rows
from skyledger.schemas import DOUBLE, TIMESTAMP, INT, TEXT, columns
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Store, Table

RANKING_SIZE = 10

CONDITIONS = columns(
    city_name=TEXT,
    temperature=DOUBLE,
    humidity=INT,
    windspeed=DOUBLE,
    weather_description=TEXT,
    last_update=TIMESTAMP,
)
PANELS = {
    "cities": Table("panel_cities", columns(city_name=TEXT)),
    "temperature": Table(
        "panel_temperature", columns(time=TIMESTAMP, value=DOUBLE, metric=TEXT)
    ),
    "humidity": Table(
        "panel_humidity", columns(time=TIMESTAMP, value=INT, metric=TEXT)
    ),
    "latest": Table("panel_latest", CONDITIONS),
    "gauge": Table("panel_gauge", columns(city_name=TEXT, humidity=INT, band=TEXT)),
    "top": Table("panel_top", columns(position=INT, city_name=TEXT, value=DOUBLE)),
}


@dataclass(frozen=True)
class Selection:
    """Dashboard filters: an inclusive time range and pipe-delimited city names."""

    start: datetime
    end: datetime
    cities: str = ALL_CITIES

    @classmethod
    def default(cls, now: datetime, cities: str = ALL_CITIES) -> "Selection":
        """Select the last week, plus six hours ahead to cover local times stored as UTC."""
        return cls(now - timedelta(days=7), now + timedelta(hours=6), cities)

    def of(self, observations: DataFrame) -> DataFrame:
        """Filter observations to the selected time range and cities."""
        return filter_by_cities(
            filter_by_time_range(observations, self.start, self.end), self.cities
        )


def city_options(observations: DataFrame) -> DataFrame:
    """Return distinct city names for the selector, sorted by code point."""
    return observations.select("city_name").distinct().orderBy("city_name")


def _time_series(observations: DataFrame, value_column: str) -> DataFrame:
    select_exprs = (
        "timestamp_utc AS time",
        f"{value_column} AS value",
        "city_name AS metric",
    )
    # Break ties by id so that rows with a skewed timestamp are split across tasks.
    return observations.selectExpr(*select_exprs, "id").orderBy("time", "id").drop("id")


def temperature_series(observations: DataFrame, selection: Selection) -> DataFrame:
    """Return the selected temperature time series. Nulls are kept and render as chart gaps."""
    return _time_series(selection.of(observations), "temperature")


def humidity_series(observations: DataFrame, selection: Selection) -> DataFrame:
    """Return the selected humidity time series, excluding nulls."""
    return _time_series(
        selection.of(observations).filter("humidity IS NOT NULL"), "humidity"
    )


def format_conditions(latest_rows: DataFrame) -> DataFrame:
    """Format rows for the conditions panel, rounding half away from zero."""
    display_columns = {name: F.round(name, 1) for name in ("temperature", "windspeed")}
    display_columns["last_update"] = col("timestamp_utc")
    return latest_rows.withColumns(display_columns).select(*CONDITIONS.names)


def latest_conditions(observations: DataFrame, cities: str = ALL_CITIES) -> DataFrame:
    """Return the latest reading for each selected city, regardless of age."""
    return format_conditions(get_latest_rows(filter_by_cities(observations, cities)))


def humidity_gauge(observations: DataFrame, city: str | None = None) -> DataFrame:
    """Return the latest humidity and its colour band for one city or all cities."""
    if city is not None:
        observations = observations.filter(col("city_name") == city)
    band = humidity_band(col("humidity")).alias("band")
    return get_latest_rows(observations).select("city_name", "humidity", band)


def ranking_order() -> list[Column]:
    """Return sort keys for descending temperature, with nulls first to highlight missing data."""
    return [desc_nulls_first("value"), asc("city_name")]


def top_temperatures(
    observations: DataFrame, selection: Selection, limit: int = RANKING_SIZE
) -> DataFrame:
    """Return the top ``limit`` selected cities by maximum temperature in the time range."""
    position = row_number().over(Window.orderBy(*ranking_order())).alias("position")
    return (
        selection.of(observations)
        .groupBy("city_name")
        .agg(F.max("temperature").alias("value"))
        .orderBy(*ranking_order())
        .limit(limit)
        .select(position, "city_name", "value")
    )


def refresh_dashboard(
    store: Store,
    observations: DataFrame,
    selection: Selection,
    gauge_city: str | None = None,
    latest_rows: DataFrame | None = None,
) -> None:
    """Publish the selector and all panels atomically from one snapshot of the observations.

    The full history is scanned once to compute ``latest_rows`` unless it is provided; other queries
    read only the selected time range. The gauge defaults to the first city by name.
    """
    display_columns = [
        name for name in CONDITIONS.names if name in observations.columns
    ]
    if latest_rows is None:
        latest_rows = get_latest_rows(observations)
    latest_rows = materialize(
        latest_rows.select("id", "timestamp_utc", *display_columns)
    )
    if gauge_city is None:
        gauge_city = latest_rows.agg(F.min("city_name")).collect()[0][0]
    panels = {
        "cities": city_options(latest_rows),
        "temperature": temperature_series(observations, selection),
        "humidity": humidity_series(observations, selection),
        "latest": format_conditions(filter_by_cities(latest_rows, selection.cities)),
        "gauge": humidity_gauge(latest_rows, gauge_city),
        "top": top_temperatures(observations, selection),
    }
    with store.transaction():
        for name, df in panels.items():
            store.replace(PANELS[name], df)


def read_published_panels(store: Store) -> DataFrame:
    """Union all published panels in long format: panel, metric, time, value and label."""
    column_mappings = {
        "cities": ("city_name", "NULL", "NULL", "NULL"),
        "temperature": ("metric", "time", "value", "NULL"),
        "humidity": ("metric", "time", "value", "NULL"),
        "latest": ("city_name", "last_update", "temperature", "weather_description"),
        "gauge": ("city_name", "NULL", "humidity", "NULL"),
        "top": ("city_name", "NULL", "value", "NULL"),
    }
    panels = (
        store.read(PANELS[name]).selectExpr(
            f"'{name}' AS panel",
            f"{metric} AS metric",
            f"CAST({time} AS TIMESTAMP_LTZ) AS time",
            f"CAST({value} AS DOUBLE) AS value",
            f"CAST({label} AS STRING) AS label",
        )
        for name, (metric, time, value, label) in column_mappings.items()
    )
    return reduce(DataFrame.unionByName, panels)
