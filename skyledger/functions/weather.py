"""Weather domain helpers: city keys, weather codes, plausible ranges and colour bands."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    concat,
    expr,
    lit,
    lower,
    replace,
    try_element_at,
    when,
)

# The WMO weather interpretation codes.
WEATHER_CODES = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    56: "Light freezing drizzle",
    57: "Dense freezing drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    66: "Light freezing rain",
    67: "Heavy freezing rain",
    71: "Slight snow fall",
    73: "Moderate snow fall",
    75: "Heavy snow fall",
    77: "Snow grains",
    80: "Slight rain showers",
    81: "Moderate rain showers",
    82: "Violent rain showers",
    85: "Slight snow showers",
    86: "Heavy snow showers",
    95: "Thunderstorm",
    96: "Thunderstorm with slight hail",
    99: "Thunderstorm with heavy hail",
}

# Inclusive bounds for valid sensor readings.
PLAUSIBLE_RANGES = {
    "latitude": (-90, 90),
    "longitude": (-180, 180),
    "temperature": (-50, 60),
    "humidity": (0, 100),
    "pressure": (800, 1100),
    "windspeed": (0, 500),
    "winddirection": (0, 360),
    "cloud_cover": (0, 100),
}


def city_key(city_name: Column | str) -> Column:
    """Normalize a city name by lowercasing it and replacing spaces with underscores.

    The root collation keeps the result independent of the machine's locale.
    """
    lowercase_name = collate(lower(collate(city_name, "UNICODE")), "UTF8_BINARY")
    return replace(lowercase_name, lit(" "), lit("_")).cast("string")


def describe_weather_code(code: Column) -> Column:
    """Return the description of a weather code, or 'Unknown (<code>)'."""
    map_entries = ", ".join(
        f"{wmo_code}, '{description}'"
        for wmo_code, description in WEATHER_CODES.items()
    )
    unknown_label = concat(
        lit("Unknown ("), format_nullable(code.cast("string")), lit(")")
    )
    return coalesce(try_element_at(expr(f"map({map_entries})"), code), unknown_label)


def format_nullable(value: Column) -> Column:
    """Replace null with the string 'None' for use in messages."""
    return coalesce(value, lit("None"))


def classify_condition(code: Column) -> Column:
    """Classify a weather code as 'dry', 'fog' or 'wet'; null for any other code."""
    return (
        when(code.between(0, 3), "dry")
        .when(code.isin(45, 48), "fog")
        .when(code.between(51, 99), "wet")
    )


def humidity_band(humidity: Column) -> Column:
    """Return the gauge colour for a humidity value."""
    return (
        when(humidity < 30, "blue")
        .when(humidity < 60, "green")
        .when(humidity < 80, "yellow")
        .when(humidity >= 80, "red")
    )


def is_plausible(*col_names: str) -> Column:
    """Check that all given columns are within their plausible ranges. Null and NaN do not pass."""
    return reduce(
        and_,
        (col(col_name).between(*PLAUSIBLE_RANGES[col_name]) for col_name in col_names),
    )


def plausible_or_null(col_name: str) -> Column:
    """Replace values outside the column's plausible range with null."""
    return when(is_plausible(col_name), col(col_name))
