"""Schemas, keys and constraints of the input tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema from the given columns, in order."""
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


CITY_COLUMNS = ("city_name", "country")
COORDINATE_COLUMNS = ("latitude", "longitude")
READING_KEY = (*CITY_COLUMNS, "timestamp_utc")

# Constraints on stored rows: non-null columns and maximum string lengths in code points.
REQUIRED_COLUMNS = (*CITY_COLUMNS, *COORDINATE_COLUMNS)
MAX_TEXT_LENGTHS = {"city_name": 100, "country": 100, "timezone": 50}

LOCATION_FIELDS = dict(
    city_name=TEXT, country=TEXT, latitude=DOUBLE, longitude=DOUBLE, timezone=TEXT
)

# The 20 observation fields supplied by a collector; the store adds id and created_at.
RECORD_FIELDS = dict(
    city_name=TEXT,
    country=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    temperature=DOUBLE,
    feels_like=DOUBLE,
    humidity=INT,
    pressure=DOUBLE,
    windspeed=DOUBLE,
    winddirection=DOUBLE,
    visibility=DOUBLE,
    uv_index=DOUBLE,
    cloud_cover=INT,
    weathercode=INT,
    weather_description=TEXT,
    sunrise=TEXT,
    sunset=TEXT,
    timezone=TEXT,
    timestamp=TIMESTAMP_NTZ,
    timestamp_utc=TIMESTAMP,
)

LEGACY_MEASURES = dict(
    temperature=DOUBLE, windspeed=DOUBLE, winddirection=DOUBLE, weathercode=INT
)

WEATHER_DATA = columns(id=BIGINT, **RECORD_FIELDS, created_at=TIMESTAMP_NTZ)
WEATHER_DATA_V1 = StructType(
    [field for field in WEATHER_DATA if field.name != "timestamp_utc"]
)
CITIES_CONFIG = columns(
    id=BIGINT, **LOCATION_FIELDS, is_active=BOOLEAN, created_at=TIMESTAMP_NTZ
)
DEFAULT_CITIES = columns(**LOCATION_FIELDS)
CITY_ADDITIONS = columns(addition_id=BIGINT, **LOCATION_FIELDS, is_active=BOOLEAN)
FORECAST_RESPONSES = columns(
    response_id=BIGINT,
    run_at=TIMESTAMP,
    city_key=TEXT,
    requested_at=TIMESTAMP,
    status=INT,
    elapsed_ms=INT,
    error=TEXT,
    body=TEXT,
)
STAGED_RECORDS = columns(
    record_id=BIGINT, run_at=TIMESTAMP, **dict.fromkeys(RECORD_FIELDS, TEXT)
)
LEGACY_RESPONSES = columns(
    response_id=BIGINT,
    run_at=TIMESTAMP,
    latitude=DOUBLE,
    longitude=DOUBLE,
    status=INT,
    body=TEXT,
)
LEGACY_WEATHER = columns(
    latitude=DOUBLE, longitude=DOUBLE, **LEGACY_MEASURES, timestamp=TIMESTAMP_NTZ
)
ROSTER_RESPONSES = columns(response_id=BIGINT, run_at=TIMESTAMP, status=INT, body=TEXT)
ROSTER_FALLBACK = columns(seat=BIGINT, craft=TEXT, name=TEXT)
DASHBOARD_VIEWS = columns(
    view_id=BIGINT, cities=TEXT, time_from=TIMESTAMP, time_to=TIMESTAMP
)

INPUT_TABLES = {
    "weather_data": WEATHER_DATA,
    "weather_data_v1": WEATHER_DATA_V1,
    "cities_config": CITIES_CONFIG,
    "default_cities": DEFAULT_CITIES,
    "city_additions": CITY_ADDITIONS,
    "forecast_responses": FORECAST_RESPONSES,
    "staged_records": STAGED_RECORDS,
    "legacy_responses": LEGACY_RESPONSES,
    "legacy_weather": LEGACY_WEATHER,
    "roster_responses": ROSTER_RESPONSES,
    "roster_fallback": ROSTER_FALLBACK,
    "dashboard_views": DASHBOARD_VIEWS,
}


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *columns(**column_types)])
