"""Parse raw forecast API responses into typed columns and classify each by outcome.

Bodies are parsed map-side before duplicate deliveries are dropped, so the deduplication
shuffle moves a few numbers per response rather than its JSON.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring, to_json, when
from pyspark.sql.types import DataType

from skyledger import schemas
from skyledger.functions import clock, text, zones
from skyledger.functions import json_values as json
from skyledger.functions.evaluation import repartition_if_needed
from skyledger.functions.weather import describe_weather_code
from skyledger.operators.skew import salted_join

# JSON path of each measure in the response body.
MEASURE_PATHS = {
    "temperature": ".current.temperature_2m",
    "feels_like": ".current.apparent_temperature",
    "humidity": ".current.relative_humidity_2m",
    "pressure": ".current.pressure_msl",
    "windspeed": ".current.wind_speed_10m",
    "winddirection": ".current.wind_direction_10m",
    "cloud_cover": ".current.cloud_cover",
    "weathercode": ".current.weather_code",
    "uv_index": ".daily.uv_index_max[0]",
}

# Outcomes grouped by the stage of the hourly job that produces them.
STAGES = {
    "extract": ("unknown_location", "http_error", "bad_json"),
    "transform": ("bad_section", "bad_daily"),
    "load": ("bad_value", "loaded"),
}

_SUN_EVENTS = ("sunrise", "sunset")
_READING_TIME_PATTERN = rf"{text.DATE_PATTERN}T{text.HOUR_MINUTE_PATTERN}(?:{text.SECONDS_PATTERN}{text.MICROS_PATTERN}?)?{text.OFFSET_PATTERN}?"
_SUN_TIME_PATTERN = rf"{text.DATE_PATTERN}(?:[T ]{text.HOUR_MINUTE_PATTERN}(?:{text.SECONDS_PATTERN}(?:\.\d+)?)?{text.OFFSET_PATTERN}?)?"
# JSON values the API may return when there is no sunrise or sunset.
_FALSY_JSON_VALUES = ("null", "false", '""', "[]", "{}", "0", "0.0", "-0.0")


def is_ok() -> Column:
    """Check whether a response has status 200; false if the status is null."""
    return col("status").eqNullSafe(200)


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add ``document``: the parsed body if the status is 200 and the body is a JSON object."""
    return json.with_parsed_json(responses, when(is_ok(), col("body")))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each distinct response with status 200 and a JSON object body into typed columns."""
    documents = with_parsed_body(
        repartition_if_needed(responses).filter(is_ok())
    ).filter("document IS NOT NULL")
    return _with_typed_values(documents).drop("body").dropDuplicates(["response_id"])


def with_current_fields(
    documents: DataFrame, field_types: Mapping[str, DataType]
) -> DataFrame:
    """Extract fields of the ``current`` object into columns of the same name; null if invalid."""
    return json.with_measures(
        documents, {name: f".current.{name}" for name in field_types}, field_types
    )


def classify_responses(
    responses: DataFrame,
    locations: DataFrame,
    extra_fields: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Return each distinct response with its parsed values, location, ``stage`` and ``outcome``.

    Locations with a ``run_at`` apply to that run only. ``corrected_utc`` interprets naive times in
    the location's time zone. ``extra_fields`` are also extracted, but never cause a rejection. Only
    rejected responses keep their ``body``.
    """
    documents = with_parsed_body(repartition_if_needed(responses))
    parsed = _with_typed_values(
        with_current_fields(documents, extra_fields) if extra_fields else documents
    )
    locations_with_zone = locations.withColumn(
        "zone", zones.resolve_time_zone(locations.sparkSession, "timezone")
    )
    join_keys = [name for name in ("city_key", "run_at") if name in locations.columns]
    joined = salted_join(
        parsed,
        locations_with_zone,
        join_keys,
        ["response_id"],
        "left",
        census=responses,
    )
    outcome = when(col("city_name").isNull(), "unknown_location").otherwise(
        coalesce("defect", lit("loaded"))
    )
    utc_from_local = zones.local_to_utc(
        clock.to_timestamp_ntz("timestamp_utc"), col("zone")
    )
    corrected_utc = when(col("time_source") == "naive", utc_from_local).otherwise(
        col("timestamp_utc")
    )
    stage = coalesce(
        *(
            when(col("outcome").isin(*outcomes), stage_name)
            for stage_name, outcomes in STAGES.items()
        )
    )
    return (
        joined.withColumns({"outcome": outcome, "corrected_utc": corrected_utc})
        .withColumn("body", when(col("outcome") != "loaded", col("body")))
        .dropDuplicates(["response_id"])
        .withColumn("stage", stage)
    )


def reading_times(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the stored and time-zone-corrected reading timestamps of each parseable response."""
    classified = classify_responses(responses.filter(is_ok()), locations).filter(
        "readable"
    )
    return classified.select(
        "response_id", "time_source", "timestamp_utc", "corrected_utc"
    )


def _with_typed_values(documents: DataFrame) -> DataFrame:
    """Replace ``document`` with typed columns and ``defect``, the first rejection reason."""
    raw_time_columns = {
        event: json.text_at(f".daily.{event}[0]") for event in _SUN_EVENTS
    }
    raw_time_columns["_time"] = json.text_at(".current.time")
    time_columns = {event: _parse_time_of_day(col(event)) for event in _SUN_EVENTS}
    time_columns["_time"] = text.full_match_or_null(col("_time"), _READING_TIME_PATTERN)
    is_code_missing = json.value_at(MEASURE_PATHS["weathercode"]).isNull()
    derived_columns = {
        "readable": col("document").isNotNull(),
        "weathercode": coalesce("weathercode", when(is_code_missing, 0)),
        "sun_valid": _is_valid_sun_time("sunrise") & _is_valid_sun_time("sunset"),
        "time_source": (
            when(col("timestamp_utc").isNull(), "run_time")
            .when(text.has_offset(col("_time")), "offset")
            .otherwise("naive")
        ),
        "timestamp_utc": coalesce("timestamp_utc", "run_at"),
    }
    return (
        json.with_measures(documents, MEASURE_PATHS, schemas.RECORD_FIELDS)
        .withColumns(raw_time_columns)
        .withColumns(time_columns)
        .withColumn("timestamp_utc", text.parse_iso_timestamp(col("_time")))
        .withColumns(derived_columns)
        .withColumns(
            {
                "weather_description": describe_weather_code(col("weathercode")),
                "defect": _rejection_reason(),
            }
        )
        .drop("document", "_time")
    )


def _parse_time_of_day(raw_time: Column) -> Column:
    """Parse the time of day of a sunrise or sunset. Any UTC offset is dropped, not applied."""
    return substring(
        text.parse_iso_timestamp_ntz(
            text.full_match_or_null(raw_time, _SUN_TIME_PATTERN)
        ).cast("string"),
        12,
        8,
    )


def _is_valid_sun_time(event: str) -> Column:
    raw_json = coalesce(to_json(json.value_at(f".daily.{event}")), lit("null"))
    return col(event).isNotNull() | raw_json.isin(*_FALSY_JSON_VALUES)


def _rejection_reason() -> Column:
    def is_present(path: str) -> Column:
        return json.value_at(path).isNotNull()

    def is_non_object(path: str) -> Column:
        return ~json.is_object(path) & is_present(path)

    is_uv_malformed = ~is_present(".daily.uv_index_max[0]") & is_present(
        ".daily.uv_index_max"
    )
    return (
        when(~is_ok(), "http_error")
        .when(~col("readable"), "bad_json")
        .when(is_non_object(".current") | is_non_object(".daily"), "bad_section")
        .when(~col("sun_valid") | is_uv_malformed, "bad_daily")
        .when(col("invalid_values") > 0, "bad_value")
    )
