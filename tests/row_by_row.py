"""Pure-Python, row-by-row reference implementation of the JSON rules, used to verify Spark output."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from zoneinfo import ZoneInfo, available_timezones

from tests.support import read_table

INVALID = object()
TIMEZONES = available_timezones()
CURRENT_FIELDS = {
    "temperature": ("temperature_2m", float),
    "feels_like": ("apparent_temperature", float),
    "humidity": ("relative_humidity_2m", int),
    "pressure": ("pressure_msl", float),
    "windspeed": ("wind_speed_10m", float),
    "winddirection": ("wind_direction_10m", float),
    "cloud_cover": ("cloud_cover", int),
    "weathercode": ("weather_code", int),
}
LEGACY_FIELDS = {
    "temperature": float,
    "windspeed": float,
    "winddirection": float,
    "weathercode": int,
}
# WMO weather codes, mapped to the descriptions shown on the dashboards.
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


def distinct(folder: str, table_name: str) -> list[dict]:
    return list(
        {row["response_id"]: row for row in read_table(folder, table_name)}.values()
    )


def parse_json_object(body: str | None) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def cast_value(value, target_type: type):
    if value is None:
        return None
    if isinstance(value, str):
        if not re.fullmatch(r"[-+.0-9eE]+", value.strip()):
            return INVALID
        try:
            value = target_type(value)
        except ValueError:
            return INVALID
    if type(value) not in (int, float) or not math.isfinite(value):
        return INVALID
    if target_type is float:
        return float(value)
    rounded = int(Decimal(str(value)).to_integral_value(ROUND_HALF_UP))
    return rounded if -(2**31) <= rounded < 2**31 else INVALID


def _parse_iso_datetime(value, pattern: str) -> datetime | None:
    if isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII):
        try:
            return datetime.fromisoformat(value)
        except ValueError:
            return None
    return None


def _parse_sun_time(value):
    if not value:
        return None
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?"
    parsed = _parse_iso_datetime(value[0], pattern) if isinstance(value, list) else None
    return parsed.strftime("%H:%M:%S") if parsed else INVALID


def _to_naive_utc(timestamp: datetime) -> datetime:
    return timestamp.astimezone(UTC).replace(tzinfo=None)


def _resolve_timestamps(value, run_at: datetime, timezone: str | None) -> dict:
    parsed = _parse_iso_datetime(
        value, r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?"
    )
    if parsed is None:
        return dict(time_source="run_time", timestamp_utc=run_at, corrected_utc=run_at)
    if parsed.tzinfo:
        return dict(
            time_source="offset",
            timestamp_utc=_to_naive_utc(parsed),
            corrected_utc=_to_naive_utc(parsed),
        )
    corrected = (
        _to_naive_utc(parsed.replace(tzinfo=ZoneInfo(timezone)))
        if timezone in TIMEZONES
        else None
    )
    return dict(time_source="naive", timestamp_utc=parsed, corrected_utc=corrected)


def _index_by_city_key(cities: list[dict], order_by: str) -> dict[str, dict]:
    sorted_cities = sorted(cities, key=lambda row: row[order_by])
    return {"_".join(row["city_name"].lower().split(" ")): row for row in sorted_cities}


def load_default_locations(folder: str) -> dict[str, dict]:
    return _index_by_city_key(read_table(folder, "default_cities"), "city_name")


def locations(folder: str, run_at: datetime = datetime.max) -> dict[str, dict]:
    active_cities = [
        row for row in read_table(folder, "cities_config") if row["is_active"]
    ]
    cities_as_of_run = [
        row for row in active_cities if (row["created_at"] or datetime.min) <= run_at
    ]
    return _index_by_city_key(cities_as_of_run, "id") or load_default_locations(folder)


def _parse_forecast(row: dict, location: dict) -> dict:
    body = parse_json_object(row["body"]) if row["status"] == 200 else None
    sections = [(body or {}).get(name, {}) for name in ("current", "daily")]
    current, daily = (
        section if isinstance(section, dict) else {} for section in sections
    )
    uv = daily.get("uv_index_max", [None])
    has_uv = isinstance(uv, list) and len(uv) > 0
    raw_values = {"weather_code": 0} | current
    measures = {
        name: cast_value(raw_values.get(key), target_type)
        for name, (key, target_type) in CURRENT_FIELDS.items()
    }
    measures["uv_index"] = cast_value(uv[0], float) if has_uv else None
    sun_times = {
        event: _parse_sun_time(daily.get(event)) for event in ("sunrise", "sunset")
    }
    values = {
        name: None if value is INVALID else value
        for name, value in (measures | sun_times).items()
    }
    outcome_rules = [
        (not location, "extract", "unknown_location"),
        (row["status"] != 200, "extract", "http_error"),
        (body is None, "extract", "bad_json"),
        (
            not all(isinstance(section, dict) for section in sections),
            "transform",
            "bad_section",
        ),
        (INVALID in sun_times.values() or not has_uv, "transform", "bad_daily"),
        (INVALID in measures.values(), "load", "bad_value"),
        (True, "load", "loaded"),
    ]
    stage, outcome = next(result for applies, *result in outcome_rules if applies)
    timestamps = _resolve_timestamps(
        current.get("time"), row["run_at"], location.get("timezone")
    )
    code = values["weathercode"]
    derived = dict(
        readable=body is not None,
        invalid_values=list(measures.values()).count(INVALID),
        sun_valid=INVALID not in sun_times.values(),
        weather_description=(
            WEATHER_CODES[code] if code in WEATHER_CODES else f"Unknown ({code})"
        ),
        visibility=None,
        timestamp=timestamps["timestamp_utc"],
        stage=stage,
        outcome=outcome,
    )
    return location | row | values | timestamps | derived


def get_expected_forecasts(folder: str, location_loader=None) -> list[dict]:
    get_locations = cache(location_loader or (lambda run_at: locations(folder)))
    rows = distinct(folder, "forecast_responses")
    return [
        _parse_forecast(row, get_locations(row["run_at"]).get(row["city_key"], {}))
        for row in rows
    ]


def plain_decimal(value: float) -> str:
    text = format(Decimal(repr(value)), "f")
    return text if "." in text else f"{text}.0"


def _parse_legacy_run(row: dict) -> dict:
    body = parse_json_object(row["body"])
    weather = (body or {}).get("current_weather")
    has_required_fields = isinstance(weather, dict) and set(LEGACY_FIELDS) <= set(
        weather
    )
    values = {
        name: cast_value(weather[name], target_type)
        for name, target_type in LEGACY_FIELDS.items()
        if has_required_fields
    }
    failure_conditions = {
        "http_error": row["status"] != 200,
        "bad_json": body is None,
        "missing_field": not has_required_fields,
        "bad_value": INVALID in values.values(),
    }
    coordinate_params = "&".join(
        f"{name}={plain_decimal(row[name])}" for name in ("latitude", "longitude")
    )
    derived = dict(
        cause=next(
            (cause for cause, applies in failure_conditions.items() if applies), None
        ),
        timestamp=row["run_at"] + timedelta(minutes=330),
        endpoint=f"/v1/forecast?{coordinate_params}&current_weather=true",
    )
    return row | values | derived


def get_expected_legacy_runs(folder: str) -> list[dict]:
    return [_parse_legacy_run(row) for row in distinct(folder, "legacy_responses")]


def get_expected_rosters(folder: str) -> list[dict]:
    fallback = sorted(
        read_table(folder, "roster_fallback"), key=lambda row: row["seat"]
    )
    runs = []
    for row in distinct(folder, "roster_responses"):
        body = parse_json_object(row["body"]) or {}
        has_required_fields = "number" in body and "people" in body
        failed = (
            row["status"] is None or row["status"] >= 400 or not has_required_fields
        )
        people_count, people = (
            (len(fallback), fallback) if failed else (body["number"], body["people"])
        )
        is_int32 = type(people_count) is int and -(2**31) <= people_count < 2**31
        entries = people if isinstance(people, list) else []
        valid_entries = {
            position: person
            for position, person in enumerate(entries, 1)
            if isinstance(person, dict)
            and all(
                isinstance(person.get(key, 0), str | None) for key in ("name", "craft")
            )
        }
        counts = dict(listed=len(entries), skipped=len(entries) - len(valid_entries))
        headcount = dict(
            number_of_people=people_count if is_int32 else None, used_fallback=failed
        )
        runs.append(row | headcount | counts | {"usable": valid_entries})
    return runs
