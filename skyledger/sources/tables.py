"""Storage layouts for tables that can also be inputs. Jobs define their other output tables."""

from skyledger import schemas
from skyledger.sources.store import Table

OBSERVATIONS = Table(
    "weather_data",
    schemas.WEATHER_DATA,
    dated_by="timestamp_utc",
    sorted_by=("city_name", "timestamp_utc", "id"),
)
CITIES = Table("cities_config", schemas.CITIES_CONFIG)
LEGACY_WEATHER = Table("legacy_weather", schemas.LEGACY_WEATHER)
LANDED_FORECASTS = Table(
    "forecast_responses", schemas.FORECAST_RESPONSES, dated_by="run_at"
)
LANDED_LEGACY = Table("legacy_responses", schemas.LEGACY_RESPONSES, dated_by="run_at")
LANDED_ROSTERS = Table("roster_responses", schemas.ROSTER_RESPONSES, dated_by="run_at")

_LANDED_TABLES = (LANDED_FORECASTS, LANDED_LEGACY, LANDED_ROSTERS)
BASE_TABLES = {
    table.name: table
    for table in (OBSERVATIONS, CITIES, LEGACY_WEATHER, *_LANDED_TABLES)
}
