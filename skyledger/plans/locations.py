"""Resolve the locations to poll and build their API requests."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from skyledger import schemas
from skyledger.functions import clock
from skyledger.functions.numbers import format_decimal
from skyledger.functions.weather import city_key
from skyledger.operators.ranking import first_per_group
from skyledger.operators.skew import salted_join
from skyledger.sources.inputs import has_files, read_input
from skyledger.sources.parquet import SchemaMismatchError

log = logging.getLogger(__name__)

# Fallback cities for a new installation with no default_cities table.
BUILT_IN_CITIES = [
    ("London", "United Kingdom", 51.5074, -0.1278, "Europe/London"),
    ("New York", "United States", 40.7128, -74.0060, "America/New_York"),
    ("Tokyo", "Japan", 35.6762, 139.6503, "Asia/Tokyo"),
    ("Sydney", "Australia", -33.8688, 151.2093, "Australia/Sydney"),
    ("Paris", "France", 48.8566, 2.3522, "Europe/Paris"),
]

# API field names included in a forecast request.
CURRENT_FIELDS = (
    "temperature_2m",
    "relative_humidity_2m",
    "apparent_temperature",
    "is_day",
    "precipitation",
    "rain",
    "showers",
    "snowfall",
    "weather_code",
    "cloud_cover",
    "pressure_msl",
    "surface_pressure",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
)
DAILY_FIELDS = ("sunrise", "sunset", "uv_index_max")

# Spark error classes that indicate an unreadable file rather than a cluster failure.
_UNREADABLE_FILE_ERRORS = ("FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER")


def active_cities(cities: DataFrame) -> DataFrame:
    """Return the active configured cities with their ``city_key``."""
    return _with_city_key(cities.filter("is_active"))


def resolve_locations(cities: DataFrame | None, defaults: DataFrame) -> DataFrame:
    """Return the active city with the highest id per key, or the defaults if no city is active.

    Defaults are never combined with configured cities, so a deactivated default city stays off.
    """
    if cities is None or active_cities(cities).isEmpty():
        log.warning("No active city is configured; polling the default cities.")
        return _deduplicate_locations(_with_city_key(defaults), "city_name", True)
    return _deduplicate_locations(active_cities(cities), "id", False)


def locations_by_run(
    cities: DataFrame, defaults: DataFrame, responses: DataFrame
) -> DataFrame:
    """Resolve the location for each city key and ``run_at`` from the cities created by that time.

    A city with no creation time applies to every run. Entries created before the first run collapse
    to one per key, so each window partition holds only its runs and the changes between them.
    """
    run_keys = responses.select("city_key", "run_at").distinct()
    first_run_micros = responses.agg(F.min(unix_micros("run_at"))).first()[0]
    first_run = timestamp_micros(lit(first_run_micros or 0))
    effective_from = greatest(clock.to_timestamp(col("created_at")), first_run).alias(
        "run_at"
    )
    grouped_cities = active_cities(cities).groupBy("city_key", effective_from)
    changes = grouped_cities.agg(
        F.max(struct("id", *schemas.LOCATION_FIELDS)).alias("entry")
    )
    configured = (
        run_keys.unionByName(changes, allowMissingColumns=True)
        .withColumn(
            "winner",
            F.max("entry").over(Window.partitionBy("city_key").orderBy("run_at")),
        )
        .filter("entry IS NULL AND winner IS NOT NULL")
        .select("city_key", "run_at", "winner.*", lit(False).alias("is_default"))
    )
    has_cities = (
        col("run_at") >= active_cities(cities).agg(F.min(effective_from)).scalar()
    )
    unconfigured = run_keys.filter(~has_cities.eqNullSafe(True))
    fallback = unconfigured.join(
        _deduplicate_locations(_with_city_key(defaults), "city_name", True), "city_key"
    )
    return configured.drop("id").unionByName(fallback)


def _with_city_key(cities: DataFrame) -> DataFrame:
    return cities.withColumn("city_key", city_key("city_name"))


def _deduplicate_locations(
    cities: DataFrame, sort_column: str, is_default: bool
) -> DataFrame:
    deduplicated = first_per_group(cities, ["city_key"], desc(sort_column))
    return deduplicated.select(
        "city_key", *schemas.LOCATION_FIELDS, lit(is_default).alias("is_default")
    )


def read_default_cities(spark: SparkSession, input_dir: str | None = None) -> DataFrame:
    """The default cities in a folder of inputs, or else the built-in ones."""
    if input_dir and has_files(spark, input_dir, "default_cities"):
        return read_input(spark, input_dir, "default_cities")
    return spark.createDataFrame(BUILT_IN_CITIES, schemas.DEFAULT_CITIES)


def read_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the locations from ``input_dir``. An unreadable configuration must not stop polling."""
    return resolve_locations(
        _try_read_cities(spark, input_dir), read_default_cities(spark, input_dir)
    )


def read_locations_by_run(
    spark: SparkSession, input_dir: str, responses: DataFrame
) -> DataFrame:
    """Apply ``locations_by_run`` to the current configuration, treated as empty if unreadable."""
    cities = _try_read_cities(spark, input_dir)
    if cities is None:
        cities = spark.createDataFrame([], schemas.CITIES_CONFIG)
    return locations_by_run(cities, read_default_cities(spark, input_dir), responses)


def _try_read_cities(spark: SparkSession, input_dir: str) -> DataFrame | None:
    try:
        cities = read_input(spark, input_dir, "cities_config")
        # Force a scan, since corruption inside a file only surfaces when its data is read.
        cities.write.format("noop").mode("append").save()
        return cities
    except (SchemaMismatchError, PySparkException, Py4JJavaError) as error:
        is_missing_or_invalid = isinstance(
            error, (AnalysisException, SchemaMismatchError)
        )
        if not is_missing_or_invalid and not any(
            name in str(error) for name in _UNREADABLE_FILE_ERRORS
        ):
            raise
        log.warning(
            "The city configuration cannot be read: %s", str(error).splitlines()[0]
        )
        return None


def forecast_endpoint(**parameters: Column | str) -> Column:
    """Build the forecast request path and query string for a row's coordinates."""
    query_params = {
        name: format_decimal(col(name)) for name in schemas.COORDINATE_COLUMNS
    } | parameters
    pairs = (
        concat(lit(f"{name}="), lit(value)) for name, value in query_params.items()
    )
    return concat(lit("/v1/forecast?"), concat_ws("&", *pairs))


def forecast_requests(locations: DataFrame) -> DataFrame:
    """Return the ``endpoint`` that the hourly job calls for each location."""
    endpoint = forecast_endpoint(
        current=",".join(CURRENT_FIELDS),
        daily=",".join(DAILY_FIELDS),
        timezone=col("timezone"),
        forecast_days="1",
    )
    return locations.select("city_key", endpoint.alias("endpoint"))


def shadowed_locations(cities: DataFrame) -> DataFrame:
    """Return active cities that are never polled because one with a higher id shares their key."""
    active = active_cities(cities)
    polled_cities = first_per_group(active, ["city_key"], desc("id")).select(
        "city_key", struct("id", *schemas.CITY_COLUMNS).alias("winner")
    )
    conflict_type = (
        when(col("country") != col("winner.country"), "other_country")
        .when(col("city_name") != col("winner.city_name"), "other_spelling")
        .otherwise("repeat")
    )
    return (
        salted_join(active, polled_cities, ["city_key"], ["id"])
        .filter("id != winner.id")
        .withColumn("kind", conflict_type)
        .selectExpr(
            "id", *schemas.CITY_COLUMNS, "city_key", "winner.id AS winner_id", "kind"
        )
    )
