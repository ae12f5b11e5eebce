"""Geospatial proximity queries: nearest city, neighbour comparison and clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from skyledger.functions.weather import is_plausible
from skyledger.operators import proximity
from skyledger.operators.skew import salted_join
from skyledger.schemas import CITY_COLUMNS, COORDINATE_COLUMNS
from skyledger.sources.scratch import materialize


def nearest_city_for_points(
    readings: DataFrame, cities: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Match each distinct coordinate to the nearest configured city within the radius."""
    points = materialize(
        readings.filter(is_plausible(*COORDINATE_COLUMNS))
        .groupBy(*COORDINATE_COLUMNS)
        .count()
    )
    sites = cities.filter(is_plausible(*COORDINATE_COLUMNS)).select(
        "id", *CITY_COLUMNS, *COORDINATE_COLUMNS
    )
    return proximity.with_nearest_site(points, sites, radius_km).selectExpr(
        *COORDINATE_COLUMNS,
        "count AS record_count",
        "site.id AS city_id",
        "site.city_name",
        "site.country",
        "distance_km",
    )


def neighbour_temperature_check(
    observations: DataFrame,
    radius_km: float = 25.0,
    min_neighbours: int = 2,
    max_difference: float = 5.0,
) -> DataFrame:
    """Flag sites whose mean temperature is more than ``max_difference`` from the neighbour mean."""
    sites = materialize(
        observations.filter(is_plausible("temperature", *COORDINATE_COLUMNS))
        .groupBy(*COORDINATE_COLUMNS)
        .agg(avg("temperature").alias("site_mean"))
    )
    # Round so that floating-point error does not flag a difference exactly at the threshold.
    difference = F.round(F.abs(col("site_mean") - col("neighbour_mean")), 9)
    is_suspect = (col("neighbours") >= min_neighbours) & (difference > max_difference)
    site_stats = proximity.with_neighbour_stats(sites, "site_mean", radius_km)
    return site_stats.withColumn("suspect", coalesce(is_suspect, lit(False)))


def nearby_location_groups(cities: DataFrame, radius_km: float = 3.0) -> DataFrame:
    """Cluster active cities that could share a poll, linking those within ``radius_km``."""
    active_cities = cities.filter("is_active").select(
        "id", "city_name", *COORDINATE_COLUMNS
    )
    members = materialize(
        proximity.with_proximity_group(
            active_cities.filter(is_plausible(*COORDINATE_COLUMNS)), radius_km
        )
    )
    groups = members.groupBy("group").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    invalid_locations = active_cities.filter(~is_plausible(*COORDINATE_COLUMNS))
    return (
        salted_join(members, groups, ["group"], ["id"])
        .select("id", "city_name", "group_id", "group_size")
        .union(
            invalid_locations.selectExpr(
                "id", "city_name", "id AS group_id", "1 AS group_size"
            )
        )
    )
