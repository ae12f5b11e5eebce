"""Initialize a store and add cities to its configuration."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from skyledger.functions import clock
from skyledger.operators.skew import salted_join
from skyledger.plans.views import define_views
from skyledger.plans.writing import with_new_ids
from skyledger.schemas import CITY_COLUMNS, LOCATION_FIELDS, MAX_TEXT_LENGTHS
from skyledger.sources.store import Store
from skyledger.sources.tables import CITIES, OBSERVATIONS


def initialize_store(
    store: Store, default_cities: DataFrame, now: datetime
) -> DataFrame:
    """Create missing tables, add the default cities that are absent and define the views.

    Stored cities are never updated, so running this again changes nothing. Returns the added rows.
    """
    existing_cities = store.read(CITIES).select(*CITY_COLUMNS).distinct()
    missing_cities = default_cities.join(
        existing_cities, list(CITY_COLUMNS), "left_anti"
    )
    with store.transaction():
        new_cities = with_new_ids(
            store, CITIES, missing_cities, CITY_COLUMNS
        ).withColumns(
            {"is_active": lit(True), "created_at": clock.timestamp_ntz_lit(now)}
        )
        store.create(OBSERVATIONS)
        store.create(CITIES)
        if not new_cities.isEmpty():
            store.append(CITIES, new_cities)
    define_views(store)
    return new_cities


def add_cities(store: Store, additions: DataFrame, now: datetime) -> DataFrame:
    """Bulk insert cities and return the ``outcome`` for each input row.

    A row is 'rejected' if a value is null or too long, 'exists' if its name and country are
    already configured, 'repeat' if they duplicate an earlier addition, and otherwise 'inserted'.
    Cities default to active only if ``additions`` has no ``is_active`` column.
    """
    if "is_active" not in additions.columns:
        additions = additions.withColumn("is_active", lit(True))
    rules = [f"{name} IS NOT NULL" for name in LOCATION_FIELDS]
    rules += [f"length({name}) <= {limit}" for name, limit in MAX_TEXT_LENGTHS.items()]
    is_valid = expr(" AND ".join(rules))
    duplicate_lookup = (
        additions.filter(is_valid)
        .select(*CITY_COLUMNS, "addition_id")
        .unionByName(
            store.read(CITIES).select(*CITY_COLUMNS, "id"), allowMissingColumns=True
        )
        .groupBy(*CITY_COLUMNS)
        .agg(
            F.min("addition_id").alias("first_asked"),
            (count("id") > 0).alias("configured"),
        )
    )
    outcome = (
        when(~is_valid, "rejected")
        .when(col("configured"), "exists")
        .when(col("addition_id") > col("first_asked"), "repeat")
        .otherwise("inserted")
    )
    joined = salted_join(
        additions, duplicate_lookup, CITY_COLUMNS, ["addition_id"], "left"
    )
    is_inserted = col("outcome") == "inserted"
    insert_columns = {
        "id": when(is_inserted, col("id")),
        "is_active": when(is_inserted, col("is_active")),
        "created_at": when(is_inserted, clock.timestamp_ntz_lit(now)),
    }
    with store.transaction():
        classified = joined.withColumn("outcome", outcome)
        classified = with_new_ids(
            store, CITIES, classified, ["addition_id"]
        ).withColumns(insert_columns)
        store.append(CITIES, classified.filter(is_inserted))
    return classified.select("addition_id", *CITY_COLUMNS, "outcome", *insert_columns)
