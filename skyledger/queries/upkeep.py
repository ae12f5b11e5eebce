"""Queries for table initialization, migration and maintenance."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from skyledger.plans import (
    cities,
    hourly,
    legacy,
    loading,
    maintenance,
    measures,
    relational,
    staging,
    views,
)
from skyledger.plans.locations import read_default_cities, read_locations
from skyledger.queries.support import (
    SNAPSHOT_TIME,
    read_observations,
    query,
    create_scratch_store,
)
from skyledger.schemas import (
    CITY_COLUMNS,
    LOCATION_FIELDS,
    COORDINATE_COLUMNS,
    READING_KEY,
)
from skyledger.sources.inputs import has_files, input_path, read_input
from skyledger.sources.jdbc import Database
from skyledger.sources.parquet import read_history
from skyledger.sources.scratch import materialize, create_scratch_folder
from skyledger.sources.store import Store
from skyledger.sources.tables import CITIES, OBSERVATIONS

log = logging.getLogger(__name__)


@query
def initialize_store(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """The city table after set-up; default cities that had to be added have no ``stored_id``."""
    store = create_scratch_store(spark, data_dir, CITIES, optional=True)
    added_df = cities.initialize_store(store, read_default_cities(spark, data_dir), now)
    flagged_df = store.read(CITIES).join(
        added_df.select("id", lit(True).alias("added")), "id", "left"
    )
    stored_id = when(col("added").isNull(), col("id")).alias("stored_id")
    return flagged_df.select(stored_id, *LOCATION_FIELDS, "is_active", "created_at")


@query
def add_cities(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Apply the city additions requested by operators and return the outcome of each."""
    additions_df = read_input(spark, data_dir, "city_additions", optional=["is_active"])
    return cities.add_cities(
        create_scratch_store(spark, data_dir, CITIES), additions_df, now
    )


@query
def migrate_to_utc(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Add the UTC timestamp column to the v1 observations table and return the result."""
    store = create_scratch_store(spark, data_dir)
    maintenance.migrate_to_utc(
        store, read_input(spark, data_dir, "weather_data_v1"), now
    )
    return store.read(OBSERVATIONS)


@query
def backfill_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing UTC timestamps and return the timestamps of all observations."""
    backfilled_df = maintenance.backfill_utc(
        create_scratch_store(spark, data_dir, OBSERVATIONS)
    )
    return backfilled_df.select(
        "id", "city_name", "timestamp", "timestamp_utc", "backfilled"
    )


@query
def scan_mixed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pre- and post-migration observations as a single DataFrame."""
    layouts = {"current": "weather_data", "v1": "weather_data_v1"}
    return read_history(
        spark,
        {version: input_path(data_dir, name) for version, name in layouts.items()},
    )


@query
def merge_legacy_history(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Match legacy rows to cities, merge them into the observations table and return it."""
    store = create_scratch_store(spark, data_dir, OBSERVATIONS)
    history_df = read_input(spark, data_dir, "legacy_weather")
    legacy.merge_history(
        store, history_df, read_input(spark, data_dir, "cities_config"), now
    )
    value_columns = (
        "temperature",
        "humidity",
        "windspeed",
        "winddirection",
        "weathercode",
    )
    return legacy.read_observations_with_source(store).select(
        "source",
        *CITY_COLUMNS,
        "timezone",
        *COORDINATE_COLUMNS,
        *value_columns,
        "timestamp",
        "timestamp_utc"
    )


@query
def retention_cleanup(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    days_to_keep: int = maintenance.DAYS_TO_KEEP,
) -> DataFrame:
    """Apply the retention policy and return the remaining observations."""
    store = create_scratch_store(spark, data_dir, OBSERVATIONS)
    maintenance.apply_retention(store, now, days_to_keep)
    return store.read(OBSERVATIONS)


@query
def retention_preview(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Preview what a retention period of 7, 14 or 30 days would delete."""
    return maintenance.retention_preview(read_observations(spark, data_dir), now)


@query
def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations and return each remaining row with its original number of copies."""
    store = create_scratch_store(spark, data_dir, OBSERVATIONS)
    duplicates_df = maintenance.deduplicate(store).selectExpr("kept_id AS id", "copies")
    deduped_df = (
        store.read(OBSERVATIONS).join(duplicates_df, "id", "left").fillna({"copies": 1})
    )
    return deduped_df.select("id", *READING_KEY, "temperature", "humidity", "copies")


@query
def cluster_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster observations by day, city and time, and return the partition inventory."""
    store = create_scratch_store(spark, data_dir, OBSERVATIONS)
    maintenance.cluster_observations(store)
    return maintenance.partition_inventory(store)


@query
def nightly_maintenance(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run backfill, deduplication and retention, and report their combined effect per city."""
    return maintenance.nightly_maintenance(
        create_scratch_store(spark, data_dir, OBSERVATIONS), now
    )


@query
def maintain_during_load(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Commit a load during nightly maintenance, vacuum superseded data and return the table."""
    store = create_scratch_store(spark, data_dir)
    store.append(OBSERVATIONS, read_observations(spark, data_dir))
    with store.transaction():
        maintenance.nightly_maintenance(store, now)
        concurrent_store = Store(spark, str(store.path))
        staging.load_records(
            concurrent_store, read_input(spark, data_dir, "staged_records"), now
        )
    log.info("%s", store.free_superseded(older_than=timedelta()))
    value_columns = ("temperature", "humidity", "timestamp", "timestamp_utc")
    return loading.with_origin(store, staging.STAGED).select(
        "source", "origin_id", *CITY_COLUMNS, *value_columns
    )


@query
def serve_live_views(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return snapshots of the two joined views: initially, after a load and after retention."""

    def snapshot_views(stage: str) -> DataFrame:
        statement = """
            SELECT :stage AS stage, city_name, totals.country, record_count, avg_temperature,
                   first_record, last_record, timestamp_utc AS latest_utc
            FROM weather_analytics totals JOIN latest_weather_by_city USING (city_name)"""
        return materialize(spark.sql(statement, {"stage": stage}))

    store = create_scratch_store(spark, data_dir, OBSERVATIONS)
    views.define_views(store)
    initial_df = snapshot_views("stored")
    staging.load_records(store, read_input(spark, data_dir, "staged_records"), now)
    after_load_df = snapshot_views("loaded")
    maintenance.apply_retention(store, now)
    return initial_df.unionByName(after_load_df).unionByName(snapshot_views("cleaned"))


@query
def extend_stored_measures(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the responses, add the optional measure columns and return the extended table."""
    store = create_scratch_store(spark, data_dir, OBSERVATIONS)
    responses_df = read_input(spark, data_dir, "forecast_responses")
    hourly.load_responses(store, responses_df, read_locations(spark, data_dir), now)
    measures.extend_measures(store, responses_df)
    return loading.with_origin(store, hourly.FORECASTS).select(
        "source",
        "origin_id",
        *CITY_COLUMNS,
        "temperature",
        "timestamp_utc",
        *measures.OPTIONAL_MEASURES
    )


@query
def sync_relational_store(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    database: Database | None = None,
) -> DataFrame:
    """Import the database, load and export the staged records, and reconcile both sides per city.

    If ``database`` is omitted, an embedded database is seeded from the tables in ``data_dir``.
    The embedded database works only in local mode.
    """
    if database is None:
        database = Database.embedded(spark, create_scratch_folder(spark, "database"))
        for table in relational.SHARED_TABLES:
            database.create(table)
            database.insert_missing(table, read_input(spark, data_dir, table.name))
    store = create_scratch_store(spark, data_dir)
    relational.import_tables(store, database)
    if has_files(spark, data_dir, "staged_records"):
        staging.load_records(store, read_input(spark, data_dir, "staged_records"), now)
    relational.export_new_rows(store, database)
    return relational.reconcile(store, database)
