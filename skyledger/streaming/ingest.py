"""Append-only streams for hourly ingestion and deduplication of readings.

Duplicates must be detected however late they arrive, so state cannot be expired with a watermark.
Deduplication therefore runs against a table, and each micro-batch reads only the day partitions
it affects.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.functions import clock
from skyledger.operators.ranking import first_per_group
from skyledger.operators.skew import prefilter_by_batch_keys
from skyledger.plans.hourly import load_responses, save_reports
from skyledger.plans.locations import read_locations_by_run
from skyledger.schemas import READING_KEY
from skyledger.sources.scratch import materialize
from skyledger.sources.store import UNDATED_PARTITION, Store, Table
from skyledger.sources.tables import OBSERVATIONS
from skyledger.streaming.runner import start

UNTIMED_QUARANTINE = Table("untimed_quarantine", schemas.WEATHER_DATA)


def ingest_responses(
    responses: DataFrame, store: Store, locations: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest streaming responses for fixed locations, saving quarantined rows and load counts."""

    def load_batch(batch_df: DataFrame) -> None:
        load_responses(store, batch_df, locations, datetime.now(UTC))

    return start(responses, store, "ingest_responses", load_batch, every)


def follow_configuration(
    responses: DataFrame,
    store: Store,
    configuration: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest streaming responses using the cities configured when each response's run started.

    ``configuration`` is an input folder and defaults to the store itself. It is reloaded for every
    micro-batch, so adding cities needs no restart. Each micro-batch also saves a summary and a
    quality report.
    """

    def load_batch(batch_df: DataFrame) -> None:
        now = datetime.now(UTC)
        locations = read_locations_by_run(
            store.spark, configuration or str(store.path), batch_df
        )
        save_reports(
            store,
            load_responses(store, batch_df, materialize(locations), now).counts,
            now,
        )

    return start(responses, store, "ingest_responses", load_batch, every)


def dedupe_observations(
    observations: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each reading and quarantine rows with no UTC timestamp."""

    def append_new_readings(batch_df: DataFrame) -> None:
        days = OBSERVATIONS.days_of(batch_df)
        deduped_df = first_per_group(
            batch_df.filter("timestamp_utc IS NOT NULL"), READING_KEY, "id"
        )
        hour = clock.slot("timestamp_utc", clock.HOUR)
        existing_df = prefilter_by_batch_keys(
            store.read(OBSERVATIONS, days), batch_df, *schemas.CITY_COLUMNS, hour
        )
        store.append(
            OBSERVATIONS, deduped_df.join(existing_df, list(READING_KEY), "left_anti")
        )
        if UNDATED_PARTITION in days:
            store.append(UNTIMED_QUARANTINE, batch_df.filter("timestamp_utc IS NULL"))

    return start(observations, store, "dedupe_observations", append_new_readings, every)
