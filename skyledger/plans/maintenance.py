"""Maintenance jobs for observations: migration, backfill, deduplication, retention and clustering.

Each job first scans a few narrow columns to find the affected day partitions, and rewrites only
those. Changes are atomic: readers see the table from before or after a job, never a mix. Rows
appended concurrently are left unchanged.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from skyledger.functions import clock
from skyledger.operators.ranking import first_per_group
from skyledger.plans.views import define_views
from skyledger.schemas import CITY_COLUMNS, TIMESTAMP, READING_KEY
from skyledger.session import shuffle_partitions
from skyledger.sources.scratch import materialize
from skyledger.sources.store import DAY_COLUMN, UNDATED_PARTITION, Store, distinct_days
from skyledger.sources.tables import OBSERVATIONS

log = logging.getLogger(__name__)

DAYS_TO_KEEP = 30
_UTC_MIGRATION_MARK = "utc_migration"
_FIRST_COMPLETE_DAY_MARK = "retention.first_whole_day"
# Retention uses local time, and no time zone is further behind UTC than this.
_MAX_OFFSET_BEHIND_UTC = timedelta(hours=12)
# A task can sort this many full observation rows in a few hundred megabytes.
_ROWS_PER_TASK = 500_000


def utc_time(offset: timedelta = clock.COLLECTOR_OFFSET) -> Column:
    """Return ``timestamp_utc``, falling back to the local time converted with UTC ``offset``."""
    return coalesce("timestamp_utc", clock.to_timestamp(col("timestamp"), offset))


def with_utc_column(
    df: DataFrame, now: datetime, offset: timedelta = clock.COLLECTOR_OFFSET
) -> DataFrame:
    """Add ``timestamp_utc`` if missing, and fill nulls from the local time, or else ``now``."""
    if "timestamp_utc" not in df.columns:
        df = df.withColumn("timestamp_utc", lit(None).cast(TIMESTAMP))
    return df.withColumn(
        "timestamp_utc", coalesce(utc_time(offset), clock.timestamp_lit(now))
    )


def migrate_to_utc(
    store: Store,
    source: DataFrame,
    now: datetime,
    offset: timedelta = clock.COLLECTOR_OFFSET,
) -> None:
    """Migrate a table that predates the UTC column into the observations, and redefine the views.

    The source files are not modified, and an already migrated store is skipped. A store that
    holds other observations is rejected, because ids from two sequences would collide.
    """
    if _UTC_MIGRATION_MARK not in store.marks:
        if store.has(OBSERVATIONS) and not store.read(OBSERVATIONS).isEmpty():
            raise ValueError(
                f"{store.path} already holds observations; migrate into a new store."
            )
        with store.transaction():
            store.replace(OBSERVATIONS, with_utc_column(source, now, offset))
            source_count = source.count()
            target_count = store.read(OBSERVATIONS).count()
            if target_count != source_count:
                raise RuntimeError(
                    f"The migration read {source_count} rows but wrote {target_count}."
                )
            store.marks[_UTC_MIGRATION_MARK] = target_count
    define_views(store)


def backfill_utc(store: Store, offset: timedelta = clock.COLLECTOR_OFFSET) -> DataFrame:
    """Backfill null UTC timestamps from the local time, moving those rows to their day partitions.

    Returns the updated table, with ``backfilled`` true where a null was filled.
    """
    unchanged = store.read(OBSERVATIONS).filter("timestamp_utc IS NOT NULL")
    undated = store.read(OBSERVATIONS, [UNDATED_PARTITION])
    store.replace(
        OBSERVATIONS,
        undated.withColumn("timestamp_utc", utc_time(offset)),
        [UNDATED_PARTITION],
    )
    rewritten = store.last_written(OBSERVATIONS)
    return unchanged.withColumn("backfilled", lit(False)).unionByName(
        rewritten.withColumn("backfilled", col("timestamp_utc").isNotNull())
    )


def _retention_cutoff(now: datetime, days_to_keep: int) -> Column:
    if days_to_keep < 0:
        raise ValueError("days_to_keep must not be negative")
    return clock.timestamp_ntz_lit(now - timedelta(days=days_to_keep))


def _is_expired(now: datetime, days_to_keep: int) -> Column:
    """Check whether the local timestamp is before the retention cutoff. Nulls never expire."""
    return coalesce(col("timestamp") < _retention_cutoff(now, days_to_keep), lit(False))


def first_whole_day(store: Store) -> date | None:
    """Return the first UTC day unaffected by retention, or ``None`` if retention has never run."""
    day = store.marks.get(_FIRST_COMPLETE_DAY_MARK)
    return day and date.fromisoformat(day)


def _record_retention_boundary(store: Store, now: datetime, days_to_keep: int) -> None:
    max_cutoff_utc = (
        clock.as_utc(now) - timedelta(days=days_to_keep) + _MAX_OFFSET_BEHIND_UTC
    )
    day = (max_cutoff_utc + clock.DAY - clock.MICROSECOND).date().isoformat()
    store.marks[_FIRST_COMPLETE_DAY_MARK] = max(
        day, store.marks.get(_FIRST_COMPLETE_DAY_MARK, day)
    )


def apply_retention(
    store: Store, now: datetime, days_to_keep: int = DAYS_TO_KEEP
) -> int:
    """Delete rows older than ``days_to_keep`` and return the number deleted.

    Fully expired partitions are dropped without being read again.
    """
    is_expired = _is_expired(now, days_to_keep)
    daily_counts = (
        store.read(OBSERVATIONS)
        .groupBy(DAY_COLUMN)
        .agg(count_if(is_expired).alias("expired"), count_if(~is_expired).alias("kept"))
        .filter("expired > 0")
        .collect()
    )
    if daily_counts:
        partially_expired = store.read(
            OBSERVATIONS, [row[DAY_COLUMN] for row in daily_counts if row.kept]
        )
        with store.transaction():
            store.replace(
                OBSERVATIONS,
                partially_expired.filter(~is_expired),
                [row[DAY_COLUMN] for row in daily_counts],
            )
            _record_retention_boundary(store, now, days_to_keep)
    deleted_count = sum(row.expired for row in daily_counts)
    log.info("Retention of %d days deleted %d rows.", days_to_keep, deleted_count)
    return deleted_count


def retention_preview(
    observations: DataFrame, now: datetime, periods: Sequence[int] = (7, 14, 30)
) -> DataFrame:
    """Report what each retention period would delete, using a single scan."""
    city_counts = observations.groupBy("city_name").agg(
        count("*").alias("stored"),
        *(
            count_if(_is_expired(now, days)).alias(f"expired_{days}")
            for days in set(periods)
        ),
    )
    period_summaries = [
        struct(
            lit(days).alias("days_to_keep"),
            _retention_cutoff(now, days).alias("cutoff"),
            zeroifnull(F.sum(f"expired_{days}")).alias("deleted_count"),
            zeroifnull(F.sum("stored") - F.sum(f"expired_{days}")).alias("kept_count"),
            count_if(col(f"expired_{days}") == col("stored")).alias("cities_emptied"),
        )
        for days in periods
    ]
    return city_counts.agg(array(*period_summaries).alias("lines")).select(
        inline("lines")
    )


def _dedup_key() -> list[Column | str]:
    """Return the deduplication key. Rows with a null UTC timestamp are never duplicates."""
    return [*READING_KEY, when(col("timestamp_utc").isNull(), col("id"))]


def _last_copies(
    observations: DataFrame, row_count: int, most_copies: int
) -> DataFrame:
    """Return the last stored row of each reading, range-partitioned by day for ``Store.replace``.

    A single shuffle both co-locates duplicates and sets the file layout. If a reading has too many
    duplicates for one task, an extra shuffle runs first to reduce them map-side.
    """
    num_partitions = -(-row_count // _ROWS_PER_TASK)
    if most_copies > _ROWS_PER_TASK:
        observations = first_per_group(observations, _dedup_key(), desc("id"))
    *reading_key, undated_id = _dedup_key()
    keyed = observations.withColumns(
        {DAY_COLUMN: OBSERVATIONS.day(), "_undated_id": undated_id}
    )
    keys = (DAY_COLUMN, *reading_key, "_undated_id")
    if num_partitions > shuffle_partitions(observations.sparkSession):
        repartitioned = keyed.repartitionByRange(num_partitions, *keys)
    else:
        repartitioned = keyed.repartitionByRange(*keys)
    return first_per_group(repartitioned, keys, desc("id")).drop("_undated_id")


def deduplicate(store: Store) -> DataFrame:
    """Keep only the last stored row of each reading.

    Returns the readings that had duplicates, with their ``kept_id`` and ``copies``.
    """
    duplicates = materialize(
        store.read(OBSERVATIONS)
        .filter("timestamp_utc IS NOT NULL")
        .groupBy(*READING_KEY)
        .agg(F.max("id").alias("kept_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    if days := OBSERVATIONS.days_of(duplicates):
        most_copies = duplicates.agg(F.max("copies")).first()[0]
        rows = store.read(OBSERVATIONS, days)
        deduplicated = _last_copies(rows, rows.count(), most_copies)
        store.replace(OBSERVATIONS, deduplicated, days, arranged=True)
    return duplicates


def nightly_maintenance(
    store: Store,
    now: datetime,
    days_to_keep: int = DAYS_TO_KEEP,
    offset: timedelta = clock.COLLECTOR_OFFSET,
) -> DataFrame:
    """Backfill, deduplicate and apply retention in one rewrite, and return row counts per city."""
    is_expired = _is_expired(now, days_to_keep)
    backfill_columns = {
        "timestamp_utc": utc_time(offset),
        "backfilled": col("timestamp_utc").isNull() & col("timestamp").isNotNull(),
    }
    with store.transaction():
        backfilled = store.read(OBSERVATIONS).withColumns(backfill_columns)
        change_stats = materialize(_count_maintenance_changes(backfilled, is_expired))
        # Backfilled rows leave the undated partition; a day with no deletions is only appended to.
        changed_days = [
            UNDATED_PARTITION,
            *distinct_days(change_stats.filter("rows_after < rows_before")),
        ]
        # Fully expired partitions are dropped unread, along with any rows backfilled into them.
        retained_days = distinct_days(change_stats.filter("rows_after > 0"))
        rows = store.read(
            OBSERVATIONS, {UNDATED_PARTITION, *retained_days}.intersection(changed_days)
        )
        rows = rows.withColumns(backfill_columns).filter(
            OBSERVATIONS.day().isin(retained_days)
        )
        row_count, most_copies = _rewrite_size(
            change_stats, changed_days, retained_days
        )
        retained_rows = _last_copies(rows, row_count, most_copies).filter(~is_expired)
        store.replace(OBSERVATIONS, retained_rows, changed_days, arranged=True)
        _record_retention_boundary(store, now, days_to_keep)
    count_columns = change_stats.drop(
        *CITY_COLUMNS, DAY_COLUMN, "latest_utc", "most_copies"
    ).columns
    totals = (F.sum(name).alias(name) for name in count_columns)
    return change_stats.groupBy(*CITY_COLUMNS).agg(
        *totals, F.max("latest_utc").alias("latest_utc")
    )


def _count_maintenance_changes(backfilled: DataFrame, is_expired: Column) -> DataFrame:
    """Count the rows that each step of the nightly job updates or deletes, per city and day."""
    readings = backfilled.groupBy(*_dedup_key()).agg(
        count("*").alias("copies"),
        count_if("backfilled").alias("backfilled"),
        max_by(~is_expired, "id").alias("stays"),
    )
    return readings.groupBy(*CITY_COLUMNS, OBSERVATIONS.day().alias(DAY_COLUMN)).agg(
        F.sum("copies").alias("rows_before"),
        F.sum("backfilled").alias("backfilled"),
        F.sum(col("copies") - 1).alias("duplicates_removed"),
        count_if(~col("stays")).alias("expired"),
        count_if("stays").alias("rows_after"),
        F.max(when(col("stays"), col("timestamp_utc"))).alias("latest_utc"),
        F.max("copies").alias("most_copies"),
    )


def _rewrite_size(
    change_stats: DataFrame, changed_days: list[str], retained_days: list[str]
) -> tuple[int, int]:
    """Return the number of rows the nightly job rewrites and the maximum row count per reading.

    Each retained day contributes all its rows if in ``changed_days``, else only backfilled rows.
    """
    day = col(DAY_COLUMN)
    rewrite_count = when(day.isin(changed_days), col("rows_before")).otherwise(
        col("backfilled")
    )
    totals = F.sum(when(day.isin(retained_days), rewrite_count)), F.max("most_copies")
    row_count, most_copies = change_stats.agg(*totals).first()
    return row_count or 0, most_copies or 0


def cluster_observations(store: Store, days: list[str] | None = None) -> None:
    """Rewrite all day partitions, or only ``days``, clustered by city and sorted by time.

    This enables partition pruning on time and data skipping on city via Parquet statistics. It also
    compacts the small files written by hourly loads.
    """
    store.replace(OBSERVATIONS, store.read(OBSERVATIONS, days), days, clustered=True)


def partition_inventory(store: Store) -> DataFrame:
    """Return the row count, id range and time range for each day partition and city."""
    return (
        store.read(OBSERVATIONS)
        .groupBy(col(DAY_COLUMN).alias("obs_date"), "city_name")
        .agg(
            count("*").alias("record_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.min("timestamp_utc").alias("first_utc"),
            F.max("timestamp_utc").alias("last_utc"),
        )
    )
