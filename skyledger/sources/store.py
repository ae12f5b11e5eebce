"""A store of Parquet tables with atomic multi-table commits.

Plain Parquet has no atomic update. Jobs therefore write with Spark into new folders and then
commit a small JSON manifest that lists the folders of every table::

    <store>/_manifests/0000000007.json
    <store>/weather_data/write=7-<token>/utc_day=2024-04-08/*.parquet

A failed job commits nothing, so its rerun starts from the previous snapshot. Files are never
overwritten, which gives readers snapshot isolation. Concurrent commits are merged unless they
conflict; see ``Manifest.rebased``.
"""

import uuid
import zlib
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    date_add,
    lit,
    unix_date,
)
from pyspark.sql.types import DataType, StructType

from skyledger import schemas
from skyledger.functions import clock
from skyledger.session import configure
from skyledger.sources.files import ManagedFolder, SharedPath
from skyledger.sources.manifest import TableSnapshot, Manifest
from skyledger.sources.own_folders import VacuumStats, own_folders
from skyledger.sources.parquet import read_parquet

DAY_COLUMN = "utc_day"
UNDATED_PARTITION = "none"
_MANIFEST_DIR = "_manifests"

# Maps a table name to the absolute path of the watched store and the listener callback.
_commit_listeners: dict[str, tuple[str, Callable[["Store"], None]]] = {}


@dataclass(frozen=True)
class Table:
    """A table's name, schema and layout.

    If ``dated_by`` names a timestamp or date column, the table is partitioned by UTC day so that
    jobs can read and overwrite single days. ``sorted_by`` sets the sort order within each file.
    """

    name: str
    schema: StructType
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()

    def day(self) -> Column:
        """Return a row's partition value: YYYY-MM-DD, or ``UNDATED_PARTITION`` for a null date."""
        date = col(self.dated_by)
        if self.schema[self.dated_by].dataType == schemas.TIMESTAMP:
            date = clock.utc_date(date)
        return coalesce(date.cast("string"), lit(UNDATED_PARTITION))

    def on_days(self, days: Collection[str]) -> Column:
        """Build a filter for rows on ``days``, with range bounds for Parquet predicate pushdown."""
        dates = lit(list(days)).cast("array<string>").try_cast("array<date>")
        start, stop = array_min(dates), date_add(array_max(dates), 1)
        if self.schema[self.dated_by].dataType == schemas.TIMESTAMP:
            start, stop = (
                clock.slot_start(unix_date(bound), clock.DAY) for bound in (start, stop)
            )
        time = col(self.dated_by)
        in_bounds = ((time >= start) & (time < stop)) | (
            time.isNull() & lit(UNDATED_PARTITION in days)
        )
        return in_bounds & self.day().isin(list(days))

    def days_of(self, df: DataFrame) -> list[str] | None:
        """Return the day partitions in ``df``, or ``None`` (the whole table) if unpartitioned."""
        return (
            distinct_days(df.select(self.day().alias(DAY_COLUMN)))
            if self.dated_by
            else None
        )


def distinct_days(df: DataFrame) -> list[str]:
    """Collect the sorted, distinct ``utc_day`` values: at most one per calendar day."""
    return sorted(row[DAY_COLUMN] for row in df.select(DAY_COLUMN).distinct().collect())


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("=")[2]


def _parse_write_version(folder: str) -> int:
    return int(folder.removeprefix("write=").partition("-")[0])


class Store:
    """A store snapshot: the latest version when it was opened, plus this instance's changes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = SharedPath(spark, path)
        self.version = 0
        self._address = self.path.absolute()
        self._own = own_folders(self._address)
        self._last_written: dict[str, list[str]] = {}
        self._in_transaction = False
        self._read_newest()

    @property
    def marks(self) -> dict[str, int | str]:
        """Key-value metadata committed with the tables. Concurrent updates to one key conflict."""
        return self._state.marks

    def refresh(self) -> None:
        """Load the latest committed snapshot."""
        previous = self._state
        self._read_newest()
        self._tell_followers(previous)

    def follow(self, table: Table, on_change: Callable[["Store"], None]) -> None:
        """Call ``on_change`` with the committed store, now and after each change to the table.

        Commits by other applications are detected only when a ``Store`` in this one loads them.
        Each table name has one listener; registering another replaces it.
        """
        _commit_listeners[table.name] = self._address, on_change
        on_change(Store(self.spark, self._address))

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically on exit. Nested transactions join the outer one."""
        if self._in_transaction:
            yield
            return
        base = deepcopy(self._state)
        self._in_transaction = True
        try:
            with self._own.holding(base.folders()):
                yield
                if self._state != base:
                    self._publish(base)
        except BaseException:
            self._read_newest()
            raise
        finally:
            self._in_transaction = False
        self._tell_followers(base)

    def claim(self, name: str) -> int:
        """Take an optimistic lock on ``name`` and return its incremented counter.

        Call inside a transaction. Concurrent jobs that claim the same name conflict on commit.
        """
        counter_key = f"claims.{name}"
        self.marks[counter_key] = self.marks.get(counter_key, 0) + 1
        return self.marks[counter_key]

    def has(self, table: Table) -> bool:
        return table.name in self._state.tables

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        with self.transaction():
            self._state.tables.setdefault(table.name, TableSnapshot())

    def link(self, table: Table, path: str) -> None:
        """Create the table as a shallow clone of existing Parquet files, if it does not exist.

        The source files are read in place and never modified, so no data is copied. Partitions
        that a job overwrites are written to the store.
        """
        if not self.has(table):
            read_parquet(self.spark, path, table.schema)
            with self.transaction():
                self._rewritten(table).linked = SharedPath(self.spark, path).absolute()

    def add_columns(self, table: Table, column_types: Mapping[str, DataType]) -> None:
        """Add columns to the table. They are null in existing rows and in writes that omit them."""
        with self.transaction():
            added = self._rewritten(table).added_columns
            added.update(
                {name: dtype.simpleString() for name, dtype in column_types.items()}
            )

    def added_columns(self, table: Table) -> dict[str, DataType]:
        """Return the columns added to the stored table beyond its declared schema."""
        added = self._contents(table).added_columns
        return {name: DataType.fromDDL(ddl) for name, ddl in added.items()}

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given day partitions.

        A missing table reads as empty. Partitioned tables include the ``utc_day`` column.
        """
        snapshot = self._contents(table)
        folders = [
            name
            for name in snapshot.folders
            if days is None or _parse_partition_day(name) in days
        ]
        dfs = (
            [self._read_folders(table, folders)]
            if folders or not snapshot.linked
            else []
        )
        if snapshot.linked:
            dfs.append(self._read_linked(table, snapshot, days))
        return reduce(DataFrame.unionByName, dfs)

    def last_written(self, table: Table) -> DataFrame:
        """Read the rows from this instance's most recent write to the table."""
        return self._read_folders(table, self._last_written.get(table.name, []))

    def bookmark(self, table: Table) -> str:
        """Return a short token identifying the table's current snapshot, to store in ``marks``."""
        return self._bookmark(table, len(self._contents(table).folders))

    def appended_since(self, table: Table, bookmark: str | None) -> DataFrame | None:
        """Read the rows appended since ``bookmark``.

        Return ``None`` if there is no bookmark or the changes since then were not append-only.
        """
        folder_count = int(bookmark.partition(":")[0]) if bookmark else 0
        if bookmark != self._bookmark(table, folder_count):
            return None
        return self._read_folders(table, self._contents(table).folders[folder_count:])

    def fragmented(self, table: Table, max_folders: int) -> list[str] | None:
        """Return the day partitions that span more than ``max_folders`` folders.

        For an unpartitioned table, return ``None`` (whole table) if over the limit, else ``[]``.
        """
        folders = self._contents(table).folders
        if not table.dated_by:
            return None if len(folders) > max_folders else []
        return [
            day
            for day, count in Counter(map(_parse_partition_day, folders)).items()
            if count > max_folders
        ]

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, creating the table if it does not exist."""
        self.replace(table, df, days=())

    def replace(
        self,
        table: Table,
        df: DataFrame,
        days: Collection[str] | None = None,
        clustered: bool = False,
        arranged: bool = False,
    ) -> None:
        """Drop the given day partitions, or the whole table, and append ``df``.

        ``df`` may contain rows for any day. ``clustered`` also sorts rows across a partition's
        files, at the cost of a sampling pass. Set ``arranged`` to skip the shuffle when ``df`` is
        already range-partitioned by day.
        """
        with self.transaction():
            new_folders = self._last_written[table.name] = self._write(
                table, df, clustered, arranged
            )
            for name in (f"{table.name}/{folder}" for folder in new_folders):
                self._own.add(name, ManagedFolder(self.spark, f"{self.path}/{name}"))
            self.create(table)
            snapshot = (
                self._rewritten(table)
                if days is None or days
                else self._contents(table)
            )
            if days is None:
                snapshot.folders, snapshot.linked, snapshot.replaced_days = [], None, []
            elif snapshot.linked:
                snapshot.replaced_days = sorted({*snapshot.replaced_days, *days})
            snapshot.folders = [
                name
                for name in snapshot.folders
                if _parse_partition_day(name) not in days
            ]
            snapshot.folders += new_folders

    def free_superseded(self, older_than: timedelta) -> VacuumStats:
        """Vacuum data that this application wrote and then replaced at least ``older_than`` ago.

        Data that this application's running jobs may read is retained; ``older_than`` is the grace
        period for other readers. Linked inputs and folders from earlier runs are never deleted.
        """
        return self._own.free(older_than)

    def retired_folders(self) -> list[str]:
        """List folders this snapshot does not reference: replaced partitions and orphaned writes.

        They are safe to delete only after all jobs that started from an older snapshot have ended:
        a reader may still need them, and a slower concurrent writer may still commit its folders.
        """
        unreferenced = []
        for name, snapshot in self._state.tables.items():
            referenced = set(snapshot.folders)
            for write_dir in (self.path / name).names():
                if (
                    write_dir in referenced
                    or _parse_write_version(write_dir) > self.version
                ):
                    continue
                listing = (self.path / name / write_dir).names()
                folders = [
                    f"{write_dir}/{day}"
                    for day in listing
                    if day.startswith(DAY_COLUMN)
                ] or [write_dir]
                unreferenced += [
                    f"{self.path}/{name}/{folder}"
                    for folder in folders
                    if folder not in referenced
                ]
        return unreferenced

    def _contents(self, table: Table) -> TableSnapshot:
        return self._state.tables.get(table.name, TableSnapshot())

    def _rewritten(self, table: Table) -> TableSnapshot:
        """Increment the table's rewrite count for a non-append change and return its snapshot."""
        snapshot = self._state.tables.setdefault(table.name, TableSnapshot())
        snapshot.rewrites += 1
        return snapshot

    def _schema(self, table: Table) -> StructType:
        return schemas.extend_schema(table.schema, **self.added_columns(table))

    def _bookmark(self, table: Table, folder_count: int) -> str:
        snapshot = self._contents(table)
        checksum = zlib.crc32(" ".join(snapshot.folders[:folder_count]).encode())
        return f"{folder_count}:{snapshot.rewrites}:{checksum}"

    def _write(
        self, table: Table, df: DataFrame, clustered: bool, arranged: bool
    ) -> list[str]:
        write_dir = f"write={self.version + 1}-{uuid.uuid4().hex}"
        target = ManagedFolder(self.spark, f"{self.path}/{table.name}/{write_dir}")
        added = [name for name in self.added_columns(table) if name in df.columns]
        df = df.selectExpr(*table.schema.names, *added).to(self._schema(table))
        if not table.dated_by:
            df.write.parquet(str(target))
            return [write_dir]
        df = df.withColumn(DAY_COLUMN, table.day())
        sort_cols = (DAY_COLUMN, *table.sorted_by)
        if not arranged:
            # Both strategies split large days across tasks and coalesce small ones.
            df = (
                df.repartitionByRange(*sort_cols)
                if clustered
                else df.hint("rebalance", DAY_COLUMN)
            )
        df.sortWithinPartitions(*sort_cols).write.partitionBy(DAY_COLUMN).parquet(
            str(target)
        )
        partition_dirs = [
            f"{write_dir}/{name}"
            for name in target.names()
            if name.startswith(DAY_COLUMN)
        ]
        if not partition_dirs:
            target.discard()
        return partition_dirs

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        partition_fields = {DAY_COLUMN: schemas.TEXT} if table.dated_by else {}
        schema = schemas.extend_schema(self._schema(table), **partition_fields)
        if not folders:
            # The always-false filter lets the optimizer prune this side of joins and unions.
            return self.spark.createDataFrame([], schema).filter(lit(False))
        root = f"{self.path}/{table.name}"
        reader = self.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*(f"{root}/{name}" for name in folders)).drop("write")

    def _read_linked(
        self, table: Table, snapshot: TableSnapshot, days: Collection[str] | None
    ) -> DataFrame:
        df = (
            self.spark.read.schema(table.schema)
            .parquet(snapshot.linked)
            .to(self._schema(table))
        )
        if not table.dated_by:
            return df
        df = df.withColumn(DAY_COLUMN, table.day())
        if snapshot.replaced_days:
            df = df.filter(~col(DAY_COLUMN).isin(snapshot.replaced_days))
        return df if days is None else df.filter(table.on_days(days))

    def _manifest(self, version: int) -> SharedPath:
        return self.path / f"{_MANIFEST_DIR}/{version:010d}.json"

    def _read_newest(self) -> None:
        # Versions are consecutive, so exponential search finds the latest without listing them all.
        while self._manifest(self.version + 1).exists():
            step = 1
            while self._manifest(self.version + 2 * step).exists():
                step *= 2
            self.version += step
        if not self.version and any(
            n.endswith(".json") for n in (self.path / _MANIFEST_DIR).names()
        ):
            raise FileNotFoundError(
                f"{self._manifest(1)} is missing; restore it before going on."
            )
        text = self._manifest(self.version).read_text() if self.version else None
        self._state = Manifest.from_json(text) if text else Manifest()

    def _publish(self, base: Manifest) -> None:
        while True:
            try:
                self._manifest(self.version + 1).publish_text(self._state.to_json())
                break
            except FileExistsError:
                pending = self._state
                self._read_newest()
                base, self._state = self._state, pending.rebased(base, self._state)
        self.version += 1
        self._own.supersede(base.folders() - self._state.folders())

    def _tell_followers(self, previous: Manifest) -> None:
        for name, (store_path, on_change) in list(_commit_listeners.items()):
            if store_path == self._address and self._state.tables.get(
                name
            ) != previous.tables.get(name):
                on_change(Store(self.spark, store_path))
