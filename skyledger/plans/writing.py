"""Write helpers for id assignment, incremental input filtering and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from skyledger.operators.serial import with_sequential_ids
from skyledger.operators.skew import prefilter_by_numeric_keys
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Store, Table

MAX_LOG_FOLDERS = 24


def with_new_ids(
    store: Store,
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    id_column: str = "id",
) -> DataFrame:
    """Assign sequential ids ordered by ``order_by``, starting after the table's last allocated id.

    Call this inside the transaction that writes the rows. The last id is stored as a high-water
    mark, so only the first load has to scan the table.
    """
    numbered, last_id = with_sequential_ids(
        df, id_column, order_by, after=get_last_id(store, table, id_column)
    )
    reserve_ids(store, table, last_id, id_column)
    return numbered


def get_last_id(store: Store, table: Table, id_column: str = "id") -> int:
    """Return the highest id stored in or allocated for the table, or 0 if there is none."""
    mark_key = f"{table.name}.{id_column}"
    if mark_key in store.marks or not store.has(table):
        return store.marks.get(mark_key, 0)
    return store.read(table).agg(F.max(id_column)).collect()[0][0] or 0


def reserve_ids(store: Store, table: Table, last: int, id_column: str = "id") -> None:
    """Reserve all ids up to and including ``last``. Call this inside a transaction."""
    store.marks[f"{table.name}.{id_column}"] = last


def filter_unseen_rows(df: DataFrame, seen: DataFrame, key: str) -> DataFrame:
    """Return the input rows whose ``key`` is not in ``seen``.

    New rows are identified using only the key and ``run_at``. The other columns are read only for
    runs with new keys, which avoids scanning every historical response body on each load.
    """
    new_keys = materialize(
        df.select(key, "run_at").distinct().join(seen, key, "left_anti")
    )
    run_micros = unix_micros("run_at")
    bounds = (
        timestamp_micros(lit(bound or 0))
        for bound in new_keys.agg(F.min(run_micros), F.max(run_micros)).first()
    )
    candidates = prefilter_by_numeric_keys(
        df.filter(col("run_at").between(*bounds)), new_keys.select(key)
    )
    return materialize(candidates.join(new_keys, key, "left_semi"))


def append_to_log(store: Store, table: Table, df: DataFrame) -> None:
    """Append to an unpartitioned log table (a few rows per run), compacting it to limit the folder count."""
    with store.transaction():
        if store.fragmented(table, MAX_LOG_FOLDERS) is None:
            store.replace(table, store.read(table).hint("rebalance"))
        store.append(table, df)


def upsert(store: Store, table: Table, changes: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``changes`` by ``keys``, rewriting only the affected day partitions.

    In a date-partitioned table, the keys must determine the partition.
    """
    changes = changes.select(*table.schema.names)
    if not store.has(table):
        store.replace(table, changes)
        return
    changes = materialize(changes)
    affected_days = table.days_of(changes)
    unchanged = store.read(table, affected_days).join(changes, list(keys), "left_anti")
    store.replace(
        table, unchanged.select(*changes.columns).unionByName(changes), affected_days
    )
