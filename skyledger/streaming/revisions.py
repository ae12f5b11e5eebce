"""Merge-on-read tables for streaming upserts, whose cost scales with batch size, not table size."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, struct
from pyspark.sql.types import StructType

from skyledger.operators.ranking import first_per_group
from skyledger.schemas import BIGINT, BOOLEAN, extend_schema
from skyledger.sources.store import Store, Table

MAX_FOLDERS = 12


class MergeOnReadTable:
    """A change log of upserts and tombstones, resolved to each key's latest revision on read.

    A day partition, or an unpartitioned table, is compacted once it spans more than ``MAX_FOLDERS``
    folders. In a partitioned table, the key must determine the partition.
    """

    def __init__(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        dated_by: str | None = None,
    ):
        log_schema = extend_schema(schema, revision=BIGINT, withdrawn=BOOLEAN)
        self.log = Table(name, log_schema, dated_by, tuple(key))
        self._columns, self._key = schema.names, list(key)

    def read(
        self,
        store: Store,
        days: Collection[str] | None = None,
        narrowed: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest revision of each key, excluding deleted keys.

        ``narrowed`` prefilters the log and must keep or drop all revisions of a key together.
        """
        latest_df = first_per_group(
            narrowed(store.read(self.log, days)), self._key, desc("revision")
        )
        return latest_df.filter("withdrawn IS NOT TRUE").select(*self._columns)

    def upsert(self, store: Store, updates_df: DataFrame) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        self._append(store, updates_df.withColumn("withdrawn", lit(False)))

    def exchange(self, store: Store, old: DataFrame, new: DataFrame) -> None:
        """Replace ``old``, a subset of the current rows, with ``new``, writing only the diff."""
        join_inputs = (
            df.select(
                struct(*self._key).alias("key"), struct(*self._columns).alias(side)
            )
            for side, df in (("old", old), ("new", new))
        )
        diff_df = DataFrame.join(*join_inputs, "key", "full").filter("NOT old <=> new")
        changes_df = diff_df.selectExpr(
            "coalesce(new, old) AS row", "new IS NULL AS withdrawn"
        )
        self._append(store, changes_df.select("row.*", "withdrawn"))

    def _append(self, store: Store, changes_df: DataFrame) -> None:
        with store.transaction():
            revision = store.claim(self.log.name)
            store.append(self.log, changes_df.withColumn("revision", lit(revision)))
            if (days := store.fragmented(self.log, MAX_FOLDERS)) != []:
                compacted_metadata = {"revision": lit(0), "withdrawn": lit(False)}
                store.replace(
                    self.log,
                    self.read(store, days).withColumns(compacted_metadata),
                    days,
                )
