"""Shared helpers for the predefined queries."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions import clock
from skyledger.schemas import TIMESTAMP
from skyledger.sources.inputs import copy_input, has_input, read_input
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.store import DAY_COLUMN, Store, Table

# Snapshot time of the input tables, used as the default for every ``now`` parameter.
SNAPSHOT_TIME = datetime(2024, 4, 8, 12, tzinfo=UTC)


def format_for_output(df: DataFrame) -> DataFrame:
    """Convert TIMESTAMP columns to TIMESTAMP_NTZ in UTC and drop the store's partition column."""
    timestamp_columns = [
        field.name for field in df.schema if field.dataType == TIMESTAMP
    ]
    return df.withColumns(
        {name: clock.to_timestamp_ntz(name) for name in timestamp_columns}
    ).drop(DAY_COLUMN)


def query(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a function as a predefined query and apply ``format_for_output`` to its result."""

    @wraps(function)
    def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        return format_for_output(function(spark, data_dir, *args, **kwargs))

    wrapper.is_query = True
    return wrapper


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations table from ``data_dir``."""
    return read_input(spark, data_dir, "weather_data")


def create_scratch_store(
    spark: SparkSession, data_dir: str, *seed_tables: Table, optional: bool = False
) -> Store:
    """Create a store in the scratch folder, seeded with copies of the given input tables.

    Set ``optional`` to skip missing inputs, for jobs that create those tables themselves.
    """
    store = Store(spark, create_scratch_folder(spark, "store"))
    with store.transaction():
        for table in seed_tables:
            if not optional or has_input(spark, data_dir, table):
                copy_input(store, data_dir, table)
    return store
