"""Read input tables from a store, or from Parquet files or folders named ``<table>.parquet``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.sources.files import SharedPath
from skyledger.sources.parquet import read_parquet
from skyledger.sources.store import Store, Table
from skyledger.sources.tables import BASE_TABLES


def input_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_files(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table ``name`` exists in ``data_dir`` as plain Parquet."""
    return SharedPath(spark, input_path(data_dir, name)).exists()


def has_input(spark: SparkSession, data_dir: str, table: Table) -> bool:
    """Return whether ``table`` exists in ``data_dir`` as plain Parquet or as a store table."""
    return has_files(spark, data_dir, table.name) or Store(spark, data_dir).has(table)


def read_input(
    spark: SparkSession, data_dir: str, name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read one of ``schemas.INPUT_TABLES``. Columns listed in ``optional`` may be missing."""
    if name in BASE_TABLES and (store := Store(spark, data_dir)).has(BASE_TABLES[name]):
        return store.read(BASE_TABLES[name])
    return read_parquet(
        spark, input_path(data_dir, name), schemas.INPUT_TABLES[name], optional
    )


def copy_input(store: Store, data_dir: str, table: Table) -> None:
    """Seed a missing store table from an input. Plain Parquet is linked rather than copied."""
    if has_files(store.spark, data_dir, table.name):
        store.link(table, input_path(data_dir, table.name))
    elif not store.has(table):
        store.append(table, read_input(store.spark, data_dir, table.name))
