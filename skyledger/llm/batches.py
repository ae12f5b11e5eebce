"""Helpers for mapping Python functions over size-limited Arrow batches, plus array utilities."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and set PYTHONPATH so workers can import an uninstalled checkout."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if (repo_root := str(Path(__file__).resolve().parents[2])) not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, repo_root])


def get_partition_id() -> int:
    """Return the current partition ID. Must be called inside a Spark task."""
    return TaskContext.get().partitionId()


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_partitions(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield column mappings matching ``ddl``."""
    prepare_workers(rows.sparkSession)
    schema = arrow_schema(ddl)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, schema=schema)

    return rows.mapInArrow(process_partition, ddl)


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Like ``map_partitions``, but ``func`` maps each input batch to one output batch."""
    return map_partitions(rows, lambda batches: map(func, batches), ddl)


def as_columns(rows: list[Mapping]) -> Columns:
    """Convert a non-empty list of rows with identical keys to a column mapping."""
    return {name: [row[name] for row in rows] for name in rows[0]}


def batch_by_size(
    items: Iterable, get_size: Callable[..., int], limit: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices that exceed ``limit`` by at most their last item's size."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_column(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into values and row offsets, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Build a binary column from ``values`` and ``row_offsets``. Inverse of ``flatten_column``."""
    byte_offsets = pa.py_buffer(row_offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(row_offsets) - 1, buffers)
