"""Helpers for files written directly by tasks to a directory shared by all executors.

Each task attempt writes to unique file names and reports them as manifest rows. Spark commits the
output of only one attempt, so files orphaned by failed or speculative attempts are never read.
"""

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.batches import get_partition_id
from skyledger.sources.files import SharedPath


def qualify_path(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified path, including its scheme, so all nodes resolve it identically."""
    return SharedPath(spark, directory).absolute()


def new_file_name(file_index: int, suffix: str) -> str:
    """Generate a unique file name that sorts by partition id, then by ``file_index``."""
    return f"{get_partition_id():07d}-{file_index:06d}-{uuid.uuid4().hex}{suffix}"


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    if directory.startswith("file:"):
        return fs.LocalFileSystem(), directory.removeprefix("file:")
    return fs.FileSystem.from_uri(directory.replace("s3a://", "s3://", 1))


def create(directory: str, file_name: str) -> pa.NativeFile:
    """Open a new file for writing. ``directory`` must come from ``qualify_path``."""
    filesystem, path = _resolve_filesystem(directory)
    filesystem.create_dir(f"{path}/files")
    return filesystem.open_output_stream(
        f"{path}/files/{file_name}", compression=None, buffer_size=1 << 20
    )


def open_existing(directory: str, file_name: str) -> pa.NativeFile:
    """Open a file for random-access reads. ``directory`` must come from ``qualify_path``."""
    filesystem, path = _resolve_filesystem(directory)
    return filesystem.open_input_file(f"{path}/files/{file_name}")


def commit_manifest(manifest_df: DataFrame, directory: str) -> None:
    """Run the write tasks and commit their manifest. Fails if a manifest already exists."""
    manifest_df.write.parquet(f"{directory}/listing")


def read_manifest(spark: SparkSession, directory: str, schema: str) -> DataFrame:
    """Read the committed manifest of a directory."""
    return spark.read.schema(schema).parquet(f"{directory}/listing")
