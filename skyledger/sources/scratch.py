"""Intermediate results, written to shared cluster storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import configure, is_local
from skyledger.sources.files import TemporaryFolder

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary folder under ``spark.checkpoint.dir`` and return its path.

    The folder is deleted when the enclosing ``scratch_scope`` exits or the application ends.
    """
    folder = TemporaryFolder(spark, _shared_root(spark), label)
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit. Intended for long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Uses Parquet rather than an RDD checkpoint so that downstream reads keep column pruning,
    predicate pushdown and accurate size statistics for join strategy selection.
    """
    return materialize_result(df.sparkSession, lambda: df)


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` and delete the intermediate scratch folders it created."""
    path = f"{create_scratch_folder(configure(spark), 'step')}/rows"
    with scratch_scope():
        df = job()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
