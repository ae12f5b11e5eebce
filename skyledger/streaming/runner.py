"""Shared streaming utilities: a file source and an exactly-once micro-batch sink."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.schemas import INPUT_TABLES
from skyledger.session import configure
from skyledger.sources.inputs import has_files, input_path, read_input
from skyledger.sources.scratch import create_scratch_folder, scratch_scope
from skyledger.sources.store import Store


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a stream."""
    reader = configure(spark).readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(str(folder))


def replay_as_stream(
    spark: SparkSession, input_dir: str, table_name: str, batches: int = 3
) -> DataFrame:
    """Replay an input table in roughly ``batches`` micro-batches, to bootstrap or test a stream.

    A table with enough files is streamed in place. Otherwise it is first split into scratch files.
    """
    df = read_input(spark, input_dir, table_name)
    folder = input_path(input_dir, table_name)
    if not has_files(spark, input_dir, table_name) or len(df.inputFiles()) < batches:
        folder = f"{create_scratch_folder(configure(spark), 'replay')}/files"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            folder
        )
        df = spark.read.schema(df.schema).parquet(folder)
    files_per_batch = max(1, round(len(df.inputFiles()) / batches))
    return read_file_stream(spark, folder, INPUT_TABLES[table_name], files_per_batch)


def start(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    apply_batch: Callable[[DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that runs ``apply_batch`` on each micro-batch.

    ``every`` is the trigger interval. If omitted, the query processes available input and stops.

    Spark may replay a batch after a restart. The batch ID is committed in the same transaction as
    the batch's changes, so they are applied exactly once. The checkpoint is located inside the
    store to keep the two in sync.
    """
    batch_id_key = f"stream.{stream_name}"

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        if batch_id <= store.marks.get(batch_id_key, -1):
            # Force evaluation: a stateful operator only saves its state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.transaction():
            apply_batch(batch_df)
            store.marks[batch_id_key] = batch_id

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.path}/_checkpoints/{stream_name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(apply_once)
    )
    with _scoped_state_partitions(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _scoped_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Give a new stream one state partition per core, unless shuffle partitions are configured.

    The count is fixed for the stream's lifetime, and AQE does not adjust Spark's default.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
