"""Row-expanding operators that distribute their output across all tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, pmod, sequence

from skyledger.session import shuffle_partitions

COPIES_PER_TASK = 10_000


def replicate_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, adding a 1-based ``copy``."""
    num_copies = col(count_col)
    chunk_starts = explode(sequence(lit(1), num_copies, lit(chunk)))
    chunks = df.filter(num_copies > 0).withColumn("_start", chunk_starts)
    copy_numbers = sequence(
        col("_start"), least(col("_start") + (chunk - 1), num_copies)
    )
    return (
        chunks.repartition(shuffle_partitions(df.sparkSession), *chunks.columns)
        .withColumn("copy", explode(copy_numbers))
        .drop("_start", count_col)
    )


def cross_join_times(entities: DataFrame, key: str, times: DataFrame) -> DataFrame:
    """Cross join ``entities`` with ``times``, for example every location with every run.

    Entities are hashed into buckets by ``key`` and the times are replicated to every bucket, so
    neither side has to be small.
    """
    num_buckets = 4 * shuffle_partitions(entities.sparkSession)
    bucketed_df = entities.withColumn("_lane", pmod(F.hash(key), lit(num_buckets)))
    replicated_df = times.withColumn(
        "_lane", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return bucketed_df.join(replicated_df, "_lane").drop("_lane")
