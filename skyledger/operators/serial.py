"""Sequential ID assignment without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from skyledger.functions.numbers import long_array
from skyledger.sources.scratch import materialize


def with_sequential_ids(
    df: DataFrame, id_col: str, order_by: Sequence[str], after: int
) -> tuple[DataFrame, int]:
    """Assign IDs in sort order from ``after`` + 1 and return the DataFrame and the last ID used.

    The rows are range-partitioned, sorted and materialized so that their positions are stable
    across retries. Only one summary row per partition is collected to compute the ID offsets.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_monotonic_id, row_count in partition_stats:
        offsets[partition_id] = after + 1 - min_monotonic_id
        after += row_count
    offset = long_array(offsets)[col("_range")]
    return (
        sorted_df.withColumn(id_col, col("_place") + offset).drop("_range", "_place"),
        after,
    )
