"""Helpers to control the re-evaluation and parallelism of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting the optimizer inline them into downstream filters.

    Exploding a single-element array acts as an optimization barrier and requires no shuffle.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, explode(array(expr)))
    return df


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than available cores.

    Raw text compresses so well that a single input split can take minutes to parse. A scan
    that already uses every core is returned unchanged, without a shuffle.
    """
    num_partitions = df.rdd.getNumPartitions()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min(parallelism, 16 * num_partitions))
        if 0 < num_partitions < parallelism
        else df
    )
