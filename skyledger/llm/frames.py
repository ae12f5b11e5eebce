"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
)

from skyledger.sources.scratch import materialize


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_hash() -> Column:
    """Return a collision-resistant 16-byte hash of the text (truncated SHA-256)."""
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16)


def row_key(id_col: Column, hash_col: Column) -> Column:
    """Build a binary composite key from an id and ``text_hash``. Ids may be duplicated or null."""
    return concat(hash_col, coalesce(id_col.cast("string"), lit("")).cast("binary"))


def pack_row() -> Column:
    """Pack all columns into a ``document`` struct to avoid name clashes with temporary columns."""
    return struct("*").alias("document")


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Unpack the ``document`` struct. ``columns`` replace same-named fields or are appended."""
    document_cols = [
        columns.pop(name.lower(), col("document").getField(name)).alias(name)
        for name in df.schema["document"].dataType.names
    ]
    return df.select(
        *document_cols, *(value.alias(name) for name, value in columns.items())
    )


def exclusive_cumsum(value_col: str, window) -> Column:
    """Sum ``value_col`` over the preceding rows of an ordered window; the first row gets 0."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value_col).over(preceding_window), lit(0))


def with_exclusive_cumsum(
    df: DataFrame, order_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add a global exclusive cumulative sum of ``value_col``, without a single-partition sort.

    Rows are range-partitioned by ``order_cols`` and materialized once, so the ranges stay stable
    across retries. Only the totals, one per shuffle partition, are gathered in a single task.
    """
    partitioned_df = df.repartitionByRange(*order_cols)
    materialized_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    totals_df = materialized_df.groupBy("_range").agg(F.sum(value_col).alias(value_col))
    offsets_df = totals_df.select(
        "_range",
        exclusive_cumsum(value_col, Window.orderBy("_range")).alias(output_col),
    )
    partition_cumsum = exclusive_cumsum(
        value_col, Window.partitionBy("_range").orderBy(*order_cols)
    )
    joined_df = materialized_df.join(broadcast(offsets_df), "_range")
    return joined_df.withColumn(output_col, col(output_col) + partition_cumsum).drop(
        "_range"
    )
