"""Top-N row selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``position``.

    Spark plans a row number with a constant bound as a window group limit on both sides of the
    shuffle, so each task shuffles at most ``n`` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(col("position") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[Column | str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group with all its columns."""
    return top_n_per_group(df, keys, order_by, 1).drop("position")
