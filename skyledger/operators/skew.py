"""Skew-aware joins and running aggregates that split hot keys across tasks.

A key is *hot* if it has more than a quarter of the average row count per shuffle partition. By
definition there are fewer than four hot keys per partition for any input, so the list of hot keys
can always be broadcast. All other keys are processed normally at no extra cost.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from skyledger.session import shuffle_partitions

SHARES_PER_PARTITION = 4
MAX_SLICES = 8192
BROADCAST_ROWS = 1_000_000


def get_share_count(df: DataFrame) -> int:
    """Return how many equal shares to split ``df`` into so that each fits easily in a task."""
    return SHARES_PER_PARTITION * shuffle_partitions(df.sparkSession)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot key's hash (``_group``) and its size in shares of the rows (``_shares``)."""
    key_counts = df.groupBy(xxhash64(*keys).alias("_group")).count()
    num_shares = ceil(
        col("count") / key_counts.agg(F.sum("count")).scalar() * get_share_count(df)
    )
    return broadcast(
        key_counts.select("_group", num_shares.alias("_shares")).filter("_shares > 1")
    )


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    joined_df = df.withColumn("_group", xxhash64(*keys)).join(
        hot_keys, "_group", "left"
    )
    return joined_df.withColumn("_shares", coalesce("_shares", lit(1))).drop("_group")


def split_by_skew(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with non-skewed keys and rows with hot keys."""
    tagged_df = _with_salt_counts(df, keys, _find_hot_keys(df, keys))
    return tagged_df.filter("_shares = 1").drop("_shares"), tagged_df.filter(
        "_shares > 1"
    ).drop("_shares")


def _within_broadcast_limit(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join a skewed ``df`` to a ``lookup_df`` that has few rows per key.

    A lookup within Spark's broadcast threshold needs no shuffle and is joined directly. Otherwise,
    rows with hot keys are salted by ``salt_cols`` and their source partition ID, which also spreads
    exact duplicates, and the matching lookup rows are replicated for every salt. Salts are stable
    across task retries. ``census`` is an optional DataFrame with the same keys as ``df`` that is
    cheaper to count for hot key detection. Join keys must have the same types on both sides.
    """
    if _within_broadcast_limit(lookup_df):
        return df.join(lookup_df, list(keys), how)
    hot_keys = _find_hot_keys(df if census is None else census, keys)
    salt = pmod(xxhash64(spark_partition_id(), *salt_cols), col("_shares"))
    all_salts = explode(sequence(lit(0), col("_shares") - 1))
    salted_df = (
        _with_salt_counts(df, keys, hot_keys).withColumn("_salt", salt).drop("_shares")
    )
    replicated_df = (
        _with_salt_counts(lookup_df, keys, hot_keys)
        .withColumn("_salt", all_salts)
        .drop("_shares")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_numeric_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the numeric keys in ``keys_df`` with a broadcast semi-join (no shuffle).

    This is only an optimization ahead of a join on the same keys: if ``keys_df`` is too large to
    broadcast, ``df`` is returned unchanged and the later join drops the unmatched rows.
    """
    if keys_df.count() > BROADCAST_ROWS:
        return df
    return df.join(broadcast(keys_df), keys_df.columns, "left_semi")


def prefilter_by_batch_keys(
    df: DataFrame, batch_df: DataFrame, *keys: Column | str
) -> DataFrame:
    """Apply ``prefilter_by_numeric_keys`` to keys of any type by hashing them.

    The result has every row whose keys occur in ``batch_df`` and may include false positives.
    """
    key_hash = xxhash64(*keys).alias("_keys")
    return prefilter_by_numeric_keys(
        df.select("*", key_hash), batch_df.select(key_hash).distinct()
    ).drop("_keys")


def with_range_buckets(df: DataFrame, order_col: str, name: str) -> DataFrame:
    """Add column ``name`` with each row's approximate quantile bucket, ordered by ``order_col``."""
    num_buckets = min(get_share_count(df), MAX_SLICES)
    quantiles = df.approxQuantile(
        order_col, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    return Bucketizer(splits=splits, inputCol=order_col, outputCol=name).transform(df)


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: str,
    agg_fn: Callable[[str], Column],
    range_bucket: Column,
) -> DataFrame:
    """Aggregate ``value`` over a group's preceding rows (``earlier``) and all rows (``overall``).

    ``agg_fn`` must be ``F.sum``, ``F.min`` or ``F.max``, and ``order_col`` must be unique within a
    group. Hot keys are split by ``range_bucket``, which must be non-decreasing in ``order_col``.
    Each bucket gets two synthetic rows holding the aggregates of the preceding and following
    buckets, so no task has to process an entire hot key.
    """
    is_hot_key = col("_shares") > 1
    bucketed_df = _with_salt_counts(df, keys, _find_hot_keys(df, keys)).withColumns(
        {"_slice": when(is_hot_key, range_bucket), "_place": lit(0)}
    )
    asc_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_agg = agg_fn(value).over(
        asc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    desc_window = Window.partitionBy(*keys).orderBy(desc("_slice"))
    following_agg = agg_fn(value).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_aggs_df = (
        bucketed_df.filter(is_hot_key)
        .groupBy(*keys, "_slice")
        .agg(agg_fn(value).alias(value))
        .withColumn("_sides", create_map(lit(-1), preceding_agg, lit(1), following_agg))
        .select(*keys, "_slice", explode("_sides").alias("_place", value))
    )
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy("_place", order_col)
    preceding_frame = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed_df.unionByName(partial_aggs_df, allowMissingColumns=True)
        .withColumn("earlier", agg_fn(value).over(preceding_frame))
        .withColumn("overall", agg_fn(value).over(full_frame))
        .filter("_place = 0")
        .drop("_shares", "_slice", "_place")
    )
