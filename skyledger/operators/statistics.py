"""Exact per-group quantiles and sigma clipping, computed from histograms of distinct values."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    pandas_udf,
    sort_array,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from skyledger.operators.skew import salted_join, with_running_aggregate
from skyledger.sources.scratch import materialize

DISTINCT_VALUES_PER_TASK = 50_000

# Prevents clipping a constant group, whose standard deviation is zero up to floating-point error.
_CLIP_TOLERANCE = 1e-6
# Values beyond _OVERFLOW_THRESHOLD are scaled down by an exact power of two before squaring.
_OVERFLOW_THRESHOLD = 1e140
_OVERFLOW_SCALE_FACTOR = 2.0**-600


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bin_width: float,
    **probabilities: Fraction,
) -> DataFrame:
    """Return each group's ``size`` n and, per named probability q, the value at rank ceil(q * n).

    Duplicate values are pre-aggregated before the shuffle. Groups that still have many distinct
    values are split into bins of ``bin_width``.
    """
    histogram = df.groupBy(*keys, value_col).count()
    bin_index = floor(col(value_col) / bin_width)
    cumulative_df = with_running_aggregate(
        histogram, keys, value_col, "count", F.sum, bin_index
    )
    running_count = zeroifnull("earlier") + col("count")
    quantiles = (
        F.min(
            when(
                running_count * q.denominator >= col("overall") * q.numerator,
                col(value_col),
            )
        ).alias(name)
        for name, q in probabilities.items()
    )
    return cumulative_df.groupBy(*keys).agg(F.sum("count").alias("size"), *quantiles)


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float,
    max_distinct_per_task: int = DISTINCT_VALUES_PER_TASK,
) -> DataFrame:
    """Iteratively remove finite values over ``sigmas`` standard deviations from the group mean.

    Runs until no outliers remain. Returns, per group, the ``kept`` and ``removed`` counts, the
    ``mean`` and ``sd`` of the retained values, and the number of ``passes`` that removed values.
    Groups with at most ``max_distinct_per_task`` distinct values are clipped in a single task using
    their histogram. Larger groups require one Spark job per pass.
    """
    values_df = df.select(*keys, col(value_col).alias("value"))
    histogram = materialize(values_df.groupBy(*keys, "value").count())
    large_groups = (
        histogram.groupBy(*keys)
        .agg(
            F.count("*").alias("distinct_values"),
            F.sum("count").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .where(col("distinct_values") > max_distinct_per_task)
    )
    if large_groups.isEmpty():
        return _clip_in_tasks(histogram, keys, sigmas)
    large_groups = materialize(large_groups)
    small_group_histogram = salted_join(
        histogram, large_groups, keys, ["value"], "left"
    ).where("size IS NULL")
    large_group_values = materialize(
        salted_join(values_df, large_groups.select(*keys), keys, ["value"])
    )
    clipped_df = _clip_in_tasks(small_group_histogram, keys, sigmas)
    for converged_df in _clip_in_passes(large_group_values, large_groups, keys, sigmas):
        clipped_df = clipped_df.unionByName(converged_df)
    return clipped_df


def _clip_in_tasks(
    histogram: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    def clip_group(values: np.ndarray, counts: np.ndarray) -> tuple:
        total_count = counts.sum()
        for passes in count():
            scale = (
                _OVERFLOW_SCALE_FACTOR
                if np.abs(values).max() > _OVERFLOW_THRESHOLD
                else 1.0
            )
            scaled = values * scale
            mean = np.average(scaled, weights=counts)
            sd = np.sqrt(np.average((scaled - mean) ** 2, weights=counts))
            is_inlier = np.abs(scaled - mean) <= sigmas * sd + _CLIP_TOLERANCE * scale
            if is_inlier.all():
                return (
                    counts.sum(),
                    total_count - counts.sum(),
                    mean / scale,
                    sd / scale,
                    passes,
                )
            values = values[is_inlier]
            counts = counts[is_inlier]

    @pandas_udf("kept long, removed long, mean double, sd double, passes int")
    def clip_groups(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        column_names = ["kept", "removed", "mean", "sd", "passes"]
        return pd.DataFrame(list(map(clip_group, values, counts)), columns=column_names)

    return (
        histogram.groupBy(*keys)
        .agg(sort_array(collect_list(struct("value", "count"))).alias("bars"))
        .select(*keys, clip_groups("bars.value", "bars.count").alias("clipped"))
        .select(*keys, "clipped.*")
    )


def _clip_in_passes(
    values_df: DataFrame, bounds_df: DataFrame, keys: Sequence[str], sigmas: float
) -> Iterator[DataFrame]:
    """Narrow each group's [low, high] bounds and yield the groups that converge in each pass."""
    value = col("value")
    may_overflow = F.max(F.abs(value)) > _OVERFLOW_THRESHOLD
    mean, sd = (
        when(
            may_overflow,
            agg_fn(value * _OVERFLOW_SCALE_FACTOR) / _OVERFLOW_SCALE_FACTOR,
        ).otherwise(agg_fn(value))
        for agg_fn in (avg, stddev_pop)
    )
    mean = greatest(F.min(value), least(F.max(value), mean))
    low = greatest(F.min(value), mean - (sigmas * sd + _CLIP_TOLERANCE))
    high = least(F.max(value), mean + (sigmas * sd + _CLIP_TOLERANCE))
    for passes in count():
        stats_df = materialize(
            salted_join(
                values_df,
                bounds_df.select(*keys, "size", "low", "high"),
                keys,
                ["value"],
            )
            .where(value.between(col("low"), col("high")))
            .groupBy(*keys, "size")
            .agg(
                F.count("*").alias("kept"),
                mean.alias("mean"),
                sd.alias("sd"),
                low.alias("low"),
                high.alias("high"),
                ((low == F.min(value)) & (high == F.max(value))).alias("settled"),
            )
        )
        removed_count = (col("size") - col("kept")).alias("removed")
        yield stats_df.where("settled").select(
            *keys, "kept", removed_count, "mean", "sd", lit(passes).alias("passes")
        )
        bounds_df = stats_df.where("NOT settled")
        if bounds_df.isEmpty():
            return
