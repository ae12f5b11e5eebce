"""Sessionization, streak detection, rolling windows and as-of joins over keyed time series.

A window partitioned only by key would send all rows of a hot key, such as a busy city, to one task.
These operators also partition by time block and combine only a few summary rows per block, so the
size of any group is bounded by the rows in one block or by the number of blocks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from skyledger.functions import clock
from skyledger.functions.numbers import floor_div
from skyledger.operators.ranking import first_per_group
from skyledger.operators.skew import (
    prefilter_by_numeric_keys,
    salted_join,
    get_share_count,
)

BLOCK_DURATIONS = (
    clock.DAY,
    6 * clock.HOUR,
    clock.HOUR,
    10 * clock.MINUTE,
    clock.MINUTE,
)
# Blocks with at most this many rows are never worth splitting.
_SMALL_ROW_COUNT = 20_000


def choose_block_duration(df: DataFrame, time_col: str) -> timedelta:
    """Return the longest of ``BLOCK_DURATIONS`` whose largest block fits one task's share of rows.

    Longer blocks are cheaper because there are fewer summaries to merge. The choice costs one scan
    of the time column and adapts to both cluster size and bursts in the data.
    """
    block_minutes = explode(
        lit([block // clock.MINUTE for block in BLOCK_DURATIONS])
    ).alias("minutes")
    size_checks = (
        df.filter(col(time_col).isNotNull())
        .groupBy(clock.slot(time_col, clock.MINUTE).alias("minute"))
        .count()
        .select("*", block_minutes)
        .groupBy("minutes", floor_div(col("minute"), col("minutes")))
        .agg(F.sum("count").alias("size"))
        .groupBy("minutes")
        .agg(
            F.max("size")
            <= greatest(F.sum("size") / get_share_count(df), lit(_SMALL_ROW_COUNT))
        )
        .collect()
    )
    return (
        max((minutes for minutes, fits in size_checks if fits), default=1)
        * clock.MINUTE
    )


def _time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("start", "end")


def _merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta, can_merge: Column
) -> DataFrame:
    """Merge consecutive intervals that are at most ``max_gap`` apart and satisfy ``can_merge``.

    Each merged interval is represented by its last input row, updated with the overall ``start``,
    ``end`` and ``size``. ``_opens`` and ``_closes`` flag the first and last merged interval per key.
    Running aggregates over a single sort avoid a hash table with an entry per merged interval.
    """
    window = _time_ordered_window(keys)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    prev_max_end = F.max("end").over(preceding_frame)
    extends_previous = can_merge & (
        clock.micros_between(prev_max_end, "start") <= clock.to_micros(max_gap)
    )
    flagged_df = intervals.withColumns(
        {
            "_begins": ~extends_previous.eqNullSafe(True),
            "_reach": prev_max_end,
            "_before": zeroifnull(F.sum("size").over(preceding_frame)),
        }
    )

    def forward_fill_from_start(name: str) -> Column:
        return F.max(when(col("_begins"), col(name))).over(window)

    window_cols = {
        "_start": forward_fill_from_start("start"),
        "_skipped": forward_fill_from_start("_before"),
        "_next_begins": lead("_begins").over(window),
    }
    merged_cols = {
        "start": col("_start"),
        "end": greatest("_reach", "end"),
        "size": col("_before") + col("size") - col("_skipped"),
        "_opens": col("_skipped") == 0,
        "_closes": col("_next_begins").isNull(),
    }
    last_intervals = flagged_df.withColumns(window_cols).filter(
        "_next_begins IS NOT FALSE"
    )
    return last_intervals.withColumns(merged_cols).drop(
        "_begins", "_reach", "_before", *window_cols
    )


def aggregate_bursts(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Aggregate rows to one interval (``start``, ``end``, ``size``) per key and ``max_gap`` period.

    No gap within a period can exceed ``max_gap``, so the intervals yield the same sessions as the
    original rows.
    """
    return (
        df.filter(col(time_col).isNotNull())
        .groupBy(*keys, clock.slot(time_col, max_gap).alias("_period"))
        .agg(
            F.min(time_col).alias("start"),
            F.max(time_col).alias("end"),
            count("*").alias("size"),
        )
        .drop("_period")
    )


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge bursts or existing sessions that overlap or are at most ``max_gap`` apart."""
    return _merge_intervals(intervals, keys, max_gap, lit(True)).select(
        *keys, "start", "end", "size"
    )


def find_streaks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label_col: str,
    max_gap: timedelta,
    block: timedelta,
) -> DataFrame:
    """Return maximal streaks (``start``, ``end``, ``size``) of consecutive rows sharing a label.

    ``time_col`` must be unique within a key. Streaks are computed within each block, then the first
    and last streak of each block are merged across block boundaries where possible.
    """

    def matches_previous_label(partition_cols: Sequence[str]) -> Column:
        return lag(label_col).over(_time_ordered_window(partition_cols)) == col(
            label_col
        )

    block_keys = (*keys, "_block")
    row_intervals = df.select(
        *keys,
        label_col,
        clock.slot(time_col, block).alias("_block"),
        col(time_col).alias("start"),
        col(time_col).alias("end"),
        lit(1).alias("size"),
    )
    block_streaks = _merge_intervals(
        row_intervals, block_keys, max_gap, matches_previous_label(block_keys)
    ).withColumn("_block", when(~col("_opens") & ~col("_closes"), col("_block")))
    streaks = _merge_intervals(
        block_streaks,
        block_keys,
        max_gap,
        col("_opens") & matches_previous_label(block_keys),
    )
    return streaks.select(*keys, label_col, "start", "end", "size")


def with_rolling_stats(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    span: timedelta,
    block: timedelta,
) -> DataFrame:
    """Add ``count``, ``sum``, ``min`` and ``max`` of ``value_col`` over (time - span, time].

    Spark's sliding frame recomputes the whole window for every row, which is quadratic for a hot
    key. This splits the window into three running aggregates: the head of the row's own block, the
    preceding full blocks, and the tail of the block one ``span`` earlier.

    If ``block`` equals ``span``, there are no full blocks in between, and input that is already
    partitioned by ``keys`` is not reshuffled.
    """
    if span % block:
        raise ValueError("span must be a whole number of blocks")
    num_blocks = span // block
    agg_fns = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
    row_inputs = {
        "count": lit(1),
        **dict.fromkeys(("sum", "min", "max"), col(value_col)),
    }

    def aggregate_over(window: WindowSpec, inputs: dict[str, Column]) -> Column:
        return struct(
            *(agg_fns[name](inputs[name]).over(window).alias(name) for name in agg_fns)
        )

    # Emit each row in its own block, plus a copy of its value in the block where it expires.
    is_original = col("_own")
    passthrough_cols = [name for name in df.columns if name not in (*keys, value_col)]
    expanded_df = df.withColumn("_own", explode(lit([True, False]))).withColumns(
        {
            "_block": clock.slot(time_col, block)
            + when(is_original, 0).otherwise(num_blocks),
            "_offset": pmod(unix_micros(time_col), lit(clock.to_micros(block))),
            **{name: when(is_original, col(name)) for name in passthrough_cols},
        }
    )
    head_inputs = {name: when(is_original, expr) for name, expr in row_inputs.items()}
    tail_inputs = {name: when(~is_original, expr) for name, expr in row_inputs.items()}
    if num_blocks > 1:
        preceding_frame = (
            Window.partitionBy(*keys).orderBy("_block").rangeBetween(1 - num_blocks, -1)
        )
        full_block_stats = aggregate_over(
            preceding_frame, {name: col(name) for name in agg_fns}
        )
        full_blocks_df = (
            df.groupBy(*keys, clock.slot(time_col, block).alias("_block"))
            .agg(
                *(
                    agg_fn(row_inputs[name]).alias(name)
                    for name, agg_fn in agg_fns.items()
                )
            )
            .select(
                *keys,
                "_block",
                lit(-1).alias("_offset"),
                full_block_stats.alias("_whole"),
            )
        )
        expanded_df = expanded_df.unionByName(full_blocks_df, allowMissingColumns=True)
        head_inputs = {
            name: expr.otherwise(col("_whole")[name])
            for name, expr in head_inputs.items()
        }

    block_window = Window.partitionBy(*keys, "_block")
    head_frame = block_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, 0
    )
    tail_frame = block_window.orderBy(desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return (
        expanded_df.withColumn("_head", aggregate_over(head_frame, head_inputs))
        .withColumn("_tail", aggregate_over(tail_frame, tail_inputs))
        .filter(is_original)
        .select(
            *df.columns,
            (col("_head.count") + zeroifnull("_tail.count")).alias("count"),
            (col("_head.sum") + zeroifnull("_tail.sum")).alias("sum"),
            least("_head.min", "_tail.min").alias("min"),
            greatest("_head.max", "_tail.max").alias("max"),
        )
    )


def asof_join(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
    salt_cols: Sequence[str] = (),
    block: timedelta = clock.HOUR,
) -> DataFrame:
    """Add ``match``, the latest candidate with the same key in [time - tolerance, time].

    ``candidates`` must have the keys, ``time_col`` and a ``match`` struct whose first field is that
    timestamp. Ties are broken by the greatest ``match``. Each distinct key and timestamp in ``df``
    is replicated to the blocks its lookback window overlaps and takes the running maximum there,
    which avoids a range join between rows and candidates.
    """
    first_block = clock.slot(clock.add_interval(time_col, -tolerance), block)
    queries = (
        df.select(*keys, time_col)
        .distinct()
        .withColumn(
            "_block", explode(sequence(first_block, clock.slot(time_col, block)))
        )
    )
    block_candidates = prefilter_by_numeric_keys(
        candidates.filter(col(time_col).isNotNull()).withColumn(
            "_block", clock.slot(time_col, block)
        ),
        queries.select("_block").distinct(),
    )
    block_candidates = first_per_group(
        block_candidates, (*keys, time_col), desc("match")
    )
    running_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    match_time = col("_best")[candidates.schema["match"].dataType.names[0]]
    matches = (
        block_candidates.unionByName(queries, allowMissingColumns=True)
        .withColumn("_best", F.max("match").over(running_window))
        .filter(
            col("match").isNull()
            & (match_time >= clock.add_interval(time_col, -tolerance))
        )
        .groupBy(*keys, time_col)
        .agg(F.max("_best").alias("match"))
    )
    return salted_join(df, matches, (*keys, time_col), salt_cols, "left")
