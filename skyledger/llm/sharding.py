"""Range-partition documents into equally sized shards using histogram sort.

Shard boundaries are found without shuffling the documents. Each pass over a narrow table of keys
and sizes counts the exact bytes between candidate keys, and the next pass refines the bins that
still contain an unresolved boundary. The documents are then shuffled once.

Each shard is sorted in several partitions, whose boundaries come from the same passes, so that even
a few large shards use the whole cluster.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    floor,
    lit,
    lpad,
    octet_length,
    row_number,
    xxhash64,
)

from skyledger.functions.numbers import long_array
from skyledger.llm import frames
from skyledger.llm.batches import flatten_column, prepare_workers
from skyledger.session import shuffle_partitions
from skyledger.sources.scratch import materialize

PROBES_PER_SPLITTER = 16
# Boundaries within a shard only balance tasks, so they may be off by this fraction of a partition.
PART_TOLERANCE = 0.1

# Sort keys are 128-bit integers encoded as hex strings, which sort identically in Spark and NumPy.
_KEY_DIGITS = 32
_MAX_KEY_SENTINEL = "G"


class _Bin(NamedTuple):
    low: str
    high: str
    size: int
    rows: int


class _Splitter(NamedTuple):
    key: str
    rows_below: int


def shard_documents(
    docs: DataFrame, n_shards: int, key: Column | None = None, tolerance: float = 0.001
) -> DataFrame:
    """Sort rows by ``key`` (a long) and ``doc_id``, and split them into shards balanced by bytes.

    Adds ``size`` (the UTF-8 byte length of ``text`` plus 1), ``shard`` and ``slot``, the row's
    zero-based index in its shard, replacing any columns with those names. Every boundary is within
    ``tolerance`` times the shard size of its ideal offset, or else at the nearest row boundary.

    The default key is a hash of the text. It randomises the corpus order and co-locates duplicate
    texts, unless they must be split to meet the tolerance. Rows with the same key and id always
    share a shard but get distinct slots. A null key or id sorts as 0, and a null text counts as
    empty. Some shards are empty if there are too few rows, or one text is larger than several shards.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = docs.sparkSession
    leading_key = xxhash64(frames.text_or_empty()) if key is None else key
    keyed_df = docs.select(
        frames.pack_row(),
        concat(_to_sortable_hex(leading_key), _to_sortable_hex(frames.doc_id())).alias(
            "key"
        ),
        (octet_length(frames.text_or_empty()).cast("long") + 1).alias("size"),
    )
    parts_per_shard = math.ceil(shuffle_partitions(spark) / n_shards)
    n_partitions = n_shards * parts_per_shard
    tolerances = (
        [tolerance / n_shards, *[PART_TOLERANCE / n_partitions] * (parts_per_shard - 1)]
        * n_shards
    )[1:]
    splitters = _find_splitters(materialize(keyed_df.select("key", "size")), tolerances)

    rows_below = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        rows_below[part] - rows_below[part - part % parts_per_shard]
        for part in range(n_partitions)
    ]
    assigned_df = keyed_df.withColumn(
        "part", _bin_number(spark, [splitter.key for splitter in splitters])
    )
    row_idx = row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    return frames.unpack_row(
        assigned_df.repartitionById(n_partitions, "part"),
        size=col("size"),
        shard=floor(col("part") / parts_per_shard).cast("int"),
        slot=long_array(slot_offsets)[col("part")] + row_idx,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``shard_documents`` output as Parquet partitioned by shard, with files in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _to_sortable_hex(value: Column) -> Column:
    unsigned = coalesce(value.cast("long"), lit(0)).bitwiseXOR(lit(-(1 << 63)))
    return lpad(F.hex(unsigned), _KEY_DIGITS // 2, "0")


def _bin_number(spark: SparkSession, edges: Sequence[str]) -> Column:
    """Return the bin index: the count of sorted ``edges`` (a few per shuffle partition) <= ``key``."""
    prepare_workers(spark)
    broadcast_edges = spark.sparkContext.broadcast(np.array(edges, f"S{_KEY_DIGITS}"))

    @arrow_udf("int")
    def find_bins(keys: pa.Array) -> pa.Array:
        values, _ = flatten_column(keys, broadcast_edges.value.dtype)
        return pa.array(
            np.searchsorted(broadcast_edges.value, values, side="right"), pa.int32()
        )

    return find_bins("key")


def _compute_histogram(sizes_df: DataFrame, probes: set[str]) -> list[_Bin]:
    """Return the non-empty bins between the probe keys, in key order."""
    binned_df = sizes_df.withColumn(
        "bin", _bin_number(sizes_df.sparkSession, sorted(probes))
    )
    histogram_df = binned_df.groupBy("bin").agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    )
    return sorted(_Bin(*row[1:]) for row in histogram_df.collect())


def _find_splitters(
    sizes_df: DataFrame, tolerances: Sequence[float]
) -> list[_Splitter]:
    """Find keys that split the bytes evenly, each within its tolerance (a fraction of all bytes)."""
    probes: set[str] = set()
    while bins := _compute_histogram(sizes_df, probes):
        edges = [*(bin_.low for bin_ in bins), _MAX_KEY_SENTINEL]
        bytes_below = [0, *accumulate(bin_.size for bin_ in bins)]
        total_bytes = bytes_below[-1]
        nearest_edges, probes, bins_to_refine = [], set(), Counter()
        for splitter_idx, tolerance in enumerate(tolerances, start=1):
            target_bytes = total_bytes * splitter_idx / (len(tolerances) + 1)
            bin_idx = bisect_right(bytes_below, target_bytes) - 1
            error_bytes, edge_idx = min(
                (abs(bytes_below[i] - target_bytes), i) for i in (bin_idx, bin_idx + 1)
            )
            nearest_edges.append(edge_idx)
            probes.update(edges[bin_idx : bin_idx + 2])
            if (
                error_bytes > tolerance * total_bytes
                and bins[bin_idx].low != bins[bin_idx].high
            ):
                bins_to_refine[bins[bin_idx]] += PROBES_PER_SPLITTER
        if not bins_to_refine:
            rows_below = [0, *accumulate(bin_.rows for bin_ in bins)]
            return [
                _Splitter(edges[edge_idx], rows_below[edge_idx])
                for edge_idx in nearest_edges
            ]
        for bin_, n_probes in bins_to_refine.items():
            probes.update(_generate_probe_keys(bin_, n_probes))
    return [_Splitter(_MAX_KEY_SENTINEL, 0)] * len(tolerances)


def _generate_probe_keys(bin_: _Bin, n_probes: int) -> list[str]:
    """Return evenly spaced keys in a bin, splitting on ``doc_id`` only if it has one leading key."""
    low, high = int(bin_.low, 16), int(bin_.high, 16)
    unit = 1 << 64 if low >> 64 != high >> 64 else 1
    first = low // unit + 1
    width = high // unit - low // unit
    return [
        f"{(first + width * i // n_probes) * unit:0{_KEY_DIGITS}X}"
        for i in range(n_probes)
    ]
