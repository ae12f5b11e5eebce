"""Serve many time range queries from one set of pre-aggregated tiles.

Time is divided into tiles of several widths, each a multiple of the previous one. Any range is the
disjoint union of a few tiles, and each row belongs to one tile per width. Ranges can therefore be
equi-joined to the aggregates, avoiding a Cartesian product of ranges and rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from skyledger.functions import clock
from skyledger.functions.numbers import floor_div, long_array
from skyledger.operators.skew import prefilter_by_numeric_keys

TILE_KEY = ("width", "tile")

# Tile widths in microseconds, aligned to calendar units so that whole-hour ranges need few tiles.
_TILE_WIDTHS = [
    clock.to_micros(unit * multiple)
    for unit, multiples in (
        (clock.MICROSECOND, (1, 25, 1_000, 25_000)),
        (clock.SECOND, (1, 10)),
        (clock.MINUTE, (1, 10)),
        (clock.HOUR, (1, 6)),
        (clock.DAY, (1, 8, 128, 4_096, 131_072)),
    )
    for multiple in multiples
]


def split_ranges_into_tiles(
    ranges: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Explode each inclusive range [start_col, end_col] into the tiles that exactly cover it.

    At each width, the middle of the range is covered by wider tiles where they fit. This leaves
    one run of tiles before the middle and one after it.
    """
    widths = long_array(_TILE_WIDTHS)
    width = col("width")
    next_width = get(widths, col("_level") + 1)
    start_micros = unix_micros(start_col)
    stop_micros = unix_micros(end_col) + 1
    bounds = {
        "_first": -floor_div(-start_micros, width),
        "_stop": floor_div(stop_micros, width),
        "_middle": floor_div(start_micros + pmod(-start_micros, next_width), width),
        "_middle_stop": floor_div(stop_micros - pmod(stop_micros, next_width), width),
    }
    runs = when(
        col("_middle") < col("_middle_stop"),
        array(array("_first", "_middle"), array("_middle_stop", "_stop")),
    ).otherwise(array(array("_first", "_stop")))
    run_start = col("_run")[0]
    run_stop = col("_run")[1]
    return (
        ranges.select("*", posexplode(widths).alias("_level", "width"))
        .withColumns(bounds)
        .withColumn("_run", explode(runs))
        .filter(run_start < run_stop)
        .select(
            *ranges.columns,
            "width",
            explode(sequence(run_start, run_stop - 1)).alias("tile"),
        )
    )


def assign_to_tiles(
    df: DataFrame, time_col: str, required_tiles: DataFrame
) -> DataFrame:
    """Explode each row into the tiles that contain its timestamp.

    The result covers the distinct ``required_tiles`` and may include other tiles.
    """
    extents = (
        required_tiles.groupBy("width").agg(F.min("tile"), F.max("tile")).collect()
    )
    min_micros = min((width * min_tile for width, min_tile, _ in extents), default=0)
    max_micros = max(
        (width * (max_tile + 1) - 1 for width, _, max_tile in extents), default=-1
    )
    widths = long_array(width for width, _, _ in extents)
    bounds = (timestamp_micros(lit(bound)) for bound in (min_micros, max_micros))
    tiled_df = (
        df.filter(col(time_col).between(*bounds))
        .withColumn("width", explode(widths))
        .withColumn("tile", floor_div(unix_micros(time_col), col("width")))
    )
    return prefilter_by_numeric_keys(tiled_df, required_tiles)
