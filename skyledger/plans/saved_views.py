"""Compute the ranking panel for all open dashboards in one batch.

Joining views directly to observations would cause a row explosion. Instead, observations are
pre-aggregated once into time tiles, each distinct (city, time range) lookup is computed from a few
tiles, and the results are joined back to the views. An all-cities view only looks up the candidates
for its top ten.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
)

from skyledger.functions.evaluation import repartition_if_needed
from skyledger.operators.filters import ALL_CITIES
from skyledger.operators.ranking import top_n_per_group
from skyledger.operators.skew import salted_join
from skyledger.operators.time_tiles import (
    TILE_KEY,
    split_ranges_into_tiles,
    assign_to_tiles,
)
from skyledger.plans.dashboard import RANKING_SIZE, ranking_order
from skyledger.session import shuffle_partitions
from skyledger.sources.scratch import materialize

RANGE_KEY = ("time_from", "time_to")
RANGE_CITY_KEY = (*RANGE_KEY, "city_name")


def saved_view_rankings(
    views: DataFrame, observations: DataFrame, size: int = RANKING_SIZE
) -> DataFrame:
    """Return each view's top cities by maximum temperature, with their record counts."""
    views = views.filter("cities IS NOT NULL AND time_from <= time_to")
    all_city_views = views.filter(col("cities") == ALL_CITIES).select(
        "view_id", *RANGE_KEY
    )
    city_name = explode(array_distinct(split("cities", r"\|"))).alias("city_name")
    view_cities = views.filter(col("cities") != ALL_CITIES).select(
        "view_id", *RANGE_KEY, city_name
    )

    city_lookups = view_cities.select(*RANGE_CITY_KEY)
    tiles = _aggregate_by_tile(observations, views, city_lookups)
    range_stats = _with_top_null_cities(
        city_lookups, all_city_views.select(*RANGE_KEY).distinct(), tiles, size
    )

    top_cities = top_n_per_group(range_stats, RANGE_KEY, ranking_order(), size)
    view_city_stats = salted_join(view_cities, range_stats, RANGE_CITY_KEY, ["view_id"])
    return (
        top_n_per_group(view_city_stats, ["view_id"], ranking_order(), size)
        .unionByName(salted_join(all_city_views, top_cities, RANGE_KEY, ["view_id"]))
        .select("view_id", "position", "city_name", "value", "record_count")
    )


def _aggregate_by_tile(
    observations: DataFrame, views: DataFrame, city_lookups: DataFrame
) -> DataFrame:
    """Compute the maximum temperature and record count for each (city, tile) that a view selects.

    Tiles used by an all-cities view (``of_all``) keep every city. Other tiles keep only the cities in
    ``city_lookups``. These are flagged with marker rows, because a join would sort every group.
    """
    ranges = views.select(
        *RANGE_KEY, (col("cities") == ALL_CITIES).alias("of_all")
    ).distinct()
    required_tiles = materialize(
        split_ranges_into_tiles(ranges, *RANGE_KEY)
        .groupBy(*TILE_KEY)
        .agg(bool_or("of_all").alias("of_all"))
    )
    # Each lookup expands to many marker rows, so this small shuffle must not be coalesced into a few tasks.
    city_lookups = city_lookups.distinct().repartition(
        shuffle_partitions(city_lookups.sparkSession)
    )
    markers = split_ranges_into_tiles(city_lookups, *RANGE_KEY).select(
        "city_name", *TILE_KEY, lit(True).alias("mark")
    )
    return materialize(
        assign_to_tiles(observations, "timestamp_utc", required_tiles.select(*TILE_KEY))
        .select("city_name", *TILE_KEY, "temperature", lit(False).alias("mark"))
        .unionByName(markers, allowMissingColumns=True)
        .groupBy("city_name", *TILE_KEY)
        .agg(
            F.max("temperature").alias("value"),
            count_if(~col("mark")).alias("record_count"),
            bool_or("mark").alias("named"),
        )
        .join(required_tiles.filter("of_all"), list(TILE_KEY), "left")
        .filter("record_count > 0 AND (named OR of_all)")
        .drop("named")
    )


def _answers(questions: DataFrame, tiles: DataFrame) -> DataFrame:
    tile_lookups = split_ranges_into_tiles(
        repartition_if_needed(materialize(questions.distinct())), *RANGE_KEY
    )
    return materialize(
        salted_join(tile_lookups, tiles, ["city_name", *TILE_KEY], RANGE_KEY)
        .groupBy(*RANGE_CITY_KEY)
        .agg(F.max("value").alias("value"), F.sum("record_count").alias("record_count"))
    )


def _explode_range_tiles(ranges: DataFrame) -> DataFrame:
    """Explode each range into its tiles and add the range's ``widest`` tile to every row."""
    widest_tile = F.max(struct(*TILE_KEY)).over(Window.partitionBy(*RANGE_KEY))
    return materialize(
        split_ranges_into_tiles(ranges, *RANGE_KEY).withColumn("widest", widest_tile)
    )


def _with_top_null_cities(
    questions: DataFrame, ranges: DataFrame, tiles: DataFrame, size: int
) -> DataFrame:
    """Compute statistics for the lookups in ``questions`` and for each range's top cities.

    The result covers the top ``size`` cities with a temperature and the top ``size`` without one.
    Null-temperature cities rank by name, so each tile's are scanned in name order, in growing
    batches. A range is resolved once enough confirmed cities sort before every unscanned name. The
    first iteration also finds each tile's warmest cities.
    """
    all_city_tiles = candidates = tiles.filter("of_all")
    range_tiles = _explode_range_tiles(ranges)
    range_stats = None
    offset = 0
    max_rank = 2 * size
    while True:
        ranked = top_n_per_group(
            candidates, [*TILE_KEY, isnull("value")], ranking_order(), max_rank + 1
        )
        ranked = materialize(ranked)
        null_cities = ranked.filter("value IS NULL")
        batch = null_cities.filter(col("position").between(offset + 1, max_rank))
        null_candidates = _find_null_candidates(range_tiles, batch, all_city_tiles)
        if range_stats is None:
            # A city in a range's top N is also in the top N of the tile that contains its maximum.
            warmest = ranked.filter(isnotnull("value") & (col("position") <= size))
            top_candidates = warmest.join(range_tiles, list(TILE_KEY)).select(
                *RANGE_CITY_KEY
            )
            range_stats = _answers(
                questions.unionByName(top_candidates).unionByName(null_candidates),
                tiles,
            )
        else:
            new_lookups = null_candidates.join(
                range_stats, list(RANGE_CITY_KEY), "left_anti"
            )
            range_stats = range_stats.unionByName(_answers(new_lookups, all_city_tiles))
        unscanned = null_cities.filter(col("position") > max_rank)
        if (
            unscanned.isEmpty()
            or (
                range_tiles := _find_unresolved_ranges(
                    range_tiles, unscanned, range_stats, size
                )
            ).isEmpty()
        ):
            return range_stats
        candidates = all_city_tiles.filter("value IS NULL")
        offset = max_rank
        max_rank = 8 * max_rank


def _find_null_candidates(
    range_tiles: DataFrame, null_cities: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Find cities with a null temperature in one of a range's tiles and no temperature in its widest tile.

    The second check runs once per pair of tiles rather than once per range.
    """
    non_null_cities = tiles.filter("value IS NOT NULL").select(
        "city_name", struct(*TILE_KEY).alias("widest")
    )
    return (
        null_cities.join(
            range_tiles.select(*TILE_KEY, "widest").distinct(), list(TILE_KEY)
        )
        .join(non_null_cities, ["city_name", "widest"], "left_anti")
        .join(range_tiles, [*TILE_KEY, "widest"])
        .select(*RANGE_CITY_KEY)
    )


def _find_unresolved_ranges(
    range_tiles: DataFrame, unscanned: DataFrame, range_stats: DataFrame, size: int
) -> DataFrame:
    unscanned_by_range = range_tiles.join(unscanned, list(TILE_KEY)).groupBy(*RANGE_KEY)
    return _explode_range_tiles(
        unscanned_by_range.agg(F.min("city_name").alias("horizon"))
        .join(range_stats.filter("value IS NULL"), list(RANGE_KEY), "left")
        .groupBy(*RANGE_KEY)
        .agg(count_if(col("city_name") < col("horizon")).alias("confirmed"))
        .filter(col("confirmed") < size)
        .select(*RANGE_KEY)
    )
