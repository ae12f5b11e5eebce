"""Exact geospatial radius searches: nearest neighbour, neighbourhood aggregates and clustering.

Coordinates are converted to 3D Cartesian positions, so the poles and the date line need no special
handling and great-circle distance is monotonic in Euclidean distance. Sites are indexed in a
hierarchical grid of cubic cells, and each query point is joined to the few cells within its radius.
A sparse cell yields its individual sites. A dense cell yields one summary per child cell, which the
query accepts, prunes or expands. This bounds the number of rows a query joins per cell, even if a
third of all sites are in one town.
"""

import math
from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    radians,
    sequence,
    shiftleft,
    sin,
    sqrt,
    struct,
    try_divide,
)

from skyledger.operators.components import connected_components
from skyledger.operators.ranking import first_per_group
from skyledger.operators.skew import salted_join
from skyledger.schemas import COORDINATE_COLUMNS
from skyledger.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0
MAX_SITES_PER_CELL = 128

_AXES = ("x", "y", "z")
_SPLIT_FACTOR = 4
_MAX_DEPTH = 14
# Distances in kilometres that are equal to this many decimal places are treated as ties.
_DISTANCE_DECIMALS = 9
# A patch ID packs three cell indices of this many bits each.
_CELL_INDEX_BITS = 21


class _Grid:
    """Hierarchical grid of cubic cells for a given search radius.

    Cells at depth 1 are called *patches*. Their diagonal equals the radius, so all sites in a
    patch are within the radius of each other.
    """

    def __init__(self, radius_km: float):
        if not 0.02 <= radius_km <= math.pi * EARTH_RADIUS_KM:
            raise ValueError(
                "radius_km must lie between 20 metres and half the circumference"
            )
        self.reach = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
        self._side = _SPLIT_FACTOR * self.reach / math.sqrt(3)

    def _number(self, coordinate: Column, depth: int) -> Column:
        return floor(coordinate / (self._side / _SPLIT_FACTOR**depth))

    def cube(self, position: Column, depth: int) -> Column:
        return struct(
            *(self._number(position[axis], depth).alias(axis) for axis in _AXES)
        )

    def cubes_in_reach(self, queries: DataFrame) -> DataFrame:
        """Explode each query point into one row per top-level cell in range (at most eight)."""
        for axis in _AXES:
            centre = col("position")[axis]
            bounds = (
                self._number(centre + offset, 0) for offset in (-self.reach, self.reach)
            )
            queries = queries.withColumn(axis, explode(sequence(*bounds)))
        return queries.withColumn("cube", struct(*_AXES)).drop(*_AXES)

    def patch(self, position: Column) -> Column:
        indices = (
            self._number(position[axis], 1) + 2 ** (_CELL_INDEX_BITS - 1)
            for axis in _AXES
        )
        return reduce(
            lambda acc, index: shiftleft(acc, _CELL_INDEX_BITS) + index, indices
        )


def _make_region_key(bits: int) -> Callable[[Column], Column]:
    """Return a function mapping a patch ID to its region by clearing the low ``bits`` per axis."""
    mask = sum(
        (2**_CELL_INDEX_BITS - 2**bits) << (_CELL_INDEX_BITS * i)
        for i in range(len(_AXES))
    )
    return lambda patch_id: patch_id.bitwiseAND(mask)


def _cartesian_position() -> Column:
    latitude, longitude = (radians(name) for name in COORDINATE_COLUMNS)
    return struct(
        (EARTH_RADIUS_KM * cos(latitude) * cos(longitude)).alias("x"),
        (EARTH_RADIUS_KM * cos(latitude) * sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * sin(latitude)).alias("z"),
    )


def _vector_norm(component_template: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for its ``{axis}`` component."""
    components = (expr(component_template.format(axis=axis)) for axis in _AXES)
    return sqrt(reduce(add, (component * component for component in components)))


def _distance_to_site() -> Column:
    return _vector_norm("site.position.{axis} - position.{axis}")


def _min_distance_to_box() -> Column:
    return _vector_norm(
        "greatest(low.{axis} - position.{axis}, position.{axis} - high.{axis}, 0)"
    )


def _max_distance_to_box() -> Column:
    return _vector_norm(
        "greatest(position.{axis} - low.{axis}, high.{axis} - position.{axis})"
    )


def _summarize_cells(
    sites: DataFrame, grid: _Grid, depth: int, has_dense_cells: bool
) -> DataFrame:
    """Return one row per site in sparse cells and one summary per child cell in dense cells.

    Each row has a representative ``site``, a bounding box, a ``size`` and a ``weight``.
    """
    position = col("site.position")
    sparse_sites = sites.filter(
        "crowded IS NULL" if has_dense_cells else "true"
    ).select(
        "cube",
        grid.cube(position, depth + 1).alias("inner_cube"),
        "site",
        position.alias("low"),
        position.alias("high"),
        lit(1).alias("size"),
        "weight",
    )
    if not has_dense_cells:
        return sparse_sites
    summaries = (
        sites.filter("crowded")
        .groupBy("cube", grid.cube(position, depth + 1).alias("inner_cube"))
        .agg(
            F.max("site").alias("site"),
            struct(*(F.min(position[axis]).alias(axis) for axis in _AXES)).alias("low"),
            struct(*(F.max(position[axis]).alias(axis) for axis in _AXES)).alias(
                "high"
            ),
            count("*").alias("size"),
            F.sum("weight").alias("weight"),
        )
    )
    return sparse_sites.unionByName(summaries)


def _radius_join(
    queries: DataFrame,
    sites: DataFrame,
    grid: _Grid,
    cell_capacity: int,
    accept_summary: Column,
    prune: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join each query point to the sites in its radius or to summaries meeting ``accept_summary``.

    ``queries`` must have a ``position``; ``sites`` must have a ``weight`` and a ``site`` struct
    containing a ``position``. ``prune`` may discard summaries that cannot affect the result.
    """
    frontier = grid.cubes_in_reach(queries)
    matches = []
    for depth in range(_MAX_DEPTH + 1):
        indexed_sites = sites.withColumn("cube", grid.cube(col("site.position"), depth))
        dense_cells = indexed_sites.groupBy("cube").agg(
            (count("*") > cell_capacity).alias("crowded")
        )
        dense_cells = dense_cells.filter("crowded")
        has_dense_cells = depth < _MAX_DEPTH and not dense_cells.isEmpty()
        if has_dense_cells:
            indexed_sites = materialize(
                salted_join(indexed_sites, dense_cells, ["cube"], ["site"], "left")
            )
        candidates = (
            salted_join(
                frontier,
                _summarize_cells(indexed_sites, grid, depth, has_dense_cells),
                ["cube"],
                ["position"],
            )
            .filter(_min_distance_to_box() <= grid.reach)
            .withColumn("taken", (col("size") == 1) | accept_summary)
        )
        if not has_dense_cells:
            return reduce(DataFrame.unionByName, matches, candidates)
        candidates = materialize(candidates)
        matches.append(candidates.filter("taken"))
        cells_to_expand = prune(candidates).filter("NOT taken")
        frontier = cells_to_expand.select(
            *queries.columns, col("inner_cube").alias("cube")
        )
        sites = indexed_sites.filter("crowded").select("site", "weight")


def _as_sites(
    points: DataFrame, *attribute_cols: str, weight: Column | None = None
) -> DataFrame:
    site = struct(*attribute_cols, _cartesian_position().alias("position"))
    return points.select(
        site.alias("site"), lit(1 if weight is None else weight).alias("weight")
    )


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    cell_capacity: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Add the nearest ``site`` within the radius and its ``distance_km`` to distinct ``points``.

    ``site`` is a struct holding the columns of ``sites``. Ties are broken by highest ``id``.
    """
    distinct_sites = _as_sites(
        first_per_group(sites, COORDINATE_COLUMNS, desc("id")), *sites.columns
    )

    def prune_by_distance(candidates: DataFrame) -> DataFrame:
        upper_bound = (
            F.min(_distance_to_site()).over(Window.partitionBy(*COORDINATE_COLUMNS))
            + 10.0**-_DISTANCE_DECIMALS
        )
        return candidates.withColumn("_best", upper_bound).filter(
            _min_distance_to_box() <= col("_best")
        )

    queries = points.select(
        *COORDINATE_COLUMNS, _cartesian_position().alias("position")
    )
    matches = _radius_join(
        queries,
        distinct_sites,
        _Grid(radius_km),
        cell_capacity,
        lit(False),
        prune_by_distance,
    )
    half_angle = asin(least(_distance_to_site() / (2 * EARTH_RADIUS_KM), lit(1.0)))
    matches = matches.select(
        *COORDINATE_COLUMNS,
        "site",
        (2 * EARTH_RADIUS_KM * half_angle).alias("distance_km")
    )
    nearest = first_per_group(
        matches,
        COORDINATE_COLUMNS,
        F.round("distance_km", _DISTANCE_DECIMALS),
        desc("site.id"),
    )
    return points.join(nearest, list(COORDINATE_COLUMNS), "left")


def with_neighbour_stats(
    points: DataFrame,
    value_col: str,
    radius_km: float,
    cell_capacity: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Add the count and mean value of the other points within the radius to distinct ``points``."""
    grid = _Grid(radius_km)
    queries = points.withColumn("position", _cartesian_position())
    sites = _as_sites(points, weight=col(value_col))
    matches = _radius_join(
        queries, sites, grid, cell_capacity, _max_distance_to_box() <= grid.reach
    )
    neighbour_count = F.sum("size") - 1
    return matches.groupBy(*points.columns).agg(
        neighbour_count.alias("neighbours"),
        try_divide(F.sum("weight") - col(value_col), neighbour_count).alias(
            "neighbour_mean"
        ),
    )


def with_proximity_group(
    points: DataFrame, radius_km: float, cell_capacity: int = MAX_SITES_PER_CELL
) -> DataFrame:
    """Add a ``group`` ID using single-linkage clustering of points at most ``radius_km`` apart.

    All points in a patch are already connected, so the graph uses patches as nodes. Each patch has
    a bounded number of neighbours, and the search between two patches stops at the first edge.
    """
    grid = _Grid(radius_km)
    distinct_points = points.select(*COORDINATE_COLUMNS).distinct()
    endpoints = {
        "a": grid.patch(col("position")),
        "b": grid.patch(col("site.position")),
    }

    def prune_connected_pairs(candidates: DataFrame) -> DataFrame:
        candidates = candidates.withColumns(endpoints).filter("a < b")
        patch_pairs = candidates.groupBy("a", "b").agg(F.max("taken").alias("_linked"))
        return salted_join(
            candidates, patch_pairs.filter("NOT _linked"), ["a", "b"], ["position"]
        )

    queries = distinct_points.select(_cartesian_position().alias("position"))
    within_radius = _distance_to_site() <= grid.reach
    matches = _radius_join(
        queries,
        _as_sites(distinct_points),
        grid,
        cell_capacity,
        within_radius,
        prune_connected_pairs,
    )
    edges = matches.withColumns(endpoints).filter("a < b").select("a", "b")
    roots = connected_components(
        edges, [_make_region_key(bits) for bits in (6, 10, _CELL_INDEX_BITS)]
    )
    indexed_points = points.withColumn("node", grid.patch(_cartesian_position()))
    labelled_points = salted_join(
        indexed_points, roots, ["node"], points.columns, "left"
    )
    return labelled_points.select(
        *points.columns, coalesce("root", "node").alias("group")
    )
