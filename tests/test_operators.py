"""Test the generic operators against brute force, on inputs that trigger their large-group paths."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import UTC, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    timestamp_micros,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from skyledger.functions import clock
from skyledger.functions.numbers import decimal_mean
from skyledger.operators import expand, proximity, skew, time_tiles, timeline
from skyledger.operators.serial import with_sequential_ids
from skyledger.operators.statistics import sigma_clip
from skyledger.plans import trends
from skyledger.queries import sql
from skyledger.queries.catalog import QUERIES
from skyledger.schemas import CITY_COLUMNS
from skyledger.sources.inputs import read_input
from tests.support import (
    NOW,
    assert_same_rows,
    read_table,
    collect_rows,
    run_sql,
    collect_sorted_values,
)


def test_salted_join_matches_regular_join(spark, nothing_is_small):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 50 != 1, col("id") % 400)
    df = spark.range(3000).withColumn("key", key)
    lookup_df = spark.range(600).select(
        (col("id") % 300).alias("key"), col("id").alias("found")
    )
    for how in ("inner", "left"):
        salted_df = skew.salted_join(df, lookup_df, ["key"], ["id"], how)
        assert_same_rows(salted_df, df.join(lookup_df, "key", how))


def test_prefilter_is_skipped_above_broadcast_limit(spark, monkeypatch):
    df, keys_df = spark.range(10), spark.range(3)
    assert skew.prefilter_by_numeric_keys(df, keys_df).count() == 3
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 2)
    assert skew.prefilter_by_numeric_keys(df, keys_df).count() == 10


def test_sequential_ids_are_contiguous_and_ordered_by_key(spark):
    keys_df = spark.range(400_000).select(xxhash64("id").alias("key"))
    numbered_df, last_id = with_sequential_ids(keys_df, "number", ["key"], after=10)
    assert len(numbered_df.inputFiles()) > 1
    ordered_ids = numbered_df.toPandas().sort_values("key")["number"].tolist()
    assert ordered_ids == list(range(11, last_id + 1)) and last_id == 400_010


def test_replicated_rows_are_numbered_across_chunks(spark):
    df = spark.createDataFrame(
        [("a", 7), ("b", 0), ("c", 3)], "name string, copies long"
    )
    copies = collect_sorted_values(
        expand.replicate_rows(df, "copies", chunk=3), "name", "copy"
    )
    assert copies == [("a", n) for n in range(1, 8)] + [("c", n) for n in range(1, 4)]


@pytest.mark.parametrize(
    "block", [timedelta(minutes=10), timedelta(hours=8), timedelta(days=1)]
)
@pytest.mark.parametrize("job", [trends.rolling_temperature, trends.condition_spells])
def test_results_are_independent_of_block_duration(spark, awkward_dir, job, block):
    result = job(read_input(spark, awkward_dir, "weather_data"), block)
    assert_same_rows(result, run_sql(awkward_dir, sql.load(job.__name__)))


def test_merge_sessions_handles_duplicate_nested_and_overlapping_intervals(spark):
    intervals = [
        (0, 50, 1),
        (0, 50, 2),
        (5, 6, 3),
        (60, 60, 4),
        (71, 99, 5),
        (72, 73, 6),
        (72, 73, 7),
    ]
    time_columns = {name: timestamp_seconds(name) for name in ("start", "end")}
    intervals_df = spark.createDataFrame(
        intervals, "start long, end long, size long"
    ).withColumns(time_columns)
    merged_df = timeline.merge_sessions(
        intervals_df.crossJoin(spark.range(2)), ["id"], timedelta(seconds=10)
    )
    seconds_df = merged_df.withColumns(
        {name: unix_seconds(name) for name in time_columns}
    )
    assert collect_sorted_values(seconds_df, "id", "start", "end", "size") == [
        (id, *session) for id in range(2) for session in [(0, 60, 10), (71, 99, 18)]
    ]


def test_tiles_cover_a_range_exactly(spark):
    rng = random.Random(2)
    starts = [rng.randrange(-(10**15), 2 * 10**15) for _ in range(80)]
    ranges = [
        (start, start + rng.randrange(10 ** rng.randrange(17))) for start in starts
    ]
    bounds_df = spark.createDataFrame(ranges, "low long, high long")
    time_columns = {"start": timestamp_micros("low"), "end": timestamp_micros("high")}
    ranges_df = bounds_df.withColumns(time_columns)
    tiles_by_range = defaultdict(list)
    for row in (
        time_tiles.split_ranges_into_tiles(ranges_df, "start", "end")
        .drop("start", "end")
        .collect()
    ):
        tiles_by_range[row.low, row.high].append(
            (row.width * row.tile, row.width * (row.tile + 1))
        )
    for low, high in ranges:
        tile_starts, tile_ends = zip(*sorted(tiles_by_range[low, high]))
        assert (*tile_starts, high + 1) == (low, *tile_ends)
        assert len(tile_starts) < 450


def test_decimal_means_round_ties_to_even(spark):
    values = [
        ("down", 2.665),
        ("up", 2.675),
        ("zero", -1.5),
        ("zero", 1.5),
        ("huge", 1e300),
    ]
    df = spark.createDataFrame([*values, ("none", None)], "name string, value double")
    means_df = df.groupBy("name").agg(decimal_mean("value", 2))
    assert dict(means_df.collect()) == dict(
        down=2.66, up=2.68, zero=0.0, huge=1e300, none=None
    )


def test_timestamp_ntz_round_trips_across_session_time_zone_dst_change(spark):
    times = [NOW.replace(month=3, day=10, hour=hour, minute=15) for hour in range(8)]
    times.append(NOW.replace(year=1969, microsecond=1))
    df = spark.createDataFrame(
        [(t.replace(tzinfo=UTC),) for t in times], "time timestamp"
    )
    round_tripped = clock.to_timestamp(clock.to_timestamp_ntz("time"))
    result = df.withColumns({"back": round_tripped, "day": clock.utc_date("time")})
    assert collect_sorted_values(result, "back", "day") == [
        (time, time.date()) for time in sorted(times)
    ]


def _sigma_clip(values: list[float]) -> dict:
    remaining, passes = values, 0
    while True:
        mean, sd = statistics.mean(remaining), statistics.pstdev(remaining)
        inliers = [value for value in remaining if abs(value - mean) <= 3 * sd + 1e-6]
        if len(inliers) == len(remaining):
            removed_count = len(values) - len(remaining)
            return dict(
                kept=len(remaining),
                removed=removed_count,
                mean=mean,
                sd=sd,
                passes=passes,
            )
        remaining, passes = inliers, passes + 1


@pytest.mark.parametrize("task_limit", [0, 25, 10_000])
def test_single_task_and_distributed_sigma_clip_match_reference(spark, task_limit):
    rng = random.Random(4)
    groups = {
        "tail": [rng.gauss(0, 1) for _ in range(60)] + [10.0, 100.0, -1e3, 1e300],
        "few": [1.0] * 20 + [2.0, 50.0],
        "constant": [0.1] * 7,
        "vast": [1e200] * 3,
        "single": [-99.9],
    }
    pairs = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(pairs, "name string, reading double")
    expected = [{"name": name} | _sigma_clip(values) for name, values in groups.items()]
    assert_same_rows(sigma_clip(df, ["name"], "reading", 3.0, task_limit), expected)


def test_clipped_baselines(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table(data_dir, "weather_data"):
        if row["temperature"] is not None and math.isfinite(row["temperature"]):
            groups[row["city_name"], row["country"]].append(row["temperature"])
    expected = [
        dict(zip(CITY_COLUMNS, key)) | _sigma_clip(values)
        for key, values in groups.items()
    ]
    result = QUERIES["clipped_temperature_baseline"](spark, data_dir)
    assert_same_rows(result.toDF(*expected[0]), expected)


def _haversine_distances(a: list[tuple], b: list[tuple]) -> np.ndarray:
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians(a).T[:, :, None],
        np.radians(b).T[:, None, :],
    )
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(np.minimum(np.sin((lat_a - lat_b) / 2) ** 2 + lon_term, 1)))
    )


def _generate_points(seed: int) -> list[tuple[float, float]]:
    """Generate points in and around a dense cluster, across the date line, and near the pole."""
    rng = random.Random(seed)
    points = [(rng.gauss(50, 0.02), rng.gauss(10, 0.02)) for _ in range(150)]
    points += [(rng.gauss(50, 0.2), rng.gauss(10, 0.3)) for _ in range(200)]
    points += [(rng.gauss(0, 0.1), rng.gauss(0, 0.1) % 360 - 180) for _ in range(60)]
    points += [(90 - rng.random() / 8, rng.uniform(-180, 180)) for _ in range(40)]
    return [*points, (-40.0 - seed, 0.0)]


def _make_points_df(spark, points: list[tuple]):
    rows = [(id, *point) for id, point in enumerate(points)]
    return spark.createDataFrame(rows, "id long, latitude double, longitude double")


@pytest.mark.parametrize("capacity", [12, 1000])
def test_nearest_sites(spark, capacity):
    query_points = _generate_points(1)
    sites = _generate_points(2)
    dfs = (_make_points_df(spark, points) for points in (query_points, sites))
    result = proximity.with_nearest_site(*dfs, 25, capacity)
    expected = [
        (
            dict(
                id=id, site=int(distances.argmin()), distance_km=float(distances.min())
            )
            if distances.min() <= 25
            else dict(id=id, site=None, distance_km=None)
        )
        for id, distances in enumerate(_haversine_distances(query_points, sites))
    ]
    assert_same_rows(
        result.selectExpr("id", "site.id AS site", "distance_km"), expected
    )


@pytest.mark.parametrize("capacity", [12, 1000])
def test_neighbour_stats(spark, capacity):
    points = _generate_points(3)
    result = proximity.with_neighbour_stats(
        _make_points_df(spark, points), "id", 25, capacity
    )
    expected = []
    for id, distances in enumerate(_haversine_distances(points, points)):
        neighbour_ids = [
            other_id
            for other_id in np.flatnonzero(distances <= 25).tolist()
            if other_id != id
        ]
        mean = statistics.fmean(neighbour_ids) if neighbour_ids else None
        expected.append(dict(id=id, neighbours=len(neighbour_ids), neighbour_mean=mean))
    assert_same_rows(result.select("id", "neighbours", "neighbour_mean"), expected)


@pytest.mark.parametrize("capacity", [4, 1000])
def test_proximity_groups_match_connected_components(spark, capacity):
    points = _generate_points(4) + [(50.0, 10.0)] * 30
    is_adjacent = _haversine_distances(points, points) <= 3
    labels = np.arange(len(points))
    while (
        (next_labels := np.where(is_adjacent, labels, len(points)).min(axis=1))
        != labels
    ).any():
        labels = next_labels
    result = proximity.with_proximity_group(_make_points_df(spark, points), 3, capacity)
    groups = [group for _, group in collect_sorted_values(result, "id", "group")]
    assert [groups.index(group) for group in groups] == labels.tolist()


def test_equatorial_ring_with_two_gaps_forms_two_groups(spark):
    ring = [(0.0, step / 40) for step in range(-7200, 7200) if step not in (-3000, 10)]
    rows = collect_rows(proximity.with_proximity_group(_make_points_df(spark, ring), 3))
    assert sorted(Counter(row["group"] for row in rows).values()) == [3009, 11389]
