"""Anomaly detection for faults that range checks miss, such as wrong units and stuck sensors.

A city's *profile* holds the median and spread of each signal, both robust to outliers, and the
hour-to-hour repeat rate of each measure. A reading's anomaly score is its largest absolute z-score
against that profile.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    log,
    map_from_entries,
    max_by,
    percentile_approx,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from skyledger.functions import clock
from skyledger.functions.numbers import finite_or_null, is_finite
from skyledger.functions.weather import is_plausible
from skyledger.operators import timeline
from skyledger.operators.skew import split_by_skew, salted_join
from skyledger.schemas import CITY_COLUMNS, DOUBLE, READING_KEY, TEXT, columns
from skyledger.sources.store import Table

THRESHOLD = 5.0

# Minimum spread per signal, based on natural weather variability. ``felt_gap`` is the feels-like
# minus the measured temperature, and catches inconsistencies between the two.
_MIN_SPREAD = {
    "temperature": 3.0,
    "felt_gap": 1.5,
    "humidity": 10.0,
    "pressure": 6.0,
    "windspeed": 5.0,
    "cloud_cover": 25.0,
    "uv_index": 2.0,
    "winddirection": 180.0,
    "visibility": 15_000.0,
}
# Measures checked for flatlines, mapped to the value (if any) at which they can legitimately stay.
# Cloud cover, visibility and the daily UV index are excluded: they are naturally constant for hours.
_RESTING_VALUES = {
    "temperature": None,
    "feels_like": None,
    "humidity": 100,
    "pressure": None,
    "windspeed": 0,
    "winddirection": 0,
}
_IQR_IN_SIGMAS = 1.349
# Pseudo-count of typical readings, used to regularize profiles fitted on small samples.
_PRIOR_READINGS = 24
_PRIOR_REPEAT_RATE = 0.03

PROFILES = Table(
    "city_profiles",
    columns(
        city_name=TEXT,
        country=TEXT,
        **{f"{name}_repeat_rate": DOUBLE for name in _RESTING_VALUES},
        **{
            f"{name}_{stat}": DOUBLE
            for name in _MIN_SPREAD
            for stat in ("median", "spread")
        },
    ),
)


def _signal(name: str, temperature: Column) -> Column:
    if name == "felt_gap":
        return finite_or_null(col("feels_like") - temperature)
    return finite_or_null(
        temperature if name == "temperature" else col(name).cast(DOUBLE)
    )


def find_flatline_runs(observations_df: DataFrame) -> DataFrame:
    """Find runs of consecutive hours in which a city's ``measure`` has the same majority ``value``.

    Each run has a ``start``, ``end`` and ``size``. Requiring a strict majority of each hour's
    readings avoids false positives in high-volume cities, where every value recurs by chance.
    """
    hour = clock.truncate_timestamp("timestamp_utc", clock.HOUR).alias("start")
    measure_cols = (
        finite_or_null(col(name).cast(DOUBLE)).alias(name) for name in _RESTING_VALUES
    )
    readings_df = observations_df.filter("timestamp_utc IS NOT NULL").select(
        *CITY_COLUMNS, hour, *measure_cols
    )
    regular_df, skewed_df = split_by_skew(readings_df, CITY_COLUMNS)
    return _find_runs_for_skewed_cities(skewed_df).unionByName(
        _find_runs_for_regular_cities(regular_df)
    )


def _majority_value(sorted_values: Column) -> Column:
    """Return a sorted array's strict majority value, or null. Only the middle value can qualify."""
    middle = get(sorted_values, shiftright(size(sorted_values), 1))
    return when(
        2 * size(array_remove(sorted_values, middle)) < size(sorted_values), middle
    )


def _find_runs_for_regular_cities(readings_df: DataFrame) -> DataFrame:
    """Find runs for all measures with a single shuffle. Each city must fit in one task."""
    hourly_df = (
        readings_df.repartition(*CITY_COLUMNS)
        .groupBy(*CITY_COLUMNS, clock.slot("start", clock.HOUR).alias("hour"))
        .agg(*(sort_array(collect_list(name)).alias(name) for name in _RESTING_VALUES))
        .withColumns({name: _majority_value(col(name)) for name in _RESTING_VALUES})
    )
    hour = col("hour")
    city_window = Window.partitionBy(*CITY_COLUMNS).orderBy("hour")
    cumulative_window = city_window.rowsBetween(Window.unboundedPreceding, 0)

    def is_run_boundary(name: str, offset: int) -> Column:
        is_adjacent = lead(hour, offset).over(city_window) == hour + offset
        return ~(
            is_adjacent & (lead(name, offset).over(city_window) == col(name))
        ).eqNullSafe(True)

    def build_run_struct(name: str) -> Column:
        value = when(col(f"{name}_ends"), col(name)).alias("value")
        return struct(
            lit(name).alias("measure"), value, col(f"{name}_since").alias("since")
        )

    boundary_cols = {
        f"{name}_begins": is_run_boundary(name, -1) for name in _RESTING_VALUES
    }
    boundary_cols |= {
        f"{name}_ends": is_run_boundary(name, 1) for name in _RESTING_VALUES
    }
    run_start_cols = {
        f"{name}_since": F.max(when(col(f"{name}_begins"), hour)).over(
            cumulative_window
        )
        for name in _RESTING_VALUES
    }
    return (
        hourly_df.withColumns(boundary_cols)
        .withColumns(run_start_cols)
        .select(
            *CITY_COLUMNS, hour, inline(array(*map(build_run_struct, _RESTING_VALUES)))
        )
        .filter("value IS NOT NULL")
        .select(
            *CITY_COLUMNS,
            "measure",
            "value",
            clock.slot_start(col("since"), clock.HOUR).alias("start"),
            clock.slot_start(hour, clock.HOUR).alias("end"),
            (hour - col("since") + 1).alias("size"),
        )
    )


def _find_runs_for_skewed_cities(readings_df: DataFrame) -> DataFrame:
    """Find runs using map-side aggregation, so no single task receives all of a city's readings."""
    hourly_df = (
        readings_df.unpivot(
            [*CITY_COLUMNS, "start"], list(_RESTING_VALUES), "measure", "value"
        )
        .filter("value IS NOT NULL")
        .groupBy(*CITY_COLUMNS, "measure", "start", "value")
        .count()
        .groupBy(*CITY_COLUMNS, "measure", "start")
        .agg(
            max_by("value", "count").alias("value"),
            (2 * F.max("count") > F.sum("count")).alias("dominates"),
        )
        .filter("dominates")
        .withColumns({"end": col("start"), "size": lit(1)})
    )
    return timeline.merge_sessions(
        hourly_df, (*CITY_COLUMNS, "measure", "value"), clock.HOUR
    )


def _compute_repeat_rates(runs_df: DataFrame) -> DataFrame:
    """Compute the repeat rate per city and measure, smoothed towards the measure's global rate."""

    def smoothed_rate(prior: Column) -> Column:
        repeats = F.sum("size") - count("*") + prior * _PRIOR_READINGS
        return repeats / (F.sum("size") + _PRIOR_READINGS)

    global_rates_df = runs_df.groupBy("measure").agg(
        smoothed_rate(lit(_PRIOR_REPEAT_RATE)).alias("overall")
    )
    return (
        runs_df.join(broadcast(global_rates_df), "measure")
        .groupBy(*CITY_COLUMNS, "measure")
        .agg(
            smoothed_rate(greatest(first("overall"), lit(_PRIOR_REPEAT_RATE))).alias(
                "rate"
            )
        )
        .groupBy(*CITY_COLUMNS)
        .agg(
            *(
                F.max(when(col("measure") == name, col("rate"))).alias(
                    f"{name}_repeat_rate"
                )
                for name in _RESTING_VALUES
            )
        )
    )


def _get_flatline_hours(runs_df: DataFrame) -> DataFrame:
    """Expand runs longer than two hours into one row per city and ``hour``.

    The ``flat`` column maps each measure to the value and size of its run.
    """
    hours = explode(
        sequence(clock.slot("start", clock.HOUR), clock.slot("end", clock.HOUR))
    )
    entries = collect_list(struct("measure", struct("value", "size")))
    by_hour = (
        runs_df.filter("size > 2")
        .withColumn("hour", hours)
        .groupBy(*CITY_COLUMNS, "hour")
    )
    return by_hour.agg(map_from_entries(entries).alias("flat"))


def fit_profiles(observations_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Fit one ``PROFILES`` row per city from observations and their ``find_flatline_runs`` output."""
    agg_exprs = []
    for name, min_spread in _MIN_SPREAD.items():
        value = _signal(name, col("temperature"))
        quartiles = percentile_approx(value, [0.25, 0.5, 0.75], 200)
        spread = greatest(
            (quartiles[2] - quartiles[0]) / _IQR_IN_SIGMAS, lit(min_spread)
        )
        small_sample_factor = sqrt(1 + try_divide(lit(_PRIOR_READINGS), count(value)))
        agg_exprs.append(quartiles[1].alias(f"{name}_median"))
        agg_exprs.append((spread * small_sample_factor).alias(f"{name}_spread"))
    return (
        observations_df.groupBy(*CITY_COLUMNS)
        .agg(*agg_exprs)
        .join(_compute_repeat_rates(runs_df), list(CITY_COLUMNS), "left")
        .select(*PROFILES.schema.names)
    )


def _z_score(name: str, temperature: Column) -> Column:
    deviation = F.abs(_signal(name, temperature) - col(f"{name}_median"))
    return deviation / col(f"{name}_spread")


def _repeat_z_score(name: str) -> Column:
    """Convert the probability of the reading's flatline run to an approximate z-score."""
    run = try_element_at("flat", lit(name))
    in_run = (col(name) == run["value"]) & ~col(name).eqNullSafe(_RESTING_VALUES[name])
    return when(in_run, sqrt(-2 * (run["size"] - 1) * log(f"{name}_repeat_rate")))


def score(
    observations_df: DataFrame,
    runs_df: DataFrame,
    profiles_df: DataFrame,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each reading's anomaly ``score``, top-scoring ``signal`` and ``fault`` type, if any.

    Fault types, in order of precedence, are 'not_finite' (NaN or infinity), 'stuck', 'wrong_unit'
    (the temperature fits the profile if read as Fahrenheit or Kelvin), 'out_of_range' (a measure is
    physically impossible) and 'unusual'. Scores have no upper bound and use only finite measures.
    """
    temperature = col("temperature")
    readings_df = observations_df.withColumn(
        "hour", clock.slot("timestamp_utc", clock.HOUR)
    )
    joined_df = salted_join(
        readings_df,
        _get_flatline_hours(runs_df),
        (*CITY_COLUMNS, "hour"),
        ["id"],
        "left",
    )
    joined_df = salted_join(
        joined_df, profiles_df, CITY_COLUMNS, ["id"], "left", census=observations_df
    )

    z_scores = {name: _z_score(name, temperature) for name in _MIN_SPREAD}
    repeat_z_scores = {
        f"{name}_repeats": _repeat_z_score(name) for name in _RESTING_VALUES
    }
    top_signal = greatest(
        *(
            struct(z_score.alias("score"), lit(name).alias("signal"))
            for name, z_score in (z_scores | repeat_z_scores).items()
        )
    )

    def score_temperature(celsius: Column) -> Column:
        return greatest(_z_score("temperature", celsius), _z_score("felt_gap", celsius))

    converted_score = least(
        score_temperature((temperature - 32) / 1.8),
        score_temperature(temperature - 273.15),
    )
    range_check_cols = (
        "temperature",
        "humidity",
        "pressure",
        "windspeed",
        "winddirection",
        "cloud_cover",
    )
    is_out_of_range = ~is_plausible(*range_check_cols) | (col("visibility") < 0)
    measure_cols = (
        col(name).cast(DOUBLE) for name in (*_RESTING_VALUES, "visibility", "uv_index")
    )
    fault = (
        when(~least(*map(is_finite, measure_cols)), "not_finite")
        .when(greatest(*repeat_z_scores.values()) > threshold, "stuck")
        .when(
            (score_temperature(temperature) > threshold)
            & (converted_score < threshold / 2),
            "wrong_unit",
        )
        .when(is_out_of_range, "out_of_range")
        .when(col("worst.score") > threshold, "unusual")
    )
    return joined_df.withColumn("worst", top_signal).select(
        "id",
        *READING_KEY,
        "temperature",
        zeroifnull("worst.score").alias("score"),
        when(col("worst.score").isNotNull(), col("worst.signal")).alias("signal"),
        fault.alias("fault"),
    )
