"""Time series and rankings derived from per-city readings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lead,
    lit,
    mode,
    sequence,
    struct,
    when,
)

from skyledger.functions import clock
from skyledger.functions import json_values as json
from skyledger.functions.evaluation import repartition_if_needed
from skyledger.functions.weather import (
    classify_condition,
    plausible_or_null,
    is_plausible,
)
from skyledger.operators import timeline
from skyledger.operators.ranking import first_per_group, top_n_per_group
from skyledger.operators.skew import split_by_skew, salted_join
from skyledger.plans.audits import MAX_GAP
from skyledger.plans.maintenance import first_whole_day, utc_time
from skyledger.plans.responses import is_ok, with_parsed_body
from skyledger.schemas import (
    BIGINT,
    CITY_COLUMNS,
    DATE,
    DOUBLE,
    INT,
    READING_KEY,
    TEXT,
    columns,
)
from skyledger.session import shuffle_partitions
from skyledger.sources.scratch import materialize
from skyledger.sources.store import (
    DAY_COLUMN,
    UNDATED_PARTITION,
    Store,
    Table,
    distinct_days,
)
from skyledger.sources.tables import OBSERVATIONS

DAILY_ROLLUP = Table(
    "daily_city_rollup",
    columns(
        city_name=TEXT,
        country=TEXT,
        obs_date=DATE,
        readings=BIGINT,
        min_temperature=DOUBLE,
        max_temperature=DOUBLE,
        avg_temperature=DOUBLE,
        avg_humidity=DOUBLE,
        main_weathercode=INT,
    ),
    dated_by="obs_date",
    sorted_by=CITY_COLUMNS,
)


def deduplicate_readings(observations: DataFrame) -> DataFrame:
    """Keep the row with the highest id per reading key, dropping rows with a null UTC timestamp."""
    return first_per_group(
        observations.filter("timestamp_utc IS NOT NULL"), READING_KEY, desc("id")
    )


def hourly_means(observations: DataFrame) -> DataFrame:
    """Compute the mean plausible ``temperature`` and ``readings`` count per city and UTC ``hour`` index.

    Per-city window functions run on this result because it has at most one row per city and hour.
    """
    return (
        observations.filter(
            is_plausible("temperature") & col("timestamp_utc").isNotNull()
        )
        .groupBy(*CITY_COLUMNS, clock.slot("timestamp_utc", clock.HOUR).alias("hour"))
        .agg(avg("temperature").alias("temperature"), count("*").alias("readings"))
    )


def daily_rollup(current: DataFrame, historical: DataFrame | None = None) -> DataFrame:
    """Aggregate by city and UTC day. Readings in both tables are deduplicated, preferring ``current``."""
    combined = current.withColumn("age", lit(0))
    if historical is not None:
        combined = combined.unionByName(
            historical.withColumn("age", lit(1)), allowMissingColumns=True
        )
    timestamped = combined.withColumn("timestamp_utc", utc_time()).filter(
        "timestamp_utc IS NOT NULL"
    )
    # Spark's mode breaks ties towards the lowest value, so negate to prefer the highest (most severe) code.
    modal_code = -mode(-col("weathercode").cast(BIGINT), deterministic=True)
    return (
        first_per_group(timestamped, READING_KEY, "age", desc("id"))
        .groupBy(*CITY_COLUMNS, clock.utc_date("timestamp_utc").alias("obs_date"))
        .agg(
            count("*").alias("readings"),
            F.min(plausible_or_null("temperature")).alias("min_temperature"),
            F.max(plausible_or_null("temperature")).alias("max_temperature"),
            avg(plausible_or_null("temperature")).alias("avg_temperature"),
            avg(plausible_or_null("humidity")).alias("avg_humidity"),
            modal_code.cast(INT).alias("main_weathercode"),
        )
    )


def save_daily_rollup(
    store: Store, rollup: DataFrame, first_complete_day: date | None = None
) -> None:
    """Overwrite the day partitions from the first to the last date in ``rollup``.

    Retention may have deleted observations before ``first_complete_day``. Those days are written
    only if they have no rows yet, so the rollup is preserved after its source rows expire.
    """
    if not store.has(DAILY_ROLLUP):
        store.replace(DAILY_ROLLUP, rollup)
        return
    rollup = materialize(rollup)
    rollup_days = DAILY_ROLLUP.days_of(rollup)
    stored_days = distinct_days(store.read(DAILY_ROLLUP))
    days_in_range = {
        day
        for day in stored_days
        if rollup_days and rollup_days[0] < day < rollup_days[-1]
    }
    protected_days = {
        day
        for day in stored_days
        if first_complete_day and day < first_complete_day.isoformat()
    }
    days_to_overwrite = sorted(days_in_range.union(rollup_days) - protected_days)
    store.replace(
        DAILY_ROLLUP,
        rollup.filter(DAILY_ROLLUP.on_days(days_to_overwrite)),
        days_to_overwrite,
    )


def roll_up_store(store: Store, since: date | None = None) -> None:
    """Compute and save the daily rollup of the store's observations, from ``since`` onwards if given."""
    start_date = lit((since or date.min).isoformat()).cast("date")
    partition_filter = (col(DAY_COLUMN).try_cast("date") >= start_date) | (
        col(DAY_COLUMN) == UNDATED_PARTITION
    )
    rollup = daily_rollup(store.read(OBSERVATIONS).filter(partition_filter))
    save_daily_rollup(
        store, rollup.filter(col("obs_date") >= start_date), first_whole_day(store)
    )


def rolling_temperature(
    observations: DataFrame, block: timedelta | None = None
) -> DataFrame:
    """Return each plausible reading with its city's trailing 24-hour temperature statistics.

    Cities that fit in one task share a single shuffle for deduplication and windowing. Only the
    few skewed cities are split across tasks, in time buckets of length ``block``.
    """
    block = block or timeline.choose_block_duration(observations, "timestamp_utc")
    reading_columns = ("id", *READING_KEY, "temperature")

    def compute_rolling_stats(df: DataFrame, block_duration: timedelta) -> DataFrame:
        readings = deduplicate_readings(df).filter(is_plausible("temperature"))
        return timeline.with_rolling_stats(
            readings,
            CITY_COLUMNS,
            "timestamp_utc",
            "temperature",
            clock.DAY,
            block_duration,
        )

    non_skewed, skewed = split_by_skew(
        observations.select(*reading_columns), CITY_COLUMNS
    )
    # The row count doubles after this shuffle, so its partitions must not be coalesced by size.
    by_city = non_skewed.repartition(
        shuffle_partitions(observations.sparkSession), *CITY_COLUMNS
    )
    stats = compute_rolling_stats(by_city, clock.DAY).unionByName(
        compute_rolling_stats(skewed, block)
    )
    return stats.selectExpr(
        *reading_columns,
        "count AS readings_24h",
        "sum / count AS avg_24h",
        "min AS min_24h",
        "max AS max_24h",
    )


def hourly_series_filled(
    observations: DataFrame, max_empty_hours: int = 6
) -> DataFrame:
    """Return hourly mean temperatures, filling short gaps by linear interpolation."""
    city_window = Window.partitionBy(*CITY_COLUMNS).orderBy("hour")
    deltas_to_next = {
        "distance": lead("hour").over(city_window) - col("hour"),
        "rise": lead("temperature").over(city_window) - col("temperature"),
    }
    empty_hours = col("distance") - 1
    hours_to_fill = when(empty_hours <= max_empty_hours, empty_hours).otherwise(0)
    step, is_filled = col("step"), col("step") > 0
    interpolated = col("temperature") + col("rise") * step / col("distance")
    return (
        hourly_means(deduplicate_readings(observations))
        .withColumns(deltas_to_next)
        .withColumn("step", explode(sequence(lit(0), hours_to_fill)))
        .select(
            *CITY_COLUMNS,
            clock.slot_start(col("hour") + step, clock.HOUR).alias("hour_start"),
            when(is_filled, interpolated)
            .otherwise(col("temperature"))
            .alias("temperature"),
            when(is_filled, 0).otherwise(col("readings")).alias("readings"),
            is_filled.alias("filled"),
        )
    )


def condition_spells(
    observations: DataFrame, block: timedelta | None = None
) -> DataFrame:
    """Find each city's continuous spells of dry, foggy and wet weather. A missed poll ends a spell."""
    block = block or timeline.choose_block_duration(observations, "timestamp_utc")
    readings = (
        deduplicate_readings(observations)
        .withColumn("condition", classify_condition(col("weathercode")))
        .filter("condition IS NOT NULL")
    )
    return timeline.find_streaks(
        readings, CITY_COLUMNS, "timestamp_utc", "condition", MAX_GAP, block
    ).selectExpr(
        *CITY_COLUMNS,
        "start AS spell_start",
        "end AS spell_end",
        "condition",
        "size AS readings",
    )


def daily_country_rankings(observations: DataFrame, size: int = 10) -> DataFrame:
    """Return the warmest cities per country and day, with their previous-day rank.

    To avoid fully ranking a large country, each day's top cities are joined to all of its cities
    from the previous day. The previous rank is the count of cities that sorted at or ahead of them.
    """
    group_keys = ("country", "obs_date")
    daily_maxima = materialize(
        observations.filter(
            is_plausible("temperature") & col("timestamp_utc").isNotNull()
        )
        .groupBy(
            "country", clock.utc_date("timestamp_utc").alias("obs_date"), "city_name"
        )
        .agg(F.max("temperature").alias("max_temperature"))
    )
    top_cities = top_n_per_group(
        daily_maxima, group_keys, [desc("max_temperature"), "city_name"], size
    )
    sort_key = struct((0 - col("max_temperature")).alias("coldness"), "city_name")
    previous_day = daily_maxima.select(
        "country",
        date_add("obs_date", 1).alias("obs_date"),
        "city_name",
        sort_key.alias("rival"),
    )
    previous_sort_keys = top_cities.join(
        previous_day, [*group_keys, "city_name"]
    ).select(*group_keys, "city_name", col("rival").alias("leader"))
    previous_ranks = (
        salted_join(
            previous_day.drop("city_name"), previous_sort_keys, group_keys, ["rival"]
        )
        .groupBy(*group_keys, "city_name")
        .agg(
            count_if(col("rival") <= col("leader")).cast(INT).alias("previous_position")
        )
    )
    return top_cities.join(previous_ranks, [*group_keys, "city_name"], "left").select(
        *group_keys, "position", "city_name", "max_temperature", "previous_position"
    )


def precipitation_by_day(responses: DataFrame) -> DataFrame:
    """Aggregate daily precipitation, snowfall and gusts, which are requested but not stored as observations."""
    measures = (
        json.number(json.value_at(f".current.{name}")).alias(name)
        for name in ("precipitation", "snowfall", "wind_gusts_10m")
    )
    polls = (
        with_parsed_body(repartition_if_needed(responses).filter(is_ok()))
        .filter(json.is_object(".current"))
        .select("city_key", "run_at", "response_id", *measures)
    )
    return (
        first_per_group(polls, ["city_key", "run_at"], desc("response_id"))
        .groupBy("city_key", clock.utc_date("run_at").alias("run_date"))
        .agg(
            count("*").alias("polls"),
            count_if(col("precipitation") > 0).alias("wet_polls"),
            F.sum("precipitation").alias("precipitation_sum"),
            F.sum("snowfall").alias("snowfall_sum"),
            F.max("wind_gusts_10m").alias("max_gust"),
        )
    )
