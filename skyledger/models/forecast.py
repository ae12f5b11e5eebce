"""Forecast each city's temperature a few hours ahead from its recent history.

A single regression model is shared by all cities. It predicts the temperature change from the
city's average change at that hour of day and from lagged differences, so it does not need to know
the time zone of a city's timestamps.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, when, zeroifnull

from skyledger.functions import clock
from skyledger.models import linear
from skyledger.plans.trends import hourly_means
from skyledger.schemas import CITY_COLUMNS
from skyledger.sources.scratch import materialize

HOURS_AHEAD = 3

_LOOKBACK_HOURS = (1, 2, 3, 6, 9, 24 - HOURS_AHEAD, 24)
_SEASONAL_LOOKBACK_DAYS = 14
_MAX_CHANGE = 15.0


def _with_lag_features(hourly_df: DataFrame) -> DataFrame:
    """Add the future temperature (``actual``), the label (``change``) and lagged differences.

    Also adds the seasonal feature ``habit``, the mean change at the same hour on previous days.
    """
    city_window = Window.partitionBy(*CITY_COLUMNS).orderBy("hour")
    temperature = col("temperature")

    def temperature_at(offset: int) -> Column:
        return F.max(temperature).over(city_window.rangeBetween(offset, offset))

    lag_diffs = {
        f"rise_{lag}": temperature - temperature_at(-lag) for lag in _LOOKBACK_HOURS
    }
    seasonal_window = Window.partitionBy(*CITY_COLUMNS, pmod("hour", lit(24))).orderBy(
        "hour"
    )
    return (
        hourly_df.withColumns({"actual": temperature_at(HOURS_AHEAD), **lag_diffs})
        .withColumn("change", linear.clamp(col("actual") - temperature, _MAX_CHANGE))
        .withColumns({name: linear.clamp(col(name), _MAX_CHANGE) for name in lag_diffs})
        .withColumn(
            "habit",
            avg("change").over(
                seasonal_window.rangeBetween(-24 * _SEASONAL_LOOKBACK_DAYS, -24)
            ),
        )
    )


def _build_features() -> list[Column]:
    """Build features so that rows with and without seasonal history get separate lag coefficients."""
    has_seasonal_history = col("habit").isNotNull()
    lag_features = [
        zeroifnull(when(condition, col(f"rise_{lag}")))
        for condition in (has_seasonal_history, ~has_seasonal_history)
        for lag in _LOOKBACK_HOURS
    ]
    return [zeroifnull("habit"), *lag_features]


def backtest(observations_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the hours before ``cutoff``, and forecast from each hour at or after it."""
    features_df = materialize(_with_lag_features(hourly_means(observations_df)))
    cutoff_hour = clock.get_slot_index(cutoff, clock.HOUR)
    is_training_row = (col("hour") + HOURS_AHEAD < cutoff_hour) & col(
        "change"
    ).isNotNull()
    model = linear.fit_regression(
        features_df.filter(is_training_row), _build_features(), col("change")
    )
    return features_df.filter(col("hour") >= cutoff_hour).select(
        *CITY_COLUMNS,
        clock.slot_start(col("hour"), clock.HOUR).alias("hour_start"),
        "temperature",
        "actual",
        (col("temperature") + linear.linear_predictor(model, _build_features())).alias(
            "predicted"
        ),
    )
