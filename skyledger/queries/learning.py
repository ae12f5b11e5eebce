"""Queries that train models on historical data and score the holdout period."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions import clock
from skyledger.functions.weather import is_plausible
from skyledger.models import anomalies, climate, feels_like, forecast, precipitation
from skyledger.operators.filters import filter_by_time_range
from skyledger.queries.support import (
    SNAPSHOT_TIME,
    read_observations,
    query,
    create_scratch_store,
)
from skyledger.sources.scratch import materialize, create_scratch_folder

HOLDOUT_PERIOD = timedelta(days=3)


def _train_test_split(df: DataFrame, now: datetime) -> tuple[DataFrame, DataFrame]:
    cutoff = now - HOLDOUT_PERIOD
    return filter_by_time_range(
        df, None, cutoff - clock.MICROSECOND
    ), filter_by_time_range(df, cutoff, None)


@query
def climate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five groups with similar weather."""
    return climate.climate_groups(read_observations(spark, data_dir))


@query
def feels_like_model(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return predicted and reported feels-like temperatures for the last three days."""
    train_df, test_df = _train_test_split(read_observations(spark, data_dir), now)
    model_path = f"{create_scratch_folder(spark, 'model')}/feels_like"
    feels_like.train(train_df, model_path)
    scored = feels_like.score(
        test_df.filter(is_plausible(*feels_like.MEASURES)), model_path
    )
    return scored.select("id", "feels_like", "predicted")


@query
def precipitation_classifier(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return predicted precipitation probabilities and weather-code labels for the last three days."""
    train_df, test_df = _train_test_split(read_observations(spark, data_dir), now)
    model_path = f"{create_scratch_folder(spark, 'model')}/precipitation"
    precipitation.train(train_df, model_path)
    scored = precipitation.score(
        test_df.filter(is_plausible(*precipitation.MEASURES)), model_path
    )
    return scored.select("id", "wet", "wet_probability")


@query
def temperature_forecast(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backtest three-hour-ahead forecasts against actual temperatures for the last three days."""
    return forecast.backtest(read_observations(spark, data_dir), now - HOLDOUT_PERIOD)


@query
def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading's deviation from its city's baseline and identify the likely fault."""
    store = create_scratch_store(spark, data_dir)
    observations = read_observations(spark, data_dir)
    flatline_runs = materialize(anomalies.find_flatline_runs(observations))
    store.replace(
        anomalies.PROFILES, anomalies.fit_profiles(observations, flatline_runs)
    )
    return anomalies.score(observations, flatline_runs, store.read(anomalies.PROFILES))
