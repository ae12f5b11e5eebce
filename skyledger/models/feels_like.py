"""Predict the feels-like temperature from temperature, humidity and wind speed."""

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, when

from skyledger.functions.numbers import is_finite
from skyledger.functions.weather import is_plausible
from skyledger.models import linear

MEASURES = ("temperature", "humidity", "windspeed")

# Maximum plausible gap between feels-like and measured temperature; more suggests a unit error.
_MAX_DIFFERENCE = 20.0


def _build_features() -> list[Column]:
    """Return the raw measures plus terms from the standard wind chill and vapour pressure formulas."""
    temperature, humidity, wind = (col(name) for name in MEASURES)
    vapour_pressure = (
        humidity / 100 * 6.105 * exp(17.27 * temperature / (237.7 + temperature))
    )
    wind_chill_term = F.pow(wind, 0.16)
    return [
        temperature,
        humidity,
        wind,
        vapour_pressure,
        wind_chill_term,
        wind_chill_term * temperature,
    ]


def train(observations_df: DataFrame, model_path: str) -> None:
    """Fit a model of feels-like minus measured temperature and save it to a new path."""
    train_df = observations_df.filter(is_plausible(*MEASURES) & is_finite("feels_like"))
    label = linear.clamp(col("feels_like") - col("temperature"), _MAX_DIFFERENCE)
    linear.fit_regression(train_df, _build_features(), label).save(model_path)


def score(observations_df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``predicted`` column using the saved model. It is null if any measure is implausible."""
    prediction = col("temperature") + linear.linear_predictor(
        LinearRegressionModel.load(model_path), _build_features()
    )
    return observations_df.withColumn(
        "predicted", when(is_plausible(*MEASURES), prediction)
    )
