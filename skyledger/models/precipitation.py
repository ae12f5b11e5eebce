"""Precipitation classifier based on humidity, cloud cover and pressure."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, when

from skyledger.functions.weather import is_plausible
from skyledger.models import linear

MEASURES = ("humidity", "cloud_cover", "pressure")


def is_wet() -> Column:
    """Return whether the weather code indicates precipitation; null if missing or unknown."""
    code = col("weathercode")
    return when(code.between(0, 99), code >= 51)


def _build_features() -> list[Column]:
    """Build features by centring and scaling the measures around typical values."""
    humidity = (col("humidity") - 70) / 20
    cloud_cover = (col("cloud_cover") - 50) / 30
    return [
        humidity,
        cloud_cover,
        (col("pressure") - 1013) / 10,
        humidity * cloud_cover,
    ]


def train(observations: DataFrame, path: str) -> None:
    """Train on plausible, labelled rows and save the model to ``path``, which must not exist."""
    training_df = observations.filter(is_plausible(*MEASURES) & is_wet().isNotNull())
    linear.fit_classifier(training_df, _build_features(), is_wet()).save(path)


def score(observations: DataFrame, path: str) -> DataFrame:
    """Add ``wet`` and ``wet_probability``; the latter is null if any measure is implausible."""
    log_odds = linear.linear_predictor(
        LogisticRegressionModel.load(path), _build_features()
    )
    probability = when(is_plausible(*MEASURES), 1 / (1 + exp(-log_odds)))
    return observations.withColumns({"wet": is_wet(), "wet_probability": probability})
