"""Linear models on features that are given as column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, explode, lit, when

# Just enough of a penalty to keep constant or collinear features solvable.
_RIDGE_PENALTY = 1e-4


def clamp(value: Column, limit: float) -> Column:
    """``value`` cut off at plus or minus ``limit``, so that a faulty sensor cannot steer a fit."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def _build_training_data(
    rows: DataFrame, features: Sequence[Column], label: Column, priors: Sequence[float]
) -> DataFrame:
    """The training rows, and one neutral row per prior so that even no history gives a model."""
    neutral = rows.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(0.0), len(features)), explode(lit(list(priors)))
    )
    values = array(*features).cast("array<double>").alias("values")
    examples = rows.select(values, label.cast("double").alias("label")).union(neutral)
    return examples.select(array_to_vector(col("values")).alias("features"), "label")


def fit_regression(
    rows: DataFrame, features: Sequence[Column], label: Column
) -> LinearRegressionModel:
    """Least squares by the normal equations, which need no iteration over the rows."""
    estimator = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    return estimator.fit(_build_training_data(rows, features, label, priors=[0.0]))


def fit_classifier(
    rows: DataFrame, features: Sequence[Column], label: Column
) -> LogisticRegressionModel:
    """Logistic regression on a boolean label."""
    estimator = LogisticRegression(
        regParam=_RIDGE_PENALTY, maxIter=30, tol=1e-4, family="binomial"
    )
    return estimator.fit(_build_training_data(rows, features, label, priors=[0.0, 1.0]))


def linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """The model's weighted sum as a plain expression, so that scoring stays in generated code."""
    weights = model.coefficients.toArray().tolist()
    weighted = (
        feature * weight for feature, weight in zip(features, weights, strict=True)
    )
    return sum(weighted, lit(model.intercept))
