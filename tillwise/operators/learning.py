"""Linear models fitted with Spark ML and returned as column expressions for scoring."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small L2 penalty keeps coefficients finite under collinearity or perfect separation.
_RIDGE = 1e-3


def feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*(f.cast("double") for f in features))).alias(
        "features"
    )


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column | None:
    """Return the fitted probability that `label` is true, or None unless both classes occur."""
    train_df = examples.select(
        feature_vector(features), label.cast("double").alias("label")
    )
    if train_df.select("label").distinct().count() < 2:
        return None
    model = LogisticRegression(regParam=_RIDGE).fit(train_df)
    return 1 / (
        1 + F.exp(-_linear_combination(features, model.coefficients, model.intercept))
    )


def fit_blend(
    examples: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> Column | None:
    """Return the weighted least-squares prediction of `label`, or None if `label` is constant."""
    train_df = examples.select(
        feature_vector(features),
        label.cast("double").alias("label"),
        weight.alias("weight"),
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return None
    estimator = LinearRegression(
        regParam=_RIDGE, fitIntercept=False, weightCol="weight"
    )
    return _linear_combination(features, estimator.fit(train_df).coefficients)


def _linear_combination(
    features: Sequence[Column], coefficients: Sequence[float], intercept: float = 0.0
) -> Column:
    terms = (feature * float(weight) for feature, weight in zip(features, coefficients))
    return sum(terms, F.lit(intercept))
