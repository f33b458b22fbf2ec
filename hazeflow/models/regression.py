"""Least-squares regression helpers shared by the three predictive models."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty keeps the fit well-defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-3

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FittedModel:
    """A trained model's prediction as a column expression, and its training RMSE."""

    prediction: Column
    error: float


def fit_linear_regression(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> FittedModel | None:
    """Fit ``label`` by the normal equations in one distributed pass; return None if too few rows."""
    examples = train_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        label.alias("label"),
        (F.lit(1.0) if weight is None else weight).alias("weight"),
    )
    if len(train_df.select().take(len(features) + 2)) < len(features) + 2:
        _log.warning(
            "too few rows to fit %d features; using the untrained rule", len(features)
        )
        return None
    model = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    ).fit(examples)
    terms = (
        float(coef) * feature for coef, feature in zip(model.coefficients, features)
    )
    return FittedModel(
        sum(terms, F.lit(model.intercept)), model.summary.rootMeanSquaredError
    )


def is_in_last_days(df: DataFrame, day_number: Column, num_days: int) -> Column:
    """Return a predicate for the holdout period: the last ``num_days`` days of ``df``."""
    (last_day,) = df.agg(F.zeroifnull(F.max(day_number))).first()
    return day_number > last_day - num_days
