"""Forecast a city's half-hour mean several hours ahead.

The model is linear in the city's latest mean, its recent and daily rolling means, and the same
values adjusted for the city's hourly seasonality. Every feature, including the seasonal factor,
uses only data available at forecast time, so no future data leaks into training.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeflow.functions.aqi import clamp
from hazeflow.functions.times import (
    DAY,
    DEFAULT_WINDOW_SIZE,
    window_index,
    window_start_from_index,
    utc_hour,
)
from hazeflow.models.regression import fit_linear_regression, is_in_last_days
from hazeflow.operators.readings import filter_in_aqi_range
from hazeflow.operators.series import (
    WINDOWS_PER_DAY,
    city_time_window_spec,
    aggregate_half_hours,
)
from hazeflow.sources.workspace import materialize_to_parquet

HORIZON = timedelta(hours=3)

_RECENT_WINDOWS = 6
# Added to the numerator and denominator to keep the ratio stable when the AQI is near zero.
_RATIO_SMOOTHING = 5.0
# Each hourly seasonal factor has a prior of this many pseudo-observations with a ratio of 1.
_PRIOR_OBSERVATIONS = 2


def backtest(
    readings: DataFrame, horizon: timedelta = HORIZON, test_days: int = 2
) -> DataFrame:
    """Train on all but the last ``test_days`` UTC days and forecast the held-out windows.

    A window is forecast only if the city also has readings in the window ``horizon`` before it.
    """
    examples = materialize_to_parquet(
        _build_features(
            aggregate_half_hours(filter_in_aqi_range(readings)),
            horizon // DEFAULT_WINDOW_SIZE,
        )
    )
    is_test = is_in_last_days(examples, window_index("window_start", DAY), test_days)
    baseline = F.col("earlier_aqi")
    valid_examples = examples.filter(baseline.isNotNull())

    rolling_means = [F.col("recent"), F.col("day")]
    seasonal_means = [
        F.col(name) * F.col("factor") for name in ("flat_earlier", "flat_recent", "day")
    ]
    # Features and label are relative to the lagged mean, which is also the fallback forecast.
    features = [mean - baseline for mean in rolling_means + seasonal_means]
    model = fit_linear_regression(
        valid_examples.filter(~is_test), features, F.col("actual_aqi") - baseline
    )
    predicted = clamp(baseline + model.prediction) if model else baseline
    return valid_examples.filter(is_test).select(
        "city",
        "window_start",
        "actual_aqi",
        "earlier_aqi",
        predicted.alias("predicted_aqi"),
    )


def _build_features(windows: DataFrame, horizon_windows: int) -> DataFrame:
    """Build features for each city and window from data available ``horizon_windows`` earlier."""

    def lagged_mean(
        value: Column, n_windows: int, lag: int = horizon_windows
    ) -> Column:
        return F.avg(value).over(
            city_time_window_spec().rangeBetween(1 - lag - n_windows, -lag)
        )

    mean = F.col("mean_aqi")
    start = window_start_from_index(F.col("slot"))
    ratio = (mean + _RATIO_SMOOTHING) / (F.col("level") + _RATIO_SMOOTHING)
    same_hour_window = (
        Window.partitionBy("city", utc_hour(start))
        .orderBy("slot")
        .rangeBetween(Window.unboundedPreceding, -horizon_windows)
    )
    seasonal_factor = (
        F.zeroifnull(F.sum(ratio).over(same_hour_window)) + _PRIOR_OBSERVATIONS
    ) / (F.count("*").over(same_hour_window) + _PRIOR_OBSERVATIONS)
    deseasonalized = mean / F.col("factor")
    return (
        windows.withColumn("level", lagged_mean(mean, WINDOWS_PER_DAY, lag=0))
        .withColumn("factor", seasonal_factor)
        .select(
            "city",
            start.alias("window_start"),
            mean.alias("actual_aqi"),
            "factor",
            lagged_mean(mean, 1).alias("earlier_aqi"),
            lagged_mean(mean, _RECENT_WINDOWS).alias("recent"),
            lagged_mean(F.col("level"), 1).alias("day"),
            lagged_mean(deseasonalized, 1).alias("flat_earlier"),
            lagged_mean(deseasonalized, _RECENT_WINDOWS).alias("flat_recent"),
        )
    )
