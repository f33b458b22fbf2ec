"""Forecast the probability that a city's next-day mean AQI exceeds a threshold.

Tomorrow's log mean is regressed on today's, today's evening rise and the city's historical average.
The residual standard deviation converts the forecast to a probability. Unlike a classifier, this
learns from every city-day, even where the classes are highly imbalanced.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeflow.functions.aqi import POLLUTED_THRESHOLD
from hazeflow.functions.times import DAY, window_index, utc_hour
from hazeflow.models.regression import (
    FittedModel,
    fit_linear_regression,
    is_in_last_days,
)
from hazeflow.operators.readings import filter_in_aqi_range
from hazeflow.sources.workspace import materialize_to_parquet

_EVENING_START_HOUR = 18

# With too little history, fall back to a persistence forecast with an error of about a third.
_DEFAULT_ERROR = 0.3
_MIN_ERROR = 0.01


def backtest(
    readings: DataFrame, threshold: float = POLLUTED_THRESHOLD, test_days: int = 3
) -> DataFrame:
    """Train on all but the last ``test_days`` UTC days and predict probabilities for those days.

    A city-day is scored only if the city also has readings on the previous day.
    """
    examples = materialize_to_parquet(_build_examples(filter_in_aqi_range(readings)))
    is_test = is_in_last_days(examples, F.col("day"), test_days)
    valid_examples = examples.filter(F.col("previous").isNotNull())

    log_previous = F.log1p("previous")
    features = [
        F.col("evening_rise"),
        F.col("usual_evening_rise"),
        F.log1p("usual") - log_previous,
    ]
    model = fit_linear_regression(
        valid_examples.filter(~is_test), features, F.log1p("mean_aqi") - log_previous
    )
    model = model or FittedModel(F.lit(0.0), _DEFAULT_ERROR)

    # Assume logistic residuals: heavier tails than the normal give more conservative probabilities.
    scale = max(model.error, _MIN_ERROR) * math.sqrt(3) / math.pi
    logit = (log_previous + model.prediction - math.log1p(threshold)) / scale
    return valid_examples.filter(is_test).select(
        "city",
        F.date_from_unix_date(F.col("day").cast("int")).alias("utc_day"),
        (F.col("mean_aqi") > threshold).alias("is_bad"),
        (1 / (1 + F.exp(-logit))).alias("probability"),
    )


def _build_examples(readings: DataFrame) -> DataFrame:
    """Compute the mean AQI per city and day, with features from that city's earlier days only."""
    evening_mean = F.avg(F.when(utc_hour("ts") >= _EVENING_START_HOUR, F.col("aqi")))
    daily = readings.groupBy("city", window_index("ts", DAY).alias("day")).agg(
        F.avg("aqi").alias("mean_aqi"),
        (F.log1p(evening_mean) - F.log1p(F.avg("aqi"))).alias("rise"),
    )
    city_window = Window.partitionBy("city").orderBy("day")
    previous_day_window = city_window.rangeBetween(-1, -1)
    history_window = city_window.rangeBetween(Window.unboundedPreceding, -1)
    mean_rise = F.zeroifnull(F.avg("rise").over(history_window))
    return daily.select(
        "city",
        "day",
        "mean_aqi",
        F.avg("mean_aqi").over(previous_day_window).alias("previous"),
        F.avg("mean_aqi").over(history_window).alias("usual"),
        F.coalesce(F.avg("rise").over(previous_day_window), mean_rise).alias(
            "evening_rise"
        ),
        mean_rise.alias("usual_evening_rise"),
    )
