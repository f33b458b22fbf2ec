"""Filters that select readings for analysis, at three levels of strictness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.functions.aqi import SCALE_MAX, SCALE_MIN, is_finite
from hazeflow.operators.payloads import is_reading


def filter_complete(readings: DataFrame) -> DataFrame:
    """Keep readings with a city and an AQI. NaN and infinities are kept and propagate to means."""
    return readings.filter(is_reading())


def filter_finite(readings: DataFrame) -> DataFrame:
    """Keep readings with a city and an AQI that is neither NaN nor infinite."""
    return readings.filter(F.col("city").isNotNull() & is_finite("aqi"))


def filter_in_aqi_range(readings: DataFrame) -> DataFrame:
    """Keep readings with a city and an AQI from 0 to 500."""
    return readings.filter(
        F.col("city").isNotNull() & F.col("aqi").between(SCALE_MIN, SCALE_MAX)
    )
