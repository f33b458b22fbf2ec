"""Time-series views of each city's archived readings."""

from pyspark.sql import DataFrame, SparkSession

from hazeflow.operators import series
from hazeflow.sources.tables import read_table


def rolling_day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each half-hour mean with the city's rolling 24-hour mean and its coverage."""
    return series.compute_rolling_day_means(read_table(spark, data_dir, "readings"))


def time_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted half-hour means to avoid bias from irregular polling."""
    return series.compute_time_weighted_means(read_table(spark, data_dir, "readings"))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes where a city's half-hour mean stayed unhealthy for at least two hours."""
    return series.find_episodes(read_table(spark, data_dir, "readings"))


def window_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regular half-hour series per city, interpolating short gaps and flagging long ones."""
    return series.fill_gaps(read_table(spark, data_dir, "readings"))


def stuck_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods where a city reported the same value for hours, suggesting a stuck sensor."""
    return series.find_stuck_values(read_table(spark, data_dir, "readings"))
