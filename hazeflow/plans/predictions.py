"""Train the models on earlier days and apply them to the latest ones."""

from pyspark.sql import DataFrame, SparkSession

from hazeflow.models import aqi_estimate, bad_days, profile_clusters, window_forecast
from hazeflow.sources.tables import read_table, ensure_parallelism


def window_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three-hour-ahead forecasts of each city's half-hour mean on the last two days."""
    return window_forecast.backtest(read_table(spark, data_dir, "readings"))


def bad_air_day_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the day-ahead probability that a city's mean exceeds 100, for the last three days."""
    return bad_days.backtest(read_table(spark, data_dir, "readings"))


def city_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four groups by their normalized daily AQI profile."""
    return profile_clusters.cluster(read_table(spark, data_dir, "readings"))


def missing_aqi_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the AQI from other pollutants, for records missing it and for the last day."""
    return aqi_estimate.estimate_aqi(
        ensure_parallelism(read_table(spark, data_dir, "raw_records"))
    )
