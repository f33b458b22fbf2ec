"""City-level reports built from the archived readings."""

from pyspark.sql import DataFrame, SparkSession

from hazeflow.operators import cities
from hazeflow.sources.tables import read_table


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's reading count, time range, and minimum, maximum and mean AQI."""
    return cities.summary(read_table(spark, data_dir, "readings"))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map city names that differ only in case, whitespace or Unicode form to a canonical name."""
    return cities.find_name_variants(read_table(spark, data_dir, "readings"))


def unified_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute half-hour means with each city's name variants merged."""
    return cities.compute_unified_window_means(read_table(spark, data_dir, "readings"))


def mean_aqi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mean and peak AQI by hour, day and month, per city and across all cities."""
    return cities.compute_calendar_rollup(read_table(spark, data_dir, "readings"))


def aqi_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of readings in each AQI health band per city and day."""
    return cities.compute_band_shares(read_table(spark, data_dir, "readings"))


def worst_cities_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most polluted cities for each day."""
    return cities.rank_worst_cities_per_day(read_table(spark, data_dir, "readings"))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile AQI per city and hour of day."""
    return cities.compute_hourly_profile(read_table(spark, data_dir, "readings"))


def aqi_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers far enough from their city's daily median to distort the means."""
    return cities.detect_spikes(read_table(spark, data_dir, "readings"))


def city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's AQI trend as the regression slope of its daily means."""
    return cities.compute_trends(read_table(spark, data_dir, "readings"))


def aqi_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's median and upper AQI percentiles over its full history."""
    return cities.estimate_percentiles(read_table(spark, data_dir, "readings"))


def reporting_cities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network coverage: distinct cities per day and week, and non-empty windows."""
    return cities.estimate_distinct_counts(read_table(spark, data_dir, "readings"))
