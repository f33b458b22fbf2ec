"""Reports on the raw log's payload fields other than the AQI."""

from pyspark.sql import DataFrame, SparkSession

from hazeflow.operators import geography, payload_details
from hazeflow.sources.tables import read_table, ensure_parallelism


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's implicit schema: the fields and types observed each day."""
    return payload_details.profile_fields(_read_raw_records(spark, data_dir))


def measurement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between measurement and publication for each city."""
    return payload_details.compute_publication_lag(_read_raw_records(spark, data_dir))


def measurement_time_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute half-hour means by measurement time, deduplicating polls of the same measurement."""
    return payload_details.compute_means_by_measurement_time(
        _read_raw_records(spark, data_dir)
    )


def pollutant_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics per city for each pollutant and weather metric in the payloads."""
    return payload_details.compute_daily_iaqi_stats(_read_raw_records(spark, data_dir))


def feed_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the accuracy of the feed's PM2.5 forecasts by city and lead time in days."""
    return payload_details.compute_forecast_accuracy(_read_raw_records(spark, data_dir))


def neighbour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily mean with its neighbours' to detect sensor bias."""
    return geography.compare_with_neighbours(
        geography.compute_daily_means_with_location(_read_raw_records(spark, data_dir))
    )


def smog_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighbouring polluted cities by day, to distinguish regional from local pollution."""
    return geography.find_polluted_regions(
        geography.compute_daily_means_with_location(_read_raw_records(spark, data_dir))
    )


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "raw_records"))
