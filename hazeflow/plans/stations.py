"""Station reports built from the stored feed responses."""

from pyspark.sql import DataFrame, SparkSession

from hazeflow.operators import stations
from hazeflow.sources.stored_table import StoredTable
from hazeflow.sources.tables import read_table, ensure_parallelism
from hazeflow.sources.workspace import new_temp_folder


def feed_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's daily polls by outcome: failed, empty, rejected or valid."""
    return stations.count_daily_outcomes(
        ensure_parallelism(read_table(spark, data_dir, "responses"))
    )


def feed_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations per day and error message, to separate station faults from quota exhaustion."""
    return stations.summarize_error_messages(
        ensure_parallelism(read_table(spark, data_dir, "responses"))
    )


def poll_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's share of polls with no new measurement, to tune the poll interval."""
    return stations.compute_poll_redundancy(
        ensure_parallelism(read_table(spark, data_dir, "responses"))
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of consecutive failed polls and their recovery times."""
    return stations.find_outages(read_table(spark, data_dir, "responses"))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the station list with responses to find unpolled or unlisted stations and gaps."""
    listed_stations = read_table(spark, data_dir, "stations")
    return stations.compute_coverage(
        listed_stations, read_table(spark, data_dir, "responses")
    )


def station_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each station's city name history, since a rename splits its means across keys."""
    history = StoredTable(
        new_temp_folder(spark, "city-history"), stations.CITY_HISTORY_SCHEMA
    )
    history.replace(
        stations.build_city_history(
            ensure_parallelism(read_table(spark, data_dir, "responses"))
        )
    )
    return history.read()


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations whose readings are aggregated together because they share city names."""
    return stations.find_identity_groups(
        ensure_parallelism(read_table(spark, data_dir, "responses"))
    )
