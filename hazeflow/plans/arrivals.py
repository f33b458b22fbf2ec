"""Queries on how arrival order affects window means: revisions, late readings and corrections."""

from pyspark.sql import DataFrame, SparkSession

from hazeflow.jobs.window_tables import (
    upsert_corrections,
    compute_streamed_and_corrected_stats,
    open_window_table,
)
from hazeflow.operators.lateness import find_late_readings, compute_losses_by_grace
from hazeflow.operators.readings import filter_complete
from hazeflow.operators.windows import compute_running_means
from hazeflow.sources.tables import read_table
from hazeflow.sources.workspace import new_temp_folder


def running_mean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of each window's mean, one per incoming reading."""
    return compute_running_means(
        filter_complete(read_table(spark, data_dir, "readings"))
    )


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings dropped from the windowed mean for arriving after the grace period."""
    return find_late_readings(filter_complete(read_table(spark, data_dir, "readings")))


def grace_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and windows that each candidate grace period would drop."""
    return compute_losses_by_grace(
        filter_complete(read_table(spark, data_dir, "readings"))
    )


def late_window_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the streaming means, upsert corrections for late readings and return the changes."""
    table = open_window_table(new_temp_folder(spark, "repaired-means"))
    streamed, corrected = compute_streamed_and_corrected_stats(
        read_table(spark, data_dir, "readings")
    )
    table.replace(streamed)
    return upsert_corrections(table, corrected, "late-readings")
