"""Mean AQI per city and tumbling window, and the revision history of each mean.

City names are matched exactly and windows are aligned to the epoch. Readings are not
deduplicated: a measurement that was polled twice counts twice.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeflow.functions.aqi import is_finite
from hazeflow.functions.times import DEFAULT_WINDOW_SIZE, shift_timestamp, window_start
from hazeflow.operators.groups import GroupStrategy, RowNumber, RunningSum, per_group

WINDOW_KEY = ("city", "window_start", "window_end")
WINDOW_KEY_SCHEMA = "city string, window_start timestamp, window_end timestamp"
WINDOW_STATS_SCHEMA = f"{WINDOW_KEY_SCHEMA}, n bigint, sum_aqi double, mean_aqi double"

# Arrival order for records with the same key, which may span multiple log partitions.
ARRIVAL_ORDER = ("seq", "log_partition")


def count_and_sum() -> list[Column]:
    """Return expressions that aggregate readings into ``n`` and ``sum_aqi``."""
    return [F.count("*").alias("n"), F.sum("aqi").alias("sum_aqi")]


def merge_count_and_sum() -> list[Column]:
    """Return expressions that merge partial ``n`` and ``sum_aqi`` aggregates."""
    return [F.sum("n").alias("n"), F.sum("sum_aqi").alias("sum_aqi")]


def mean_aqi() -> Column:
    """Return the unrounded mean, ``sum_aqi / n``."""
    return (F.col("sum_aqi") / F.col("n")).alias("mean_aqi")


def compute_window_sums(
    readings: DataFrame, size: timedelta = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Compute the count and sum of readings per city and non-empty window.

    Map-side partial aggregation keeps high-volume cities from skewing the shuffle.
    """
    start = window_start("ts", size).alias("window_start")
    return readings.groupBy("city", start).agg(*count_and_sum())


def to_window_stats(
    sums: DataFrame, size: timedelta = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Add ``window_end`` and ``mean_aqi`` to the counts and sums per city and window."""
    end = shift_timestamp("window_start", size).alias("window_end")
    return sums.select("city", "window_start", end, "n", "sum_aqi", mean_aqi())


def compute_window_stats(
    readings: DataFrame, size: timedelta = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Compute the count, sum and mean of complete readings per city and non-empty window."""
    return to_window_stats(compute_window_sums(readings, size), size)


def combine_window_stats(stats: DataFrame) -> DataFrame:
    """Merge statistics from disjoint sets of readings into one row per city and window."""
    return (
        stats.groupBy(*WINDOW_KEY).agg(*merge_count_and_sum()).select("*", mean_aqi())
    )


def most_complete(stats: DataFrame) -> DataFrame:
    """Deduplicate statistics by city and window, keeping the row with the highest reading count."""
    max_count_aggs = F.max("n").alias("n"), F.max_by("sum_aqi", "n").alias("sum_aqi")
    return stats.groupBy(*WINDOW_KEY).agg(*max_count_aggs).select("*", mean_aqi())


def compute_running_means(
    readings: DataFrame, size: timedelta = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Compute each window's running mean in arrival order, one revision per complete reading."""

    def compute_revisions(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        scanned = strategy.scan(
            df, ARRIVAL_ORDER, n=RowNumber(), sum_aqi=RunningSum("aqi")
        )
        end = shift_timestamp("window_start", size).alias("window_end")
        revision = F.col("n").alias("revision")
        return scanned.select("city", "window_start", end, revision, "seq", mean_aqi())

    start = window_start("ts", size).alias("window_start")
    windowed = readings.select("city", start, *ARRIVAL_ORDER, "aqi")
    return per_group(windowed, ["city", "window_start"], compute_revisions)


def compute_revision_drift(revisions: DataFrame) -> DataFrame:
    """Summarize revision counts and the drift from first to last window mean for each city."""
    # The aggregates skip revisions with a null sort key. A filter would decode the value again.
    sort_key = F.when(is_finite("mean_aqi"), F.struct(*ARRIVAL_ORDER))
    drift = F.abs(F.max_by("mean_aqi", sort_key) - F.min_by("mean_aqi", sort_key))
    per_window = (
        revisions.groupBy("city", "window_start")
        .agg(F.count(sort_key).alias("n"), drift.alias("drift"))
        .filter(F.col("n") > 0)
    )
    return per_window.groupBy("city").agg(
        F.count("*").alias("n_windows"),
        F.sum("n").alias("n_revisions"),
        F.max("n").alias("max_revisions"),
        F.avg("drift").alias("mean_drift"),
        F.max("drift").alias("max_drift"),
    )
