"""Per-city time series analyses. Readings without a city or a finite AQI are excluded.

Most functions first aggregate to one row per city and half hour. This limits a task to 17,520
rows per city per year, regardless of how many readings the city has.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeflow.functions.aqi import UNHEALTHY_THRESHOLD
from hazeflow.functions.times import (
    DAY,
    DEFAULT_WINDOW_SIZE,
    to_micros,
    micros_between,
    shift_timestamp,
    window_index,
    window_start_from_index,
)
from hazeflow.operators.groups import GroupStrategy, Next, per_group, find_runs
from hazeflow.operators.readings import filter_finite
from hazeflow.operators.windows import merge_count_and_sum, count_and_sum, mean_aqi
from hazeflow.sources.tables import TIME_ORDER

WINDOWS_PER_DAY = DAY // DEFAULT_WINDOW_SIZE


def aggregate_half_hours(readings: DataFrame) -> DataFrame:
    """Compute the count, sum and mean per city and non-empty window, indexed by ``slot``."""
    sums = (
        filter_finite(readings)
        .groupBy("city", window_index("ts").alias("slot"))
        .agg(*count_and_sum())
    )
    return sums.select("*", mean_aqi())


def city_time_window_spec() -> WindowSpec:
    """Return a per-city, time-ordered window spec for :func:`aggregate_half_hours` output."""
    return Window.partitionBy("city").orderBy("slot")


def compute_rolling_day_means(readings: DataFrame) -> DataFrame:
    """Compute each window's mean and the mean of all readings in the 24 hours up to its end."""
    trailing_24h = city_time_window_spec().rangeBetween(1 - WINDOWS_PER_DAY, 0)
    n_24h = F.sum("n").over(trailing_24h)
    return aggregate_half_hours(readings).select(
        "city",
        window_start_from_index(F.col("slot")).alias("window_start"),
        "mean_aqi",
        n_24h.alias("n_24h"),
        F.count("*").over(trailing_24h).cast("int").alias("n_windows"),
        (F.sum("sum_aqi").over(trailing_24h) / n_24h).alias("mean_24h"),
    )


def find_episodes(
    readings: DataFrame, threshold: float = UNHEALTHY_THRESHOLD, min_windows: int = 4
) -> DataFrame:
    """Find runs of at least ``min_windows`` consecutive windows with means above ``threshold``."""
    # Gaps and islands: slot minus row number is constant within a run of consecutive windows.
    run_id = F.col("slot") - F.row_number().over(city_time_window_spec())
    return (
        aggregate_half_hours(readings)
        .filter(F.col("mean_aqi") > threshold)
        .withColumn("run", run_id)
        .groupBy("city", "run")
        .agg(
            window_start_from_index(F.min("slot")).alias("episode_start"),
            window_start_from_index(F.max("slot") + 1).alias("episode_end"),
            F.count("*").alias("n_windows"),
            F.max("mean_aqi").alias("peak_mean"),
            *merge_count_and_sum(),
        )
        .filter(F.col("n_windows") >= min_windows)
        .select(
            "city", "episode_start", "episode_end", "n_windows", "peak_mean", mean_aqi()
        )
    )


def fill_gaps(readings: DataFrame, max_gap_windows: int = 6) -> DataFrame:
    """Return every window from a city's first to its last.

    Short gaps are linearly interpolated and long gaps are marked as missing.
    """
    slot_delta = F.coalesce(
        F.lead("slot").over(city_time_window_spec()) - F.col("slot"), F.lit(1)
    )
    aqi_delta = F.lead("mean_aqi").over(city_time_window_spec()) - F.col("mean_aqi")
    all_windows = (
        aggregate_half_hours(readings)
        .withColumns({"stride": slot_delta, "rise": aqi_delta})
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("stride") - 1)))
    )
    is_observed = F.col("step") == 0
    is_short_gap = F.col("stride") - 1 <= max_gap_windows
    interpolated_aqi = F.col("mean_aqi") + F.col("rise") * F.col("step") / F.col(
        "stride"
    )
    status = (
        F.when(is_observed, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    return all_windows.select(
        "city",
        window_start_from_index(F.col("slot") + F.col("step")).alias("window_start"),
        F.when(is_observed, F.col("n")).otherwise(0).alias("n"),
        status.alias("status"),
        F.when(is_observed, F.col("mean_aqi"))
        .when(is_short_gap, interpolated_aqi)
        .alias("mean_aqi"),
    )


def compute_time_weighted_means(
    readings: DataFrame, max_hold: timedelta = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Compute time-weighted window means per city, forward-filling values up to ``max_hold``."""
    inclusive_end = shift_timestamp("until", -timedelta(microseconds=1))
    overlap = micros_between(
        F.greatest("ts", window_start_from_index(F.col("slot"))),
        F.least("until", window_start_from_index(F.col("slot") + 1)),
    )

    def compute_weighted_means(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        timestamp_means = df.groupBy("city", "ts").agg(F.avg("aqi").alias("aqi"))
        return (
            strategy.scan(timestamp_means, ["ts"], next_ts=Next("ts"))
            .withColumn("until", F.least("next_ts", shift_timestamp("ts", max_hold)))
            .withColumn(
                "slot",
                F.explode(F.sequence(window_index("ts"), window_index(inclusive_end))),
            )
            .groupBy(
                "city", window_start_from_index(F.col("slot")).alias("window_start")
            )
            .agg(
                (F.sum(overlap) / to_micros(timedelta(seconds=1))).alias(
                    "covered_seconds"
                ),
                (F.sum(F.col("aqi") * overlap) / F.sum(overlap)).alias("mean_aqi"),
            )
        )

    return per_group(
        filter_finite(readings).select("city", "ts", "aqi"),
        ["city"],
        compute_weighted_means,
    )


def find_stuck_values(
    readings: DataFrame,
    min_readings: int = 6,
    min_duration: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Find long runs of consecutive readings with the same value. Duplicate rows count once."""

    def find_long_runs(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        return (
            find_runs(df.distinct(), strategy, TIME_ORDER, "aqi")
            .filter(F.col("run_length") >= min_readings)
            .filter(micros_between("ts", "last_ts") >= to_micros(min_duration))
            .select("city", "ts", "last_ts", "aqi", "run_length")
            .withColumnsRenamed({"ts": "first_ts", "run_length": "n"})
        )

    return per_group(filter_finite(readings), ["city"], find_long_runs)
