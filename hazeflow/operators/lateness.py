"""Late data detection based on each log partition's stream time.

A partition's stream time is the maximum ``ts`` seen in it so far. A reading is late when its
window ended at or before that time minus the grace period. The rule depends only on the log, so
a replay finds exactly the readings that a live run dropped.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeflow.functions.times import (
    DEFAULT_GRACE_PERIOD,
    DEFAULT_WINDOW_SIZE,
    to_micros,
    micros_between,
    window_end,
    window_start,
)
from hazeflow.operators.stream_time import with_stream_time
from hazeflow.operators.windows import count_and_sum

CANDIDATE_GRACE_MINUTES = (0, 5, 30, 120, 360, 1410, 2880)


def overdue_micros(size: timedelta = DEFAULT_WINDOW_SIZE) -> Column:
    """Return microseconds from a reading's window end to ``stream_time``; negative while open."""
    return micros_between(window_end("ts", size), "stream_time")


def is_late(
    size: timedelta = DEFAULT_WINDOW_SIZE, grace: timedelta = DEFAULT_GRACE_PERIOD
) -> Column:
    """Check whether the grace period of a reading's window had expired by its ``stream_time``."""
    return overdue_micros(size) >= to_micros(grace)


def find_late_readings(
    readings: DataFrame,
    size: timedelta = DEFAULT_WINDOW_SIZE,
    grace: timedelta = DEFAULT_GRACE_PERIOD,
) -> DataFrame:
    """Filter complete readings to late arrivals, adding ``window_end`` and ``stream_time``."""
    end = window_end("ts", size).alias("window_end")
    late_readings = with_stream_time(readings).filter(is_late(size, grace))
    return late_readings.select(*readings.columns, end, "stream_time")


def compute_window_sums_by_lateness(
    readings: DataFrame,
    size: timedelta = DEFAULT_WINDOW_SIZE,
    grace: timedelta = DEFAULT_GRACE_PERIOD,
) -> DataFrame:
    """Compute the count and sum of all readings and of on-time readings per city and window."""
    start = window_start("ts", size).alias("window_start")
    on_time_aqi = F.when(~is_late(size, grace), F.col("aqi"))
    return (
        with_stream_time(readings)
        .groupBy("city", start)
        .agg(
            *count_and_sum(),
            F.count(on_time_aqi).alias("n_kept"),
            F.sum(on_time_aqi).alias("sum_kept"),
        )
    )


def compute_losses_by_grace(
    readings: DataFrame,
    grace_minutes: Sequence[int] = CANDIDATE_GRACE_MINUTES,
    size: timedelta = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Compute the data loss for each candidate grace period in one replay of complete readings."""
    with_overdue = with_stream_time(readings.drop("aqi")).withColumn(
        "overdue", overdue_micros(size)
    )
    window_counts = with_overdue.groupBy("city", window_start("ts", size)).agg(
        F.count("*").alias("n"),
        *(
            F.count_if(F.col("overdue") >= to_micros(timedelta(minutes=grace))).alias(
                f"late_{grace}"
            )
            for grace in grace_minutes
        ),
    )

    def build_loss_metrics(grace: int) -> Column:
        n_late = F.col(f"late_{grace}")
        return F.struct(
            F.lit(grace).alias("grace_minutes"),
            F.zeroifnull(F.sum(n_late)).alias("n_dropped"),
            F.zeroifnull(F.sum(F.col("n") - n_late)).alias("n_kept"),
            F.count_if(n_late > 0).alias("n_windows_hit"),
            F.count_if(n_late == F.col("n")).alias("n_windows_lost"),
        )

    totals = window_counts.agg(
        F.array(*map(build_loss_metrics, grace_minutes)).alias("losses")
    )
    return totals.select(F.inline("losses"))
