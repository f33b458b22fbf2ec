"""Window means computed with Spark streaming aggregations and a global watermark.

The watermark advances between batches, so a backlog read as a single batch drops no readings as
late, while a partition that lags by more than the grace period does lose readings. For
per-partition stream time, see :mod:`hazeflow.streaming.partition_means`.
"""

import math
from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeflow.functions.times import (
    DEFAULT_GRACE_PERIOD,
    DEFAULT_WINDOW_SIZE,
    interval,
    shift_timestamp,
)
from hazeflow.operators.readings import filter_complete
from hazeflow.operators.windows import count_and_sum, mean_aqi
from hazeflow.sources.files import Folder
from hazeflow.streaming.runs import Run


def windowed_stats(
    readings: DataFrame,
    size: timedelta = DEFAULT_WINDOW_SIZE,
    grace: timedelta = DEFAULT_GRACE_PERIOD,
    slide: timedelta | None = None,
) -> DataFrame:
    """Compute count, sum and mean per city and window; windows overlap if ``slide < size``."""
    return _aggregate_window_stats(
        _assign_windows(filter_complete(readings), size, grace, slide), size
    )


def distinct_windowed_stats(
    readings: DataFrame,
    size: timedelta = DEFAULT_WINDOW_SIZE,
    grace: timedelta = DEFAULT_GRACE_PERIOD,
) -> DataFrame:
    """Compute :func:`windowed_stats` after deduplicating on city, timestamp and AQI.

    A reading stays in the deduplication state until its window's grace period has passed.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    # State keys are compared as bytes, so normalize NaNs and signed zeros.
    aqi = F.nanvl(F.col("aqi") + 0.0, F.lit(math.nan)).alias("aqi")
    normalized_df = filter_complete(readings).select("city", "ts", aqi)
    # Streaming deduplication has no map-side step, so all duplicates of a row would go to one task.
    locally_deduped_df = normalized_df.mapInArrow(
        deduplicate_batches, normalized_df.schema
    )
    # Convert ts to an integer so that the window column determines lateness and state expiry.
    windowed_df = _assign_windows(locally_deduped_df, size, grace).withColumn(
        "ts", F.unix_micros("ts")
    )
    return _aggregate_window_stats(windowed_df.dropDuplicates(), size)


def start_closed_windows(
    readings: DataFrame,
    output_dir: Folder,
    run: Run,
    size: timedelta = DEFAULT_WINDOW_SIZE,
    grace: timedelta = DEFAULT_GRACE_PERIOD,
) -> StreamingQuery:
    """Append each window's statistics to a Parquet table once, when its grace period ends."""
    run = run.bound_to(job="closed windows", window=size, grace=grace)
    output_dir.create()
    writer = windowed_stats(readings, size, grace).writeStream.outputMode("append")
    return run.start(writer.format("parquet").option("path", output_dir.path))


def _assign_windows(
    readings: DataFrame,
    size: timedelta,
    grace: timedelta,
    slide: timedelta | None = None,
) -> DataFrame:
    window = F.window("ts", interval(size), interval(slide or size))
    windowed_df = readings.withWatermark("ts", interval(grace)).select(
        "city", "ts", "aqi", window
    )
    # The watermark starts at the epoch and would drop pre-1970 windows even from a backlog, so delay
    # their expiry until it advances. The column metadata links the window to the watermark.
    expiry = F.greatest("window.end", F.timestamp_millis(F.lit(1)))
    clamped_df = windowed_df.withColumn(
        "window", F.col("window").withField("end", expiry)
    )
    return clamped_df.withMetadata("window", windowed_df.schema["window"].metadata)


def _aggregate_window_stats(windowed_df: DataFrame, size: timedelta) -> DataFrame:
    start = F.col("window.start")
    bounds = start.alias("window_start"), shift_timestamp(start, size).alias(
        "window_end"
    )
    sums = windowed_df.groupBy("city", "window").agg(*count_and_sum())
    return sums.select("city", *bounds, "n", "sum_aqi", mean_aqi())
