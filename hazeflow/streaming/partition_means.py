"""Stage two: window means using a per-partition stream time that advances with every reading.

Spark's watermark is global and advances between batches, so the rows it drops depend on batch
boundaries. This job applies the rule in :mod:`hazeflow.operators.lateness` to each batch instead,
so the result depends only on the contents of the log.

The state carried between batches is one clock per log partition, with no per-window state. A
window's stored total is read back only when a reading updates it. After the grace period, only a
lagging or new partition can cause such an update.
"""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeflow.functions.times import (
    DEFAULT_GRACE_PERIOD,
    DEFAULT_WINDOW_SIZE,
    window_start,
)
from hazeflow.operators.lateness import is_late
from hazeflow.operators.readings import filter_complete
from hazeflow.operators.stream_time import with_stream_time
from hazeflow.operators.windows import to_window_stats
from hazeflow.sources.tables import POSITION_SCHEMA
from hazeflow.sources.workspace import cached
from hazeflow.streaming.runs import BatchHandler, MicroBatch, Run
from hazeflow.streaming.state import SnapshotStateStore, WindowTotals

# A partition's clock: its latest offset and maximum event time.
CLOCK_SCHEMA = POSITION_SCHEMA

_log = logging.getLogger(__name__)


def start_partition_means(
    readings: DataFrame,
    publish: BatchHandler,
    run: Run,
    size: timedelta = DEFAULT_WINDOW_SIZE,
    grace: timedelta = DEFAULT_GRACE_PERIOD,
    drop_late: bool = True,
) -> StreamingQuery:
    """Start a query that publishes one revision per changed window in each batch.

    The number of dropped late readings is logged per batch. The job fails if a batch goes backwards
    in a partition's offsets, or if it is resumed with a different ``size`` or ``grace``.
    """
    run = run.bound_to(job="window means", window=size, grace=grace)
    clock_store = SnapshotStateStore(run.checkpoint / "clocks", CLOCK_SCHEMA)
    totals = WindowTotals(run.checkpoint / "totals", keys=["city"])

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # Compression doubles the cost of these short-lived caches. Affects only this stream's session.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", "false"
        )
        with (
            cached(filter_complete(batch_df)) as complete_df,
            cached(
                _aggregate_batch(
                    complete_df, clock_store.before(batch), size, grace, drop_late
                )
            ) as sums,
        ):
            clock_store.save(
                _advance_clocks(clock_store.before(batch), complete_df), batch
            )
            if late_count := sums.agg(F.sum("n_late")).first()[0]:
                _log.warning(
                    "batch %d dropped %d readings as late", batch.number, late_count
                )
            increments = sums.filter(F.col("n") > 0).select(
                "city", "window_start", "n", "sum_aqi"
            )
            with totals.adding(increments, batch) as updated_totals:
                publish(to_window_stats(updated_totals, size), batch)

    return run.each_batch(readings, process_batch)


def _aggregate_batch(
    readings: DataFrame,
    clocks: DataFrame,
    size: timedelta,
    grace: timedelta,
    drop_late: bool,
) -> DataFrame:
    """Aggregate a batch by city and window, replaying ``clocks`` first to restore stream times."""
    seeded_readings = readings.unionByName(clocks, allowMissingColumns=True)
    should_drop = is_late(size, grace) & F.lit(drop_late)
    return (
        filter_complete(with_stream_time(seeded_readings, only_for=should_drop))
        .groupBy("city", window_start("ts", size).alias("window_start"))
        .agg(
            F.count_if(~should_drop).alias("n"),
            F.sum(F.when(~should_drop, F.col("aqi"))).alias("sum_aqi"),
            F.count_if(should_drop).alias("n_late"),
        )
    )


def _advance_clocks(clocks: DataFrame, readings: DataFrame) -> DataFrame:
    previous_clocks = clocks.withColumn("reached_seq", F.col("seq"))
    error_message = F.format_string(
        "partition %d came out of offset order", "log_partition"
    )
    order_check = F.when(
        F.min("seq") < F.max("reached_seq"), F.raise_error(error_message)
    )
    return (
        readings.dropna(subset=["log_partition", "seq"])
        .unionByName(previous_clocks, allowMissingColumns=True)
        .groupBy("log_partition")
        .agg(order_check.otherwise(F.max("seq")).alias("seq"), F.max("ts").alias("ts"))
    )
