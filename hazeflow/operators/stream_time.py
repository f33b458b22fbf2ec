"""Stream time: the running maximum of ``ts`` within a log partition, in offset order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeflow.operators.groups import GroupStrategy, RunningMax, per_group

# Each log partition is scanned in independent blocks of 2**16 consecutive offsets.
BLOCK_BITS = 16

_BLOCK_KEY = ["log_partition", "_block"]

# If more than this many blocks remain after pruning, fall back to scanning all blocks.
_MAX_SELECTED_BLOCKS = 1_000


def with_stream_time(records: DataFrame, only_for: Column | None = None) -> DataFrame:
    """Add ``stream_time``, the partition's maximum ``ts`` up to and including each record.

    No task sorts a whole log partition: each block of offsets needs only the maximum timestamp of
    the preceding blocks.

    ``only_for`` is an optional predicate on ``ts`` and ``stream_time`` used to prune blocks. Like a
    lateness check, it must remain true as ``ts`` decreases or ``stream_time`` increases. If it is
    false for a block's minimum ``ts`` and final stream time, it is false for the entire block.
    Those records skip the shuffle and sort and use their own ``ts`` as ``stream_time``, which
    leaves the predicate's result unchanged.
    """
    bucketed = records.withColumn("_block", F.shiftright("seq", BLOCK_BITS))
    block_window = Window.partitionBy("log_partition").orderBy("_block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    block_stats = (
        bucketed.groupBy(*_BLOCK_KEY)
        .agg(F.min("ts").alias("ts"), F.max("ts").alias("_latest"))
        .withColumn("_opening_time", F.max("_latest").over(preceding_blocks))
    )
    block_start_times = block_stats.select(*_BLOCK_KEY, "_opening_time")

    def scan_blocks(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        scanned = strategy.scan(df, ["seq"], _block_time=RunningMax("ts"))
        stream_time = F.greatest("_opening_time", "_block_time").alias("stream_time")
        return strategy.attach(scanned, block_start_times).select(
            *records.columns, stream_time
        )

    if only_for is None:
        return per_group(bucketed, _BLOCK_KEY, scan_blocks)
    block_hash = F.xxhash64(*_BLOCK_KEY)
    block_bounds = block_stats.withColumn(
        "stream_time", F.greatest("_opening_time", "_latest")
    )
    selected_blocks = (
        block_bounds.filter(only_for).select(block_hash).take(_MAX_SELECTED_BLOCKS + 1)
    )
    if len(selected_blocks) > _MAX_SELECTED_BLOCKS:
        return per_group(bucketed, _BLOCK_KEY, scan_blocks)
    is_selected = block_hash.isin([hash_value for (hash_value,) in selected_blocks])
    skipped_records = bucketed.filter(~is_selected).dropna(subset=_BLOCK_KEY)
    passthrough = skipped_records.select(
        *records.columns, F.col("ts").alias("stream_time")
    )
    if not selected_blocks:
        return passthrough
    return passthrough.unionByName(
        per_group(bucketed.filter(is_selected), _BLOCK_KEY, scan_blocks)
    )


def sort_by_stream_time(records: DataFrame) -> DataFrame:
    """Globally sort the records of all log partitions by stream time.

    Order within each log partition is preserved. However the result is repartitioned, no record
    lags stream time by more than it did in its original partition.
    """
    # Break ties by Spark partition ID so even duplicates of one record can span multiple ranges.
    sort_cols = ["stream_time", "log_partition", "seq", "_task"]
    df = with_stream_time(records).withColumn("_task", F.spark_partition_id())
    return (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(*records.columns)
    )
