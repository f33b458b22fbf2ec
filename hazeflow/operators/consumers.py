"""Track log consumers' progress and lag from their committed offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.functions.times import micros_between
from hazeflow.operators.changelog import get_latest_per_key
from hazeflow.operators.stream_time import BLOCK_BITS

LOG_PARTITION_KEY = ["log_name", "log_partition"]


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer, log and partition, even if it rewound the offset."""
    return get_latest_per_key(
        commits.drop("ts"), ["consumer", *LOG_PARTITION_KEY], ["commit_id"]
    )


def filter_unread_records(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return records at or after ``next_seq``, and all records of partitions not in ``offsets``.

    The remaining columns of ``offsets`` are added to each record.
    """
    join_keys = [name for name in LOG_PARTITION_KEY if name in offsets.columns]
    is_read = F.coalesce(F.col("seq") < F.col("next_seq"), F.lit(False))
    return records.join(offsets, join_keys, "left").filter(~is_read).drop("next_seq")


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer's lag per partition, in records and in seconds of stream time.

    ``records`` must have a ``log_name``. A consumer is listed for every partition of any log it has
    a commit for. If it has read nothing, lag is measured from the partition's oldest timestamp.
    """
    offsets = get_committed_offsets(commits).drop("commit_id")
    block_records = records.withColumn("block", F.shiftright("seq", BLOCK_BITS))
    block_stats = block_records.groupBy(*LOG_PARTITION_KEY, "block").agg(
        F.count("*").alias("n"), F.min("ts").alias("oldest_ts"), F.max("ts").alias("ts")
    )
    partition_stats = block_stats.groupBy(*LOG_PARTITION_KEY).agg(
        F.sum("n").alias("n"),
        F.min("oldest_ts").alias("oldest_ts"),
        F.max("ts").alias("log_ts"),
    )

    # Only the block containing the offset is joined at record level, which avoids hot join keys.
    offset_blocks = offsets.withColumn("stop", F.shiftright("next_seq", BLOCK_BITS))
    consumed_blocks = block_stats.join(offset_blocks, LOG_PARTITION_KEY).filter(
        F.col("block") < F.col("stop")
    )
    current_block_records = block_records.join(
        offset_blocks.withColumnRenamed("stop", "block"), [*LOG_PARTITION_KEY, "block"]
    )
    consumed_records = current_block_records.filter(
        F.col("seq") < F.col("next_seq")
    ).withColumn("n", F.lit(1))
    keys = ["consumer", *LOG_PARTITION_KEY]
    progress = (
        consumed_blocks.unionByName(consumed_records, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n_read"), F.max("ts").alias("read_ts"))
    )

    n_pending = F.zeroifnull("n") - F.zeroifnull("n_read")
    lag_seconds = micros_between(F.coalesce("read_ts", "oldest_ts"), "log_ts") / 1e6
    return (
        offsets.select("consumer", "log_name")
        .distinct()
        .join(partition_stats, "log_name")
        .join(offsets, keys, "full")
        .join(progress, keys, "left")
        .select(
            *keys,
            "next_seq",
            n_pending.alias("n_pending"),
            "log_ts",
            "read_ts",
            F.when(n_pending > 0, lag_seconds).otherwise(0.0).alias("lag_seconds"),
        )
    )
