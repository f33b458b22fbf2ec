"""Log health checks: progress, partition skew, blocked partitions and duplicate records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeflow.functions.binary import bytes_to_text
from hazeflow.functions.times import utc_day
from hazeflow.operators.records import decode_readings, union_logs
from hazeflow.operators.windows import ARRIVAL_ORDER

COUNT_SCHEMA = (
    "log_name string, log_partition bigint, n_records bigint, "
    "first_seq bigint, last_seq bigint, last_ts timestamp"
)
BLOCKED_PARTITION_SCHEMA = "log_partition bigint, stop_seq bigint, reason string, n_before bigint, n_blocked bigint"
ARCHIVE_SCHEMA = (
    "log_partition bigint, seq bigint, utc_day date, ts timestamp, "
    "city string, aqi double, n_copies bigint"
)


def count_records(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the record count, ``seq`` range and latest timestamp per log and partition."""
    return (
        union_logs(logs)
        .groupBy("log_name", "log_partition")
        .agg(
            F.count("*").alias("n_records"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.max("ts").alias("last_ts"),
        )
    )


def compute_partition_balance(city_records: DataFrame) -> DataFrame:
    """Compute each city log partition's share of all keyed records and its most frequent city."""
    key_counts = (
        city_records.filter(F.col("record_key").isNotNull())
        .groupBy("log_partition", "record_key")
        .agg(F.count("*").alias("n"))
    )
    top_key = F.min_by("record_key", F.struct(-F.col("n"), "record_key"))
    total_count = city_records.agg(F.count("record_key")).scalar()
    return (
        key_counts.groupBy("log_partition")
        .agg(
            F.sum("n").alias("n_records"),
            F.count("*").alias("n_cities"),
            bytes_to_text(top_key).alias("top_city"),
            (F.max("n") / F.sum("n")).alias("top_city_share"),
        )
        .withColumn("log_share", F.col("n_records") / total_count)
    )


def find_blocked_partitions(validated: DataFrame) -> DataFrame:
    """Find each partition's first invalid record and count records before it and from it onward."""
    first_invalid = (
        validated.filter(F.col("reason").isNotNull())
        .groupBy("log_partition")
        .agg(F.min("seq").alias("stop_seq"), F.min_by("reason", "seq").alias("reason"))
    )
    n_blocked = F.count_if(F.col("seq") >= F.col("stop_seq"))
    return (
        validated.select("log_partition", "seq")
        .join(first_invalid, "log_partition", "left")
        .groupBy("log_partition", "stop_seq", "reason")
        .agg((F.count("*") - n_blocked).alias("n_before"), n_blocked.alias("n_blocked"))
    )


def to_archive_rows(city_records: DataFrame, n_copies: Column) -> DataFrame:
    """Convert reading records to ``ARCHIVE_SCHEMA`` rows, followed by the raw key and value."""
    extra_columns = utc_day("ts").alias("utc_day"), n_copies.cast("bigint").alias(
        "n_copies"
    )
    return decode_readings(city_records, *extra_columns, "record_key", "record_value")


def without_resends(archived: DataFrame) -> DataFrame:
    """Deduplicate archived rows by key, timestamp and value, keeping the first log position."""
    deduplicated = archived.groupBy("record_key", "ts", "record_value").agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
        F.sum("n_copies").alias("n_copies"),
    )
    return to_archive_rows(deduplicated.select("*", "first.*"), F.col("n_copies"))
