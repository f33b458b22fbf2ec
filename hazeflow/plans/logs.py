"""Read, write, compact and archive the three binary logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeflow.jobs import backfills
from hazeflow.operators.changelog import get_current_means
from hazeflow.operators.log_health import compute_partition_balance
from hazeflow.operators.records import (
    decode_means,
    decode_raw,
    decode_readings,
    extract_revisions,
)
from hazeflow.operators.windows import compute_revision_drift
from hazeflow.sources.logs import FolderLog
from hazeflow.sources.tables import POSITION_COLUMNS, read_table, stream_table
from hazeflow.sources.workspace import new_temp_folder
from hazeflow.streaming import archiving
from hazeflow.streaming.runs import Run


def raw_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw log as text, to inspect what the collector published."""
    return decode_raw(read_table(spark, data_dir, "raw_records"))


def city_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the city log into typed readings; malformed keys or values become null."""
    return decode_readings(read_table(spark, data_dir, "city_records"))


def mean_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the mean log into revisions (city, window, mean); malformed fields become null."""
    return decode_means(read_table(spark, data_dir, "mean_records"))


def current_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean log's current snapshot: the latest revision per city and window."""
    return get_current_means(read_table(spark, data_dir, "mean_records"))


def mean_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revision counts and drift of the published means for each city."""
    return compute_revision_drift(
        extract_revisions(read_table(spark, data_dir, "mean_records"))
    )


def city_log_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the city log's partition skew and the most frequent city in each partition."""
    return compute_partition_balance(read_table(spark, data_dir, "city_records"))


def city_log_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a log partitioned by city from archived readings and return its records as hex."""
    city_log = FolderLog(new_temp_folder(spark, "city-log"))
    backfills.backfill_city_log(
        read_table(spark, data_dir, "readings"), city_log, "backfill"
    )
    return city_log.read_at_origins().select(
        *POSITION_COLUMNS, *_hex_dump(), "out_partition"
    )


def mean_log_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a mean log from archived readings and return its records in hex and decoded form."""
    mean_log = FolderLog(new_temp_folder(spark, "mean-log"))
    backfills.backfill_mean_log(
        read_table(spark, data_dir, "readings"), mean_log, "backfill"
    )
    decoded = decode_means(mean_log.read(), *_hex_dump())
    return decoded.select("key_hex", "value_hex", "city", "window_start", "mean_aqi")


def mean_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted mean log, one record per current mean, so new consumers catch up quickly."""
    compacted_log = FolderLog(new_temp_folder(spark, "compacted-mean-log"))
    backfills.compact_mean_log(
        read_table(spark, data_dir, "mean_records"), compacted_log, "compaction"
    )
    return decode_means(compacted_log.read()).select("city", "window_start", "mean_aqi")


def city_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the city log as typed readings by day, deduplicating resent records."""
    output_dir = new_temp_folder(spark, "city-archive")
    reading_archive = archiving.reading_archive(output_dir / "readings")
    undecodable_archive = archiving.undecodable_archive(output_dir / "undecodable")
    records = stream_table(spark, data_dir, "city_records")
    run = Run(output_dir / "checkpoint")
    archiving.start_archiving(
        records, reading_archive, undecodable_archive, run
    ).awaitTermination()
    return reading_archive.read().drop("record_key", "record_value")


def _hex_dump() -> list[Column]:
    return [
        F.hex("record_key").alias("key_hex"),
        F.hex("record_value").alias("value_hex"),
    ]
