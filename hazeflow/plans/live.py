"""Streaming metrics and monitors, computed by replaying a data directory.

A replay stops and restarts its streaming query between input batches.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazeflow.functions.times import DEFAULT_WINDOW_SIZE
from hazeflow.operators.changelog import to_current_means
from hazeflow.operators.windows import WINDOW_KEY, WINDOW_STATS_SCHEMA
from hazeflow.sources.tables import read_parquet, read_table, stream_table
from hazeflow.sources.workspace import new_temp_folder
from hazeflow.streaming import live_tables, monitors, watermark_means
from hazeflow.streaming.per_city import REJECT_RATE_SCHEMA, start_reject_rates
from hazeflow.streaming.replay import Replay
from hazeflow.streaming.revisions import RevisionLog
from hazeflow.streaming.runs import Run

SLIDING_WINDOW_SIZE = timedelta(hours=2)
LOG_TABLES = ("raw_records", "city_records", "mean_records")


def sliding_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean AQI over two-hour windows that slide every 30 minutes."""
    sliding_agg = partial(
        watermark_means.windowed_stats,
        size=SLIDING_WINDOW_SIZE,
        slide=DEFAULT_WINDOW_SIZE,
    )
    return _get_latest_revisions(spark, data_dir, sliding_agg).drop("sum_aqi")


def dedup_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute half-hour means over deduplicated readings."""
    return _get_latest_revisions(
        spark, data_dir, watermark_means.distinct_windowed_stats
    ).drop("sum_aqi")


def closed_window_means_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each final half-hour mean once, for consumers that cannot handle updates."""
    output_dir = new_temp_folder(spark, "closed-windows")
    table_path = output_dir / "means"
    run = Run(output_dir / "checkpoint")
    replay = Replay.in_time_order(read_table(spark, data_dir, "readings"))
    replay.through(
        lambda readings: watermark_means.start_closed_windows(readings, table_path, run)
    )
    return read_parquet(table_path, WINDOW_STATS_SCHEMA).drop("sum_aqi")


def mean_table_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the mean log into a table of the current mean per city and window."""
    output_dir = new_temp_folder(spark, "mean-table")
    table = live_tables.mean_table(output_dir / "means")
    run = Run(output_dir / "checkpoint")
    replay = Replay.in_time_order(read_table(spark, data_dir, "mean_records"))
    replay.through(lambda records: live_tables.start_mean_table(records, table, run))
    return to_current_means(table.read())


def latest_aqi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the city log into a table of the latest AQI per city."""
    output_dir = new_temp_folder(spark, "latest")
    table = live_tables.latest_table(output_dir / "latest")
    run = Run(output_dir / "checkpoint")
    replay = Replay.in_time_order(read_table(spark, data_dir, "city_records"))
    replay.through(lambda records: live_tables.start_latest_table(records, table, run))
    return table.read().select("city", "ts", "aqi")


def record_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and consumed offsets for each partition of each log."""
    output_dir = new_temp_folder(spark, "record-counts")
    table = live_tables.count_table(output_dir / "counts")
    log_streams = {name: stream_table(spark, data_dir, name) for name in LOG_TABLES}
    live_tables.start_count_table(
        log_streams, table, Run(output_dir / "checkpoint")
    ).awaitTermination()
    return table.read()


def reject_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw log's reject rate per half hour, to detect exhausted tokens or feed changes."""
    output_dir = new_temp_folder(spark, "reject-rates")
    revision_log = RevisionLog(
        output_dir / "rates", REJECT_RATE_SCHEMA, ["window_start"]
    )
    records = stream_table(spark, data_dir, "raw_records")
    start_reject_rates(
        records, revision_log.publish, Run(output_dir / "checkpoint")
    ).awaitTermination()
    return revision_log.current()


def aqi_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when a city's AQI becomes unhealthy and cleared on recovery."""
    output_dir = new_temp_folder(spark, "alerts")
    alert_log = monitors.alert_log(output_dir / "alerts")
    run = Run(output_dir / "checkpoint")
    replay = Replay.in_time_order(read_table(spark, data_dir, "readings"))
    replay.through(lambda readings: monitors.start_alerts(readings, alert_log, run))
    return alert_log.read().select("city", "alert_no", "action", "ts", "aqi")


def silent_cities_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each city's reporting gaps of over two hours and when reporting resumed."""
    output_dir = new_temp_folder(spark, "silences")
    table = monitors.outage_table(output_dir / "silences")
    run = Run(output_dir / "checkpoint")
    replay = Replay.in_time_order(read_table(spark, data_dir, "readings"))
    replay.through(lambda readings: monitors.start_outage_monitor(readings, table, run))
    return table.read()


def _get_latest_revisions(
    spark: SparkSession, data_dir: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    output_dir = new_temp_folder(spark, "window-revisions")
    revision_log = RevisionLog(
        output_dir / "revisions", WINDOW_STATS_SCHEMA, WINDOW_KEY
    )
    run = Run(output_dir / "checkpoint")
    replay = Replay.in_time_order(read_table(spark, data_dir, "readings"))
    replay.through(
        lambda readings: run.each_change(aggregate(readings), revision_log.publish)
    )
    return revision_log.current()
