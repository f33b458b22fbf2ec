"""Run the two streaming stages over a data directory's logs and archives until they catch up."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from hazeflow.jobs.backfills import backfill_city_log
from hazeflow.operators.changelog import get_current_means, number_revisions
from hazeflow.operators.log_health import BLOCKED_PARTITION_SCHEMA
from hazeflow.operators.payloads import REJECT_SCHEMA
from hazeflow.operators.records import decode_readings, extract_readings
from hazeflow.operators.windows import WINDOW_KEY, WINDOW_STATS_SCHEMA
from hazeflow.sources.journal import Journal
from hazeflow.sources.logs import FolderLog
from hazeflow.sources.stored_table import StoredTable
from hazeflow.sources.tables import read_table, stream_table, get_table_folder
from hazeflow.sources.workspace import new_temp_folder
from hazeflow.streaming.chain import Chain, MeanStage
from hazeflow.streaming.partition_means import start_partition_means
from hazeflow.streaming.per_city import (
    InvalidRecordError,
    start_per_city,
    start_strict_per_city,
)
from hazeflow.streaming.replay import Replay
from hazeflow.streaming.revisions import RevisionLog
from hazeflow.streaming.runs import Run


def aqi_per_city_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage one on the raw log, quarantine invalid records and return the decoded city log."""
    output_dir = new_temp_folder(spark, "per-city")
    city_log = FolderLog(output_dir / "city")
    quarantine = Journal(output_dir / "quarantine", REJECT_SCHEMA)
    raw_records = stream_table(spark, data_dir, "raw_records")
    start_per_city(
        raw_records, city_log, quarantine, Run(output_dir / "checkpoint")
    ).awaitTermination()
    return decode_readings(city_log.read_at_origins())


def city_log_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's city log partition and offset after three runs of stage one."""
    output_dir = new_temp_folder(spark, "city-positions")
    city_log = FolderLog(output_dir / "city")
    run = Run(output_dir / "checkpoint")
    quarantine = Journal(output_dir / "quarantine", REJECT_SCHEMA)
    replay = Replay.in_arrival_order(
        read_table(spark, data_dir, "raw_records"), deliveries=3
    )
    replay.through(lambda records: start_per_city(records, city_log, quarantine, run))
    return decode_readings(
        city_log.read_at_origins(), "append_no", "out_partition", "out_seq"
    )


def aqi_per_city_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage one in strict mode and report where an invalid record blocks each partition."""
    output_dir = new_temp_folder(spark, "strict-per-city")
    report = StoredTable(output_dir / "blockages", BLOCKED_PARTITION_SCHEMA)
    raw_log = FolderLog(get_table_folder(spark, data_dir, "raw_records"))
    city_log = FolderLog(output_dir / "city")
    run = Run(output_dir / "checkpoint")
    try:
        start_strict_per_city(raw_log, city_log, report, run).awaitTermination()
    except StreamingQueryException as exc:
        if not InvalidRecordError.caused(exc):
            raise
    return report.read()


def mean_aqi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the city log through stage two, dropping late readings, and return the final means."""
    output_dir = new_temp_folder(spark, "means")
    mean_log = FolderLog(output_dir / "means").create()
    replay = Replay.in_arrival_order(read_table(spark, data_dir, "city_records"))
    replay.through(
        lambda records: MeanStage(mean_log).start(
            records, Run(output_dir / "checkpoint")
        )
    )
    return _read_final_means(mean_log)


def mean_revisions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intermediate means emitted by stage two, numbered in order for each window.

    All readings for a window within a micro-batch are combined into one revision.
    """
    output_dir = new_temp_folder(spark, "mean-revisions")
    revision_log = RevisionLog(
        output_dir / "revisions", WINDOW_STATS_SCHEMA, WINDOW_KEY
    )
    run = Run(output_dir / "checkpoint")
    replay = Replay.in_arrival_order(
        read_table(spark, data_dir, "city_records"), deliveries=3
    )
    replay.through(
        lambda records: start_partition_means(
            extract_readings(records), revision_log.publish, run
        )
    )
    return number_revisions(revision_log.history())


def mean_aqi_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage two on time-ordered readings, restarting from its checkpoint with windows open."""
    output_dir = new_temp_folder(spark, "resumed-means")
    city_log = FolderLog(output_dir / "city")
    run = Run(output_dir / "checkpoint")
    revision_log = RevisionLog(
        output_dir / "revisions", WINDOW_STATS_SCHEMA, WINDOW_KEY
    )
    replay = Replay.in_time_order(read_table(spark, data_dir, "readings"))
    for batch_name, readings in replay.unstaged_batches():
        backfill_city_log(readings, city_log, batch_name, by_time=True)
        start_partition_means(
            extract_readings(city_log.stream()), revision_log.publish, run
        ).awaitTermination()
    return revision_log.current()


def raw_to_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw log through both stages as a single backlog, so no records are dropped as late."""
    output_dir = new_temp_folder(spark, "chain")
    mean_log = FolderLog(output_dir / "means")
    Chain(
        raw_log=FolderLog(get_table_folder(spark, data_dir, "raw_records")),
        city_log=FolderLog(output_dir / "city"),
        mean_log=mean_log,
        quarantine=Journal(output_dir / "quarantine", REJECT_SCHEMA),
        run=Run(output_dir / "checkpoint"),
    ).run_to_end()
    return _read_final_means(mean_log)


def _read_final_means(mean_log: FolderLog) -> DataFrame:
    return get_current_means(mean_log.read()).drop("version", "n_records")
