"""Commands that run streaming jobs."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeflow.cli.options import (
    PIPELINE_OPTIONS,
    CITY_LOG_OPTION,
    LOG_OPTIONS,
    MEAN_LOG_OPTION,
    QUARANTINE_OPTION,
    RAW_LOG_OPTION,
    RUN_OPTIONS,
    WINDOW_AND_GRACE_OPTIONS,
    WINDOW_SIZE_OPTION,
    all_of,
    build_pipeline,
    command,
    duration,
    folder_option,
    get_grace_period,
    log_at,
    log_option,
    one_of,
    option,
    build_run_config,
)
from hazeflow.functions.aqi import POLLUTED_THRESHOLD, UNHEALTHY_THRESHOLD
from hazeflow.jobs.window_tables import open_window_table
from hazeflow.operators.log_health import BLOCKED_PARTITION_SCHEMA
from hazeflow.operators.payloads import REJECT_SCHEMA
from hazeflow.operators.records import extract_readings
from hazeflow.operators.watch import SILENCE_THRESHOLD
from hazeflow.operators.windows import WINDOW_KEY, WINDOW_STATS_SCHEMA, most_complete
from hazeflow.sources.files import Folder
from hazeflow.sources.journal import Journal
from hazeflow.sources.stored_table import StoredTable, read_any_table
from hazeflow.sources.tables import READING_SCHEMA
from hazeflow.streaming import archiving, live_tables, monitors, watermark_means
from hazeflow.streaming import per_city as stage_one
from hazeflow.streaming.chain import MeanStage
from hazeflow.streaming.partition_means import start_partition_means
from hazeflow.streaming.replay import Replay
from hazeflow.streaming.revisions import RevisionLog, make_upsert_sink
from hazeflow.streaming.runs import Run, wait_for

_STREAM_OPTIONS = all_of(RUN_OPTIONS, LOG_OPTIONS)
_OUTPUT_OPTION = folder_option("--output", "where the result is kept")
_READINGS_SOURCE_OPTIONS = all_of(
    one_of(
        log_option("--city-log", "the log of readings by city", required=False),
        folder_option(
            "--replay", "archived readings to feed to a new checkpoint", required=False
        ),
    ),
    option(
        "--deliveries",
        "batches to cut a replay into (default: 24)",
        type=int,
        default=24,
    ),
)


@command(RAW_LOG_OPTION, CITY_LOG_OPTION, QUARANTINE_OPTION, _STREAM_OPTIONS)
def per_city(spark: SparkSession, args: Namespace) -> None:
    """Run stage one: parse raw payloads into readings keyed by city."""
    records = _records(spark, args.raw_log, args)
    city_log = log_at(spark, args.city_log, args)
    quarantine = Journal(Folder(spark, args.quarantine), REJECT_SCHEMA)
    wait_for(
        stage_one.start_per_city(
            records, city_log, quarantine, build_run_config(spark, args)
        )
    )


@command(
    RAW_LOG_OPTION,
    CITY_LOG_OPTION,
    folder_option("--report", "where blockages are reported"),
    _STREAM_OPTIONS,
)
def per_city_strict(spark: SparkSession, args: Namespace) -> None:
    """Run stage one, failing on the first invalid record."""
    raw_log = log_at(spark, args.raw_log, args)
    city_log = log_at(spark, args.city_log, args)
    report_table = StoredTable(Folder(spark, args.report), BLOCKED_PARTITION_SCHEMA)
    wait_for(
        stage_one.start_strict_per_city(
            raw_log, city_log, report_table, build_run_config(spark, args)
        )
    )


@command(
    CITY_LOG_OPTION,
    MEAN_LOG_OPTION,
    WINDOW_AND_GRACE_OPTIONS,
    option(
        "--keep-backlog",
        "drop nothing as late until first caught up",
        action="store_true",
    ),
    _STREAM_OPTIONS,
)
def means(spark: SparkSession, args: Namespace) -> None:
    """Run stage two: publish updated means per city and window."""
    records = _records(spark, args.city_log, args)
    mean_log = log_at(spark, args.mean_log, args)
    stage = MeanStage(mean_log, args.window, get_grace_period(args), args.keep_backlog)
    wait_for(stage.start(records, build_run_config(spark, args)))


@command(RAW_LOG_OPTION, PIPELINE_OPTIONS, _STREAM_OPTIONS)
def chain(spark: SparkSession, args: Namespace) -> None:
    """Run both stages. Records already in the raw log on first start are never dropped as late.

    The stages checkpoint to the per-city and means subdirectories, so each can also be resumed
    independently with its own command.
    """
    build_pipeline(spark, args, build_run_config(spark, args)).run_to_end()


@command(MEAN_LOG_OPTION, _OUTPUT_OPTION, WINDOW_SIZE_OPTION, _STREAM_OPTIONS)
def mean_table(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the current mean per city and window."""
    records = _records(spark, args.mean_log, args)
    table = live_tables.mean_table(Folder(spark, args.output))
    run_config = build_run_config(spark, args)
    wait_for(live_tables.start_mean_table(records, table, run_config, args.window))


@command(CITY_LOG_OPTION, _OUTPUT_OPTION, WINDOW_AND_GRACE_OPTIONS, _STREAM_OPTIONS)
def live_windows(spark: SparkSession, args: Namespace) -> None:
    """Run stage two, upserting window counts, sums and means into a table.

    Readings dropped as late can be backfilled with repair-windows.
    """
    readings = extract_readings(_records(spark, args.city_log, args))
    sink = make_upsert_sink(
        open_window_table(Folder(spark, args.output)), most_complete
    )
    run_config = build_run_config(spark, args)
    wait_for(
        start_partition_means(
            readings, sink, run_config, args.window, get_grace_period(args)
        )
    )


@command(
    CITY_LOG_OPTION,
    folder_option(
        "--archive", "the archive of readings by day, which also keeps the checkpoint"
    ),
    folder_option("--undecodable", "where records without a reading go"),
    LOG_OPTIONS,
)
def archive_city_log(spark: SparkSession, args: Namespace) -> None:
    """Archive new city log records as typed readings, deduplicating redelivered records."""
    archive_dir = Folder(spark, args.archive)
    readings_table = archiving.reading_archive(archive_dir)
    undecodable_table = archiving.undecodable_archive(Folder(spark, args.undecodable))
    records = _records(spark, args.city_log, args)
    run_config = Run(archive_dir / "checkpoint")
    wait_for(
        archiving.start_archiving(
            records, readings_table, undecodable_table, run_config
        )
    )


@command(CITY_LOG_OPTION, _OUTPUT_OPTION, _STREAM_OPTIONS)
def latest(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the latest reading for each city."""
    records = _records(spark, args.city_log, args)
    table = live_tables.latest_table(Folder(spark, args.output))
    wait_for(
        live_tables.start_latest_table(records, table, build_run_config(spark, args))
    )


@command(RAW_LOG_OPTION, _OUTPUT_OPTION, WINDOW_SIZE_OPTION, _STREAM_OPTIONS)
def reject_rates(spark: SparkSession, args: Namespace) -> None:
    """Write a changelog of the raw record reject rate per window."""
    records = _records(spark, args.raw_log, args)
    revision_log = RevisionLog(
        Folder(spark, args.output), stage_one.REJECT_RATE_SCHEMA, ["window_start"]
    )
    wait_for(
        stage_one.start_reject_rates(
            records, revision_log.publish, build_run_config(spark, args), args.window
        )
    )


@command(
    _READINGS_SOURCE_OPTIONS,
    _OUTPUT_OPTION,
    WINDOW_AND_GRACE_OPTIONS,
    option(
        "--slide", "start a window this often (default: the window size)", type=duration
    ),
    _STREAM_OPTIONS,
)
def window_revisions(spark: SparkSession, args: Namespace) -> None:
    """Write a changelog of the count, sum and mean per tumbling or sliding window."""
    revision_log = RevisionLog(
        Folder(spark, args.output), WINDOW_STATS_SCHEMA, WINDOW_KEY
    )

    def start_query(readings: DataFrame, run_config: Run) -> StreamingQuery:
        stats = watermark_means.windowed_stats(
            readings, args.window, get_grace_period(args), args.slide
        )
        run_config.bound_to(
            job="revisions",
            window=args.window,
            grace=get_grace_period(args),
            slide=args.slide,
        )
        return run_config.each_change(stats, revision_log.publish)

    _run_readings_stream(spark, args, start_query)


@command(
    _READINGS_SOURCE_OPTIONS, _OUTPUT_OPTION, WINDOW_AND_GRACE_OPTIONS, _STREAM_OPTIONS
)
def distinct_revisions(spark: SparkSession, args: Namespace) -> None:
    """Write a changelog of window means, deduplicating redelivered readings."""
    revision_log = RevisionLog(
        Folder(spark, args.output), WINDOW_STATS_SCHEMA, WINDOW_KEY
    )

    def start_query(readings: DataFrame, run_config: Run) -> StreamingQuery:
        stats = watermark_means.distinct_windowed_stats(
            readings, args.window, get_grace_period(args)
        )
        run_config.bound_to(
            job="distinct revisions", window=args.window, grace=get_grace_period(args)
        )
        return run_config.each_change(stats, revision_log.publish)

    _run_readings_stream(spark, args, start_query)


@command(
    _READINGS_SOURCE_OPTIONS, _OUTPUT_OPTION, WINDOW_AND_GRACE_OPTIONS, _STREAM_OPTIONS
)
def closed_windows(spark: SparkSession, args: Namespace) -> None:
    """Append each window's mean once, when its grace period ends."""
    output_dir = Folder(spark, args.output)

    def start_query(readings: DataFrame, run_config: Run) -> StreamingQuery:
        grace_period = get_grace_period(args)
        return watermark_means.start_closed_windows(
            readings, output_dir, run_config, args.window, grace_period
        )

    _run_readings_stream(spark, args, start_query)


@command(
    _READINGS_SOURCE_OPTIONS,
    _OUTPUT_OPTION,
    option(
        "--raise-above",
        "(default: %(default)s)",
        type=float,
        default=UNHEALTHY_THRESHOLD,
    ),
    option(
        "--clear-at", "(default: %(default)s)", type=float, default=POLLUTED_THRESHOLD
    ),
    _STREAM_OPTIONS,
)
def alerts(spark: SparkSession, args: Namespace) -> None:
    """Log an alert when a city's air quality becomes unhealthy and when it recovers."""
    alert_log = monitors.alert_log(Folder(spark, args.output))

    def start_query(readings: DataFrame, run_config: Run) -> StreamingQuery:
        return monitors.start_alerts(
            readings, alert_log, run_config, args.raise_above, args.clear_at
        )

    _run_readings_stream(spark, args, start_query)


@command(
    _READINGS_SOURCE_OPTIONS,
    _OUTPUT_OPTION,
    option(
        "--limit",
        "longest acceptable gap (default: 2h)",
        type=duration,
        default=SILENCE_THRESHOLD,
    ),
    _STREAM_OPTIONS,
)
def silences(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of outages, recording when each city stopped and resumed reporting."""
    table = monitors.outage_table(Folder(spark, args.output))

    def start_query(readings: DataFrame, run_config: Run) -> StreamingQuery:
        return monitors.start_outage_monitor(readings, table, run_config, args.limit)

    _run_readings_stream(spark, args, start_query)


def _records(spark: SparkSession, address: str, args: Namespace) -> DataFrame:
    return log_at(spark, address, args).stream()


def _run_readings_stream(
    spark: SparkSession,
    args: Namespace,
    start: Callable[[DataFrame, Run], StreamingQuery],
) -> None:
    run_config = build_run_config(spark, args)
    if args.city_log:
        wait_for(
            start(extract_readings(_records(spark, args.city_log, args)), run_config)
        )
        return
    archived_readings = read_any_table(Folder(spark, args.replay), READING_SCHEMA)
    replay = Replay.in_time_order(archived_readings, args.deliveries)
    replay.through(lambda readings: start(readings, replace(run_config, interval=None)))


COMMANDS = (
    per_city,
    per_city_strict,
    means,
    chain,
    mean_table,
    live_windows,
    archive_city_log,
    latest,
    reject_rates,
    window_revisions,
    distinct_revisions,
    closed_windows,
    alerts,
    silences,
)
