"""Commands that run batch jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from hazeflow.cli.options import (
    CITY_LOG_OPTION,
    LOG_OPTIONS,
    MEAN_LOG_OPTION,
    RAW_LOG_OPTION,
    WINDOW_AND_GRACE_OPTIONS,
    WINDOW_SIZE_OPTION,
    command,
    folder_option,
    get_grace_period,
    log_at,
    log_option,
    option,
)
from hazeflow.jobs import backfills, collect, window_tables
from hazeflow.operators.payloads import REJECT_SCHEMA
from hazeflow.sources.files import Folder
from hazeflow.sources.journal import Journal
from hazeflow.sources.stored_table import StoredTable, read_any_table
from hazeflow.sources.tables import READING_SCHEMA, RESPONSE_SCHEMA, read_parquet

_RESPONSES_OPTION = folder_option("--responses", "saved feed responses")
_READINGS_OPTION = folder_option("--readings", "typed readings")
_TABLE_OPTION = folder_option(
    "--table", "the stored table of window counts, sums and means"
)
_BATCH_NAME_OPTION = option(
    "--batch-name",
    "names this input; a name counts only once",
    required=True,
    metavar="NAME",
)


@command(
    _RESPONSES_OPTION,
    _TABLE_OPTION,
    folder_option("--quarantine", "where rejects go"),
    WINDOW_SIZE_OPTION,
)
def window_means(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the table of window means from saved responses."""
    quarantine = StoredTable(Folder(spark, args.quarantine), REJECT_SCHEMA)
    window_tables.rebuild_from_responses(
        _load_responses(spark, args),
        _open_window_table(spark, args),
        quarantine,
        args.window,
    )


@command(_READINGS_OPTION, _TABLE_OPTION, _BATCH_NAME_OPTION, WINDOW_SIZE_OPTION)
def merge_windows(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of new readings into the table of window means."""
    window_tables.merge_readings(
        _load_readings(spark, args),
        _open_window_table(spark, args),
        args.batch_name,
        args.window,
    )


@command(
    _READINGS_OPTION,
    _TABLE_OPTION,
    folder_option("--corrections", "where each correction is logged"),
    _BATCH_NAME_OPTION,
    WINDOW_AND_GRACE_OPTIONS,
)
def repair_windows(spark: SparkSession, args: Namespace) -> None:
    """Correct the table of window means with late-arriving readings that the stream dropped."""
    readings = _load_readings(spark, args)
    _, corrected_stats = window_tables.compute_streamed_and_corrected_stats(
        readings, args.window, get_grace_period(args)
    )
    corrections = window_tables.upsert_corrections(
        _open_window_table(spark, args), corrected_stats, args.batch_name
    )
    correction_log = Journal(
        Folder(spark, args.corrections), window_tables.CORRECTION_SCHEMA
    )
    correction_log.append(corrections, args.batch_name)


@command(
    _RESPONSES_OPTION,
    RAW_LOG_OPTION,
    folder_option("--unpublished", "where responses without data are listed"),
    _BATCH_NAME_OPTION,
    LOG_OPTIONS,
)
def backfill_raw_log(spark: SparkSession, args: Namespace) -> None:
    """Publish the payloads of saved responses to the raw log."""
    unpublished_log = Journal(
        Folder(spark, args.unpublished), collect.UNPUBLISHED_SCHEMA
    )
    raw_log = log_at(spark, args.raw_log, args)
    collect.publish_responses(
        _load_responses(spark, args), raw_log, unpublished_log, args.batch_name
    )


@command(
    _READINGS_OPTION,
    CITY_LOG_OPTION,
    _BATCH_NAME_OPTION,
    option(
        "--by-time",
        "publish in time order instead of arrival order",
        action="store_true",
    ),
    LOG_OPTIONS,
)
def backfill_city_log(spark: SparkSession, args: Namespace) -> None:
    """Publish archived readings to the city log."""
    city_log = log_at(spark, args.city_log, args)
    backfills.backfill_city_log(
        _load_readings(spark, args), city_log, args.batch_name, args.by_time
    )


@command(
    _READINGS_OPTION,
    MEAN_LOG_OPTION,
    _BATCH_NAME_OPTION,
    WINDOW_SIZE_OPTION,
    LOG_OPTIONS,
)
def backfill_mean_log(spark: SparkSession, args: Namespace) -> None:
    """Publish the window means of archived readings to the mean log."""
    mean_log = log_at(spark, args.mean_log, args)
    backfills.backfill_mean_log(
        _load_readings(spark, args), mean_log, args.batch_name, args.window
    )


@command(
    MEAN_LOG_OPTION,
    log_option("--into", "the new log"),
    _BATCH_NAME_OPTION,
    LOG_OPTIONS,
)
def compact_mean_log(spark: SparkSession, args: Namespace) -> None:
    """Compact the mean log into a new log, keeping only the current mean for each window."""
    records = log_at(spark, args.mean_log, args).read()
    backfills.compact_mean_log(records, log_at(spark, args.into, args), args.batch_name)


def _load_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(Folder(spark, args.responses), RESPONSE_SCHEMA)


def _load_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_any_table(Folder(spark, args.readings), READING_SCHEMA)


def _open_window_table(spark: SparkSession, args: Namespace) -> StoredTable:
    return window_tables.open_window_table(Folder(spark, args.table))


COMMANDS = (
    window_means,
    merge_windows,
    repair_windows,
    backfill_raw_log,
    backfill_city_log,
    backfill_mean_log,
    compact_mean_log,
)
