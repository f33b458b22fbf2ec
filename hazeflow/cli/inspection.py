"""Commands that inspect logs and tables."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from hazeflow.cli.options import (
    LOG_OPTIONS,
    OUTPUT_OPTIONS,
    ROWS_OPTION,
    RUN_OPTIONS,
    WINDOW_SIZE_OPTION,
    command,
    duration,
    folder_option,
    log_at,
    log_option,
    option,
    print_json_lines,
    print_or_write,
    build_run_config,
    setting,
)
from hazeflow.operators.changelog import REVISION_SCHEMA, to_current_means
from hazeflow.operators.log_health import (
    ARCHIVE_SCHEMA,
    BLOCKED_PARTITION_SCHEMA,
    COUNT_SCHEMA,
)
from hazeflow.operators.payloads import REJECT_SCHEMA
from hazeflow.operators.records import decode_means, decode_raw, decode_readings
from hazeflow.operators.watch import SILENCE_SCHEMA
from hazeflow.operators.windows import WINDOW_STATS_SCHEMA
from hazeflow.plans.catalog import get_all_queries
from hazeflow.sources.files import Folder
from hazeflow.sources.stored_table import StoredTable
from hazeflow.sources.tables import READING_SCHEMA, RECORD_SCHEMA
from hazeflow.sources.workspace import new_temp_folder
from hazeflow.streaming import live_tables
from hazeflow.streaming.runs import MicroBatch, Run, wait_for

_TABLE_SCHEMAS = {
    "windows": WINDOW_STATS_SCHEMA,
    "means": REVISION_SCHEMA,
    "latest": READING_SCHEMA,
    "silences": SILENCE_SCHEMA,
    "counts": COUNT_SCHEMA,
    "rejects": REJECT_SCHEMA,
    "blockages": BLOCKED_PARTITION_SCHEMA,
    "archive": ARCHIVE_SCHEMA,
    "undecodable": RECORD_SCHEMA,
}


@command(
    option("kind", "the log's layout", choices=["raw", "city", "mean"]),
    log_option("--log", "the log to print"),
    option("--every", "keep printing new records at this interval", type=duration),
    ROWS_OPTION,
    WINDOW_SIZE_OPTION,
    LOG_OPTIONS,
)
def show_log(spark: SparkSession, args: Namespace) -> None:
    """Preview a log's decoded records or, with --every, print all of them as they arrive."""
    decode = {
        "raw": decode_raw,
        "city": decode_readings,
        "mean": lambda records: decode_means(records, size=args.window),
    }[args.kind]

    def print_batch(records: DataFrame, batch: MicroBatch) -> None:
        print_json_lines(decode(records), "log_partition", "seq")

    log = log_at(spark, args.log, args)
    if args.every is None:
        decode(log.read()).show(args.rows, truncate=False)
    else:
        wait_for(
            Run(new_temp_folder(spark, "show-log"), args.every).each_batch(
                log.stream(), print_batch
            )
        )


@command(
    option("logs", "the logs to count", type=setting, nargs="+", metavar="NAME=LOG"),
    folder_option("--output", "where the totals are kept"),
    RUN_OPTIONS,
    ROWS_OPTION,
    LOG_OPTIONS,
)
def count_records(spark: SparkSession, args: Namespace) -> None:
    """Count records per log and partition, and print the totals on exit."""
    streams = {
        name: log_at(spark, address, args).stream() for name, address in args.logs
    }
    table = live_tables.count_table(Folder(spark, args.output))
    try:
        wait_for(
            live_tables.start_count_table(streams, table, build_run_config(spark, args))
        )
    finally:
        table.read().orderBy("log_name", "log_partition").show(
            args.rows, truncate=False
        )


@command(
    option("kind", "one of: %(choices)s", choices=list(_TABLE_SCHEMAS), metavar="KIND"),
    folder_option("--table", "the stored table"),
    option(
        "--day",
        "only this UTC day; may be repeated",
        action="append",
        metavar="YYYY-MM-DD",
    ),
    OUTPUT_OPTIONS,
)
def show_table(spark: SparkSession, args: Namespace) -> None:
    """Print the current snapshot of a versioned table, or export it as plain Parquet."""
    df = StoredTable(Folder(spark, args.table), _TABLE_SCHEMAS[args.kind]).read(
        args.day
    )
    print_or_write(to_current_means(df) if args.kind == "means" else df, args)


@command(
    option(
        "name",
        "one of: %(choices)s",
        choices=sorted(get_all_queries()),
        metavar="QUERY",
    ),
    folder_option("--data", "the folder of input tables"),
    OUTPUT_OPTIONS,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data directory."""
    print_or_write(get_all_queries()[args.name](spark, args.data), args)


COMMANDS = (show_log, show_table, count_records, query)
