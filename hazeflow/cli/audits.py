"""Commands for reconciling logs and tailing them as a named consumer."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeflow.cli.options import (
    CITY_LOG_OPTION,
    LOG_OPTIONS,
    MEAN_LOG_OPTION,
    OUTPUT_OPTIONS,
    RAW_LOG_OPTION,
    RUN_OPTIONS,
    WINDOW_AND_GRACE_OPTIONS,
    all_of,
    command,
    folder_option,
    get_grace_period,
    log_at,
    log_option,
    option,
    print_json_lines,
    print_or_write,
    build_run_config,
)
from hazeflow.operators import audits, consumers
from hazeflow.operators.records import LAYOUTS, union_logs, to_record_view
from hazeflow.sources.files import Folder
from hazeflow.sources.logs import Log
from hazeflow.sources.tables import COMMIT_SCHEMA, read_parquet_paths
from hazeflow.streaming.following import LogConsumer, commit_log
from hazeflow.streaming.runs import MicroBatch, wait_for

_CONSUMED_LOG_OPTIONS = all_of(
    *(
        log_option(f"--{layout}-log", f"the {layout} log", required=False)
        for layout in LAYOUTS
    ),
    folder_option("--commits", "the positions that consumers have committed"),
    LOG_OPTIONS,
)


@command(RAW_LOG_OPTION, CITY_LOG_OPTION, OUTPUT_OPTIONS, LOG_OPTIONS)
def audit_city_log(spark: SparkSession, args: Namespace) -> None:
    """List readings that are missing, duplicated or altered in the output of stage one."""
    log_dfs = (
        log_at(spark, address, args).read() for address in (args.raw_log, args.city_log)
    )
    print_or_write(audits.audit_city_log(*log_dfs), args)


@command(
    CITY_LOG_OPTION,
    MEAN_LOG_OPTION,
    WINDOW_AND_GRACE_OPTIONS,
    OUTPUT_OPTIONS,
    LOG_OPTIONS,
)
def audit_mean_log(spark: SparkSession, args: Namespace) -> None:
    """List windows whose published mean differs from the mean recomputed from the city log."""
    log_dfs = (
        log_at(spark, address, args).read()
        for address in (args.city_log, args.mean_log)
    )
    print_or_write(
        audits.audit_mean_log(*log_dfs, args.window, get_grace_period(args)), args
    )


@command(_CONSUMED_LOG_OPTIONS, OUTPUT_OPTIONS)
def consumer_lag(spark: SparkSession, args: Namespace) -> None:
    """Show the lag per consumer and partition for the given logs.

    Offset commits identify a log by its topic or directory name.
    """
    log_dfs = {
        name: log.read() for name, (_, log) in _get_logs_from_args(spark, args).items()
    }
    commits = read_parquet_paths(spark, [args.commits], COMMIT_SCHEMA).filter(
        F.col("log_name").isin(*log_dfs)
    )
    lag_df = consumers.compute_consumer_lag(union_logs(log_dfs), commits)
    print_or_write(
        lag_df.sort(F.desc("n_pending"), "consumer", *consumers.LOG_PARTITION_KEY), args
    )


@command(
    option("--consumer", "whose positions to go on from", required=True),
    _CONSUMED_LOG_OPTIONS,
    RUN_OPTIONS,
)
def follow(spark: SparkSession, args: Namespace) -> None:
    """Print a consumer's unread records and commit its new offsets.

    Offset commits identify a log by its topic or directory name.
    """

    def print_batch(records: DataFrame, batch: MicroBatch) -> None:
        print_json_lines(records, *consumers.LOG_PARTITION_KEY, "seq")

    logs = _get_logs_from_args(spark, args).items()
    records = union_logs(
        {name: to_record_view(log.stream(), layout) for name, (layout, log) in logs}
    )
    consumer = LogConsumer(
        args.consumer, commit_log(Folder(spark, args.commits)), print_batch
    )
    try:
        wait_for(consumer.start(records, build_run_config(spark, args)))
    finally:
        print(f"{consumer.n_shown} records shown")


def _get_logs_from_args(
    spark: SparkSession, args: Namespace
) -> dict[str, tuple[str, Log]]:
    logs = {
        address.rstrip("/")
        .rpartition("/")[2]
        .removesuffix(".parquet"): (
            layout,
            log_at(spark, address, args),
        )
        for layout in LAYOUTS
        if (address := getattr(args, f"{layout}_log"))
    }
    if not logs:
        raise SystemExit("give at least one of --raw-log, --city-log and --mean-log")
    return logs


COMMANDS = (audit_city_log, audit_mean_log, consumer_lag, follow)
