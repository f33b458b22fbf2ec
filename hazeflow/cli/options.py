"""Helpers for declaring CLI commands, and the options shared between commands."""

import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hazeflow.functions.times import DEFAULT_WINDOW_SIZE, default_grace
from hazeflow.operators.payloads import REJECT_SCHEMA
from hazeflow.sources.files import Folder
from hazeflow.sources.journal import Journal
from hazeflow.sources.logs import Log, open_log
from hazeflow.streaming.chain import Chain
from hazeflow.streaming.runs import Run

Option = Callable[[ArgumentParser], object]
Action = Callable[[SparkSession, Namespace], None]

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}
_DURATION_PATTERN = rf"(\d+)({'|'.join(_DURATION_UNITS)})"


class Command(NamedTuple):
    name: str
    options: tuple[Option, ...]
    run: Action


def command(*options: Option) -> Callable[[Action], Command]:
    """Return a decorator that wraps a function as a CLI command named after it."""
    return lambda func: Command(func.__name__.replace("_", "-"), options, func)


def option(flag: str, help_text: str, **kwargs) -> Option:
    """Define an option; ``kwargs`` are passed through to ``add_argument``."""
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def all_of(*options: Option) -> Option:
    """Group options so that they are added to a parser together."""
    return lambda parser: [add_option(parser) for add_option in options]


def one_of(*options: Option) -> Option:
    """Define a mutually exclusive group in which exactly one option is required."""
    return lambda parser: all_of(*options)(
        parser.add_mutually_exclusive_group(required=True)
    )


def folder_option(flag: str, help_text: str, required: bool = True) -> Option:
    """Define an option for a directory, which must be accessible to all executors."""
    return option(flag, help_text, required=required, metavar="FOLDER")


def log_option(flag: str, description: str, required: bool = True) -> Option:
    """Define an option for a log address."""
    help_text = f"{description}: a folder or kafka://host:port/topic"
    return option(flag, help_text, required=required, metavar="LOG")


def duration(text: str) -> timedelta:
    """Parse a duration such as ``180s`` or ``23h30m``."""
    if not re.fullmatch(f"(?:{_DURATION_PATTERN})+", text):
        raise ArgumentTypeError(
            f"expected a duration such as 180s or 23h30m, got {text!r}"
        )
    deltas = (
        timedelta(**{_DURATION_UNITS[unit]: int(count)})
        for count, unit in re.findall(_DURATION_PATTERN, text)
    )
    return sum(deltas, timedelta(0))


def setting(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` pair."""
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


RAW_LOG_OPTION = log_option("--raw-log", "the log of raw payloads")
CITY_LOG_OPTION = log_option("--city-log", "the log of readings by city")
MEAN_LOG_OPTION = log_option("--mean-log", "the log of mean revisions")
QUARANTINE_OPTION = folder_option(
    "--quarantine", "where invalid records go, with their reason"
)
LOG_OPTIONS = all_of(
    option(
        "--log-option",
        "option for Spark's Kafka connector or file source; may be repeated",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    ),
    option(
        "--key-partitions",
        "partitions of the logs that are written",
        type=int,
        metavar="N",
    ),
)
WINDOW_SIZE_OPTION = option(
    "--window", "window size (default: 30m)", type=duration, default=DEFAULT_WINDOW_SIZE
)
WINDOW_AND_GRACE_OPTIONS = all_of(
    WINDOW_SIZE_OPTION,
    option(
        "--grace",
        "how long windows stay open (default: 24h less the window)",
        type=duration,
    ),
)
CHECKPOINT_OPTION = folder_option(
    "--checkpoint", "the job's identity: its read positions and state"
)
RUN_OPTIONS = all_of(
    CHECKPOINT_OPTION,
    option(
        "--every", "keep running at this interval, instead of ending", type=duration
    ),
)
ROWS_OPTION = option(
    "--rows", "how many rows to print (default: %(default)s)", type=int, default=20
)
OUTPUT_OPTIONS = all_of(
    ROWS_OPTION,
    folder_option(
        "--output", "a new folder for all rows, instead of printing", required=False
    ),
)
PIPELINE_OPTIONS = all_of(
    CITY_LOG_OPTION, MEAN_LOG_OPTION, QUARANTINE_OPTION, WINDOW_AND_GRACE_OPTIONS
)


def log_at(spark: SparkSession, address: str, args: Namespace) -> Log:
    """Open the log at ``address`` with the command's :data:`LOG_OPTIONS`."""
    return open_log(spark, address, args.key_partitions, dict(args.log_option))


def build_run_config(spark: SparkSession, args: Namespace) -> Run:
    """Build the streaming run configuration from :data:`RUN_OPTIONS`."""
    return Run(Folder(spark, args.checkpoint), args.every)


def get_grace_period(args: Namespace) -> timedelta:
    """Resolve the grace period from :data:`WINDOW_AND_GRACE_OPTIONS`."""
    return default_grace(args.window) if args.grace is None else args.grace


def build_pipeline(spark: SparkSession, args: Namespace, run_config: Run) -> Chain:
    """Build the two-stage pipeline from :data:`RAW_LOG_OPTION` and :data:`PIPELINE_OPTIONS`."""
    logs = (
        log_at(spark, address, args)
        for address in (args.raw_log, args.city_log, args.mean_log)
    )
    quarantine = Journal(Folder(spark, args.quarantine), REJECT_SCHEMA)
    return Chain(*logs, quarantine, run_config, args.window, get_grace_period(args))


def print_or_write(df: DataFrame, args: Namespace) -> None:
    """Print ``df`` or write it to Parquet, depending on :data:`OUTPUT_OPTIONS`."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def print_json_lines(df: DataFrame, *sort_cols: str) -> None:
    """Print all rows as JSON Lines, fetching one partition at a time to the driver."""
    for (line,) in (
        df.sort(*sort_cols).selectExpr("to_json(struct(*))").toLocalIterator()
    ):
        print(line, flush=True)
