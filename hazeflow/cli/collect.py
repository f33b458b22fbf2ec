"""Commands that ingest feed data into the raw log."""

import os
from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hazeflow.cli.options import (
    PIPELINE_OPTIONS,
    CHECKPOINT_OPTION,
    LOG_OPTIONS,
    RAW_LOG_OPTION,
    all_of,
    build_pipeline,
    command,
    duration,
    folder_option,
    log_at,
    one_of,
    option,
)
from hazeflow.jobs.collect import Collector
from hazeflow.sources.feed import FeedConfig
from hazeflow.sources.files import Folder
from hazeflow.sources.tables import STATION_SCHEMA, read_parquet
from hazeflow.streaming import polling
from hazeflow.streaming.runs import Run

# Read the token from the environment because command-line arguments are visible to other users.
TOKEN_ENV_VAR = "HAZEFLOW_FEED_TOKEN"

_COLLECTOR_OPTIONS = all_of(
    one_of(
        folder_option(
            "--stations", "Parquet table with the column station", required=False
        ),
        option(
            "--station",
            "a station to poll; may be repeated",
            action="append",
            metavar="NAME",
        ),
    ),
    option(
        "--address",
        "feed address with {station} and {token} placeholders",
        required=True,
    ),
    option(
        "--token-variable",
        "environment variable that holds the token (default: %(default)s)",
        default=TOKEN_ENV_VAR,
        metavar="NAME",
    ),
    option(
        "--timeout",
        "limit per request (default: %(default)s)",
        type=duration,
        default="10s",
    ),
    option(
        "--tasks",
        "tasks that fetch at once (default: one per core)",
        type=int,
        metavar="N",
    ),
    folder_option("--responses", "where every poll is saved with its answer or error"),
    RAW_LOG_OPTION,
    LOG_OPTIONS,
)
_POLLING_OPTIONS = all_of(
    CHECKPOINT_OPTION,
    option(
        "--pause",
        "time between polls (default: 180s)",
        type=duration,
        default=polling.POLL_INTERVAL,
    ),
    option(
        "--max-rounds",
        "stop after so many polls per station in all",
        type=int,
        metavar="N",
    ),
)


@command(_COLLECTOR_OPTIONS)
def collect(spark: SparkSession, args: Namespace) -> None:
    """Poll every station once and publish the responses to the raw log."""
    collector = _collector(spark, args)
    poll_round = collector.collect_round()
    collector.outcomes().filter(F.col("poll_round") == poll_round).groupBy(
        "outcome"
    ).count().show()


@command(_COLLECTOR_OPTIONS, _POLLING_OPTIONS)
def poll(spark: SparkSession, args: Namespace) -> None:
    """Poll every station periodically and stream the responses into the raw log."""
    checkpoint_dir = Folder(spark, args.checkpoint)
    polling.poll(_collector(spark, args), checkpoint_dir, args.pause, args.max_rounds)


@command(_COLLECTOR_OPTIONS, _POLLING_OPTIONS, PIPELINE_OPTIONS)
def feed_to_means(spark: SparkSession, args: Namespace) -> None:
    """Poll periodically and run each round of responses through both pipeline stages."""
    pipeline = build_pipeline(spark, args, Run(Folder(spark, args.checkpoint)))
    polling.run_polling_pipeline(
        _collector(spark, args), pipeline, args.pause, args.max_rounds
    )


def _collector(spark: SparkSession, args: Namespace) -> Collector:
    if args.station:
        stations = spark.createDataFrame(
            [(name,) for name in args.station], STATION_SCHEMA
        )
    else:
        stations = read_parquet(Folder(spark, args.stations), STATION_SCHEMA)
    token = os.environ.get(args.token_variable, "")
    feed_config = FeedConfig(
        args.address, token, args.timeout.total_seconds(), args.tasks
    )
    raw_log = log_at(spark, args.raw_log, args)
    return Collector(stations, feed_config, Folder(spark, args.responses), raw_log)


COMMANDS = (collect, poll, feed_to_means)
