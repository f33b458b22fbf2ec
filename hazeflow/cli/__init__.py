"""Command-line interface with one subcommand per job."""

import signal
import sys
from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getdoc

from hazeflow.cli import audits, batch, collect, inspection, streams
from hazeflow.cli.options import setting
from hazeflow.session import build_session

COMMANDS = tuple(
    command
    for module in (collect, streams, batch, inspection, audits)
    for command in module.COMMANDS
)


def build_parser() -> ArgumentParser:
    """Build the argument parser, using each command's docstring as its help text."""
    parser = ArgumentParser(
        "hazeflow", description="Collect and analyse an air-quality feed."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(
        title="commands", required=True, metavar="COMMAND"
    )
    for command in COMMANDS:
        description = getdoc(command.run)
        subparser = subparsers.add_parser(
            command.name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=command.run)
        for add_option in command.options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    args = build_parser().parse_args(argv)
    spark = build_session(args.master, dict(args.conf))
    # Handle SIGTERM like Ctrl-C so that running streams shut down gracefully.
    signal.signal(signal.SIGTERM, signal.default_int_handler)
    try:
        args.run(spark, args)
    except KeyboardInterrupt:
        sys.exit("stopped")
