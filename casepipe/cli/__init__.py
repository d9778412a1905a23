"""Command-line interface. Exits with a non-zero status on any failure."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from casepipe.cli import follow, intake, run, stages
from casepipe.session import build_session

log = logging.getLogger(__name__)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="casepipe", description="Case surveillance on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*intake.COMMANDS, *stages.COMMANDS, follow.COMMAND, run.COMMAND):
        command_parser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        command_parser.set_defaults(action=command.action)
        command.add_arguments(command_parser)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a SparkSession if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("casepipe").setLevel(logging.INFO)
    try:
        args.action(spark or build_session(), args)
    except Exception:
        log.exception("the command failed")
        return 1
    return 0
