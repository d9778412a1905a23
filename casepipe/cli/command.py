"""Definition of a CLI subcommand."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Command:
    """A subcommand's name, help text, argument setup and handler."""

    name: str
    summary: str
    add_arguments: Callable[[ArgumentParser], None]
    action: Callable[[SparkSession, Namespace], None]
