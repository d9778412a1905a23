"""CLI command that runs any job in the catalog, exposing the job's parameters as options."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import SparkSession

from casepipe.catalog import JOBS
from casepipe.cli.command import Command
from casepipe.sources.workspace import write_table

# Looked up by a parameter's annotation, then by the type of its default. Other types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    int: {"type": int},
    float: {"type": float},
    tuple: {"type": float, "nargs": "+"},
}


def _get_job_options(job: Callable) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession and data directory."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _add_arguments(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        job_parser = subparsers.add_parser(name, help=summary, description=summary)
        job_parser.add_argument("data_dir", help="folder of the input tables")
        job_parser.add_argument(
            "--result-dir",
            help="write the result here as Parquet instead of showing its first rows",
        )
        for option in _get_job_options(job).values():
            flag = f"--{option.name.replace('_', '-')}"
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
                option.annotation
            ) or _ARGPARSE_KWARGS_BY_TYPE.get(type(option.default), {})
            job_parser.add_argument(
                flag, default=option.default, help="default: %(default)s", **kwargs
            )


def _run(spark: SparkSession, args: Namespace) -> None:
    job = JOBS[args.job]
    result = job(
        spark,
        args.data_dir,
        **{name: getattr(args, name) for name in _get_job_options(job)},
    )
    if args.result_dir:
        write_table(result, args.result_dir)
    else:
        result.show(truncate=False)


COMMAND = Command(
    "run", "Run one job on a folder of input tables.", _add_arguments, _run
)
