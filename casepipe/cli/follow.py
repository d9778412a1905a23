"""CLI command that runs a streaming job on files arriving in its input directories."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from casepipe import schemas
from casepipe.cli.command import Command
from casepipe.sources.csv_files import read_csv, stream_csv
from casepipe.streaming.base import read_inbox
from casepipe.streaming.refined import RefinedReports
from casepipe.streaming.revisions import CurrentCases, DeathNotices, RevisionIntake
from casepipe.streaming.totals import (
    DailyDepartmentCounts,
    MunicipalityRanking,
    OutbreakAlerts,
    SlidingIncidence,
    TransmissionEpisodes,
)
from casepipe.streaming.trusted import TrustedAppender

_READERS = {"parquet": read_inbox, "csv": stream_csv}
_INBOX_NAMES = {schemas.CASES: "cases", schemas.CASE_REVISIONS: "revisions"}
_DIMENSIONS = {"population": schemas.POPULATION, "capacity": schemas.CAPACITY}

# Job name -> (job class, required dimension tables).
_JOBS = {
    "trusted": (TrustedAppender, ["population", "capacity"]),
    "reports": (RefinedReports, ["capacity"]),
    "daily-counts": (DailyDepartmentCounts, []),
    "incidence": (SlidingIncidence, ["population"]),
    "ranking": (MunicipalityRanking, []),
    "episodes": (TransmissionEpisodes, []),
    "alerts": (OutbreakAlerts, []),
    "intake": (RevisionIntake, []),
    "current-cases": (CurrentCases, []),
    "death-notices": (DeathNotices, []),
}


def _add_arguments(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (job_class, dimensions) in _JOBS.items():
        summary = job_class.__doc__.splitlines()[0]
        job_parser = subparsers.add_parser(name, help=summary, description=summary)
        job_parser.add_argument(
            "folder", help="where the job keeps its tables and its checkpoint"
        )
        for schema in job_class.inputs:
            job_parser.add_argument(
                f"--{_INBOX_NAMES[schema]}",
                required=True,
                help="folder in which the files arrive",
            )
        for dimension in dimensions:
            job_parser.add_argument(
                f"--{dimension}", required=True, help=f"{dimension} CSV"
            )
        job_parser.add_argument(
            "--format",
            choices=_READERS,
            default="parquet",
            help="of the arriving files",
        )
        job_parser.add_argument(
            "--every",
            help="keep running at an interval such as '10 minutes'; else stop when caught up",
        )
        job_parser.add_argument(
            "--batch-bytes",
            type=int,
            help="take in about this much of each folder per batch",
        )


def _run_streaming_job(spark: SparkSession, args: Namespace) -> None:
    job_class, dimensions = _JOBS[args.job]
    dimension_dfs = {
        name: read_csv(spark, getattr(args, name), _DIMENSIONS[name])
        for name in dimensions
    }
    job = job_class(spark, args.folder, **dimension_dfs)
    options = {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}
    read_stream = _READERS[args.format]
    streams = [
        read_stream(spark, getattr(args, _INBOX_NAMES[schema]), schema, **options)
        for schema in job.inputs
    ]
    if args.every:
        job.start(*streams, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(*streams)


COMMAND = Command(
    "follow",
    "Keep a table current as case or revision files arrive.",
    _add_arguments,
    _run_streaming_job,
)
