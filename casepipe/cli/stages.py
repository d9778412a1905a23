"""CLI commands that build and maintain the trusted table and publish the reports."""

from argparse import ArgumentParser, Namespace
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from casepipe import schemas
from casepipe.cli.command import Command
from casepipe.functions.csv_text import parse_any_timestamp, timestamps_written_as
from casepipe.functions.dates import utc_midnight
from casepipe.plans.landing import landed_cases
from casepipe.plans.loading import parse_downloads, sifted
from casepipe.plans.reconciliation import Reconciliation
from casepipe.plans.refined import publish_reports
from casepipe.plans.resumable import ROWS_PER_STEP, write_resumably
from casepipe.plans.trusted import (
    PopulationJoin,
    build_trusted,
    log_counts,
    open_trusted,
    read_trusted,
    trusted_rows,
)
from casepipe.plans.upkeep import ROWS_PER_FILE, compact, reload_changed_days
from casepipe.reports.tallies import StatusLabels
from casepipe.revisions.winners import get_latest_revisions
from casepipe.sources.csv_files import conform, read_csv, read_csv_inferred
from casepipe.sources.day_table import DayTable, collect_partition_days


def _add_enrichment_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("trusted_dir")
    parser.add_argument("--population", required=True, help="population CSV")
    parser.add_argument("--capacity", help="capacity CSV; the reports need it")
    parser.add_argument(
        "--repair-codes", action="store_true", help="let the department code 5 match 05"
    )
    parser.add_argument(
        "--refuse-repeats",
        action="store_true",
        help="fail if the population repeats a code",
    )
    parser.add_argument(
        "--infer-schema",
        action="store_true",
        help="guess the CSV types, which can turn 05 into 5",
    )


def _read_input(
    spark: SparkSession, args: Namespace, path: str, schema: StructType, **options
) -> DataFrame:
    if args.infer_schema:
        return conform(read_csv_inferred(spark, path, **options), schema)
    return read_csv(spark, path, schema, **options)


def _load_enrichment_inputs(spark: SparkSession, args: Namespace) -> dict:
    """Return the dimension tables and join settings as keyword arguments for `trusted_rows`."""
    return {
        "population": _read_input(spark, args, args.population, schemas.POPULATION),
        "capacity": (
            _read_input(spark, args, args.capacity, schemas.CAPACITY)
            if args.capacity
            else None
        ),
        "join": PopulationJoin(args.repair_codes, args.refuse_repeats),
    }


def _add_build_arguments(parser: ArgumentParser) -> None:
    _add_enrichment_arguments(parser)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--cases", help="case CSV")
    source.add_argument("--landing", help="folder written by land-files")
    parser.add_argument(
        "--timestamp-format",
        help="for case CSV without ISO dates, such as 'd/M/yyyy H:mm:ss'",
    )
    parser.add_argument(
        "--quarantine",
        help="folder for unreadable records of --cases; default: beside the table",
    )
    parser.add_argument(
        "--rows-per-step",
        type=int,
        default=ROWS_PER_STEP,
        help="how often --build-id keeps progress",
    )
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--build-id",
        help="keep progress under this name, and resume an earlier attempt that had it",
    )
    mode.add_argument(
        "--keep-other-days",
        action="store_true",
        help="replace only the days that the cases fall on",
    )
    mode.add_argument(
        "--changed-days",
        action="store_true",
        help="replace only the days that differ from the cases",
    )
    mode.add_argument(
        "--verify",
        action="store_true",
        help="leave the table alone, and fail if any day differs",
    )


@contextmanager
def _open_cases(spark: SparkSession, args: Namespace) -> Iterator[DataFrame]:
    if args.landing:
        yield landed_cases(spark, args.landing)
    elif args.infer_schema:
        options = (
            {"timestampFormat": args.timestamp_format} if args.timestamp_format else {}
        )
        yield _read_input(spark, args, args.cases, schemas.CASES, **options)
    else:
        parse_timestamp = (
            timestamps_written_as(args.timestamp_format)
            if args.timestamp_format
            else parse_any_timestamp
        )
        quarantine_dir = args.quarantine or f"{args.trusted_dir.rstrip('/')}_quarantine"
        with sifted(
            parse_downloads(spark, args.cases, parse_timestamp), quarantine_dir
        ) as records:
            if records.rejected and not records.accepted:
                raise ValueError(
                    f"no record of {args.cases} is a case; the reasons are in {quarantine_dir}"
                )
            yield records.cases


def _build_trusted_table(spark: SparkSession, args: Namespace) -> None:
    enrichment = _load_enrichment_inputs(spark, args)
    with _open_cases(spark, args) as cases:
        if args.build_id or args.keep_other_days or args.changed_days or args.verify:
            trusted_df = trusted_rows(cases, **enrichment)
            _update_trusted_table(spark, args, trusted_df)
            log_counts(
                trusted_df.count(),
                len(trusted_df.columns),
                cases.count(),
                enrichment["population"].count(),
            )
        else:
            build_trusted(cases, trusted_dir=args.trusted_dir, **enrichment)


def _update_trusted_table(spark: SparkSession, args: Namespace, df: DataFrame) -> None:
    if args.build_id:
        write_resumably(
            df,
            DayTable(spark, args.trusted_dir, df.schema),
            args.build_id,
            args.rows_per_step,
        )
        return
    table = open_trusted(spark, args.trusted_dir)
    if args.verify:
        Reconciliation(table, df).verify()
        return
    table.recover()
    if args.keep_other_days:
        table.replace_days(collect_partition_days(df), df)
    else:
        Reconciliation(table, df).repair()


def _add_revision_arguments(parser: ArgumentParser) -> None:
    _add_enrichment_arguments(parser)
    parser.add_argument(
        "--revisions", required=True, help="Parquet table of all revisions so far"
    )
    parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="those received before this day are already applied",
    )


def _apply_revisions(spark: SparkSession, args: Namespace) -> None:
    latest_revisions = get_latest_revisions(
        spark.read.schema(schemas.CASE_REVISIONS).parquet(args.revisions)
    )
    if args.since:
        latest_revisions = latest_revisions.filter(
            col("received_at") >= utc_midnight(args.since)
        )
    to_trusted_rows = partial(trusted_rows, **_load_enrichment_inputs(spark, args))
    reload_changed_days(
        open_trusted(spark, args.trusted_dir), latest_revisions, to_trusted_rows
    )


def _add_compaction_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("trusted_dir")
    parser.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)


def _compact(spark: SparkSession, args: Namespace) -> None:
    compact(open_trusted(spark, args.trusted_dir), args.rows_per_file)


def _add_publish_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("trusted_dir")
    parser.add_argument("refined_dir")
    parser.add_argument(
        "--lenient",
        action="store_true",
        help="ignore case and outer spaces in statuses",
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    publish_reports(
        read_trusted(spark, args.trusted_dir),
        args.refined_dir,
        StatusLabels(lenient=args.lenient),
    )


COMMANDS = (
    Command(
        "build-trusted",
        "Replace the trusted table.",
        _add_build_arguments,
        _build_trusted_table,
    ),
    Command(
        "apply-revisions",
        "Rewrite the days that revisions change.",
        _add_revision_arguments,
        _apply_revisions,
    ),
    Command(
        "compact",
        "Merge the small files of the trusted table.",
        _add_compaction_arguments,
        _compact,
    ),
    Command(
        "publish-reports",
        "Replace the eight reports from the trusted table.",
        _add_publish_arguments,
        _publish,
    ),
)
