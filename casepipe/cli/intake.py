"""CLI commands that ingest data into the raw zone."""

import json
from argparse import ArgumentParser, Namespace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from casepipe.cli.command import Command
from casepipe.plans.export import export_relational_table
from casepipe.plans.landing import land_cases, landed_cases
from casepipe.plans.vetting import MAX_LOST_SHARE, DownloadStore
from casepipe.revisions.derivation import append_revisions
from casepipe.sources.downloads import CsvDownloads
from casepipe.sources.jdbc import JdbcTable
from casepipe.sources.paged import IncompleteDownloadError, PagedSource, download


def _add_download_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "url", help="address of one page, with the placeholders {offset} and {limit}"
    )
    parser.add_argument("downloads_dir")
    parser.add_argument("--page-rows", type=int, default=PagedSource.page_rows)
    parser.add_argument("--connections", type=int, default=PagedSource.connections)
    parser.add_argument(
        "--timeout",
        type=int,
        default=PagedSource.timeout_seconds,
        help="seconds of silence to allow",
    )


def _download(spark: SparkSession, args: Namespace) -> None:
    download(
        spark,
        PagedSource(args.url, args.page_rows, args.connections, args.timeout),
        args.downloads_dir,
    )


def _add_landing_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("downloads", help="a CSV file or a folder of them")
    parser.add_argument("landing_dir")


def _land(spark: SparkSession, args: Namespace) -> None:
    downloads = CsvDownloads(spark, args.downloads)
    land_cases(downloads.records(), args.landing_dir, downloads.headers())


def _add_export_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("table")
    parser.add_argument("export_dir")
    parser.add_argument(
        "--connection",
        type=Path,
        required=True,
        help="JSON file with the url and other JDBC options",
    )
    parser.add_argument(
        "--key", help="integer column by which to read the table in parallel"
    )
    parser.add_argument("--connections", type=int, default=JdbcTable.connections)


def _export(spark: SparkSession, args: Namespace) -> None:
    options = json.loads(args.connection.read_text(encoding="utf-8"))
    table = JdbcTable(
        options.pop("url"), args.table, args.key, args.connections, options
    )
    export_relational_table(spark, table, args.export_dir)


def _add_derive_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("earlier", help="folder written by land-files")
    parser.add_argument("later", help="the same for the next download")
    parser.add_argument("revisions_dir", help="Parquet table of revisions to add to")
    parser.add_argument(
        "--published-on",
        type=date.fromisoformat,
        required=True,
        help="day of the later download",
    )


def _derive_revisions(spark: SparkSession, args: Namespace) -> None:
    old_snapshot = landed_cases(spark, args.earlier)
    new_snapshot = landed_cases(spark, args.later)
    append_revisions(old_snapshot, new_snapshot, args.published_on, args.revisions_dir)


def _add_validation_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("landing", help="folder written by land-files")
    parser.add_argument(
        "store_dir", help="where the current download and the quarantine are kept"
    )
    parser.add_argument("--most-lost-share", type=float, default=MAX_LOST_SHARE)


def _validate_download(spark: SparkSession, args: Namespace) -> None:
    store = DownloadStore(spark, args.store_dir)
    if not store.offer(
        landed_cases(spark, args.landing), args.most_lost_share
    ).is_accepted:
        raise IncompleteDownloadError(
            f"the download has lost values; see {store.quarantine_dir}/failed_checks"
        )


COMMANDS = (
    Command(
        "download",
        "Download the cases from a web service, page by page.",
        _add_download_arguments,
        _download,
    ),
    Command(
        "land-files",
        "Land downloaded case files, quarantining unreadable records.",
        _add_landing_arguments,
        _land,
    ),
    Command(
        "vet-download",
        "Store a landed download unless it has lost cases or values.",
        _add_validation_arguments,
        _validate_download,
    ),
    Command(
        "export-table",
        "Export a relational table as CSV.",
        _add_export_arguments,
        _export,
    ),
    Command(
        "derive-revisions",
        "Record what changed between two downloads.",
        _add_derive_arguments,
        _derive_revisions,
    ),
)
