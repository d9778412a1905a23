"""Jobs that move the input tables through the data lake zones. Each zone is a directory under `output_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from casepipe import schemas
from casepipe.functions.cases import case_count, death_count
from casepipe.functions.dates import utc_midnight
from casepipe.plans.landing import land_cases
from casepipe.plans.reconciliation import Reconciliation
from casepipe.plans.refined import overview, publish_reports
from casepipe.plans.trusted import attach_capacity, trusted_layout, trusted_rows
from casepipe.plans.upkeep import reload_changed_days, join_daily_counts
from casepipe.plans.vetting import MAX_LOST_SHARE, DownloadStore, publication_month
from casepipe.plans.zones import Zones
from casepipe.revisions.winners import apply_revisions, get_latest_revisions
from casepipe.sources.day_table import (
    DAY_PARTITION_COLUMNS,
    DayTable,
    in_day_partitions,
)
from casepipe.sources.tables import (
    CAPACITY,
    CASES,
    CSV_RECORDS,
    LATER_CASES,
    POPULATION,
    REVISIONS,
)
from casepipe.sources.workspace import materialize, resolve_output_folder, write_table


def _get_zones(spark: SparkSession, output_dir: str | None) -> Zones:
    return Zones.under(resolve_output_folder(spark, output_dir))


def _write_by_day(cases: DataFrame, zones: Zones) -> DayTable:
    table = DayTable(cases.sparkSession, zones.trusted, schemas.TRUSTED_CASES)
    table.overwrite(trusted_layout(cases))
    return table


def land_cases_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the downloaded case files as typed rows and quarantine records that cannot be parsed."""
    records = CSV_RECORDS.read_on_all_cores(spark, data_dir)
    return land_cases(records, f"{_get_zones(spark, output_dir).raw}/downloads").cases


def csv_landing_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land cases and population as CSV and report where schema inference would change a column's type."""
    zones = _get_zones(spark, output_dir)
    zones.land(
        cases=CASES.read_on_all_cores(spark, data_dir),
        population=POPULATION.read(spark, data_dir),
    )
    return zones.describe_raw(spark, "cases").union(
        zones.describe_raw(spark, "population")
    )


def trusted_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each case with its department's population and its publication date, without writing any output."""
    return trusted_rows(CASES.read(spark, data_dir), POPULATION.read(spark, data_dir))


def capacity_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each case with its municipality's hospital and ICU bed counts."""
    enriched = attach_capacity(
        trusted_layout(CASES.read(spark, data_dir)), CAPACITY.read(spark, data_dir)
    )
    return enriched.select(
        "id_de_caso", "municipio_nom", "fecha_reporte", "camas", "camas_uci"
    )


def build_trusted_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land cases and population as CSV, build the trusted table from them, and return its rows."""
    zones = _get_zones(spark, output_dir)
    zones.land(
        cases=CASES.read_on_all_cores(spark, data_dir),
        population=POPULATION.read(spark, data_dir),
    )
    return zones.raw_to_trusted(spark, with_capacity=False).table.read()


def publish_refined_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cases enriched with bed capacity, publish all eight reports, and return one row per report."""
    zones = _get_zones(spark, output_dir)
    enriched = attach_capacity(
        trusted_layout(CASES.read(spark, data_dir)), CAPACITY.read(spark, data_dir)
    )
    return overview(
        publish_reports(write_table(enriched, zones.trusted), zones.refined).reports
    )


def run_raw_to_refined(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raw_dir: str | None = None,
    trusted_dir: str | None = None,
    refined_dir: str | None = None,
) -> DataFrame:
    """Run landing, the trusted build and the eight reports, and return the row counts for each zone.

    Zones without an explicit directory default to a subdirectory of `output_dir`.
    """
    defaults = _get_zones(spark, output_dir)
    zones = Zones(
        raw_dir or defaults.raw,
        trusted_dir or defaults.trusted,
        refined_dir or defaults.refined,
    )
    cases = CASES.read_on_all_cores(spark, data_dir)
    return zones.run(
        cases, POPULATION.read(spark, data_dir), CAPACITY.read(spark, data_dir)
    )


def read_trusted_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = date(2020, 12, 15),
    last: date = date(2021, 1, 14),
) -> DataFrame:
    """Write the cases partitioned by day, then count cases and deaths in a date range using partition pruning."""
    table = _write_by_day(CASES.read(spark, data_dir), _get_zones(spark, output_dir))
    return (
        table.read_period(first, last)
        .groupBy(*DAY_PARTITION_COLUMNS, "departamento_nom")
        .agg(case_count(), death_count())
    )


def reload_changed_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = date(2021, 4, 15),
) -> DataFrame:
    """Write the cases as known before `since`, then rewrite only the partitions changed by later revisions."""
    revisions = REVISIONS.read(spark, data_dir)
    is_new = col("received_at") >= utc_midnight(since)
    snapshot = apply_revisions(CASES.read(spark, data_dir), revisions.filter(~is_new))
    table = _write_by_day(snapshot, _get_zones(spark, output_dir))
    counts_before = materialize(
        table.read().groupBy(*DAY_PARTITION_COLUMNS).agg(case_count("rows_before"))
    )
    changed_days = reload_changed_days(
        table, get_latest_revisions(revisions).filter(is_new), trusted_layout
    )
    counts_after = (
        table.read()
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(case_count("rows_after"), death_count())
    )
    return join_daily_counts(counts_before, counts_after).withColumn(
        "changed", in_day_partitions(changed_days).eqNullSafe(True)
    )


def reconcile_trusted_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cases, reconcile the table with the next full download, and rewrite only the stale partitions."""
    table = _write_by_day(CASES.read(spark, data_dir), _get_zones(spark, output_dir))
    reconciliation = Reconciliation(
        table, trusted_layout(LATER_CASES.read(spark, data_dir))
    )
    differences = reconciliation.differences()
    reconciliation.repair()
    return join_daily_counts(
        differences,
        table.read().groupBy(*DAY_PARTITION_COLUMNS).agg(case_count("repaired_rows")),
    )


def validate_new_download(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    most_lost_share: float = MAX_LOST_SHARE,
) -> DataFrame:
    """Replace the stored download with the next one unless any column exceeds the loss threshold in any month."""
    store = DownloadStore(spark, f"{_get_zones(spark, output_dir).raw}/vetted")
    store.store(CASES.read(spark, data_dir))
    checks = store.offer(LATER_CASES.read(spark, data_dir), most_lost_share).checks
    stored_counts = store.read().groupBy(publication_month().alias("month")).count()
    joined = checks.join(
        stored_counts, col("anio_mes").eqNullSafe(col("month")), "left"
    )
    return joined.select(*checks.columns, zeroifnull("count").alias("rows_stored"))
