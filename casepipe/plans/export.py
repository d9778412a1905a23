"""Export a table, usually from a relational database, to the raw zone."""

import logging

from pyspark.sql import DataFrame, SparkSession

from casepipe.sources.csv_files import read_csv, write_csv
from casepipe.sources.jdbc import JdbcTable

log = logging.getLogger(__name__)


def export_rows(df: DataFrame, export_dir: str) -> DataFrame:
    """Overwrite `export_dir` with `df` as CSV with a header row, then read the export back and return it."""
    row_count = write_csv(df, export_dir)
    log.info("exported %d rows to %s", row_count, export_dir)
    return read_csv(df.sparkSession, export_dir, df.schema)


def export_relational_table(
    spark: SparkSession, table: JdbcTable, export_dir: str
) -> DataFrame:
    """Export a full relational table. Executors read the rows over JDBC and write them directly to the files."""
    return export_rows(table.read(spark), export_dir)
