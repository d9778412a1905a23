"""Dimension tables used to enrich cases: population by department and hospital beds by municipality."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from casepipe.functions.codes import department_code
from casepipe.functions.text import name_key

log = logging.getLogger(__name__)


def population_by_department(population: DataFrame) -> DataFrame:
    """Return one row per normalized `departamento` code, with its maximum `poblacion`."""
    return (
        population.filter(isnotnull("codigo_departamento"))
        .groupBy(department_code("codigo_departamento").alias("departamento"))
        .agg(F.max("poblacion").alias("poblacion"))
    )


def beds_by_name(capacity: DataFrame) -> DataFrame:
    """Return one row per `name_key`, with the maximum bed and ICU bed counts among municipalities of that name.

    The capacity table uses a surrogate key, so the name is the only join key it shares with the cases.
    Deduplicating by name first prevents join fan-out when municipalities have the same name.
    """
    return (
        capacity.filter(isnotnull("municipio"))
        .groupBy(name_key("municipio").alias("name_key"))
        .agg(F.max("camas").alias("camas"), F.max("camas_uci").alias("camas_uci"))
    )


def with_beds(df: DataFrame, beds: DataFrame) -> DataFrame:
    """Add `camas` and `camas_uci` by left-joining the output of `beds_by_name` on the normalized `municipio_nom`."""
    return (
        df.withColumn("name_key", name_key("municipio_nom"))
        .join(beds, "name_key", "left")
        .drop("name_key")
    )


def find_duplicate_keys(dimension: DataFrame, key: Column) -> DataFrame:
    """Return the duplicate non-null values of `key`, with their row counts in `rows`."""
    key_counts = dimension.groupBy(key.alias("key")).agg(F.count("*").alias("rows"))
    return key_counts.filter(isnotnull("key") & (col("rows") > 1))


def warn_on_duplicate_keys(dimension: DataFrame, key: Column, key_label: str) -> bool:
    """Log each duplicate key and the total number of them, and return whether any were found.

    Keys are fetched one partition at a time, so they do not all have to fit in driver memory.
    """
    count = 0
    for count, row in enumerate(
        find_duplicate_keys(dimension, key)
        .sortWithinPartitions("key")
        .toLocalIterator(),
        1,
    ):
        log.warning(
            "repeated %s, no. %d: %r (%d rows)", key_label, count, row.key, row.rows
        )
    if count:
        log.warning("%d %s are repeated", count, key_label)
    return count > 0
