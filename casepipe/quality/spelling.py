"""Measure how spelling variants affect reports that group by name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from casepipe.functions.cases import DIED, RECOVERED, died, has_principal_date
from casepipe.functions.codes import municipality_column
from casepipe.functions.measures import rounded_percent, total
from casepipe.functions.text import normalize_nfc, name_key
from casepipe.operators.ranking import most_frequent


def normalized_department_outcomes(cases: DataFrame) -> DataFrame:
    """Build the department report, ignoring letter case, leading and trailing spaces, and accents.

    `missed_deaths` counts the deaths that the refined reports miss by matching the status exactly. Rows are
    pre-aggregated by spelling, so only distinct spellings are normalized.
    """
    text_cols = ("departamento_nom", "estado", "recuperado")
    spelling_counts = cases.filter(has_principal_date()).groupBy(*text_cols).count()
    normalized = spelling_counts.select(
        *(name_key(normalize_nfc(name)).alias(name) for name in text_cols),
        died().alias("spelt_exactly"),
        "count"
    )
    row_count = col("count")
    is_death = col("estado") == DIED
    return (
        normalized.groupBy("departamento_nom")
        .agg(
            total(row_count).alias("casos_totales"),
            total(when(is_death, row_count)).alias("fallecidos"),
            total(when(col("recuperado") == RECOVERED, row_count)).alias("recuperados"),
            total(when(is_death & ~col("spelt_exactly"), row_count)).alias(
                "missed_deaths"
            ),
        )
        .withColumn("tasa_mortalidad", rounded_percent("fallecidos", "casos_totales"))
    )


def most_frequent_municipality_names(cases: DataFrame) -> DataFrame:
    """Return the most frequent name for each municipality code and the number of other codes sharing that name."""
    top_names = (
        cases.filter(isnotnull("ciudad_municipio") & isnotnull("ciudad_municipio_nom"))
        .groupBy(municipality_column(), "ciudad_municipio_nom")
        .count()
        .groupBy("ciudad_municipio")
        .agg(
            most_frequent("ciudad_municipio_nom", "count").alias("municipio_nom"),
            F.sum("count").alias("casos_totales"),
            count("*").alias("spellings"),
            (F.sum("count") - F.max("count")).alias("other_spelling_rows"),
        )
    )
    return top_names.withColumn(
        "namesakes", count("*").over(Window.partitionBy(name_key("municipio_nom"))) - 1
    )
