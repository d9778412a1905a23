"""Audit and repair the join keys between cases and the population and capacity dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from casepipe.dimensions import population_by_department
from casepipe.functions.codes import department_code, municipality_code
from casepipe.functions.measures import sum_columns
from casepipe.functions.text import name_key
from casepipe.operators.lookup import broadcast_if_small
from casepipe.operators.near_match import find_fuzzy_matches
from casepipe.sources.workspace import materialize


def audit_join_keys(
    cases: DataFrame, population: DataFrame, capacity: DataFrame
) -> DataFrame:
    """Count rows per key on each side of both joins, and label each key matched, missing, unused, repeated or null."""

    def count_by_key(
        df: DataFrame, dimension: str, key_column: str, count_column: str
    ) -> DataFrame:
        join_key = name_key(key_column) if dimension == "capacity" else col(key_column)
        counts = df.groupBy(key_column).agg(count("*").alias(count_column))
        return counts.select(
            lit(dimension).alias("dimension"), join_key.alias("join_key"), count_column
        )

    case_keys = count_by_key(cases, "population", "departamento", "case_rows").union(
        count_by_key(cases, "capacity", "ciudad_municipio_nom", "case_rows")
    )
    dimension_keys = count_by_key(
        population, "population", "codigo_departamento", "dimension_rows"
    ).union(count_by_key(capacity, "capacity", "municipio", "dimension_rows"))
    status = (
        when(isnull("join_key"), "null_key")
        .when(col("dimension_rows") > 1, "repeated")
        .when(col("dimension_rows") == 0, "missing")
        .when(col("case_rows") == 0, "unused")
        .otherwise("matched")
    )
    return (
        case_keys.unionByName(dimension_keys, allowMissingColumns=True)
        .groupBy("dimension", "join_key")
        .agg(*sum_columns("case_rows", "dimension_rows"))
        .withColumn("status", status)
    )


def repair_territory_codes(cases: DataFrame, population: DataFrame) -> DataFrame:
    """Restore leading zeros in each case's territory codes and join population on the repaired department code."""
    department = col("codigo_divipola_departamento")
    municipality = col("codigo_divipola_municipio")
    repaired = cases.withColumns(
        {
            "codigo_divipola_departamento": department_code(),
            "codigo_divipola_municipio": municipality_code(),
        }
    )
    is_unchanged = department.eqNullSafe(col("departamento")) & municipality.eqNullSafe(
        col("ciudad_municipio")
    )
    return (
        repaired.select(
            "id_de_caso", department, municipality, (~is_unchanged).alias("changed")
        )
        .join(
            broadcast_if_small(population_by_department(population)),
            department == col("departamento"),
            "left",
        )
        .drop("departamento")
    )


def find_closest_capacity_names(
    cases: DataFrame, capacity: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unmatched municipality name with the closest capacity row within `max_edits` edits, if any."""
    has_key = col("name_key") != ""
    keyed_capacity = capacity.withColumn("name_key", name_key("municipio")).filter(
        has_key
    )
    name_counts = cases.groupBy("ciudad_municipio_nom").agg(
        count("*").alias("case_rows")
    )
    case_keys = name_counts.groupBy(
        name_key("ciudad_municipio_nom").alias("name_key")
    ).agg(*sum_columns("case_rows"))
    unmatched = (
        materialize(case_keys)
        .filter(has_key)
        .join(keyed_capacity, "name_key", "left_anti")
    )
    candidates = keyed_capacity.withColumnRenamed("name_key", "candidate")
    best_matches = (
        find_fuzzy_matches(
            unmatched,
            "name_key",
            candidates.select("candidate").distinct(),
            "candidate",
            max_edits,
        )
        .join(candidates, "candidate")
        .groupBy("name_key")
        .agg(F.min(struct("distance", "id_municipio", "municipio")).alias("closest"))
    )
    return unmatched.join(best_matches, "name_key", "left").select(
        "name_key",
        "case_rows",
        "closest.id_municipio",
        "closest.municipio",
        "closest.distance",
    )
