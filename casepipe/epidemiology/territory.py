"""Geographic aggregations of cases by territory and country of origin."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    col,
    collect_set,
    count_distinct,
    desc,
    desc_nulls_last,
    get,
    grouping_id,
    isnotnull,
    lag,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from casepipe.dimensions import population_by_department
from casepipe.functions.cases import (
    OUTCOMES,
    case_count,
    filter_dated_cases,
    death_count,
    recovery_count,
)
from casepipe.functions.codes import department_column, municipality_column
from casepipe.functions.dates import month_label, month_start
from casepipe.functions.measures import rate, total, sum_columns
from casepipe.functions.text import normalize_category
from casepipe.operators.ranking import most_frequent

INHABITANTS_PER_RATE = 100_000

# Value of `fuente_tipo_contagio` (infection source) for cases acquired abroad.
IMPORTED = "IMPORTADO"


def incidence_ranking(cases: DataFrame, population: DataFrame) -> DataFrame:
    """Compute cases and deaths per 100,000 inhabitants for every department in either table, ranked by case rate."""
    counts = (
        filter_dated_cases(cases)
        .filter(isnotnull("departamento"))
        .groupBy(department_column())
        .agg(case_count(), death_count())
    )
    rates = (
        population_by_department(population)
        .join(counts, "departamento", "full")
        .fillna(0, ["casos_totales", "fallecidos"])
        .withColumns(
            {
                "cases_per_100k": rate(
                    "casos_totales", "poblacion", INHABITANTS_PER_RATE
                ),
                "deaths_per_100k": rate(
                    "fallecidos", "poblacion", INHABITANTS_PER_RATE
                ),
            }
        )
    )
    rank = F.rank().over(Window.orderBy(desc_nulls_last("cases_per_100k")))
    return rates.withColumn("incidence_rank", when(isnotnull("cases_per_100k"), rank))


def territory_totals(cases: DataFrame) -> DataFrame:
    """Roll up counts at the country, department and municipality levels, including exact distinct case counts.

    A case ID can appear in several locations, so distinct counts are not additive. A single shuffle collects each
    ID's locations, and flagging the first one overall and per department makes those counts additive. The other
    counts do not depend on the case ID and are partially aggregated before the shuffle.
    """
    dated_cases = filter_dated_cases(cases)
    location_cols = [department_column(), municipality_column()]
    case_locations = dated_cases.groupBy("id_de_caso").agg(
        sort_array(collect_set(struct(*location_cols))).alias("places")
    )
    is_first = col("number") == 0
    same_department = get("places", col("number") - 1)["departamento"].eqNullSafe(
        col("place.departamento")
    )
    distinct_flags = {
        "country": is_first,
        "department": is_first | ~same_department,
        "municipality": lit(True),
    }
    flagged_locations = case_locations.select(
        "places", posexplode("places").alias("number", "place")
    ).select(
        "place.*",
        *(flag.cast("int").alias(level) for level, flag in distinct_flags.items()),
    )
    municipality_counts = (
        dated_cases.groupBy(*location_cols)
        .agg(case_count(), death_count(), recovery_count())
        .unionByName(flagged_locations, allowMissingColumns=True)
        .groupBy("departamento", "ciudad_municipio")
        .agg(*sum_columns(*OUTCOMES, *distinct_flags))
    )

    def select_by_level(*exprs_finest_first: Column) -> Column:
        return get(array(*exprs_finest_first), bit_count(grouping_id()))

    levels = list(reversed(distinct_flags))
    rolled_up = municipality_counts.rollup("departamento", "ciudad_municipio").agg(
        select_by_level(*map(lit, levels)).alias("level"),
        *sum_columns(*OUTCOMES),
        select_by_level(*map(total, levels)).alias("distinct_cases"),
    )
    default_country_row = cases.sparkSession.range(1).select(
        lit("country").alias("level")
    )
    return (
        rolled_up.unionByName(default_country_row, allowMissingColumns=True)
        .groupBy("level", "departamento", "ciudad_municipio")
        .agg(*sum_columns(*OUTCOMES, "distinct_cases"))
    )


def top_municipalities_by_month(cases: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` municipalities by case count per department and month, with their previous month's rank."""
    monthly_counts = (
        filter_dated_cases(cases)
        .dropna(subset=["departamento", "ciudad_municipio"])
        .groupBy(
            month_start("fecha").alias("month"),
            department_column(),
            municipality_column(),
        )
        .agg(case_count())
    )
    month_window = Window.partitionBy("departamento", "month")
    ranked = monthly_counts.withColumns(
        {
            "place": row_number().over(
                month_window.orderBy(desc("casos_totales"), "ciudad_municipio")
            ),
            "share": col("casos_totales") / F.sum("casos_totales").over(month_window),
        }
    )
    municipality_window = Window.partitionBy(
        "departamento", "ciudad_municipio"
    ).orderBy("month")
    is_consecutive = lag("month").over(municipality_window) == add_months("month", -1)
    return ranked.select(
        month_label("month").alias("anio_mes"),
        "departamento",
        "place",
        "ciudad_municipio",
        "casos_totales",
        "share",
        when(is_consecutive, lag("place").over(municipality_window)).alias(
            "previous_place"
        ),
    ).filter(col("place") <= top_n)


def importations(cases: DataFrame) -> DataFrame:
    """Summarize imported cases by country visited: case count, date range and number of departments affected."""
    imported_counts = (
        filter_dated_cases(cases)
        .filter(normalize_category("fuente_tipo_contagio") == IMPORTED)
        .groupBy("pais_viajo_1_cod", "pais_viajo_1_nom", department_column())
        .agg(
            case_count(),
            F.min("fecha").alias("first_date"),
            F.max("fecha").alias("last_date"),
        )
    )
    country_name_window = Window.partitionBy("pais_viajo_1_cod", "pais_viajo_1_nom")
    countries = (
        imported_counts.withColumn(
            "name_rows", F.sum("casos_totales").over(country_name_window)
        )
        .groupBy("pais_viajo_1_cod")
        .agg(
            most_frequent("pais_viajo_1_nom", "name_rows").alias("country_name"),
            *sum_columns("casos_totales"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            count_distinct("departamento").alias("departments"),
        )
    )
    return countries.withColumn(
        "share",
        col("casos_totales") / F.sum("casos_totales").over(Window.partitionBy()),
    )
