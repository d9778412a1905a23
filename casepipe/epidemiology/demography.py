"""Case fatality by age, sex and ethnicity. Includes all cases, even those without a date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from casepipe.functions.cases import age_band, case_count, death_count
from casepipe.functions.codes import department_column, municipality_column
from casepipe.functions.measures import rate, ratio, sum_columns
from casepipe.functions.text import normalize_category


def _stratum_columns() -> list[Column]:
    return [age_band().alias("age_band"), normalize_category("sexo").alias("sexo")]


def age_pyramid(cases: DataFrame) -> DataFrame:
    """Compute cases, deaths, fatality rate and share of all cases by age band and sex."""
    counts = cases.groupBy(*_stratum_columns()).agg(case_count(), death_count())
    return counts.withColumns(
        {
            "fatality_pct": rate("fallecidos", "casos_totales", per=100),
            "case_share": col("casos_totales")
            / F.sum("casos_totales").over(Window.partitionBy()),
        }
    )


def standardized_mortality_ratios(cases: DataFrame) -> DataFrame:
    """Compute each municipality's ratio of observed to expected deaths, using national rates by age and sex."""
    stratum_counts = cases.groupBy(municipality_column(), *_stratum_columns()).agg(
        case_count(), death_count()
    )
    stratum_window = Window.partitionBy("age_band", "sexo")
    national_rate = F.sum("fallecidos").over(stratum_window) / F.sum(
        "casos_totales"
    ).over(stratum_window)
    return (
        stratum_counts.withColumn(
            "expected_deaths", col("casos_totales") * national_rate
        )
        .groupBy("ciudad_municipio")
        .agg(*sum_columns("casos_totales", "fallecidos", "expected_deaths"))
        .withColumn("mortality_ratio", ratio("fallecidos", "expected_deaths"))
    )


def smoothed_mortality_ratios(cases: DataFrame) -> DataFrame:
    """Shrink the mortality ratios towards 1 with empirical Bayes smoothing (Marshall, 1991).

    A single death in a small municipality produces a very large ratio, so the smallest ones dominate both ends of
    a ranking by raw ratio. The between-municipality variance is estimated from all municipalities, and `own_weight`
    is the weight of a municipality's raw ratio in its smoothed ratio.
    """
    expected = col("expected_deaths")
    raw_ratio = col("mortality_ratio")
    global_window = Window.partitionBy()
    excess_dispersion = F.sum(expected * (raw_ratio - 1) ** 2 - 1).over(global_window)
    prior_variance = greatest(
        ratio(excess_dispersion, F.sum(expected).over(global_window)), lit(0.0)
    )
    weight = prior_variance * expected / (prior_variance * expected + 1)
    return standardized_mortality_ratios(cases).select(
        "ciudad_municipio",
        "fallecidos",
        expected,
        raw_ratio,
        coalesce(1 + weight * (raw_ratio - 1), lit(1.0)).alias("smoothed_ratio"),
        weight.alias("own_weight"),
    )


def fatality_by_ethnicity(cases: DataFrame) -> DataFrame:
    """Compute fatality rates by department and ethnicity, with the relative risk against the rest of the department."""
    counts = cases.groupBy(department_column(), "per_etn_").agg(
        case_count(), death_count()
    )

    def sum_other_groups(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy("departamento")) - col(col_name)

    group_rate = rate("fallecidos", "casos_totales", per=100)
    reference_rate = rate(
        sum_other_groups("fallecidos"), sum_other_groups("casos_totales"), per=100
    )
    return counts.withColumns(
        {"fatality_pct": group_rate, "relative_risk": ratio(group_rate, reference_rate)}
    )
