"""Timeliness checks: department reporting gaps and overdue active cases."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, date_sub, datediff, lead, lit

from casepipe.functions.cases import (
    ACTIVE,
    case_count,
    filter_dated_cases,
    outcome_date,
    last_plausible_publication_day,
)
from casepipe.functions.codes import department_column, municipality_column
from casepipe.functions.dates import utc_date
from casepipe.functions.text import normalize_category
from casepipe.operators.calendar import date_ordered_window, date_range_window
from casepipe.operators.lookup import broadcast_if_small
from casepipe.operators.quantiles import Distribution
from casepipe.quality.copies import get_latest_publications
from casepipe.revisions.winners import apply_revisions
from casepipe.sources.workspace import materialize


def silent_periods(
    cases: DataFrame,
    as_of: date | None = None,
    baseline_days: int = 14,
    min_expected: int = 10,
) -> DataFrame:
    """Find gaps in which a department published no cases although at least `min_expected` were expected.

    The expected count is based on the department's daily mean over the preceding `baseline_days`. With ten cases
    expected, the chance of observing none is about 1 in 22,000, so these gaps indicate outages rather than random
    variation. `cases_on_return` shows whether a backlog followed, and is null if the gap is still open on `as_of`,
    which defaults to `last_plausible_publication_day`.
    """
    as_of_date = lit(as_of or last_plausible_publication_day(cases))
    daily_counts = (
        cases.filter(utc_date("fecha_reporte_web") <= as_of_date)
        .groupBy(department_column(), utc_date("fecha_reporte_web").alias("fecha"))
        .agg(case_count("published"))
    )
    department_window = date_ordered_window("departamento")
    gap_end = coalesce(date_sub(lead("fecha").over(department_window), 1), as_of_date)
    baseline_total = F.sum("published").over(
        date_range_window("departamento", 1 - baseline_days, 0)
    )
    return daily_counts.select(
        "departamento",
        date_add("fecha", 1).alias("first_day"),
        gap_end.alias("last_day"),
        (baseline_total * datediff(gap_end, "fecha") / baseline_days).alias(
            "expected_cases"
        ),
        lead("published").over(department_window).alias("cases_on_return"),
    ).filter(col("expected_cases") >= min_expected)


def find_overdue_cases(
    cases: DataFrame,
    revisions: DataFrame,
    as_of: date | None = None,
    percentile: int = 99,
) -> DataFrame:
    """Find active cases open longer than the given `percentile` of closed-case durations for the same severity.

    Most have an unrecorded recovery or death, which inflates active case counts. Each case is evaluated once, using
    its latest revision or, if it has none, its most recently published row. `days_open` is measured up to `as_of`,
    which defaults to the `last_plausible_publication_day` across cases and revisions.
    """
    as_of_date = as_of or last_plausible_publication_day(
        cases.select("fecha_reporte_web").union(revisions.select("published_at"))
    )
    current_cases = apply_revisions(
        get_latest_publications(cases).select(cases.columns), revisions
    )
    dated_cases = filter_dated_cases(current_cases).withColumn(
        "severity", normalize_category("estado")
    )
    closed_cases = dated_cases.withColumn(
        "days", datediff(outcome_date(), "fecha")
    ).filter("days >= 0")
    durations = Distribution(closed_cases, ["severity"], "days")
    thresholds = materialize(
        durations.summarize(usual_days=durations.quantile(percentile))
    ).toDF("of_severity", "usual_days")
    days_open = datediff(lit(as_of_date), "fecha")
    return (
        dated_cases.filter(
            outcome_date().isNull() & (normalize_category("recuperado") == ACTIVE)
        )
        .select(
            "id_de_caso",
            department_column(),
            municipality_column(),
            "severity",
            "fecha",
            days_open.alias("days_open"),
        )
        .join(
            broadcast_if_small(thresholds),
            col("severity").eqNullSafe(col("of_severity")),
        )
        .filter(col("days_open") > col("usual_days"))
        .drop("of_severity")
    )
