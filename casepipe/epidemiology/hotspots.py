"""Detection of local outbreaks relative to the national trend."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    log,
    struct,
    when,
)

from casepipe.functions.cases import case_count, filter_dated_cases
from casepipe.functions.codes import municipality_column
from casepipe.functions.dates import week_start
from casepipe.operators.calendar import date_ordered_window, date_range_window
from casepipe.operators.ranking import top_per_key


def most_likely_clusters(
    cases: DataFrame, max_weeks: int = 8, min_log_likelihood: float = 12.0
) -> DataFrame:
    """Return each municipality's most likely cluster of up to `max_weeks` weeks, if it meets `min_log_likelihood`.

    Uses the space-time permutation scan statistic (Kulldorff et al., 2005). It needs no population data: under the
    null hypothesis, a municipality has the same share of national cases every week. The default threshold is about
    the log of the number of candidate windows for 1,000 municipalities over a year, and is rarely exceeded by chance.
    """
    weekly_counts = (
        filter_dated_cases(cases)
        .filter(isnotnull("ciudad_municipio"))
        .groupBy(municipality_column(), week_start("fecha").alias("fecha"))
        .agg(case_count("cases"))
    )
    observed = col("observed_cases")
    expected = col("expected_cases")
    all_cases = col("all_cases")
    log_likelihood = _log_ratio_term(observed, expected) + _log_ratio_term(
        all_cases - observed, all_cases - expected
    )
    clusters = (
        _candidate_windows(weekly_counts, max_weeks)
        .withColumn("log_likelihood", when(observed > expected, log_likelihood))
        .filter(col("log_likelihood") >= min_log_likelihood)
    )
    sort_order = [desc("log_likelihood"), asc("first_week"), asc("last_week")]
    return top_per_key(clusters, ["ciudad_municipio"], sort_order, 1, "place").drop(
        "place", "all_cases"
    )


def _log_ratio_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _running_totals(count_col: str, *keys: str) -> Column:
    """Return a struct of the running totals of `count_col` excluding (`before`) and including (`after`) each week."""
    running_total = F.sum(count_col).over(date_ordered_window(*keys))
    return struct(
        (running_total - col(count_col)).alias("before"), running_total.alias("after")
    )


def _candidate_windows(weekly_counts: DataFrame, max_weeks: int) -> DataFrame:
    """Return observed and expected counts for the scan windows that start and end in a week with cases.

    Other windows are skipped because an empty week at either end cannot increase the likelihood ratio.
    """
    national = (
        weekly_counts.groupBy("fecha")
        .agg(F.sum("cases").alias("cases"))
        .withColumns(
            {
                "national": _running_totals("cases"),
                "all_cases": F.sum("cases").over(Window.partitionBy()),
            }
        )
        .drop("cases")
    )
    # Use a left join: an inner join would push a filter down to only one side and prevent reuse of the shared scan.
    totals = weekly_counts.join(national, "fecha", "left").withColumn(
        "own", _running_totals("cases", "ciudad_municipio")
    )
    lookahead_window = date_range_window("ciudad_municipio", 0, 7 * (max_weeks - 1))
    candidates = totals.withColumns(
        {
            "own_cases": F.sum("cases").over(Window.partitionBy("ciudad_municipio")),
            "ends": collect_list(struct("fecha", "own", "national")).over(
                lookahead_window
            ),
        }
    ).withColumn("end", explode("ends"))
    national_share = (col("end.national.after") - col("national.before")) / col(
        "all_cases"
    )
    return candidates.select(
        "ciudad_municipio",
        col("fecha").alias("first_week"),
        col("end.fecha").alias("last_week"),
        (col("end.own.after") - col("own.before")).alias("observed_cases"),
        (col("own_cases") * national_share).alias("expected_cases"),
        "all_cases",
    )
