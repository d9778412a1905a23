"""Epidemiological analysis jobs. Each job reads the input tables and returns a DataFrame without persisting a table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casepipe.epidemiology import (
    corrections,
    demography,
    durations,
    hospitals,
    hotspots,
    signals,
    strain,
    territory,
    trends,
    waves,
)
from casepipe.epidemiology.hospitals import ASSUMED_ILLNESS_DAYS
from casepipe.sources.tables import CAPACITY, CAPACITY_UPDATES, CASES, POPULATION


def age_band_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case counts and fatality rates by age band and sex."""
    return demography.age_pyramid(CASES.read(spark, data_dir))


def standardized_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's ratio of observed to expected deaths, standardized by case age and sex."""
    return demography.standardized_mortality_ratios(CASES.read(spark, data_dir))


def smoothed_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mortality ratios per municipality, smoothed to reduce small-sample noise."""
    return demography.smoothed_mortality_ratios(CASES.read(spark, data_dir))


def ethnic_group_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ethnic group's fatality rate with that of all other cases in the same department."""
    return demography.fatality_by_ethnicity(CASES.read(spark, data_dir))


def department_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by cases per 100,000 inhabitants and report their death rates."""
    return territory.incidence_ranking(
        CASES.read(spark, data_dir), POPULATION.read(spark, data_dir)
    )


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals at the country, department and municipality levels."""
    return territory.territory_totals(CASES.read(spark, data_dir))


def monthly_top_municipalities(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top municipalities by case count per department and month, with their previous month's rank."""
    return territory.top_municipalities_by_month(CASES.read(spark, data_dir), places)


def imported_cases_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize imported cases by country of origin, with their date range and geographic spread."""
    return territory.importations(CASES.read(spark, data_dir))


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delays in days from onset to notification, diagnosis and publication, by department and month."""
    return durations.stage_delays(CASES.read(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of time to recovery and time to death, by department and nationwide."""
    return durations.outcome_time_quantiles(CASES.read(spark, data_dir))


def recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of recovered cases by department and days since diagnosis."""
    return durations.recovery_incidence(CASES.read(spark, data_dir))


def department_calendar_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily cases per department, with a seven-day moving average and a running total."""
    return trends.department_trends(CASES.read(spark, data_dir))


def national_outcome_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count national cases, deaths and recoveries by event date, with running totals."""
    return trends.outcome_curve(CASES.read(spark, data_dir))


def municipality_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week case growth and doubling time per municipality."""
    return trends.weekly_growth(CASES.read(spark, data_dir))


def case_death_lag(
    spark: SparkSession, data_dir: str, longest_lag: int = 35
) -> DataFrame:
    """Compute lagged correlations between daily cases and deaths per department."""
    return trends.death_lag_correlations(CASES.read(spark, data_dir), longest_lag)


def detect_epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect epidemic waves per municipality and report each wave's start, peak, end, cases and deaths."""
    return waves.municipality_waves(CASES.read(spark, data_dir))


def outbreak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a municipality's case count spikes above its recent baseline."""
    return signals.detect_case_spikes(CASES.read(spark, data_dir))


def space_time_clusters(
    spark: SparkSession, data_dir: str, longest_weeks: int = 8
) -> DataFrame:
    """Detect weeks in which a municipality had far more cases than expected from its share of the national curve."""
    return hotspots.most_likely_clusters(CASES.read(spark, data_dir), longest_weeks)


def reproduction_number(
    spark: SparkSession,
    data_dir: str,
    serial_interval: Sequence[float] = signals.SERIAL_INTERVAL,
) -> DataFrame:
    """Estimate the daily effective reproduction number per department."""
    return signals.reproduction_estimates(CASES.read(spark, data_dir), serial_interval)


def nowcast_recent_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast the last four weeks of diagnoses, adjusting for cases that are not yet published."""
    return corrections.nowcast(CASES.read(spark, data_dir))


def delay_adjusted_fatality(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute fatality rates by department and month, adjusted for recent cases whose outcome is not yet known."""
    return corrections.adjusted_fatality(CASES.read(spark, data_dir), as_of)


def backproject_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's symptom onset curve by back-projecting its diagnoses."""
    return corrections.back_project_onsets(CASES.read(spark, data_dir))


def care_setting_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly cases by department and care setting, with the hospitalized share."""
    return hospitals.weekly_care_settings(CASES.read(spark, data_dir))


def active_cases_daily(
    spark: SparkSession, data_dir: str, assumed_days: int = ASSUMED_ILLNESS_DAYS
) -> DataFrame:
    """Count daily active cases per municipality."""
    return hospitals.active_cases(CASES.read(spark, data_dir), assumed_days)


def icu_overload_episodes(
    spark: SparkSession, data_dir: str, assumed_days: int = ASSUMED_ILLNESS_DAYS
) -> DataFrame:
    """Find periods in which a municipality's ICU cases exceeded its ICU bed capacity."""
    return hospitals.intensive_care_overloads(
        CASES.read(spark, data_dir), CAPACITY.read(spark, data_dir), assumed_days
    )


def fatality_under_strain(
    spark: SparkSession, data_dir: str, assumed_days: int = ASSUMED_ILLNESS_DAYS
) -> DataFrame:
    """Compare fatality between cases exposed and not exposed to ICU overload in their municipality."""
    return strain.fatality_after_overload(
        CASES.read(spark, data_dir), CAPACITY.read(spark, data_dir), assumed_days
    )


def bed_load_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily new hospital cases with each municipality's bed capacity as of that day."""
    inputs = (
        table.read(spark, data_dir) for table in (CASES, CAPACITY, CAPACITY_UPDATES)
    )
    return hospitals.admissions_vs_capacity(*inputs)
