"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from casepipe.catalog import JOBS
from casepipe.operators import lookup
from casepipe.quality.copies import get_latest_publications
from casepipe.sources.tables import CASES
from tests.support import (
    assert_matches_definition,
    assert_rows_close,
    executed_plan,
    rows,
    count_shuffled_rows,
    settings,
)

SINGLE_SCAN_JOBS = [
    "active_cases_daily",
    "age_band_fatality",
    "approx_duration_quantiles",
    "backproject_onsets",
    "bed_load_as_of",
    "canonical_municipality_names",
    "care_setting_matrix",
    "department_calendar_trend",
    "department_incidence",
    "department_report_folded",
    "detect_epidemic_waves",
    "ethnic_group_outcomes",
    "forecast_track_record",
    "icu_overload_episodes",
    "imported_cases_by_country",
    "monthly_top_municipalities",
    "municipality_weekly_growth",
    "national_outcome_curve",
    "outbreak_alerts",
    "publication_gaps",
    "reporting_delays",
    "reproduction_number",
    "smoothed_mortality",
    "space_time_clusters",
    "standardized_mortality",
    "stratified_audit_sample",
    "summary_restatements",
]

SIZE_CHECKED_JOIN_JOBS = [
    "capacity_enrichment",
    "case_quality_rules",
    "dedupe_cases",
    "infer_csv_types",
    "land_cases_csv",
    "normalize_territory_codes",
    "refresh_monthly_evolution",
    "reload_changed_partitions",
    "revision_column_changes",
    "stream_cases_to_trusted",
    "summary_restatements",
    "trusted_enrichment",
    "upsert_case_revisions",
]

ITERATIVE_JOBS = [
    "adjusted_mortality_factors",
    "municipality_curve_clusters",
    "suspected_duplicate_groups",
]

CASE_ID_JOIN_JOBS = [
    "case_quality_rules",
    "dedupe_cases",
    "revision_column_changes",
    "stream_death_notices",
    "upsert_case_revisions",
]


@pytest.mark.parametrize("name", SINGLE_SCAN_JOBS)
def test_scans_cases_once_with_column_pruning_and_aggregates_before_shuffle(
    spark, small_data, name
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
        plan = executed_plan(JOBS[name](spark, small_data))
    (scan,) = re.finditer(r"FileScan parquet \[(.*?)\].*case_reports", plan)
    assert len(scan[1].split(",")) <= 7
    assert "HashAggregate" in plan[: scan.start()].rsplit("Exchange", 1)[1]
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.parametrize(
    ("name", "per_case"), [("summary_restatements", 0.9), ("territory_rollup", 1.15)]
)
def test_shuffled_rows_per_case_stay_below_limit(spark, sample_data, name, per_case):
    assert (
        count_shuffled_rows(JOBS[name](spark, sample_data))
        < per_case * CASES.read(spark, sample_data).count()
    )


@pytest.mark.parametrize(
    "name", ["trusted_enrichment", "capacity_enrichment", "normalize_territory_codes"]
)
def test_enrichment_does_not_shuffle_cases(spark, small_data, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = executed_plan(JOBS[name](spark, small_data))
    assert "Exchange" not in plan[: plan.index("FileScan")]


@pytest.mark.parametrize("name", SIZE_CHECKED_JOIN_JOBS)
def test_results_match_sql_when_broadcast_is_disabled(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_definition(spark, JOBS[name], awkward_data)


@pytest.mark.parametrize("name", CASE_ID_JOIN_JOBS)
def test_results_match_sql_when_only_hot_keys_are_broadcast(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 2_000)
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 20)
    assert lookup.find_hot_keys(CASES.read(spark, awkward_data), "id_de_caso") == [7]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_definition(spark, JOBS[name], awkward_data)


def test_deduplication_reuses_exchange_when_duplicates_exceed_broadcast_limit(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    plan = executed_plan(get_latest_publications(CASES.read(spark, small_data)))
    assert re.search(r"ReusedExchange \[id_de_caso#\d+L, fecha_reporte_web", plan)


@pytest.mark.parametrize("name", ITERATIVE_JOBS)
def test_results_are_recoverable_after_shuffle_and_cache_loss(
    spark, awkward_data, name
):
    result_df = JOBS[name](spark, awkward_data)
    rows_before = rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
    assert_rows_close(rows(result_df), rows_before)
