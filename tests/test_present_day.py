"""Tests that jobs which infer an as-of date are robust to a mistyped year."""

import pytest

from casepipe.epidemiology.corrections import adjusted_fatality
from casepipe.functions.cases import last_plausible_publication_day
from casepipe.models.forecast import track_record
from casepipe.quality.timeliness import find_overdue_cases, silent_periods
from casepipe.sources.tables import CASES
from tests.support import assert_rows_close, cases, day, revisions, rows


def overdue_without_revisions(inputs, as_of=None):
    return find_overdue_cases(inputs, revisions(inputs.sparkSession), as_of)


@pytest.mark.parametrize(
    "compute",
    [silent_periods, overdue_without_revisions, adjusted_fatality, track_record],
)
def test_far_future_outlier_does_not_affect_results(spark, small_data, compute):
    cases_df = CASES.read(spark, small_data)
    with_outlier_df = cases_df.union(
        cases(spark, {"id_de_caso": -1, "fecha_reporte_web": "2201-03-01"})
    )
    expected = rows(compute(cases_df))
    assert_rows_close(rows(compute(with_outlier_df)), expected)
    assert rows(compute(cases_df, as_of=day("2022-01-01"))) != expected


def test_last_publication_day_includes_wave_after_long_gap(spark):
    records = [
        {"fecha_reporte_web": report_date}
        for report_date in ["2020-03-01"] * 90 + ["2021-03-01"] * 10
    ]
    assert last_plausible_publication_day(cases(spark, *records)) == day("2021-03-01")
