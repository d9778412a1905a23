import csv
import io
import random

import pytest
from pyspark.sql.functions import col, lit

from casepipe.functions.cases import age_band
from casepipe.functions.codes import department_code, municipality_code
from casepipe.functions.dates import utc_date, week_start
from casepipe.functions.measures import lookup, rounded_percent
from casepipe.functions.text import normalize_nfc, name_key
from casepipe.schemas import INT, TEXT, TIMESTAMP, columns
from tests.support import cases, day, executed_plan, create_df, rows


def assert_maps(spark, expression, expected: dict, data_type=TEXT):
    """Assert that `expression` maps each key of `expected`, supplied in the `value` column, to its expected result."""
    input_df = create_df(
        spark,
        columns(n=INT, value=data_type),
        *({"n": n, "value": v} for n, v in enumerate(expected))
    )
    results = [result for _, result in rows(input_df.select("n", expression))]
    assert dict(zip(expected, results, strict=True)) == expected


def test_department_code_restores_leading_zero_without_truncating(spark):
    expected = {
        "5": "05",
        " 5 ": "05",
        "05": "05",
        "11001": "11001",
        "X": "X",
        "٥": "٥",
        "": "",
        None: None,
    }
    assert_maps(spark, department_code("value"), expected)
    assert_maps(spark, department_code(department_code("value")), expected)


def test_municipality_code_restores_leading_zero(spark):
    expected = {
        "5001": "05001",
        "5001 ": "05001",
        "501": "501",
        "500A": "500A",
        "500\n": "500\n",
        None: None,
    }
    assert_maps(spark, municipality_code("value"), expected)


def test_name_key_normalizes_only_case_surrounding_spaces_and_spanish_diacritics(spark):
    expected = {
        " Güepsa del Río ": "GUEPSA DEL RIO",
        "Peñón, D.E.": "PENON, D.E.",
        "a  b": "A  B",
        "í": "Í",
    }
    assert_maps(spark, name_key("value"), expected)


def test_normalize_nfc_composes_letters_and_combining_accents(spark):
    assert_maps(
        spark, normalize_nfc("value"), {"Río": "Río", "Río": "Río", None: None}
    )


def test_dates_are_extracted_in_utc(spark):
    expected = {
        "2020-03-06 00:00:00": day("2020-03-06"),
        "2020-03-06 23:59:59.999999": day("2020-03-06"),
        "1969-12-31 23:59:59.5": day("1969-12-31"),
        None: None,
    }
    assert_maps(spark, utc_date("value"), expected, TIMESTAMP)


def test_weeks_start_on_monday(spark):
    expected = {"2021-01-03": day("2020-12-28"), "2021-01-04": day("2021-01-04")}
    assert_maps(spark, week_start(utc_date("value")), expected, TIMESTAMP)


def test_age_band_accounts_for_age_unit(spark):
    expected = [
        (9, 1, "0-9"),
        (10, None, "10-19"),
        (11, 2, "0-9"),
        (999, 3, "0-9"),
        (999, 2, "80+"),
        (120, 0, "80+"),
        (121, 1, "unknown"),
        (-1, 3, "unknown"),
        (None, 1, "unknown"),
    ]
    cases_df = cases(
        spark, *({"edad": age, "unidad_medida": unit} for age, unit, _ in expected)
    )
    assert [band for _, band in rows(cases_df.select("id_de_caso", age_band()))] == [
        band for _, _, band in expected
    ]


def test_rounded_percent_rounds_half_up_and_requires_positive_denominator(spark):
    assert_maps(
        spark,
        rounded_percent(lit(1), "value"),
        {800: 0.13, 3: 33.33, 0: None, -1: None, None: None},
        INT,
    )


@pytest.mark.parametrize(
    "constants", [{}, {"a": -3}, {'𝔸 "b"\\\n': 0.1 + 0.2, "": 1e-300, "whole": 2}]
)
def test_lookup_returns_exact_values_and_parses_constants_once(spark, constants):
    lookup_expr = lookup(col("value"), constants, 7)
    assert_maps(spark, lookup_expr, {**constants, "other": 7, None: 7})
    keys_df = spark.range(1).select(col("id").cast("string").alias("value"))
    assert (
        "json" not in executed_plan(keys_df.select(lookup_expr.alias("number"))).lower()
    )
