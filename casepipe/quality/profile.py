"""Column profiling and approximate distinct counts for cases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)

from casepipe.functions.codes import department_column
from casepipe.functions.dates import month_label, month_start, utc_date
from casepipe.functions.measures import total
from casepipe.schemas import CASES, TEXT, TIMESTAMP

# A sketch of 2^14 registers takes 8 KB and has a standard error of 0.8 percent.
SKETCH_LOG_REGISTERS = 14


def monthly_column_profile(cases: DataFrame) -> DataFrame:
    """Return the row, null and exact distinct counts and the maximum string length per publication month and column.

    String and numeric columns are profiled separately to avoid casting to string. Each scan reads only its own columns.
    """
    string_columns = [col(field.name) for field in CASES if field.dataType == TEXT]
    numeric_columns = [
        (
            unix_micros(field.name)
            if field.dataType == TIMESTAMP
            else col(field.name).cast("long")
        ).alias(field.name)
        for field in CASES
        if field.dataType != TEXT
    ]
    return _profile_columns(cases, string_columns, F.length("value")).union(
        _profile_columns(cases, numeric_columns, lit(None).cast("int"))
    )


def _profile_columns(
    cases: DataFrame, columns: list[Column], length: Column
) -> DataFrame:
    return (
        cases.select(
            month_start(utc_date("fecha_reporte_web")).alias("anio_mes"), *columns
        )
        .unpivot("anio_mes", None, "column_name", "value")
        .groupBy("anio_mes", "column_name", "value")
        .count()
        .groupBy("anio_mes", "column_name")
        .agg(
            total("count").alias("row_count"),
            total(when(isnull("value"), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            F.max(length).alias("max_length"),
        )
        .withColumn("anio_mes", month_label("anio_mes"))
    )


def estimate_distinct_cases(cases: DataFrame, revisions: DataFrame) -> DataFrame:
    """Estimate the distinct cases published or revised per department and month, with subtotals and a grand total.

    One HyperLogLog sketch is built per department and month, and totals are unions of those sketches. This avoids
    both double counting and shuffling case IDs.
    """
    published = cases.select(
        "id_de_caso", "departamento", col("fecha_reporte_web").alias("published_at")
    )
    sketches = (
        published.union(revisions.filter(~col("withdrawn")).select(published.columns))
        .filter(isnotnull("published_at"))
        .groupBy(
            month_start(utc_date("published_at")).alias("month"), department_column()
        )
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("id_de_caso", SKETCH_LOG_REGISTERS).alias("sketch"),
        )
    )
    level = get(
        lit(["department_month", "department", "month", "all"]),
        grouping_id().cast("int"),
    )
    estimates = sketches.cube("departamento", "month").agg(
        level.alias("level"),
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_cases"),
    )
    month = month_label("month").alias("anio_mes")
    return estimates.select(
        "level", "departamento", month, "row_count", "distinct_cases"
    )
