"""Validate case rows and quarantine those that fail."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    array_size,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from casepipe.functions.cases import OLDEST_PLAUSIBLE_AGE, died, has_principal_date
from casepipe.functions.dates import days_between
from casepipe.operators.lookup import broadcast_if_small
from casepipe.quality.copies import flag_duplicate_ids
from casepipe.sources.workspace import write_table

ANY_RULE = "any"


def _failure_conditions() -> dict[str, Column]:
    """Map each rule name to its failure condition. A row passes if the condition evaluates to null."""
    return {
        "undated": ~has_principal_date(),
        "repeated_id": col("id_is_repeated"),
        "bad_age": isnull("edad") | ~col("edad").between(0, OLDEST_PLAUSIBLE_AGE),
        "bad_sex": isnull("sexo") | ~col("sexo").isin("F", "M"),
        "unknown_department": isnull("codigo_departamento"),
        "onset_after_diagnosis": days_between(
            "fecha_inicio_sintomas", "fecha_diagnostico"
        )
        < 0,
        "recovery_before_diagnosis": days_between(
            "fecha_diagnostico", "fecha_recuperado"
        )
        < 0,
        "death_without_date": died() & isnull("fecha_muerte"),
        "died_and_recovered": isnotnull("fecha_muerte") & isnotnull("fecha_recuperado"),
    }


def with_failed_rules(cases: DataFrame, population: DataFrame) -> DataFrame:
    """Add a `failed_rules` column listing the rules each row fails, without dropping or duplicating rows."""
    known_codes = broadcast_if_small(
        population.select("codigo_departamento").distinct()
    )
    enriched = flag_duplicate_ids(cases).join(
        known_codes, expr("departamento = codigo_departamento"), "left"
    )
    failed = array_remove(
        array(
            *(
                when(cond, rule).otherwise("")
                for rule, cond in _failure_conditions().items()
            )
        ),
        "",
    )
    return enriched.select(*cases.columns, failed.alias("failed_rules"))


@dataclass(frozen=True)
class ValidationResult:
    """The output of a validation run. Every input row is in exactly one of the two tables."""

    passed: DataFrame
    quarantine: DataFrame

    def failures_by_rule(self) -> DataFrame:
        """Count failed rows and distinct cases per rule and overall (`any`), with zeros for rules without failures."""
        failure_counts = (
            self.quarantine.select(
                "id_de_caso",
                explode(array_append("failed_rules", ANY_RULE)).alias("rule"),
            )
            .groupBy("rule")
            .agg(
                count("*").alias("failed_rows"),
                count_distinct("id_de_caso").alias("failed_cases"),
            )
        )
        rules = self.quarantine.sparkSession.tvf.explode(
            lit([*_failure_conditions(), ANY_RULE])
        ).toDF("rule")
        return rules.join(failure_counts, "rule", "left").fillna(0)


def validate(
    cases: DataFrame, population: DataFrame, validated_dir: str
) -> ValidationResult:
    """Write rows to the `status=passed` and `status=quarantined` partitions in one pass, overwriting the last run."""
    status = when(array_size("failed_rules") > 0, "quarantined").otherwise("passed")
    validated = write_table(
        with_failed_rules(cases, population).withColumn("status", status),
        validated_dir,
        "status",
    )
    return ValidationResult(
        passed=validated.filter(col("status") == "passed").select(cases.columns),
        quarantine=validated.filter(col("status") == "quarantined").drop("status"),
    )
