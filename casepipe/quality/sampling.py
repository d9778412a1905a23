"""Stratified sampling of cases for manual audit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit, xxhash64

from casepipe.functions.codes import department_column
from casepipe.operators.ranking import top_per_key


def draw_audit_sample(
    cases: DataFrame, per_department: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to `per_department` distinct cases uniformly from each department.

    Cases with the smallest seeded hashes are selected, so the sample does not depend on row order, partitioning or
    retries. `weight` is the sampling weight: the number of the department's cases that each sampled case represents.
    """
    candidates = cases.select(department_column(), "id_de_caso").distinct()
    sample_hash = xxhash64(lit(seed), "departamento", "id_de_caso")
    sample = top_per_key(
        candidates,
        ["departamento"],
        [sample_hash, col("id_de_caso")],
        per_department,
        "draw",
    )
    stratum_sizes = candidates.groupBy(col("departamento").alias("stratum")).agg(
        count("*").alias("stratum_cases")
    )
    weight = col("stratum_cases") / least("stratum_cases", lit(per_department))
    return sample.join(
        stratum_sizes, col("departamento").eqNullSafe(col("stratum"))
    ).select(
        "departamento", "draw", "id_de_caso", "stratum_cases", weight.alias("weight")
    )
