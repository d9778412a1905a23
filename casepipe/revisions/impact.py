"""Measure the impact of revisions on stored rows and national totals."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from casepipe.functions.cases import OUTCOMES, outcome_indicators, has_principal_date
from casepipe.functions.dates import utc_date
from casepipe.functions.measures import total, sum_columns
from casepipe.operators.lookup import LookupJoin
from casepipe.operators.ranking import latest_per_key
from casepipe.revisions.winners import REVISION_ORDER, get_latest_revisions
from casepipe.schemas import CASE_DETAIL_COLUMNS
from casepipe.sources.workspace import materialize

_COLUMN_BITS = {name: 1 << index for index, name in enumerate(CASE_DETAIL_COLUMNS)}


def detect_column_changes(cases: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compare each case's latest revision with the stored table and return the change type and changed columns.

    A column counts as changed if it differs between the latest revision and any stored row of the case. Stored rows
    are reduced to a bitmask, one bit per column, immediately after the join.
    """
    latest_revisions = materialize(get_latest_revisions(revisions))
    new_values = latest_revisions.select(
        "id_de_caso", "revision_id", *(col(n).alias(f"new_{n}") for n in _COLUMN_BITS)
    )
    diff_bits = (
        when(col(name).eqNullSafe(col(f"new_{name}")), 0).otherwise(bit)
        for name, bit in _COLUMN_BITS.items()
    )
    differences = (
        LookupJoin(cases, new_values, "id_de_caso")
        .inner()
        .groupBy("revision_id")
        .agg(bit_or(reduce(add, diff_bits)).alias("bits"))
    )
    bitmask = col("bits")
    is_withdrawn = col("withdrawn")
    change_type = (
        when(is_withdrawn & bitmask.isNull(), "ignored")
        .when(is_withdrawn, "removed")
        .when(bitmask.isNull(), "added")
        .when(bitmask == 0, "unchanged")
        .otherwise("changed")
    )
    changed_cols = concat_ws(
        ",",
        *(
            when(bitmask.bitwiseAND(bit) != 0, name)
            for name, bit in _COLUMN_BITS.items()
        ),
    )
    return latest_revisions.join(differences, "revision_id", "left").select(
        "id_de_caso",
        "revision_id",
        change_type.alias("change"),
        when(change_type == "changed", changed_cols).alias("changed_columns"),
    )


def restated_totals(cases: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute the national totals as of the end of each day on which revisions were published.

    Starting from its stored rows, each case contributes at most one delta per day, based on its last revision of that
    day. Totals are the baseline plus a running sum of the deltas, which avoids rebuilding the table for each day.
    Cases that were never revised are aggregated into a single row with a null case ID.
    """
    revision_outcomes = revisions.withColumn("as_of", utc_date("published_at")).select(
        "id_de_caso",
        "as_of",
        *REVISION_ORDER,
        *outcome_indicators(has_principal_date() & ~col("withdrawn")),
    )
    case_window = Window.partitionBy("id_de_caso").orderBy("as_of")
    daily_outcomes = latest_per_key(
        revision_outcomes, ["id_de_caso", "as_of"], REVISION_ORDER
    ).withColumn("before", lag(struct(*OUTCOMES)).over(case_window))
    revised_ids = revisions.select(
        "id_de_caso", lit(True).alias("is_revised")
    ).distinct()
    stored_outcomes = (
        LookupJoin(
            cases.select("id_de_caso", *outcome_indicators(has_principal_date())),
            revised_ids,
            "id_de_caso",
        )
        .left()
        .groupBy(when(col("is_revised"), col("id_de_caso")).alias("id_de_caso"))
        .agg(struct(*sum_columns(*OUTCOMES)).alias("stored"))
    )

    def sum_baseline_and_delta(measure: str) -> Column:
        baseline = when(isnull("before"), col(f"stored.{measure}"))
        delta = col(measure) - coalesce(
            f"before.{measure}", f"stored.{measure}", lit(0)
        )
        return struct(total(baseline).alias("start"), total(delta).alias("step")).alias(
            measure
        )

    running_window = Window.orderBy("as_of")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        daily_outcomes.join(stored_outcomes, "id_de_caso", "full")
        .groupBy("as_of")
        .agg(*map(sum_baseline_and_delta, OUTCOMES))
        .select(
            "as_of",
            *(
                F.sum(f"{n}.start").over(full_window)
                + F.sum(f"{n}.step").over(running_window)
                for n in OUTCOMES
            ),
        )
        .filter(isnotnull("as_of"))
        .toDF("as_of", "total_casos", "total_fallecidos", "total_recuperados")
    )
