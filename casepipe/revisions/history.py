"""Version histories and state transitions derived from case revisions and capacity updates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    struct,
    when,
)

from casepipe.functions.cases import IN_HOSPITAL, IN_INTENSIVE_CARE
from casepipe.functions.dates import (
    MICROS_PER_HOUR,
    days_between,
    micros_between,
    month_label,
    utc_date,
)
from casepipe.functions.text import normalize_category
from casepipe.operators.key_order import MIN_SLICE_ROWS, SkewSafeWindow
from casepipe.operators.quantiles import Distribution
from casepipe.operators.versions import build_versions
from casepipe.revisions.capacity_store import UPDATE_ORDER
from casepipe.revisions.winners import REVISION_ORDER


def status_versions(
    revisions: DataFrame, min_slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history of each case's severity, care location and outcome.

    Consecutive revisions that match on all three form one numbered version with a validity interval. A withdrawal
    is a version in which all three are null.
    """
    status_cols = (
        when(~col("withdrawn"), normalize_category(name)).alias(name)
        for name in ("estado", "ubicacion", "recuperado")
    )
    history = build_versions(
        revisions,
        "id_de_caso",
        REVISION_ORDER,
        struct("withdrawn", *status_cols),
        min_slice_rows,
    )
    return history.withColumnRenamed("changes", "revisions")


def stay_lengths(
    revisions: DataFrame, min_slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Summarize the length in days of completed hospital and ICU stays, by start month.

    A stay starts at the revision that first shows a case in that location and ends at the next one that moves or
    withdraws it. Case rows only record a patient's latest location, so stays must be derived from revisions.
    """
    care_location = when(~col("withdrawn"), normalize_category("ubicacion")).alias(
        "ubicacion"
    )
    stays = (
        build_versions(
            revisions,
            "id_de_caso",
            REVISION_ORDER,
            struct(care_location),
            min_slice_rows,
        )
        .filter(col("ubicacion").isin(IN_HOSPITAL, IN_INTENSIVE_CARE))
        .withColumns(
            {
                "anio_mes": month_label(utc_date("valid_from")),
                "days": days_between("valid_from", "valid_to"),
            }
        )
    )
    days = Distribution(stays, ["ubicacion", "anio_mes"], "days")
    return days.summarize(
        stays=days.count(),
        mean_days=days.mean(),
        median_days=days.quantile(50),
        p90_days=days.quantile(90),
    )


def build_capacity_history(
    capacity: DataFrame, updates: DataFrame, min_slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history of each municipality's bed counts, as numbered versions with validity intervals.

    The capacity table row is the first version and has a null `valid_from`. Most `updates` only repeat the current
    values and are counted toward the existing version.
    """
    changes = updates.unionByName(capacity, allowMissingColumns=True)
    history = build_versions(
        changes,
        "id_municipio",
        UPDATE_ORDER,
        struct("camas", "camas_uci"),
        min_slice_rows,
    )
    return history.withColumn(
        "updates", col("changes") - isnull("valid_from").cast("int")
    ).drop("changes")


def transition_matrix(
    revisions: DataFrame, min_slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Compute severity transition frequencies and mean hours between consecutive revisions, including self-transitions."""
    case_window = SkewSafeWindow(
        revisions, "id_de_caso", REVISION_ORDER, min_slice_rows
    )
    severity = when(col("withdrawn"), "WITHDRAWN").otherwise(
        normalize_category("estado")
    )
    states = revisions.select(
        "id_de_caso", *REVISION_ORDER, severity.alias("state")
    ).distinct()
    transitions = case_window.with_neighbours(states, struct("state", "published_at"))
    matrix = (
        transitions.filter(isnotnull("previous"))
        .groupBy(
            col("previous.state").alias("from_state"), col("state").alias("to_state")
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("id_de_caso").alias("distinct_cases"),
            (
                avg(micros_between("previous.published_at", "published_at"))
                / MICROS_PER_HOUR
            ).alias("mean_hours"),
        )
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_state")
    )
    return matrix.select(
        "from_state",
        "to_state",
        "transitions",
        "distinct_cases",
        share.alias("share"),
        "mean_hours",
    )
