"""Select and apply the latest revision of each case.

Revisions are ordered by publication time, with ties going to the highest revision ID. Arrival order and duplicate
deliveries do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casepipe.operators.lookup import LookupJoin
from casepipe.operators.ranking import latest_per_key
from casepipe.sources.workspace import materialize

REVISION_ORDER = ("published_at", "revision_id")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each case, including withdrawals."""
    return latest_per_key(revisions, ["id_de_caso"], REVISION_ORDER)


def apply_revisions(cases: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert each case's latest revision, replacing all rows with its ID, and drop withdrawn cases."""
    latest_df = materialize(get_latest_revisions(revisions))
    unrevised_df = LookupJoin(
        cases, latest_df.select("id_de_caso"), "id_de_caso"
    ).unmatched()
    return unrevised_df.unionByName(
        latest_df.filter(~col("withdrawn")).select(cases.columns)
    )
