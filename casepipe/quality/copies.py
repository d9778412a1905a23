"""Flag and deduplicate rows that share a case ID, such as those produced by overlapping downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from casepipe.operators.lookup import LookupJoin
from casepipe.schemas import CASE_COLUMNS, CASE_DETAIL_COLUMNS
from casepipe.sources.workspace import materialize

# For each case, deduplication keeps the row that sorts highest by these columns.
PUBLICATION_ORDER = (
    "fecha_reporte_web",
    *(name for name in CASE_DETAIL_COLUMNS if name != "fecha_reporte_web"),
)


def _duplicate_id_lookup(cases: DataFrame) -> LookupJoin:
    """Join cases to their duplicate IDs. Only IDs are grouped, so full rows are not shuffled if duplicates are few."""
    duplicate_ids = (
        cases.groupBy("id_de_caso")
        .agg((count("*") > 1).alias("id_is_repeated"))
        .filter("id_is_repeated")
    )
    return LookupJoin(cases, materialize(duplicate_ids), "id_de_caso")


def flag_duplicate_ids(cases: DataFrame) -> DataFrame:
    """Add `id_is_repeated`, which is true if the case ID appears in more than one row."""
    return _duplicate_id_lookup(cases).left().fillna({"id_is_repeated": False})


def get_latest_publications(cases: DataFrame) -> DataFrame:
    """Return the latest published row for each case, breaking ties by the highest values in column order.

    `copies` is the case's row count and `versions` is its distinct row count. Most cases have a single row and skip
    the comparison.
    """
    duplicate_lookup = _duplicate_id_lookup(cases)
    one = lit(1).cast("long")
    unique_cases = duplicate_lookup.unmatched().select(
        *CASE_COLUMNS, one.alias("copies"), one.alias("versions")
    )
    sort_key = struct(*PUBLICATION_ORDER)
    deduplicated = (
        duplicate_lookup.matched()
        .groupBy(*CASE_COLUMNS)
        .count()
        .groupBy("id_de_caso")
        .agg(
            F.max(sort_key).alias("row"),
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
        )
    )
    return unique_cases.unionByName(
        deduplicated.select("id_de_caso", "row.*", "copies", "versions")
    )
