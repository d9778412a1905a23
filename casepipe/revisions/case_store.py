"""A persisted case table that supports merging revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.types import StructType

from casepipe import schemas
from casepipe.operators.lookup import LookupJoin
from casepipe.revisions.winners import get_latest_revisions
from casepipe.sources.batch_log import BatchLog, LogLayout

_LINEAGE_SCHEMA = schemas.select_fields(
    schemas.CASE_REVISIONS, "revision_id", "published_at", "withdrawn"
)


class CaseStore:
    """The current rows of all cases, range-partitioned by case ID.

    Each row records its source revision, and withdrawals are kept as tombstones. Merges are therefore idempotent and
    order-independent. An interrupted merge leaves the table unchanged.

    The table is merge-on-read: a merge appends the latest revisions to their partitions, where they are immediately
    visible to readers. A partition is compacted only once it has accumulated enough revisions, and the other
    partitions are not read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cases: StructType = schemas.CASES,
        layout: LogLayout = LogLayout(),
    ):
        """Initialize the store. `cases` is the schema of the case columns to persist."""
        self._log = BatchLog(
            spark,
            path,
            schemas.columns(cases, _LINEAGE_SCHEMA),
            layout,
            _get_current_rows,
        )

    def load(self, cases: DataFrame) -> None:
        """Overwrite the store with a full load of unrevised cases."""
        unrevised = cases.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in _LINEAGE_SCHEMA}
        )
        self._log.append(unrevised, self._log.last_batch() + 1, afresh=True)

    def merge(self, revisions: DataFrame) -> None:
        """Insert, update and withdraw cases, except where the stored row comes from a newer revision."""
        self._log.append(get_latest_revisions(revisions), self._log.last_batch() + 1)

    def read(self) -> DataFrame:
        """Return the cases that are not withdrawn, with `revision_id` and `published_at` set for revised cases."""
        return (
            self._log.read_combined()
            .filter(~col("withdrawn").eqNullSafe(True))
            .drop("withdrawn")
        )


def _get_current_rows(rows: DataFrame) -> DataFrame:
    """Return the latest revision of each revised case and all rows of cases without revisions."""
    revised = rows.filter(isnotnull("revision_id"))
    unrevised = rows.filter(isnull("revision_id"))
    unmatched = LookupJoin(
        unrevised, revised.select("id_de_caso"), "id_de_caso"
    ).unmatched()
    return unmatched.unionByName(get_latest_revisions(revised))
