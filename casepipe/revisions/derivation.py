"""Change data capture (CDC): derive a revision feed from a source that only provides full snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, monotonically_increasing_id, struct

from casepipe.functions.dates import utc_midnight
from casepipe.operators.differences import row_hash, diff_row_counts
from casepipe.operators.lookup import LookupJoin
from casepipe.operators.ranking import latest_per_key
from casepipe.quality.copies import PUBLICATION_ORDER
from casepipe.schemas import CASE_DETAIL_COLUMNS, CASE_REVISIONS
from casepipe.sources import files
from casepipe.sources.workspace import materialize


def derive_revisions(
    old_snapshot: DataFrame,
    new_snapshot: DataFrame,
    published_on: date,
    first_id: int = 0,
) -> DataFrame:
    """Diff two full snapshots and return one revision per inserted, updated or deleted case.

    Duplicate cases within a snapshot are resolved to the most recently published row. Revision IDs are unique and
    at least `first_id`, but not consecutive.

    Only case IDs and row hashes are shuffled to find candidate changes, and only those cases are then compared
    column by column.
    """
    id_and_hash = ["id_de_caso", row_hash(CASE_DETAIL_COLUMNS).alias("fingerprint")]
    mismatches = diff_row_counts(
        old_snapshot.select(id_and_hash), new_snapshot.select(id_and_hash)
    )
    candidate_ids = materialize(mismatches.select("id_de_caso").distinct())

    def get_latest_rows(snapshot: DataFrame, alias: str) -> DataFrame:
        candidates = LookupJoin(snapshot, candidate_ids, "id_de_caso").matched()
        latest = latest_per_key(candidates, ["id_de_caso"], PUBLICATION_ORDER)
        return latest.select("id_de_caso", struct(*CASE_DETAIL_COLUMNS).alias(alias))

    joined = get_latest_rows(old_snapshot, "before").join(
        get_latest_rows(new_snapshot, "after"), "id_de_caso", "full"
    )
    return joined.filter(~col("before").eqNullSafe(col("after"))).select(
        (monotonically_increasing_id() + first_id).alias("revision_id"),
        utc_midnight(published_on).alias("published_at"),
        utc_midnight(published_on).alias("received_at"),
        isnull("after").alias("withdrawn"),
        "id_de_caso",
        "after.*",
    )


def append_revisions(
    old_snapshot: DataFrame,
    new_snapshot: DataFrame,
    published_on: date,
    revisions_dir: str,
) -> None:
    """Append the output of `derive_revisions` to a table, using IDs above the table's current maximum.

    Rerunning, for example after a failure, only appends equivalent revisions and so does not change any case.
    """
    spark = new_snapshot.sparkSession
    files.make_folder(spark, revisions_dir)
    (max_id,) = (
        spark.read.schema(CASE_REVISIONS)
        .parquet(revisions_dir)
        .agg(F.max("revision_id"))
        .first()
    )
    revisions = derive_revisions(
        old_snapshot, new_snapshot, published_on, first_id=(max_id or 0) + 1
    )
    revisions.write.mode("append").parquet(revisions_dir)
