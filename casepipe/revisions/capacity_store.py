"""The persisted capacity dimension, maintained by upserting bed updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnull, lit, struct, when

from casepipe import schemas
from casepipe.operators.ranking import latest_per_key
from casepipe.sources.incremental import SnapshotTable

UPDATE_ORDER = ("updated_at", "update_id")

_VALUE_COLUMNS = ("municipio", "camas", "camas_uci")
_LINEAGE_SCHEMA = schemas.columns(
    schemas.select_fields(schemas.CAPACITY_UPDATES, *UPDATE_ORDER), action=schemas.TEXT
)


class CapacityStore:
    """A table with one row per `id_municipio`, recording its source update and the `action` taken by the last merge."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(
            spark, path, schemas.columns(schemas.CAPACITY, _LINEAGE_SCHEMA)
        )

    def load(self, capacity: DataFrame) -> None:
        """Overwrite the store with a full load of `capacity`."""
        self._table.publish(
            capacity.withColumns(
                {
                    field.name: lit(None).cast(field.dataType)
                    for field in _LINEAGE_SCHEMA
                }
            )
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert the latest update for each ID, replacing the whole row unless the stored row is newer."""
        stored = _pack_rows(self.read(), "stored")
        latest = _pack_rows(
            latest_per_key(updates, ["id_municipio"], UPDATE_ORDER), "latest"
        )
        merged = stored.join(latest, "id_municipio", "full").withColumn(
            "winner", greatest("stored", "latest")
        )
        action = (
            when(isnull("stored"), "inserted")
            .when(col("winner.figures") == col("stored.figures"), "unchanged")
            .otherwise("updated")
        )
        self._table.publish(
            merged.select(
                "id_municipio",
                "winner.figures.*",
                "winner.order.*",
                action.alias("action"),
            )
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the dimension."""
        return self._table.read()


def _pack_rows(df: DataFrame, alias: str) -> DataFrame:
    """Pack each row into a struct that sorts by recency. Rows that were never updated sort as oldest."""
    row_struct = struct(
        struct(*UPDATE_ORDER).alias("order"), struct(*_VALUE_COLUMNS).alias("figures")
    )
    return df.select("id_municipio", row_struct.alias(alias))
