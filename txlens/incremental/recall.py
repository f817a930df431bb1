"""Silver table with row-level delivery lineage, so that a delivery can be rolled back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, isnull, lit, when
from pyspark.sql.types import StructType

from txlens.operators.joins import join_on
from txlens.operators.ranking import first_per_key
from txlens.plans.silver import survivor_order
from txlens.schema import DELIVERY_SCHEMA, DUPLICATE_KEY, IDENTITY, TYPED_SCHEMA
from txlens.sources import files
from txlens.sources.keyed import DELETED_COLUMN, KeyedTable, day_partition
from txlens.sources.scratch import materialize

_SCHEMA = StructType([*TYPED_SCHEMA, DELIVERY_SCHEMA["delivery_id"]])
_VERSION_KEY = (*DUPLICATE_KEY, "delivery_id")


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    return first_per_key(
        versions, DUPLICATE_KEY, [*survivor_order(), asc("delivery_id")]
    )


class SilverWithLineage:
    """Manages `silver`, with each row's `delivery_id`, and `displaced`, its dropped duplicates."""

    def __init__(self, spark: SparkSession, root: str):
        def open_table(name: str, keys: tuple[str, ...]) -> KeyedTable:
            return KeyedTable(
                spark,
                files.join_path(root, name),
                _SCHEMA,
                keys,
                day_partition("timestamp"),
            )

        self.silver = open_table("silver", DUPLICATE_KEY)
        self.displaced = open_table("displaced", _VERSION_KEY)

    def load(self, versions: DataFrame) -> None:
        """Upsert typed rows, one per key and delivery. Ties go to the lowest `delivery_id`."""
        existing = self.silver.lookup(versions, DUPLICATE_KEY)
        new_versions = join_on(
            versions, existing.select(*_VERSION_KEY), _VERSION_KEY, "anti"
        )
        candidates = existing.unionByName(new_versions)
        survivors = materialize(_deduplicate_versions(candidates), "winners")
        duplicates = join_on(
            candidates, survivors.select(*_VERSION_KEY), _VERSION_KEY, "anti"
        )
        self.displaced.commit(self.displaced.next_commit(), duplicates)
        self.silver.commit(self.silver.next_commit(), survivors)

    def recall(self, deliveries: DataFrame) -> DataFrame:
        """Roll back the given `delivery_id`s from Silver and return the changes.

        Each affected key is `deleted`, or `restored` from its highest-ranked displaced version.
        An interrupted recall can be completed by rerunning it.
        """
        recalled_ids = deliveries.select("delivery_id")
        tombstone = {DELETED_COLUMN: lit(True)}
        recalled_duplicates = join_on(
            self.displaced.read(), recalled_ids, ["delivery_id"], "semi"
        )
        self.displaced.commit(
            self.displaced.next_commit(), recalled_duplicates.withColumns(tombstone)
        )

        recalled = materialize(
            join_on(self.silver.read(), recalled_ids, ["delivery_id"], "semi"), "lost"
        )
        restored = materialize(
            _deduplicate_versions(self.displaced.lookup(recalled, DUPLICATE_KEY)),
            "heirs",
        )
        deleted = join_on(
            recalled, restored.select(*DUPLICATE_KEY), DUPLICATE_KEY, "anti"
        )
        changes = restored.unionByName(
            deleted.withColumns(tombstone), allowMissingColumns=True
        )
        self.silver.commit(self.silver.next_commit(), changes)

        before = recalled.select(
            *IDENTITY, col("delivery_id").alias("recalled_delivery")
        )
        action = when(isnull("delivery_id"), "deleted").otherwise("restored")
        return join_on(before, restored, DUPLICATE_KEY, "left").select(
            *before.columns,
            action.alias("recall_action"),
            col("delivery_id").alias("restored_delivery"),
            "transaction_type",
            "amount",
        )
