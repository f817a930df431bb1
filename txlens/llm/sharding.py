"""Size-balanced sharding over fixed virtual slots, using only DataFrame functions.

Each record is hashed to one of several thousand slots, and its slot never changes. A small
persisted map assigns slots to shards. When the data or the shard count changes, rebalancing writes
a new version of that map, and only the reassigned slots have to move.

Every unpartitioned window and broadcast in this module has at most one row per slot or shard.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    last,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from txlens.sources import files
from txlens.sources.scratch import materialize
from txlens.sources.tables import InvalidInput, rebalance_partitions

VIRTUAL_SLOTS = 8192
RECORD_OVERHEAD_BYTES = 16
# A shard keeps all its slots if it exceeds the mean size by no more than this fraction.
TOLERANCE = 0.005

_VERSION_PREFIX = "version="


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus the per-record overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES


def _running_sum(
    value: Column, order_by: list[Column | str], *partition_keys: str
) -> Column:
    window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))


def _total(value: Column, *partition_keys: str) -> Column:
    return F.sum(value).over(Window.partitionBy(*partition_keys))


def _largest_first() -> list[Column | str]:
    return [desc("bytes"), "virtual_slot"]


def _assign_initial_shards(slot_sizes: DataFrame, num_shards: int) -> DataFrame:
    """Build the initial map by assigning slots to shards in serpentine order, largest first."""
    cycle_index = (row_number().over(Window.orderBy(*_largest_first())) - 1) % (
        2 * num_shards
    )
    return slot_sizes.withColumn(
        "shard", least(cycle_index, 2 * num_shards - 1 - cycle_index)
    )


def _rebalance_shards(assignments: DataFrame, num_shards: int) -> DataFrame:
    """Reassign the smallest slots of overloaded shards, and all slots of removed shards.

    Evicted slots and the other shards' spare capacity are both mapped to cumulative ranges in
    [0, 1]. Each slot moves to the shard whose range contains the slot's midpoint.
    """
    # Add one byte so that empty slots, which later records will fill, are also spread evenly.
    weight = col("bytes") + 1
    shard = col("shard")
    mean = col("mean")
    cum_load = _running_sum(weight, _largest_first(), "shard")
    in_tolerance = _total(weight, "shard") <= mean * (1 + TOLERANCE)
    is_retained = (shard < num_shards) & (
        in_tolerance | (cum_load - weight / 2 <= mean) | (cum_load == weight)
    )
    slots = assignments.withColumn("mean", _total(weight) / num_shards).withColumn(
        "stays", is_retained
    )
    retained = slots.filter("stays")
    evicted = slots.filter(~col("stays"))

    all_shards = assignments.sparkSession.range(num_shards).select(
        col("id").cast("int"), lit(0)
    )
    slot_loads = slots.select(when(col("stays"), shard), weight).union(all_shards)
    shard_loads = (
        slot_loads.toDF("shard", "load")
        .groupBy("shard")
        .agg(F.sum("load").alias("load"))
    )
    headroom = _total(col("load")) / num_shards - col("load")
    underloaded = shard_loads.withColumn("room", headroom).filter(
        shard.isNotNull() & (col("room") > 0)
    )

    def compute_offset(
        length: Column, order_by: list[Column | str], own_fraction: float
    ) -> Column:
        start = _running_sum(length, order_by) - length
        return ((start + own_fraction * length) / _total(length)).alias("along")

    offsets = underloaded.select(
        "shard", compute_offset(col("room"), [desc("room"), "shard"], 0)
    ).unionByName(
        evicted.select(
            "virtual_slot", "bytes", compute_offset(weight, _largest_first(), 0.5)
        ),
        True,
    )
    target_shard = last("shard", ignorenulls=True).over(
        Window.orderBy("along", "virtual_slot")
    )
    reassigned = offsets.withColumn("shard", target_shard).filter(
        col("virtual_slot").isNotNull()
    )
    columns = ["virtual_slot", "bytes", "shard"]
    return retained.select(columns).union(reassigned.select(columns))


class SlotMap:
    """A versioned slot-to-shard map for one dataset. Versions are immutable and numbered from 1.

    Records are hashed by `doc_id` and text, so duplicate texts and null or duplicate ids do not
    cause skew. Fully identical rows share a slot and are all kept. For empty input, slots are
    distributed evenly. A record larger than the target shard size results in an oversized shard.
    """

    def __init__(self, spark: SparkSession, base_path: str, slots: int = VIRTUAL_SLOTS):
        self._spark = spark
        self._folder = base_path
        self._slots = slots

    def with_slots(self, docs: DataFrame) -> DataFrame:
        """Prepare `docs` for sharding by adding or replacing `virtual_slot` and `size`."""
        slot = pmod(xxhash64("doc_id", coalesce("text", lit(""))), lit(self._slots))
        return docs.withColumns(
            {"virtual_slot": slot.cast("int"), "size": record_size()}
        )

    def versions(self) -> list[int]:
        """Return the fully written versions, oldest first."""
        return [
            n
            for n in self._begun()
            if files.completed_at(self._spark, self._location(n))
        ]

    def read(self, version: int) -> DataFrame:
        """Read each `virtual_slot` with its `shard` and its size in `bytes` as of this version."""
        mapping = self._spark.read.parquet(self._location(version))
        if mapping.count() != self._slots:
            raise InvalidInput(
                f"the map in {self._folder} does not have {self._slots} slots"
            )
        return mapping

    def rebalance(self, records: DataFrame, num_shards: int) -> int:
        """Write a version that balances `records` over `num_shards` shards; return its number."""
        if not 1 <= num_shards <= self._slots:
            raise InvalidInput(
                f"the number of shards must lie between 1 and {self._slots}"
            )
        all_slots = self._spark.range(self._slots).select(col("id").cast("int"), lit(0))
        sizes = records.select("virtual_slot", "size").union(all_slots)
        totals = sizes.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
        slot_sizes = materialize(totals, "slots")
        if versions := self.versions():
            assignments = slot_sizes.join(
                broadcast(self.read(versions[-1]).drop("bytes")), "virtual_slot"
            )
        else:
            assignments = _assign_initial_shards(slot_sizes, num_shards)
        version = max(self._begun(), default=0) + 1
        _rebalance_shards(assignments, num_shards).coalesce(1).write.parquet(
            self._location(version)
        )
        return version

    def moves(self, old_version: int, new_version: int) -> DataFrame:
        """Return the slots reassigned from `old_shard` to `shard` between two versions."""
        old_mapping = self.read(old_version).select(
            "virtual_slot", col("shard").alias("old_shard")
        )
        joined = self.read(new_version).join(old_mapping, "virtual_slot")
        return joined.filter(col("shard") != col("old_shard"))

    def assign(self, records: DataFrame, version: int) -> DataFrame:
        """Add or replace each record's `shard`, without a shuffle."""
        mapping = broadcast(self.read(version).drop("bytes"))
        return records.drop("shard").join(mapping, "virtual_slot")

    def number(self, records: DataFrame, version: int) -> DataFrame:
        """Add or replace `shard` and `position`, the record's zero-based index within its shard.

        Records are numbered within each slot, then offset by the row counts of the preceding
        slots, so that no task sorts a whole shard.
        """
        counts = self.assign(records.groupBy("virtual_slot").count(), version)
        offset = _running_sum(col("count"), ["virtual_slot"], "shard") - col("count")
        slot_offsets = broadcast(
            counts.select("virtual_slot", "shard", offset.alias("position"))
        )
        row_in_slot = row_number().over(
            Window.partitionBy("virtual_slot").orderBy("doc_id", "size")
        )
        with_offsets = records.drop("shard", "position").join(
            slot_offsets, "virtual_slot"
        )
        return with_offsets.withColumn("position", col("position") + row_in_slot - 1)

    def write(self, records: DataFrame, version: int, output_path: str) -> None:
        """Write the records to a new path, partitioned by shard, with several tasks per shard."""
        partitioned = rebalance_partitions(self.assign(records, version), "shard")
        ordered = partitioned.sortWithinPartitions("shard", "virtual_slot", "doc_id")
        ordered.write.parquet(output_path, partitionBy="shard")

    def _location(self, version: int) -> str:
        return files.join_path(self._folder, f"{_VERSION_PREFIX}{version}")

    def _begun(self) -> list[int]:
        names = files.list_names(self._spark, self._folder)
        return sorted(
            int(n.partition("=")[2]) for n in names if n.startswith(_VERSION_PREFIX)
        )
