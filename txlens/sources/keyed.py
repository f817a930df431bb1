"""Upserts on plain Parquet, for clusters without a table format that supports `MERGE INTO`.

Each commit is a regular partitioned output folder, ignored until Spark marks it complete. Write
cost is therefore proportional to the change, partial commits are invisible, and replays are skipped.

The table is partitioned, usually by day. Each partition consists of layers: a snapshot plus the
deltas of later commits, merged on read by keeping the latest row per key. Lookups scan only the
partitions they need, and only partitions that keep changing are compacted into a new snapshot.
"""

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    pmod,
    timestamp_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from txlens.functions.times import DAY, time_bucket
from txlens.operators.joins import join_on
from txlens.operators.ranking import first_per_key
from txlens.sources import files
from txlens.sources.tables import (
    SMALL_ROW_GROUP_OPTIONS,
    rebalance_partitions,
    empty_table,
)

# Tombstone flag: set it to true on a committed row to delete that key from the table.
DELETED_COLUMN = "_deleted"
# Day partition for null timestamps; sorts before the day of any valid timestamp.
NULL_DAY_PARTITION = -(10**9)
NUM_HASH_PARTITIONS = 16

_METADATA_FIELDS = [
    StructField(DELETED_COLUMN, BooleanType()),
    StructField("_commit", LongType()),
]
_COMMIT_FOLDER_PATTERN = re.compile(r"\d+-(changes|snapshot)")
# Between these layer counts, a partition is compacted once its deltas are as large as its base layer.
_MIN_LAYERS, _MAX_LAYERS = 8, 100


def day_partition(timestamp_column: str) -> Column:
    """Return the UTC day number, for use as a table's `part` expression."""
    return coalesce(time_bucket(timestamp_column, DAY), lit(NULL_DAY_PARTITION))


def day_start(day: Column) -> Column:
    """Return the start timestamp of a `day_partition` value, or null for the null partition."""
    return when(day != NULL_DAY_PARTITION, timestamp_seconds(day * DAY))


def hash_partition(column: str) -> Column:
    """Return a hash-based `part` expression for tables whose keys have no timestamp."""
    return pmod(xxhash64(column), lit(NUM_HASH_PARTITIONS))


def _commit_number(folder: str) -> int:
    return int(folder.partition("-")[0])


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table with one row per key, updated by commits with increasing numbers.

    `part` is the partition expression. It must be an integer that never changes for a given key,
    with no higher cardinality than a date column. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    part: Column

    def next_commit(self) -> int:
        """Return the latest complete commit number plus one, or 0 for a new table."""
        folders = sorted(
            filter(
                _COMMIT_FOLDER_PATTERN.fullmatch,
                files.list_names(self.spark, self.path),
            )
        )
        return next(
            (_commit_number(f) + 1 for f in reversed(folders) if self._is_complete(f)),
            0,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current version, or the one before a commit, isolated from later commits."""
        return self._resolved(self._layers(before=before).values())

    def lookup(
        self, probe_df: DataFrame, join_keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return the rows of `read` that match `probe_df` on partition and immutable join keys."""
        if before == 0 or not self.next_commit():
            return self._visible(self._scan([]))
        keys_df = probe_df.select(*join_keys, self.part.alias("_part"))
        partitions = [
            partition for (partition,) in keys_df.select("_part").distinct().collect()
        ]
        partition_layers = self._layers(partitions, before).values()
        scanned_df = self._scan(chain(*partition_layers)).withColumn("_part", self.part)
        matched_df = join_on(scanned_df, keys_df.distinct(), keys_df.columns, "semi")
        return self._visible(
            self._newest(matched_df)
            if any(layers[1:] for layers in partition_layers)
            else matched_df
        )

    def commit(self, commit_number: int, df: DataFrame) -> None:
        """Upsert `df`, which must have one row per key, unless this commit is already complete."""
        next_number = self.next_commit()
        if commit_number < next_number - 1:
            raise ValueError(f"{self.path} is already past commit {commit_number}")
        if commit_number >= next_number:
            if next_number >= _MIN_LAYERS:
                self.compact(only_if_worthwhile=True)
            self._write(df, f"{commit_number:010}-changes")

    def committed(self, commit_number: int) -> DataFrame:
        """Return the rows written by a commit, excluding tombstones."""
        reader = self.spark.read.schema(self._stored_schema())
        return self._visible(
            reader.parquet(self._location(f"{commit_number:010}-changes"))
        )

    def compact(self, only_if_worthwhile: bool = False) -> None:
        """Snapshot the partitions changed by the last commit, leaving all others untouched."""
        last_commit = f"{self.next_commit() - 1:010}"
        names = files.list_names(self.spark, self._location(f"{last_commit}-changes"))
        partitions = [
            name.partition("=")[2] for name in names if name.startswith("_part=")
        ]
        to_compact = [
            layers
            for layers in self._layers(partitions).values()
            if layers[1:] and (not only_if_worthwhile or self._has_piled_up(layers))
        ]
        if to_compact and not self._is_complete(f"{last_commit}-snapshot"):
            # Keep one tombstone per partition so that a fully deleted partition still gets a snapshot.
            deleted_df = self._scan(
                layer for layers in to_compact for layer in layers[1:]
            ).filter(DELETED_COLUMN)
            tombstones_df = first_per_key(
                deleted_df.withColumn("_part", self.part), ["_part"], self.keys
            )
            self._write(
                self._resolved(to_compact).unionByName(tombstones_df, True),
                f"{last_commit}-snapshot",
            )

    def superseded(self) -> list[str]:
        """List the folders needed only to read old versions, for a retention job to expire."""
        # The last commit may still be replayed, which would read the version before it.
        last_commit = self.next_commit() - 1
        active_layers = {
            layer
            for layers in self._layers(before=last_commit).values()
            for layer in layers
        }
        active_commits = {layer.partition("/")[0] for layer in active_layers}
        stale_layers = (
            layer
            for layer in self._written("*", last_commit)
            if layer not in active_layers
        )
        stale_folders = {
            s if s.partition("/")[0] in active_commits else s.partition("/")[0]
            for s in stale_layers
        }
        return sorted(map(self._location, stale_folders))

    def _location(self, folder: str) -> str:
        return files.join_path(self.path, folder)

    def _is_complete(self, folder: str) -> bool:
        return files.completed_at(self.spark, self._location(folder)) is not None

    def _written(self, partition_glob: str, before: int | None) -> list[str]:
        """List the matching `commit/partition` folders of complete commits, oldest first."""
        layers = sorted(
            files.glob_relative(self.spark, self.path, f"[0-9]*/_part={partition_glob}")
        )
        commits = {layer.partition("/")[0] for layer in layers}
        eligible_commits = (
            name for name in commits if before is None or _commit_number(name) < before
        )
        complete_commits = set(filter(self._is_complete, eligible_commits))
        return [
            layer for layer in layers if layer.partition("/")[0] in complete_commits
        ]

    def _layers(
        self, partitions: list | None = None, before: int | None = None
    ) -> dict[str, list[str]]:
        """Map each given partition (default: all) to its folders from the latest snapshot onward."""
        pattern = "*" if partitions is None else f"{{{','.join(map(str, partitions))}}}"
        layers_by_partition: dict[str, list[str]] = {}
        for layer in self._written(pattern, before):
            commit, _, partition = layer.partition("/")
            previous_layers = (
                []
                if commit.endswith("snapshot")
                else layers_by_partition.get(partition, [])
            )
            layers_by_partition[partition] = [*previous_layers, layer]
        return layers_by_partition

    def _has_piled_up(self, layers: list[str]) -> bool:
        if len(layers) < _MIN_LAYERS:
            return False
        base_size, *delta_sizes = (
            files.size_in_bytes(self.spark, self._location(f)) for f in layers
        )
        return sum(delta_sizes) >= base_size or len(layers) >= _MAX_LAYERS

    def _resolved(self, partition_layers: Collection[list[str]]) -> DataFrame:
        single_layer_df = self._scan(
            layers[0] for layers in partition_layers if not layers[1:]
        )
        base_df = self._scan(layers[0] for layers in partition_layers if layers[1:])
        deltas_df = self._scan(
            layer for layers in partition_layers for layer in layers[1:]
        )
        unchanged_df = join_on(base_df, deltas_df.select(*self.keys), self.keys, "anti")
        return self._visible(
            single_layer_df.union(unchanged_df).union(self._newest(deltas_df))
        )

    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, *_METADATA_FIELDS])

    def _scan(self, layers: Iterable[str]) -> DataFrame:
        if not (locations := list(map(self._location, layers))):
            return empty_table(self.spark, self._stored_schema())
        return self.spark.read.schema(self._stored_schema()).parquet(*locations)

    def _write(self, df: DataFrame, folder: str) -> None:
        is_deleted = (
            col(DELETED_COLUMN).eqNullSafe(True)
            if DELETED_COLUMN in df.columns
            else lit(False)
        )
        versioned_df = df.withColumns(
            {DELETED_COLUMN: is_deleted, "_commit": lit(_commit_number(folder))}
        )
        columns = [
            col(field.name).cast(field.dataType) for field in self._stored_schema()
        ]
        output_df = rebalance_partitions(
            versioned_df.select(*columns, self.part.alias("_part")), "_part"
        )
        writer = output_df.write.options(
            partitionOverwriteMode="static", **SMALL_ROW_GROUP_OPTIONS
        )
        writer.parquet(self._location(folder), mode="overwrite", partitionBy="_part")

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, [desc("_commit")])

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~col(DELETED_COLUMN)).select(self.schema.names)
