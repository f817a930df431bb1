"""Star schema for reporting on Silver: facts and an address dimension with stable surrogate keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, xxhash64
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from txlens.functions.addresses import with_packed, with_unpacked
from txlens.operators.joins import join_on
from txlens.operators.reshape import unpivot_parties, stack_records
from txlens.operators.scans import with_global_row_number
from txlens.schema import RECEIVER, SENDER, SILVER_SCHEMA
from txlens.sources import files
from txlens.sources.scratch import materialize
from txlens.sources.tables import InvalidInput, empty_table, write_table

_KEY_COLUMNS = {SENDER: "sender_key", RECEIVER: "receiver_key"}
_SCHEMAS = {
    "addresses": StructType()
    .add("address", StringType())
    .add("address_key", LongType())
    .add("first_load", IntegerType()),
    "facts": StructType(
        [
            StructField("load", IntegerType()),
            *(StructField(name, LongType()) for name in _KEY_COLUMNS.values()),
            *(field for field in SILVER_SCHEMA if field.name not in _KEY_COLUMNS),
        ]
    ),
}


def _fingerprint(address: str) -> Column:
    return xxhash64(address)


def _with_surrogate_keys(silver: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add sender and receiver surrogate keys. The dimension must contain all their addresses.

    Joins on address hashes to reduce shuffle size, falling back to full addresses on any collision.
    """
    collisions = (
        addresses.groupBy(_fingerprint("address")).count().filter(col("count") > 1)
    )
    to_join_key = _fingerprint if collisions.isEmpty() else col
    facts = silver.withColumns({party: to_join_key(party) for party in _KEY_COLUMNS})
    for party, key_col in _KEY_COLUMNS.items():
        # A shuffle hash join streams the wide fact rows; a sort-merge join would sort and spill them.
        key_lookup = addresses.select(to_join_key("address"), "address_key").toDF(
            party, key_col
        )
        facts = join_on(facts, key_lookup.hint("shuffle_hash"), [party])
    return facts


@dataclass(frozen=True)
class StarSchema:
    """Manages `addresses` and `facts`, with one directory per load. Key 0 is the null address."""

    spark: SparkSession
    root: str

    def load(self, silver: DataFrame, load_id: int) -> None:
        """Append a load's new addresses and then its facts, skipping any step already completed.

        Loads are numbered from 1 and must run one at a time. Earlier loads are never rewritten.
        """
        if load_id < 1:
            raise InvalidInput("loads are numbered from 1")
        if not self._is_stored("addresses", 0):
            unknown_member = {
                "address": lit(None),
                "address_key": lit(0),
                "first_load": lit(0),
            }
            self._store(
                "addresses", 0, self.spark.range(0, 1, 1, 1).withColumns(unknown_member)
            )
        if not self._is_stored("addresses", load_id):
            self._store("addresses", load_id, self._new_addresses(silver, load_id))
        if not self._is_stored("facts", load_id):
            facts = _with_surrogate_keys(silver, self.read("addresses"))
            self._store("facts", load_id, facts.withColumn("load", lit(load_id)))

    def read(self, table: str) -> DataFrame:
        """Read all completed loads of `addresses` or `facts`."""
        names = files.list_names(self.spark, files.join_path(self.root, table))
        completed_paths = [
            self._location(table, name)
            for name in names
            if self._is_stored(table, name)
        ]
        if not completed_paths:
            return empty_table(self.spark, _SCHEMAS[table])
        return self.spark.read.schema(_SCHEMAS[table]).parquet(*completed_paths)

    def address_usage(self) -> DataFrame:
        """Return the address dimension with each key's fact counts as sender and as receiver."""
        roles = dict(zip(("sent_facts", "received_facts"), _KEY_COLUMNS.values()))
        unpivoted = stack_records(
            {"address_key": col(key), "role": lit(role)} for role, key in roles.items()
        )
        counts = (count_if(col("role") == role).alias(role) for role in roles)
        usage = self.read("facts").select(unpivoted).groupBy("address_key").agg(*counts)
        return join_on(self.read("addresses"), usage, ["address_key"], "left").fillna(
            0, [*roles]
        )

    def _new_addresses(self, silver: DataFrame, load_id: int) -> DataFrame:
        existing = self.read("addresses")
        (max_key,) = existing.agg(F.max("address_key")).first()
        incoming = with_packed(
            unpivot_parties(silver).select("address"), "address"
        ).distinct()
        unmatched = incoming.join(with_packed(existing, "address"), "address", "anti")
        new_addresses = with_unpacked(unmatched, "address")
        numbered = with_global_row_number(
            materialize(new_addresses, "addresses"), [col("address")], "position"
        )
        dimension_cols = {
            "address_key": col("position") + max_key,
            "first_load": lit(load_id),
        }
        return numbered.withColumns(dimension_cols)

    def _location(self, table: str, load_id: int | str) -> str:
        return files.join_path(self.root, table, str(load_id))

    def _is_stored(self, table: str, load_id: int | str) -> bool:
        return (
            files.completed_at(self.spark, self._location(table, load_id)) is not None
        )

    def _store(self, table: str, load_id: int, df: DataFrame) -> None:
        write_table(df.to(_SCHEMAS[table]), self._location(table, load_id))
