"""Bronze sources that provide the raw input for a build."""

import logging
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from txlens.sources import csv_files, deliveries, files
from txlens.sources.landing import read_landed_files
from txlens.sources.scratch import ScratchTables
from txlens.sources.tables import InvalidInput, read_table, write_table

log = logging.getLogger(__name__)


class Bronze(Protocol):
    """A lazy source of raw transactions. Nothing is read until a method is called."""

    def rows(self) -> DataFrame:
        """Return the transactions as string columns."""

    def raw_total(self) -> int:
        """Return the number of records that the supplier sent, for the quality report."""


@dataclass
class TableBronze:
    """A source backed by a Parquet or registered table. The raw total is its row count."""

    spark: SparkSession
    location: str

    def rows(self) -> DataFrame:
        return self._table

    def raw_total(self) -> int:
        return self._table.count()

    @cached_property
    def _table(self) -> DataFrame:
        return read_table(self.spark, self.location)


@dataclass
class CsvBronze:
    """A CSV file or directory. The raw total is the physical line count, excluding headers."""

    spark: SparkSession
    path: str

    def rows(self) -> DataFrame:
        return csv_files.read_csv(self.spark, self.path)

    def raw_total(self) -> int:
        return csv_files.count_raw_lines(self.spark, self.path)


@dataclass
class DeliveryBronze:
    """A source that unpacks deliveries once. The raw total counts non-header lines in valid files.

    Invalid deliveries are recorded with their reasons at `rejected_path` and do not fail the load.
    Without that path, every delivery must be valid or superseded by its archive.
    """

    landed: DataFrame
    rejected_path: str | None = None
    member: str = deliveries.DEFAULT_MEMBER

    def rows(self) -> DataFrame:
        return deliveries.parse_data_rows(self._unpacked)

    def raw_total(self) -> int:
        return self._unpacked.agg(F.sum("raw_lines")).first()[0] or 0

    def verdicts(self) -> DataFrame:
        """Return one status row per delivery."""
        return deliveries.verdicts(self._unpacked)

    def close(self) -> None:
        """Release the unpacked data. Previously returned DataFrames can no longer be read."""
        self._scratch.release(vars(self).pop("_unpacked", None))

    @cached_property
    def _scratch(self) -> ScratchTables:
        return ScratchTables(self.landed.sparkSession, "unpacked")

    @cached_property
    def _unpacked(self) -> DataFrame:
        status = col("status")
        observation = Observation()
        plain_count = count_if(status.isNotNull() & (col("origin") == "plain")).alias(
            "plain"
        )
        rejected_count = count_if(status != "ok").alias("rejected")
        blocks = deliveries.unpack(self.landed, self.member)
        unpacked = self._scratch.save(
            blocks.observe(observation, plain_count, rejected_count)
        )
        if self.rejected_path is None:
            self._refuse(unpacked)
        else:
            self._report(unpacked, **observation.get)
        return unpacked

    def _report(self, unpacked: DataFrame, plain: int, rejected: int) -> None:
        write_table(deliveries.rejected(unpacked), self.rejected_path)
        if plain:
            log.warning(
                "%d deliveries came without an archive; reading their plain CSV", plain
            )
        if rejected:
            log.warning(
                "%d deliveries rejected; ids and reasons: %s",
                rejected,
                self.rejected_path,
            )

    def _refuse(self, unpacked: DataFrame) -> None:
        rejection = (
            deliveries.rejected(unpacked).filter(col("status") != "superseded").first()
        )
        if rejection is None:
            return
        if rejection.status == "missing_member":
            raise FileNotFoundError(
                f"no member {self.member!r} among {rejection.members}: {rejection.asDict()}"
            )
        raise InvalidInput(f"unusable delivery: {rejection.asDict()}")


def open_export(
    spark: SparkSession, csv_path: str, archive_path: str, member: str | None = None
) -> Bronze:
    """Open an export from its archive, falling back to the plain CSV if there is no archive.

    `member` defaults to the CSV file's name.
    """
    if not files.exists(spark, archive_path):
        log.warning("no archive at %s; reading %s", archive_path, csv_path)
        return CsvBronze(spark, csv_path)
    archive = read_landed_files(spark, None, [archive_path])
    return DeliveryBronze(archive, member=member or csv_path.rpartition("/")[2])
