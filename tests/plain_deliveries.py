"""Line-by-line reference parser for deliveries, using the standard library to verify Spark."""

import csv
import io
import re
import zipfile
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.support import arrow_table
from txlens.schema import DELIVERY_SCHEMA, RAW_COLUMNS, RAW_SCHEMA


@dataclass
class Reading:
    delivery: dict
    origin: str | None = None
    status: str = "no_file"
    member_count: int | None = None
    missing_columns: str | None = None
    raw_lines: int = 0
    rows: list[dict] = field(default_factory=list)

    def read(self) -> "Reading":
        if self.delivery["zip_bytes"] is not None:
            self.origin = "archive"
            self._read_archive()
        elif self.delivery["plain_csv"] is not None:
            self.origin = "plain"
            self._read_text(self.delivery["plain_csv"])
        return self

    def _read_archive(self) -> None:
        try:
            archive = zipfile.ZipFile(io.BytesIO(self.delivery["zip_bytes"]))
            members = {name: archive.read(name) for name in archive.namelist()}
        except zipfile.BadZipFile:
            self.status = "bad_archive"
            return
        self.member_count, self.status = len(members), "missing_member"
        if "transactions.csv" in members:
            self._read_text(members["transactions.csv"].decode())

    def _read_text(self, text: str) -> None:
        lines = (
            re.sub("\r\n?", "\n", text.removeprefix("\ufeff"))
            .removesuffix("\n")
            .split("\n")
        )
        records = [next(csv.reader([line])) for line in lines if line.strip(" ")]
        if len(records) < 2:
            self.status = "empty"
            return
        header = [name.lower() for name in records[0]]
        if missing := sorted(name for name in RAW_COLUMNS if name not in header):
            self.status, self.missing_columns = "missing_column", ",".join(missing)
            return
        self.status, self.raw_lines = "ok", len(lines) - 1
        for line in records[1:]:
            padded = line + [""] * len(header)
            row = {name: padded[header.index(name)] or None for name in RAW_COLUMNS}
            self.rows.append({**self.delivery, **row})


def read_deliveries(data_dir: str) -> list[Reading]:
    deliveries = pq.read_table(f"{data_dir}/bronze_deliveries.parquet").to_pylist()
    return [Reading(delivery).read() for delivery in deliveries]


def read_delivered_rows(data_dir: str) -> pa.Table:
    """Return `delivery_id`, `landed_at` and the raw columns for every data line."""
    rows = [row for result in read_deliveries(data_dir) for row in result.rows]
    return arrow_table(rows, StructType([*DELIVERY_SCHEMA[:2], *RAW_SCHEMA]))


def find_duplicate_deliveries(data_dir: str) -> list[tuple]:
    """Return each duplicate's ID and landing time, those of its original, and its row count."""
    first_seen, duplicates = {}, []
    valid_results = (
        result for result in read_deliveries(data_dir) if result.status == "ok"
    )
    deliveries = [
        (r.delivery["landed_at"], r.delivery["delivery_id"], r.rows)
        for r in valid_results
    ]
    for landed_at, delivery_id, rows in sorted(deliveries):
        content = sorted(repr([row[name] for name in RAW_COLUMNS]) for row in rows)
        original = first_seen.setdefault(tuple(content), (delivery_id, landed_at))
        if original != (delivery_id, landed_at):
            duplicates.append((delivery_id, landed_at, *original, len(rows)))
    return sorted(duplicates)
