"""Small synthetic test tables with deliberately malformed data.

The data is skewed so that one address accounts for a third of the rows. Timestamps cluster around
hour, day and week boundaries, and every column contains nulls and extreme values.
"""

import math
import random
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    START_EPOCH,
    arrow_table,
    timestamp_at,
    make_csv_text,
    make_zip,
)
from txlens.schema import (
    DELIVERY_SCHEMA,
    FEED_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
    SILVER_KEY,
    SILVER_SCHEMA,
)

EXCHANGE_ADDRESS = "0x" + "e" * 40
ADDRESSES = [f"0x{i:040x}" for i in range(10, 50)]
EDGE_CASE_ADDRESSES = [
    None,
    "",
    " ",
    EXCHANGE_ADDRESS.upper(),
    f" {EXCHANGE_ADDRESS} ",
    "\t0xa",
    "É",
    "é",
    "\uffff",
    "😀",
]
OFFSETS = [0, 1, 9, 10, 11, 1799, 1800, 1801, 3599, 3600, 3601, 7200, 86_399]
REGIONS = ["Asia", "Europe", "Africa"]
EDGE_CASE_REGIONS = [None, "", "asia", "Ásia", "0.0"]
TRANSACTION_TYPES = [
    "sale",
    "sale",
    "transfer",
    "transfer",
    "purchase",
    "scam",
    "phishing",
]
EDGE_CASE_TYPES = [None, "SCAM", "sale ", "refund"]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -7.5,
    0.004,
    1.005,
    1e12,
    3e30,
]
EDGE_CASE_DOUBLE_STRINGS = [
    None,
    "",
    "None",
    "NaN",
    "-Infinity",
    "12,5",
    " 8.25 ",
    "1e2",
    "12d",
    "1_0",
    "3e30",
]
EDGE_CASE_INTEGER_STRINGS = [
    None,
    "none",
    "3.7",
    ".5",
    "-2.9",
    "+4",
    "1e3",
    ".",
    "5.",
    "4000000000",
    "٣",
    "7\n",
]
EDGE_CASE_EPOCHS = [
    None,
    "none",
    "0",
    "-1",
    "1741219200000",
    "1741219200001",
    "9" * 20,
    "2025-03-06",
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
WATCHLIST_SCHEMA = pa.schema(
    {
        "entry_id": pa.int64(),
        "address": pa.string(),
        "reason": pa.string(),
        "listed_at": _TIMESTAMP_TYPE,
        "delisted_at": _TIMESTAMP_TYPE,
    }
)
RULE_SCHEMA = pa.schema(
    {"rule_id": pa.int64(), "column_name": pa.string(), "sentinel": pa.string()}
)
SENTINEL_RULES = [
    ("amount", "none"),
    ("amount", "none"),
    ("amount", ""),
    ("amount", None),
    ("Amount", "none"),
    ("timestamp", None),
    ("location_region", "0"),
    ("anomaly", "never seen"),
    ("device", None),
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, common_values, edge_cases, edge_case_rate=0.1):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else common_values
        )

    def address(self):
        return (
            EXCHANGE_ADDRESS
            if self.random.random() < 1 / 3
            else self.pick(ADDRESSES, EDGE_CASE_ADDRESSES)
        )

    def seconds(self) -> int:
        day = self.random.choice([-20, -7, -1, 0, 0, 0, 1, 1, 2, 7])
        offset = self.pick(OFFSETS, range(86_400), 0.2)
        return day * 86_400 + self.random.choice([-1, 1]) * offset

    def instant(self):
        edge_cases = [None, datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc)]
        return self.pick(
            [timestamp_at(self.seconds() + self.pick([0], [0.25, 0.999999]))],
            edge_cases,
            0.04,
        )

    def text_cells(self) -> dict:
        transaction_type = self.pick(TRANSACTION_TYPES, EDGE_CASE_TYPES)
        patterns = ["bulk"] if transaction_type == "scam" else ["steady", "impulse"]
        return {
            "sending_address": self.address(),
            "receiving_address": self.address(),
            "transaction_type": transaction_type,
            "location_region": self.pick(
                [self.pick(REGIONS, EDGE_CASE_REGIONS)], ["0"], 0.01
            ),
            "purchase_pattern": self.pick(patterns, [None, " ", "注" * 300]),
            "age_group": self.pick(["18-24", "65+"], [None, "18–24"]),
            "anomaly": self.pick(
                ["low_risk", "medium_risk", "high_risk"], [None, "LOW_RISK"]
            ),
        }

    def amount(self) -> float:
        return self.pick(
            [89.99, 90.0, 95.5, 100.0, 100.0], [0.01, 7.0, 5000.0, 81234.56], 0.3
        )

    def silver_row(self) -> dict:
        return {
            **self.text_cells(),
            "timestamp": self.instant(),
            "amount": self.pick([self.amount()], EDGE_CASE_NUMBERS),
            "ip_prefix": self.pick([10.1, 192.168], [None, math.nan]),
            "login_frequency": self.pick([1, 2, 3], [None, -1, 2**31 - 1]),
            "session_duration": self.pick(range(1, 90), [None, -(2**31)]),
            "risk_score": self.pick(
                [self.random.randrange(400) / 4], EDGE_CASE_NUMBERS, 0.01
            ),
            "dq_flag_amount": self.pick([False], [True, None]),
            "dq_flag_risk_score": self.pick([False], [True, None]),
            "dq_flag_region": self.pick([False], [True, None]),
        }

    def raw_row(self) -> dict:
        epoch = START_EPOCH + self.seconds()
        score = self.pick(
            [str(self.random.randrange(400) / 4)], EDGE_CASE_DOUBLE_STRINGS, 0.03
        )
        return {
            **self.text_cells(),
            "timestamp": self.pick(
                [f"{epoch}"] * 8 + [f" {epoch}", f"{epoch}.75"], EDGE_CASE_EPOCHS
            ),
            "amount": self.pick(
                [self.pick([str(self.amount())], EDGE_CASE_DOUBLE_STRINGS)],
                ["none"],
                0.01,
            ),
            "ip_prefix": self.pick(["10.1", "10.10"], [None, "10.0.0.1", "fd00::"]),
            "login_frequency": self.pick(["1", "2"], EDGE_CASE_INTEGER_STRINGS),
            "session_duration": self.pick(["30", "45"], EDGE_CASE_INTEGER_STRINGS),
            "risk_score": self.pick([score], ["none"], 0.01),
        }

    def with_repeats(self, make_row, count: int) -> list[dict]:
        """Generate rows, then add exact duplicates, duplicate keys and one heavily repeated row."""
        rows = [make_row() for _ in range(count)]
        for row in self.random.choices(rows, k=count // 3):
            key = {name: row[name] for name in SILVER_KEY}
            rows.append(
                self.random.choice(
                    [row, {**make_row(), **key}, {**row, "anomaly": None}]
                )
            )
        rows += [rows[0]] * (count // 5)
        self.random.shuffle(rows)
        return rows

    def messages(self, count: int) -> list[dict]:
        rows = [
            {
                "message_id": i * 7,
                "received_at": timestamp_at(self.seconds() + 0.5),
                **row,
            }
            for i, row in enumerate(self.with_repeats(self.raw_row, count))
        ]
        rows += self.random.choices(rows, k=count // 4)
        self.random.shuffle(rows)
        return rows

    def delivery(self, delivery_id: int) -> dict:
        columns = self.random.sample([*RAW_COLUMNS, "note"], k=self.pick([14], [12]))
        rows = [
            {
                name: f'"{value}"' if "," in (value or "") else value
                for name, value in row.items()
            }
            for row in self.with_repeats(self.raw_row, self.random.choice([1, 6, 40]))
        ]
        line_end = self.random.choice(["\n", "\r\n", "\r", "\n  \n"])
        csv_text = self.pick([""], ["\ufeff", "\n"], 0.3) + make_csv_text(
            *self.pick([rows], [[]]),
            columns=[self.pick([name], [name.upper()]) for name in columns],
            line_end=line_end,
        )
        archive = make_zip({"notes.txt": "x", "transactions.csv": csv_text})
        edge_cases = [
            None,
            None,
            archive[:-30],
            b"",
            make_zip({"old/transactions.csv": csv_text}),
        ]
        return {
            "delivery_id": delivery_id,
            "landed_at": timestamp_at(delivery_id),
            "zip_bytes": self.pick([archive], edge_cases, 0.35),
            "plain_csv": self.pick([csv_text.rstrip("\r\n")], [None, ""], 0.4),
        }

    def entry(self, entry_id: int) -> dict:
        return {
            "entry_id": entry_id,
            "address": self.pick(
                ADDRESSES[:3] + [EXCHANGE_ADDRESS],
                [*EDGE_CASE_ADDRESSES, "unseen"],
                0.3,
            ),
            "listed_at": self.pick([self.instant()], [None], 0.2),
            "delisted_at": self.pick([self.instant()], [None], 0.3),
        }


def generate_edge_case_tables(seed: int = 7, size: int = 600) -> dict[str, pa.Table]:
    generator = _RowGenerator(seed)
    rules = [
        dict(zip(RULE_SCHEMA.names, (rule_id, *rule)))
        for rule_id, rule in enumerate(SENTINEL_RULES)
    ]
    entries = [generator.entry(entry_id) for entry_id in range(60)]
    return {
        "bronze_transactions": arrow_table(
            generator.with_repeats(generator.raw_row, size), RAW_SCHEMA
        ),
        "silver_history": arrow_table(
            generator.with_repeats(generator.silver_row, size), SILVER_SCHEMA
        ),
        "transaction_feed": arrow_table(generator.messages(size), FEED_SCHEMA),
        "bronze_deliveries": arrow_table(
            [generator.delivery(i) for i in range(60)], DELIVERY_SCHEMA
        ),
        "address_watchlist": pa.Table.from_pylist(entries, WATCHLIST_SCHEMA),
        "sentinel_rules": pa.Table.from_pylist(rules, RULE_SCHEMA),
    }


def split(table: pa.Table, num_parts: int) -> list[pa.Table]:
    part_size = math.ceil(table.num_rows / num_parts)
    return [table.slice(i * part_size, part_size) for i in range(num_parts)]


def _write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir()
        for i, part in enumerate(split(table, 3)):
            pq.write_table(part, table_dir / f"part-{i}.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 7, size: int = 600) -> str:
    return _write_tables(output_dir, generate_edge_case_tables(seed, size))


def write_empty_tables(output_dir: Path) -> str:
    """Write empty transaction tables, leaving only the sentinel rules and watchlist populated."""
    reference_tables = ("sentinel_rules", "address_watchlist")
    tables = {
        name: table if name in reference_tables else table[:0]
        for name, table in generate_edge_case_tables().items()
    }
    return _write_tables(output_dir, tables)
