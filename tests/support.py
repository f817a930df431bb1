"""Helpers for building test data and comparing results."""

import io
import math
import zipfile
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.executions import executions
from txlens.definitions import sql_definition
from txlens.schema import FEED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, SILVER_SCHEMA
from txlens.session import build_session, session_settings

TABLES = (
    "bronze_transactions",
    "bronze_deliveries",
    "transaction_feed",
    "silver_history",
    "address_watchlist",
    "sentinel_rules",
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# The tests run thousands of tiny jobs, which gain nothing from the optimizing JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Midnight UTC on a Thursday: the boundary of epoch-aligned hourly, daily and weekly windows.
START = datetime(2025, 3, 6, tzinfo=timezone.utc)
START_EPOCH = int(START.timestamp())

RAW_DEFAULTS = {
    "timestamp": str(START_EPOCH),
    "sending_address": "payer",
    "receiving_address": "shop",
    "amount": "12.5",
    "transaction_type": "sale",
    "location_region": "Oceania",
    "ip_prefix": "10.1",
    "login_frequency": "4",
    "session_duration": "17",
    "purchase_pattern": "steady",
    "age_group": "25-34",
    "risk_score": "41.25",
    "anomaly": "low_risk",
}
SILVER_DEFAULTS = {
    **RAW_DEFAULTS,
    "timestamp": START,
    "amount": 12.5,
    "ip_prefix": 10.1,
    "login_frequency": 4,
    "session_duration": 17,
    "risk_score": 41.25,
    "dq_flag_amount": False,
    "dq_flag_risk_score": False,
    "dq_flag_region": False,
}


def create_local_session(warehouse: Path) -> SparkSession:
    """Create a session in a zone with DST and a half-hour offset, which must not affect results."""
    settings = {
        "spark.master": "local[8]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(warehouse),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("txlens-tests", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_raw_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a raw DataFrame with one row per override dict, using defaults for other columns."""
    rows = [{**RAW_DEFAULTS, **override} for override in overrides]
    return spark.createDataFrame(arrow_table(rows, RAW_SCHEMA))


def make_feed_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a feed DataFrame with one row per override dict, using defaults for other columns."""
    rows = [
        {"message_id": message_id, "received_at": START, **RAW_DEFAULTS, **override}
        for message_id, override in enumerate(overrides)
    ]
    return spark.createDataFrame(arrow_table(rows, FEED_SCHEMA))


def make_silver_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a Silver DataFrame with one row per override dict, using defaults for other columns."""
    rows = [{**SILVER_DEFAULTS, **override} for override in overrides]
    return spark.createDataFrame(arrow_table(rows, SILVER_SCHEMA))


def make_payment(sender, receiver, seconds=0, amount=12.5, kind="transfer") -> dict:
    """Return the Silver column overrides for a payment from `sender` to `receiver`."""
    return {
        "sending_address": sender,
        "receiving_address": receiver,
        "timestamp": None if seconds is None else timestamp_at(seconds),
        "amount": amount,
        "transaction_type": kind,
    }


def make_csv_text(*overrides: dict, columns=RAW_COLUMNS, line_end="\n") -> str:
    """Build CSV text with one raw row per override dict. Values are not quoted or escaped."""
    rows = [{**RAW_DEFAULTS, **override} for override in overrides]
    lines = [
        columns,
        *([row.get(name.lower()) or "" for name in columns] for row in rows),
    ]
    return "".join(",".join(line) + line_end for line in lines)


def make_zip(
    members: dict[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values()) for row in collect_dicts(df.select(*columns or df.columns))
    ]


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_tuples(df, column)]


def get_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the modification time of each non-hidden file under a directory, keyed by path."""
    files = (path for path in Path(directory).rglob("[!.]*") if path.is_file())
    return {str(path): path.stat().st_mtime_ns for path in files}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on `df`, this is the final adaptive plan."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def run_sql(
    statement: str, data_dir: str | None = None, **relations: pa.Table
) -> pa.Table:
    """Run DuckDB SQL over the tables in `data_dir`. `relations` adds or overrides tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in set(TABLES) - set(relations) if data_dir else ():
            path = Path(data_dir) / f"{name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(name)
        for name, table in relations.items():
            connection.from_arrow(table).create(name)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return exact_values, rounded_floats


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order may differ.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_same, actual_row, expected_row)), (actual_row, expected_row)


def assert_matches_definition(spark: SparkSession, query, data_dir: str) -> None:
    """Assert the query matches the SQL file of the same name and uses no unscalable operators."""
    with executions(spark) as executed:
        result = query(spark, data_dir).toArrow()
    assert_same_table(result, run_sql(sql_definition(query.__name__), data_dir))
    assert not executed.steps_like(UNSCALABLE_OPERATORS)
