"""Readers for deliveries: ZIP archives expected to contain a CSV file, or plain CSV fallbacks.

`unpack` emits one status row per delivery (with `status` set) and, for valid deliveries, block
rows (with `text` set). Blocks are independent, so a large delivery can be parsed by many tasks in
parallel.
"""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    isnotnull,
    length,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from txlens.schema import RAW_COLUMNS
from txlens.sources import unzip

DEFAULT_MEMBER = "transactions.csv"
# Parquet readers and writers buffer thousands of rows at once, so blocks must be small.
BLOCK_CHARS = 32 << 10

# Matches a comma and one field: either quoted (with "" as an escaped quote) or up to the next comma.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'

# Serialize the unzip module with the task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(unzip)


def unpack(
    deliveries: DataFrame,
    member: str = DEFAULT_MEMBER,
    block_chars: int | None = BLOCK_CHARS,
) -> DataFrame:
    """Unpack each delivery into status and block rows, passing through all non-content columns.

    Blocks hold about `block_chars` characters; pass None to return only status rows. A reason in
    the optional `skipped` column overrides that delivery's status.
    """
    passthrough_schema = deliveries.drop(*unzip.CONTENT_COLUMNS).schema
    schema = StructType([*passthrough_schema, *from_arrow_schema(unzip.BLOCK_SCHEMA)])
    fallback_csv = when(col("zip_bytes").isNull(), col("plain_csv").cast("binary"))
    unpacked = deliveries.withColumn("plain_csv", fallback_csv).mapInArrow(
        lambda batches: unzip.unpack_batches(batches, member, block_chars), schema
    )
    if "skipped" not in deliveries.columns:
        return unpacked
    return unpacked.withColumn("status", coalesce("skipped", "status")).drop("skipped")


def verdicts(unpacked: DataFrame) -> DataFrame:
    """Return one row per delivery with its origin, `members` and status (`ok` or a reason)."""
    return unpacked.where(col("status").isNotNull()).drop(
        "positions", "raw_lines", "text"
    )


def rejected(unpacked: DataFrame) -> DataFrame:
    """Return the status rows of deliveries that cannot be loaded."""
    return verdicts(unpacked).where(col("status") != "ok")


def inspect_deliveries(
    deliveries: DataFrame, member: str = DEFAULT_MEMBER
) -> DataFrame:
    """Return each delivery's status row without emitting file contents from the unzip step."""
    content = deliveries.select("delivery_id", *unzip.CONTENT_COLUMNS)
    return verdicts(unpack(content, member, block_chars=None))


def member_inventory(statuses: DataFrame, member: str = DEFAULT_MEMBER) -> DataFrame:
    """List the members of each readable ZIP in `statuses`. An empty ZIP yields one null entry."""
    has_expected_member = array_contains("members", member).alias("expected_present")
    entries = posexplode_outer("members").alias("member_position", "member_name")
    inventory = statuses.where(isnotnull("members")).select(
        "delivery_id", entries, has_expected_member
    )
    return inventory.withColumn("member_position", col("member_position") + 1)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def _split_fields(line: Column) -> Column:
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def parse_data_rows(
    unpacked: DataFrame,
    keep: Sequence[str] = ("delivery_id",),
    with_verdicts: bool = False,
) -> DataFrame:
    """Parse each data line into raw columns using its file's header, retaining the `keep` columns.

    Empty and missing fields are null. `with_verdicts` retains status rows, with null raw columns.
    """
    line = explode_outer(split("text", "\n")).alias("line")
    lines = unpacked.select(*keep, "positions", line)
    line_filter = coalesce(trim("line") != "", lit(with_verdicts))
    parsed = lines.where(line_filter).withColumn("fields", _split_fields(col("line")))
    columns = [
        nullif(get("fields", col("positions")[index]), lit("")).alias(name)
        for index, name in enumerate(RAW_COLUMNS)
    ]
    return parsed.select(*keep, *columns)


def scan_deliveries(
    deliveries: DataFrame,
    member: str = DEFAULT_MEMBER,
    keep: Sequence[str] = ("delivery_id",),
) -> DataFrame:
    """Read the raw rows of all valid deliveries, rebalancing their blocks before parsing."""
    blocks = unpack(deliveries.select(*keep, *unzip.CONTENT_COLUMNS), member)
    return parse_data_rows(blocks.hint("rebalance"), keep)
