"""Helpers for Parquet tables, addressed by path or catalog name."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from txlens.sources import files

# Parquet skips data and splits files by row group. Small row groups let predicate pushdown skip
# most of a sorted file, and let many tasks read the output of one skewed task.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 << 20)}


class InvalidInput(ValueError):
    """Raised when a job's input is empty or is missing required columns."""


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in a data folder."""
    return files.join_path(data_dir, f"{name}.parquet")


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from a data folder."""
    return spark.read.parquet(dataset_path(data_dir, name))


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read `location` as a Parquet path if it has a slash, otherwise as a table or view name."""
    return spark.read.parquet(location) if "/" in location else spark.table(location)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns, ignoring case, or raise an error listing all missing ones."""
    names = list(names)
    available = {column.lower(): column for column in reversed(df.columns)}
    missing = [name for name in names if name not in available]
    if missing:
        raise InvalidInput(f"the input lacks the columns {', '.join(missing)}")
    return df.select(*(available[name] for name in names)).toDF(*names)


def require_non_empty(df: DataFrame) -> DataFrame:
    """Return `df` unchanged, or raise if it is empty. Reads only the first row."""
    if df.isEmpty():
        raise InvalidInput("the input has no data rows")
    return df


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite the whole table at `path`, regardless of the session's partition overwrite mode."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by)


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table with `write_table` and read it back."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rebalance_partitions(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by `columns` to avoid small output files, splitting skewed partitions."""
    return df.hint("rebalance", *columns)


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> DataFrame:
    """Overwrite only the partitions present in `df`, and read back the whole table."""
    writer = rebalance_partitions(df, *columns).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, partitionBy=columns
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_destination(
    df: DataFrame, root: str, column: str, destinations: Iterable[str]
) -> DataFrame:
    """Overwrite one table per destination, `root/column=destination`, in a single pass.

    A destination without rows is written as an empty table. Returns all of them as one DataFrame.
    """
    spark = df.sparkSession
    saved_df = overwrite_table(df, root, column)
    for destination in destinations:
        path = files.join_path(root, f"{column}={destination}")
        if not files.exists(spark, path):
            empty_table(spark, df.drop(column).schema).write.parquet(path)
    return saved_df
