"""Plain CSV readers. Files are splittable by byte range, so even one file is read in parallel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as string columns named by the header.

    Mismatched headers fail the read instead of silently misaligning columns. Read such files as
    deliveries, which map each file's columns using its own header.
    """
    return spark.read.csv(path, header=True, enforceSchema=False, escape='"')


def line_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return `raw_lines`, the physical line count minus the header, for each non-empty `file`."""
    lines = spark.read.text(path)
    by_file = lines.groupBy(col("_metadata.file_path").alias("file"))
    return by_file.agg((count("*") - 1).alias("raw_lines"))


def count_raw_lines(spark: SparkSession, path: str) -> int:
    """Count the physical data lines across all files, including blank lines."""
    return line_counts(spark, path).agg(F.sum("raw_lines")).first()[0] or 0
