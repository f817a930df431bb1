"""Per-delivery validation and ingestion, so that one bad file does not block the others."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substr, when, zeroifnull

from txlens.functions.grading import (
    MINIMUM_CONFORMITY,
    error_counts,
    grade_conformity,
    passes_quality_gate,
)
from txlens.operators.joins import join_on
from txlens.plans.silver import build_silver, deduplicate, type_and_flag
from txlens.schema import DUPLICATE_KEY, SILVER_COLUMNS
from txlens.sources import deliveries, files
from txlens.sources.bronze import DeliveryBronze
from txlens.sources.landing import read_landed_files
from txlens.sources.scratch import ScratchTables, materialize
from txlens.sources.tables import write_by_destination

_DELIVERY_DEDUP_KEY = (*DUPLICATE_KEY, "delivery_id")


def reconcile_lines(
    landed_df: DataFrame, member: str = deliveries.DEFAULT_MEMBER
) -> DataFrame:
    """Reconcile each usable delivery's line count with blank lines, duplicates and Silver rows."""
    unpacked_df = materialize(deliveries.unpack(landed_df, member), "unpacked")
    line_counts_df = unpacked_df.groupBy("delivery_id").agg(
        F.sum("raw_lines").alias("raw_lines")
    )
    row_counts_df = (
        type_and_flag(deliveries.parse_data_rows(unpacked_df), keep=["delivery_id"])
        .groupBy(*_DELIVERY_DEDUP_KEY)
        .count()
        .groupBy("delivery_id")
        .agg(F.sum("count").alias("parsed_rows"), count("*").alias("silver_rows"))
    )
    return line_counts_df.join(row_counts_df, "delivery_id").withColumns(
        {
            "blank_lines": col("raw_lines") - col("parsed_rows"),
            "duplicate_rows": col("parsed_rows") - col("silver_rows"),
        }
    )


def clean_per_delivery(raw_df: DataFrame) -> DataFrame:
    """Cast and flag raw rows, then deduplicate them within each delivery."""
    return deduplicate(type_and_flag(raw_df, keep=["delivery_id"]), _DELIVERY_DEDUP_KEY)


def grade_deliveries(
    cleaned_df: DataFrame, min_conformity: float = MINIMUM_CONFORMITY
) -> DataFrame:
    """Return each delivery's error counts, conformity grade and quality gate result (`passed`)."""
    count_exprs = count("*").alias("silver_rows"), *error_counts()
    graded_df = (
        cleaned_df.groupBy("delivery_id")
        .agg(*count_exprs)
        .withColumns(grade_conformity("silver_rows"))
    )
    return graded_df.withColumn(
        "passed", passes_quality_gate(col("conformity_pct"), min_conformity)
    )


def load_gated_deliveries(
    landed_df: DataFrame,
    root: str,
    min_conformity: float = MINIMUM_CONFORMITY,
    member: str = deliveries.DEFAULT_MEMBER,
) -> DataFrame:
    """Clean each delivery, apply the quality gate to it, and return the saved reports.

    Rows are written under `root` to `silver/destination=accepted` or `silver/destination=quarantine`.
    `reports` holds one JSON record per usable delivery, and `rejected` lists the unusable ones.
    """
    spark = landed_df.sparkSession
    scratch = ScratchTables(spark, "intake")
    bronze = DeliveryBronze(landed_df, files.join_path(root, "rejected"), member)
    silver_df = scratch.save(
        clean_per_delivery(bronze.rows()).select("delivery_id", *SILVER_COLUMNS)
    )

    raw_counts_df = (
        bronze.rows().groupBy("delivery_id").agg(count("*").alias("raw_rows"))
    )
    reports_df = raw_counts_df.join(
        grade_deliveries(silver_df, min_conformity), "delivery_id"
    )
    reports_path = files.join_path(root, "reports")
    reports_df.write.json(reports_path, mode="overwrite")
    saved_reports_df = spark.read.json(reports_path, schema=reports_df.schema)

    destination = (
        when(col("passed"), "accepted").otherwise("quarantine").alias("destination")
    )
    routed_df = join_on(
        silver_df, saved_reports_df.select("delivery_id", destination), ["delivery_id"]
    )
    write_by_destination(
        routed_df,
        files.join_path(root, "silver"),
        "destination",
        ["accepted", "quarantine"],
    )
    scratch.release(silver_df)
    bronze.close()
    return saved_reports_df


def load_landed_files(
    spark: SparkSession,
    landing_dir: str,
    silver_path: str,
    rejected_path: str,
    archives: Sequence[str] = (),
    member: str = deliveries.DEFAULT_MEMBER,
) -> DataFrame:
    """Overwrite Silver from `landing_dir` and any given archives, and return each file's status.

    The result has `file_path` (relative to `landing_dir`), `file_kind`, `status` and `raw_rows`.
    Files that were not loaded are also listed at `rejected_path`, along with any archive members.
    """
    landed_df = read_landed_files(spark, landing_dir, archives)
    with closing(DeliveryBronze(landed_df, rejected_path, member)) as bronze:
        build_silver(bronze.rows(), silver_path)
        prefix = files.join_path(files.qualified(spark, landing_dir), "")
        path = col("file")
        relative_path = when(
            path.startswith(prefix), substr(path, lit(len(prefix) + 1))
        ).otherwise(path)
        raw_counts_df = bronze.rows().groupBy("delivery_id").count()
        status_df = bronze.verdicts().join(raw_counts_df, "delivery_id", "left")
        raw_rows = zeroifnull("count").alias("raw_rows")
        report_df = status_df.select(
            relative_path.alias("file_path"), "file_kind", "status", raw_rows
        )
        return materialize(report_df, "verdicts")
