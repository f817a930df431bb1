"""The data quality report and the gate that blocks low-quality loads from reaching Gold."""

import json
import logging
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from txlens.functions.grading import (
    ERROR_COLUMNS,
    MINIMUM_CONFORMITY,
    conformity_pct,
    error_counts,
    passes_quality_gate,
    severity_band,
)
from txlens.sources import files
from txlens.sources.bronze import Bronze
from txlens.sources.tables import read_table

log = logging.getLogger(__name__)

# The fields of the JSON report, in order. Downstream consumers expect these Portuguese names.
REPORT_FIELDS = {
    "generated_at": "string",
    "total_registros_raw": "bigint",
    "total_registros_apos_limpeza": "bigint",
    "duplicatas_removidas": "bigint",
    "erros_amount": "bigint",
    "erros_risk_score": "bigint",
    "erros_location_region": "bigint",
    "total_registros_problematicos": "bigint",
    "pct_conformidade_amount": "double",
    "pct_conformidade_risk_score": "double",
    "pct_conformidade_location_region": "double",
    "pct_conformidade_geral": "double",
}
OVERALL_CONFORMITY_FIELD = "pct_conformidade_geral"


class QualityGateFailed(ValueError):
    """Raised when overall conformity is below the threshold or there are no rows to measure."""

    def __init__(self, measured: float | None, required: float):
        measured_text = "unmeasurable" if measured is None else f"{measured:.2f}%"
        super().__init__(
            f"overall conformity is {measured_text}; the gate requires {required:.2f}%"
        )
        self.measured = measured
        self.required = required


def quality_report(
    silver_df: DataFrame, raw_total: int, generated_at: datetime | None = None
) -> DataFrame:
    """Compute a one-row report of `REPORT_FIELDS` in a single pass over the three quality flags.

    Percentages are relative to the Silver row count, and null flags count as conforming.
    `generated_at` defaults to the current UTC time.
    """
    report_time = (generated_at or datetime.now(timezone.utc)).replace(tzinfo=None)
    raw_count = lit(raw_total).cast("bigint")
    counts_df = silver_df.agg(count("*").alias("rows"), *error_counts())
    percentages = [conformity_pct(error_col, "rows") for error_col in ERROR_COLUMNS]
    metrics = [raw_count, "rows", raw_count - col("rows"), *ERROR_COLUMNS, *percentages]
    return counts_df.select(lit(report_time.isoformat()), *metrics).toDF(*REPORT_FIELDS)


def with_gate_result(
    report_df: DataFrame, min_conformity: float = MINIMUM_CONFORMITY
) -> DataFrame:
    """Add the severity `band` and a `passed` column with the quality gate result."""
    conformity = col(OVERALL_CONFORMITY_FIELD)
    return report_df.withColumns(
        {
            "band": severity_band(conformity),
            "passed": passes_quality_gate(conformity, min_conformity),
        }
    )


def save_report(report_df: DataFrame, report_path: str) -> dict:
    """Write a one-row report to a single indented JSON file and return its fields."""
    report_row = with_gate_result(report_df).first()
    fields = {name: report_row[name] for name in REPORT_FIELDS}
    files.write_text(report_df.sparkSession, report_path, json.dumps(fields, indent=2))
    level = logging.INFO if report_row.band == "ok" else logging.WARNING
    log.log(
        level,
        "quality band: %s; report at %s: %s",
        report_row.band,
        report_path,
        fields,
    )
    return fields


def load_report(spark: SparkSession, report_path: str) -> dict | None:
    """Return the fields of a saved report, or None if it is missing, unreadable or incomplete."""
    if not files.exists(spark, report_path):
        return None
    try:
        fields = json.loads(files.read_text(spark, report_path))
    except (ValueError, Py4JJavaError) as error:
        log.warning("the report at %s is unreadable: %s", report_path, error)
        return None
    return (
        fields
        if isinstance(fields, dict) and fields.keys() == REPORT_FIELDS.keys()
        else None
    )


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Read a saved report as a DataFrame."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in REPORT_FIELDS.items())
    return spark.read.json(report_path, schema=schema, multiLine=True, mode="FAILFAST")


def enforce_quality_gate(
    report: dict, min_conformity: float = MINIMUM_CONFORMITY
) -> None:
    """Raise `QualityGateFailed` unless the rounded overall conformity meets `min_conformity`."""
    conformity = report[OVERALL_CONFORMITY_FIELD]
    if conformity is None or conformity < min_conformity:
        raise QualityGateFailed(conformity, min_conformity)


def run_gate(
    spark: SparkSession,
    silver: str,
    bronze: Bronze,
    report_path: str,
    min_conformity: float = MINIMUM_CONFORMITY,
) -> dict:
    """Compute and save the quality report for the stored Silver table, then enforce the gate."""
    report = save_report(
        quality_report(read_table(spark, silver), bronze.raw_total()), report_path
    )
    enforce_quality_gate(report, min_conformity)
    return report
