"""Build jobs that read from a data directory and write to a new path in shared scratch storage."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from txlens.plans import gate, gold, intake, publish
from txlens.plans.build import STAGES, Build, Outputs, read_published_metrics
from txlens.plans.silver import build_silver, clean_and_deduplicate, type_and_flag
from txlens.schema import SILVER_COLUMNS
from txlens.sources import deliveries, files
from txlens.sources.bronze import DeliveryBronze, TableBronze
from txlens.sources.scratch import materialize, new_scratch_path
from txlens.sources.tables import dataset_path, read_dataset, write_table

STRICT_MINIMUM = 99.0


def _raw_export(spark: SparkSession, data_dir: str) -> TableBronze:
    return TableBronze(spark, dataset_path(data_dir, "bronze_transactions"))


def _delivery_source(spark: SparkSession, data_dir: str, root: str) -> DeliveryBronze:
    landed_df = read_dataset(spark, data_dir, "bronze_deliveries")
    return DeliveryBronze(landed_df, files.join_path(root, "rejected"))


def typed_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row with typed columns and quality flags.

    Malformed values become null and never fail the job. A flag is true only for an exact match of
    the exporter's sentinel value, and is null for an empty field.
    """
    return type_and_flag(read_dataset(spark, data_dir, "bronze_transactions"))


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the raw export.

    Rows are cast and deduplicated by sender, receiver and second, preferring records labelled as
    fraud. Flagged rows are kept so that each downstream job can apply its own filters.
    """
    return build_silver(
        _raw_export(spark, data_dir).rows(), new_scratch_path(spark, "silver")
    )


def archive_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from all usable deliveries.

    Duplicates are removed across files. Unusable deliveries are recorded with a rejection reason
    and do not block the others.
    """
    root = new_scratch_path(spark, "build")
    with closing(_delivery_source(spark, data_dir, root)) as bronze:
        return build_silver(bronze.rows(), Outputs.under(root).silver)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the raw export's quality report, with its severity band and gate result.

    The gate passes if at least 95% of Silver rows are unflagged. Unlike the `gate` command, this
    returns the report even if the gate fails or the export is empty.
    """
    outputs = Outputs.under(new_scratch_path(spark, "build"))
    bronze = _raw_export(spark, data_dir)
    write_table(
        clean_and_deduplicate(bronze.rows()).select(*SILVER_COLUMNS), outputs.silver
    )
    Build(spark, bronze, outputs).attempt(stages=["report"])
    return gate.with_gate_result(gate.read_report(spark, outputs.report))


def regional_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mean risk score per region, highest first.

    Rows with a flagged or unknown score or region are excluded. Means are rounded half up to four
    decimal places.
    """
    silver_path = dataset_path(data_dir, "silver_history")
    return gold.publish_regional_risk(
        spark, silver_path, new_scratch_path(spark, "gold")
    )


def top_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the top three receivers by latest valid sale amount.

    The ranking reflects current activity, so older sales are ignored even if they are larger.
    Ties are broken by ascending address.
    """
    silver_path = dataset_path(data_dir, "silver_history")
    return gold.publish_top_receivers(
        spark, silver_path, new_scratch_path(spark, "gold")
    )


def latest_sale_per_receiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid sale for each receiver.

    This is the input to the top receivers ranking. A sale is valid if its amount flag is false.
    Ties within the same second go to the larger amount.
    """
    return gold.latest_sales(read_dataset(spark, data_dir, "silver_history"))


def gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build from the raw export and return the published metrics.

    Silver and the report are written first, and both Gold tables only if the gate passes. The
    result has one row per report metric and one per Gold row.
    """
    outputs = Outputs.under(new_scratch_path(spark, "build"))
    Build(spark, _raw_export(spark, data_dir), outputs).attempt()
    return read_published_metrics(spark, outputs)


def archive_gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build from the deliveries and return the published metrics.

    The report's raw total reflects what suppliers sent: the physical line count of the usable
    files, excluding headers.
    """
    root = new_scratch_path(spark, "build")
    outputs = Outputs.under(root)
    with closing(_delivery_source(spark, data_dir, root)) as bronze:
        Build(spark, bronze, outputs).attempt()
    return read_published_metrics(spark, outputs)


def gated_build_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold from history, rebuild with a strict gate, and return the published metrics.

    A typical load fails the 99% threshold. The report then describes the new load, while Gold
    still holds the previous results.
    """
    outputs = Outputs.under(new_scratch_path(spark, "build"))
    history_path = dataset_path(data_dir, "silver_history")
    gold.publish_regional_risk(spark, history_path, outputs.regional_risk)
    gold.publish_top_receivers(spark, history_path, outputs.top_receivers)
    written_stages = Build(
        spark, _raw_export(spark, data_dir), outputs, STRICT_MINIMUM
    ).attempt()
    return read_published_metrics(spark, outputs).withColumn(
        "passed", lit(written_stages is not None)
    )


def gated_build_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a build stopped before its last stage, and return each metric with its run number.

    The second run detects completed stages from storage alone and runs only the remaining ones.
    """
    outputs = Outputs.under(new_scratch_path(spark, "build"))
    Build(spark, _raw_export(spark, data_dir), outputs).attempt(stages=STAGES[:-1])
    resumed_stages = (
        Build(spark, _raw_export(spark, data_dir), outputs).attempt(resume=True) or []
    )
    run_number = when(col("output_name").isin(resumed_stages), 2).otherwise(1)
    return read_published_metrics(spark, outputs).withColumn(
        "written_in_run", run_number
    )


def delivery_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each delivery.

    The status is `no_file`, `bad_archive`, `missing_member`, `empty`, `missing_column` or `ok`. A
    plain CSV file is checked only if the delivery has no archive.
    """
    landed_df = read_dataset(spark, data_dir, "bronze_deliveries")
    return deliveries.inspect_deliveries(landed_df).drop("members")


def archive_member_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of every archive with a readable directory.

    This shows what a supplier sent instead of the expected file. Archives missing that file are
    also recorded as rejected, along with their member names.
    """
    landed_df = read_dataset(spark, data_dir, "bronze_deliveries")
    status_df = materialize(deliveries.inspect_deliveries(landed_df), "verdicts")
    write_table(deliveries.rejected(status_df), new_scratch_path(spark, "rejected"))
    return deliveries.member_inventory(status_df)


def archive_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of all usable deliveries.

    Columns are resolved from each file's own header, so suppliers can reorder or add columns. All
    values remain strings, and empty fields become null.
    """
    return deliveries.scan_deliveries(
        read_dataset(spark, data_dir, "bronze_deliveries")
    )


def raw_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's line count with its blank lines, duplicates and Silver rows.

    Suppliers count physical lines, while the report counts rows. This accounts for the difference.
    """
    return intake.reconcile_lines(read_dataset(spark, data_dir, "bronze_deliveries"))


def delivery_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries that pass the gate, quarantine the rest, and return their quality reports.

    With a single gate for the whole load, a bad file either blocks the others or goes undetected.
    Here each delivery is deduplicated and validated independently.
    """
    landed_df = read_dataset(spark, data_dir, "bronze_deliveries")
    return intake.load_gated_deliveries(landed_df, new_scratch_path(spark, "load"))


def flag_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split Silver into clean, flagged and undecided tables, and count rows per flag combination.

    Teams that need complete rows read the clean table, and the other two are held for remediation.
    No rows are dropped or modified.
    """
    history_df = read_dataset(spark, data_dir, "silver_history")
    return publish.quarantine_flagged(history_df, new_scratch_path(spark, "quarantine"))


def named_silver_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver as a catalog table and read it back by name.

    Readers do not need to know the storage location, and the table is partitioned by UTC day to
    allow partition pruning.
    """
    history_df = read_dataset(spark, data_dir, "silver_history")
    return publish.publish_to_catalog(
        history_df, new_scratch_path(spark, "published"), "txlens_silver"
    )
