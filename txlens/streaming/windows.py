"""Time-windowed aggregations. Each message is processed exactly once, however late it arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window

from txlens.functions.grading import (
    ERROR_COLUMNS,
    error_counts,
    grade_conformity,
    passes_quality_gate,
)
from txlens.functions.numbers import is_finite, rounded_mean, score_total
from txlens.functions.predicates import all_not_null, unflagged
from txlens.schema import FLAGS, REGION
from txlens.sources.keyed import DELETED_COLUMN, KeyedTable, day_partition
from txlens.streaming.runner import MESSAGE_KEY, DeduplicatingFeedJob

_COUNT_FIELDS_DDL = ", ".join(f"{name} bigint" for name in ("messages", *ERROR_COLUMNS))
_HOURLY_QUALITY_SCHEMA = (
    f"window_start timestamp, {_COUNT_FIELDS_DDL}, conformity_pct double, band string"
)
_RISK_WINDOW_SCHEMA = f"""
    window_start timestamp, {REGION} string, messages bigint, avg_risk_score double, total double
"""


def _add_previous_totals(
    table: KeyedTable, batch_totals_df: DataFrame, batch_id: int
) -> DataFrame:
    """Add the batch's totals per `window` to the totals stored before this batch."""
    delta_df = batch_totals_df.withColumn("window_start", col("window.start")).drop(
        "window"
    )
    combined_df = delta_df.union(
        table.lookup(delta_df, table.keys, before=batch_id).select(delta_df.columns)
    )
    metric_cols = delta_df.drop(*table.keys).columns
    return combined_df.groupBy(*table.keys).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )


class QualityWindows(DeduplicatingFeedJob):
    """Maintains `hours` (conformity by arrival hour) and `alerts` (hours currently failing the quality gate)."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.hours = self._table(
            "hours",
            _HOURLY_QUALITY_SCHEMA,
            ["window_start"],
            day_partition("window_start"),
        )
        self.alerts = self._table(
            "alerts",
            _HOURLY_QUALITY_SCHEMA,
            ["window_start"],
            day_partition("window_start"),
        )

    def extract(self, typed_df: DataFrame) -> DataFrame:
        return typed_df.select(*MESSAGE_KEY, *FLAGS)

    def count(self, messages_df: DataFrame, batch_id: int) -> None:
        by_hour = messages_df.groupBy(window("received_at", "1 hour"))
        batch_totals_df = by_hour.agg(F.count("*").alias("messages"), *error_counts())
        totals_df = _add_previous_totals(self.hours, batch_totals_df, batch_id)
        self.hours.commit(batch_id, totals_df.withColumns(grade_conformity("messages")))
        is_passing = passes_quality_gate(col("conformity_pct"))
        self.alerts.commit(
            batch_id,
            self.hours.committed(batch_id).withColumn(DELETED_COLUMN, is_passing),
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class RegionalRiskWindows(DeduplicatingFeedJob):
    """Maintains `windows`: mean risk score per region over 24-hour windows sliding every six hours."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        keys = ["window_start", REGION]
        self.windows = self._table(
            "windows", _RISK_WINDOW_SCHEMA, keys, day_partition("window_start")
        )

    def extract(self, typed_df: DataFrame) -> DataFrame:
        is_valid = (
            all_not_null("timestamp")
            & is_finite("risk_score")
            & unflagged("dq_flag_region")
        )
        return typed_df.filter(is_valid).select(
            *MESSAGE_KEY, "timestamp", REGION, "risk_score"
        )

    def count(self, messages_df: DataFrame, batch_id: int) -> None:
        grouped = messages_df.groupBy(
            window("timestamp", "24 hours", "6 hours"), REGION
        )
        score_sum = score_total(col("risk_score")).alias("total")
        totals_df = _add_previous_totals(
            self.windows,
            grouped.agg(F.count("*").alias("messages"), score_sum),
            batch_id,
        )
        mean_score = rounded_mean(col("total"), col("messages"))
        self.windows.commit(
            batch_id, totals_df.withColumn("avg_risk_score", mean_score)
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("total")
