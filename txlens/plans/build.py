"""The end-to-end build: Silver, the report, the quality gate and, if it passes, both Gold tables.

Stages exchange data only through storage, so each can also run as a separate task.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txlens.functions.grading import MINIMUM_CONFORMITY
from txlens.plans import gate, gold
from txlens.plans.silver import build_silver
from txlens.sources import files
from txlens.sources.bronze import Bronze

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    """The output URI of each stage, in execution order."""

    silver: str
    report: str
    regional_risk: str
    top_receivers: str

    @classmethod
    def under(cls, root: str) -> "Outputs":
        """Return the default output layout under a directory or bucket."""
        return cls(
            silver=files.join_path(root, "silver"),
            report=files.join_path(root, "reports", "quality.json"),
            regional_risk=files.join_path(root, "gold", "regional_risk"),
            top_receivers=files.join_path(root, "gold", "top_receivers"),
        )


STAGES = tuple(field.name for field in fields(Outputs))
_PREREQUISITE = {
    "report": "silver",
    "regional_risk": "report",
    "top_receivers": "report",
}
_GOLD_JOBS = {
    "regional_risk": gold.publish_regional_risk,
    "top_receivers": gold.publish_top_receivers,
}


class StageNotReady(RuntimeError):
    """Raised when a stage starts while its upstream output is missing, incomplete or stale."""


@dataclass(frozen=True)
class Build:
    """Runs the pipeline stages for one raw input and its outputs."""

    spark: SparkSession
    bronze: Bronze
    outputs: Outputs
    minimum: float = MINIMUM_CONFORMITY

    def run(self, stages: Collection[str] = STAGES, resume: bool = False) -> list[str]:
        """Run the stages in order and return those that wrote their output.

        With `resume`, up-to-date outputs are left untouched. A failed gate raises
        `QualityGateFailed`, leaving the new Silver table, the report and any existing Gold in place.
        """
        written_stages = []
        for stage in sorted(stages, key=STAGES.index):
            if resume and self.is_current(stage):
                log.info("stage %s is already complete", stage)
                if stage == "report":
                    self._enforce_stored_report()
            else:
                self._run_stage(stage)
                written_stages.append(stage)
        return written_stages

    def attempt(
        self, stages: Collection[str] = STAGES, resume: bool = False
    ) -> list[str] | None:
        """Call `run`, but log a quality gate failure and return None instead of raising."""
        try:
            return self.run(stages, resume)
        except gate.QualityGateFailed as error:
            log.error("Gold was not published: %s", error)
            return None

    def is_current(self, stage: str) -> bool:
        """Return whether a stage's output is complete and no older than its upstream outputs."""
        finished_at = self._finished_at(stage)
        upstream = _PREREQUISITE.get(stage)
        if finished_at is None or upstream is None:
            return finished_at is not None
        return self.is_current(upstream) and finished_at >= self._finished_at(upstream)

    def _finished_at(self, stage: str) -> int | None:
        output_path = getattr(self.outputs, stage)
        if stage != "report":
            return files.completed_at(self.spark, output_path)
        if gate.load_report(self.spark, output_path) is None:
            return None
        return files.modified_at(self.spark, output_path)

    def _enforce_stored_report(self) -> None:
        gate.enforce_quality_gate(
            gate.load_report(self.spark, self.outputs.report), self.minimum
        )

    def _run_stage(self, stage: str) -> None:
        upstream = _PREREQUISITE.get(stage)
        if upstream and not self.is_current(upstream):
            raise StageNotReady(
                f"stage {stage} needs a complete and current {upstream}"
            )
        silver_path = self.outputs.silver
        output_path = getattr(self.outputs, stage)
        if stage == "silver":
            build_silver(self.bronze.rows(), output_path)
        elif stage == "report":
            gate.run_gate(
                self.spark, silver_path, self.bronze, output_path, self.minimum
            )
        else:
            self._enforce_stored_report()
            _GOLD_JOBS[stage](self.spark, silver_path, output_path)


def read_published_metrics(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Return a build's published metrics as `output_name`, `item`, `figure` and `timestamp`."""
    report_df = gate.read_report(spark, outputs.report).drop("generated_at")
    output_dfs = {"report": report_df.unpivot([], report_df.columns, "item", "figure")}
    for stage in _GOLD_JOBS:
        if files.completed_at(spark, getattr(outputs, stage)) is not None:
            output_dfs[stage] = spark.read.parquet(getattr(outputs, stage))

    def to_metrics(output_name: str, df: DataFrame) -> DataFrame:
        item_col, metric_col = df.columns[:2]
        timestamp_col = (
            "timestamp" if "timestamp" in df.columns else lit(None).cast("timestamp")
        )
        metrics_df = df.select(lit(output_name), item_col, metric_col, timestamp_col)
        return metrics_df.toDF("output_name", "item", "figure", "timestamp")

    return reduce(
        DataFrame.unionByName, (to_metrics(*entry) for entry in output_dfs.items())
    )
