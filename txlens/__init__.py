"""Data quality, risk and fraud analytics for payment transactions on Apache Spark.

This module exports the batch pipeline API. All other jobs are in the subpackages.
"""

from txlens.plans.build import Build, Outputs
from txlens.plans.gate import QualityGateFailed, quality_report, run_gate
from txlens.plans.gold import largest_latest_sales, latest_sales, mean_risk_by_region
from txlens.plans.silver import build_silver, deduplicate, type_and_flag
from txlens.session import ObjectStore, build_session
from txlens.sources.bronze import CsvBronze, DeliveryBronze, TableBronze, open_export

__all__ = [
    "Build",
    "CsvBronze",
    "DeliveryBronze",
    "ObjectStore",
    "Outputs",
    "QualityGateFailed",
    "TableBronze",
    "build_session",
    "build_silver",
    "deduplicate",
    "largest_latest_sales",
    "latest_sales",
    "mean_risk_by_region",
    "open_export",
    "quality_report",
    "run_gate",
    "type_and_flag",
]
