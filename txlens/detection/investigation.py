"""End-to-end monitoring job: union all detectors' alerts and rank one case per address."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
    to_json,
)

from txlens.detection import bursts, flows, senders
from txlens.operators.scans import with_global_row_number
from txlens.schema import RECEIVER, SENDER
from txlens.sources import files
from txlens.sources.tables import overwrite_table

# Maps each detector name to its function and the address columns to raise alerts on.
DETECTORS = {
    "amount_outliers": (senders.outlying_amounts, [SENDER]),
    "fan_in_bursts": (bursts.fan_in_peaks, [RECEIVER]),
    "pass_through_payments": (flows.forwarded_payments, [SENDER]),
    "region_hops": (senders.region_changes, [SENDER]),
    "round_trip_sales": (flows.mutual_sales, ["address_a", "address_b"]),
}


def generate_alerts(silver: DataFrame) -> DataFrame:
    """Return one row per alert: `address`, `detector`, and the detector's row as JSON `evidence`."""

    def run_detector(name: str) -> DataFrame:
        detector, address_cols = DETECTORS[name]
        return detector(silver).select(
            explode(array(*address_cols)).alias("address"),
            lit(name).alias("detector"),
            to_json(struct("*"), {"timeZone": "UTC"}).alias("evidence"),
        )

    return reduce(DataFrame.union, map(run_detector, DETECTORS))


def rank_cases(alerts_df: DataFrame) -> DataFrame:
    """Return one case per address, ranked by distinct detector count and then by alert count."""
    detector_names = sort_array(collect_set("detector"))
    cases_df = alerts_df.groupBy("address").agg(
        count("*").alias("alerts"),
        concat_ws(",", detector_names).alias("detectors"),
        size(detector_names).alias("detector_count"),
    )
    priority_order = [desc("detector_count"), desc("alerts"), asc("address")]
    return with_global_row_number(cases_df, priority_order, "queue_rank")


def publish_queue(silver: DataFrame, root: str) -> DataFrame:
    """Overwrite the `alerts` and `queue` tables under `root`, and return the stored queue."""
    alerts_df = overwrite_table(
        generate_alerts(silver), files.join_path(root, "alerts")
    )
    return overwrite_table(rank_cases(alerts_df), files.join_path(root, "queue"))
