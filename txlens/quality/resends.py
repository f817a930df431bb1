"""Detection of resent deliveries, which inflate the quality report's duplicate count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count

from txlens.functions.hashing import row_hash
from txlens.operators.joins import join_on
from txlens.operators.ranking import first_per_key
from txlens.schema import RAW_COLUMNS
from txlens.sources import deliveries
from txlens.sources.scratch import materialize

_LANDING_COLUMNS = ["delivery_id", "landed_at"]
_FINGERPRINT_COLUMNS = ["row_count", "checksum_a", "checksum_b"]


def _compute_fingerprints(raw: DataFrame) -> DataFrame:
    """Compute two row-hash sums per delivery. Sums ignore row order and can merge across tasks."""
    checksums = [
        F.sum(row_hash(RAW_COLUMNS, seed).cast("decimal(20,0)")) for seed in (0, 1)
    ]
    return (
        raw.groupBy(_LANDING_COLUMNS)
        .agg(count("*"), *checksums)
        .toDF(*_LANDING_COLUMNS, *_FINGERPRINT_COLUMNS)
    )


def find_resends(
    landed: DataFrame, member: str = deliveries.DEFAULT_MEMBER
) -> DataFrame:
    """Return each valid delivery whose rows duplicate an earlier one, with its earliest match.

    The comparison ignores packaging, line endings, extra columns, and row and column order.
    """
    raw = deliveries.scan_deliveries(landed, member, keep=_LANDING_COLUMNS)
    fingerprints = materialize(_compute_fingerprints(raw), "fingerprints")
    earliest = first_per_key(
        fingerprints, _FINGERPRINT_COLUMNS, [asc("landed_at"), asc("delivery_id")]
    )
    originals = earliest.toDF(
        "original_id", "original_landed_at", *_FINGERPRINT_COLUMNS
    )
    is_resend = col("delivery_id") != col("original_id")
    resends = join_on(fingerprints, originals, _FINGERPRINT_COLUMNS, where=is_resend)
    return resends.select(
        *_LANDING_COLUMNS, "original_id", "original_landed_at", "row_count"
    )
